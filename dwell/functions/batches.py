"""Decoding upload bodies.

A body is the JSON text ``{"data": [{"event", "domain", "timestamp"}, ...]}``.
It is parsed once into a VARIANT with ``try_parse_json`` so that, unlike
``from_json``, the JSON kind of every member survives: a domain sent as
the number ``1.5`` must be told apart from the string ``"1.5"``.  Each
element becomes a struct holding, for the three members, their text
(strings unquoted, other values as JSON text) and their kind, one of
``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``;
the kind is NULL for a missing member.  Unknown members are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_MEMBERS = ("event", "domain", "timestamp")

ELEMENT_TYPE = T.StructType(
    [
        T.StructField(name, T.StringType())
        for member in EVENT_MEMBERS
        for name in (member, f"{member}_kind")
    ]
)

MAX_EVENTS_PER_BATCH = 100


#: Kinds by the type that ``schema_of_variant`` names; every other type is a number.
_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value; NULL for SQL NULL (a missing member)."""
    kinds = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    # The schema is looked at once: lambdas do not share repeated expressions.
    kind = F.try_element_at(kinds, F.substring_index(F.schema_of_variant(v), "<", 1))
    return F.when(v.isNotNull(), F.coalesce(kind, F.lit("number")))


def _whole(before: str, body: Column, after: str) -> Column:
    return F.concat(F.lit(before), body, F.lit(after))


def body_data(body: Column) -> Column:
    """The ``data`` array of a body as ``array<variant>``, NULL when absent.

    The parser stops after the first JSON value, so the body is put inside an
    array and inside an object: only a body that is one whole value is valid in both.
    """
    alone = F.try_parse_json(_whole("[", body, "]")).isNotNull()
    return F.try_variant_get(F.when(alone, F.try_parse_json(_whole('{"body":', body, "}"))), "$.body.data", "array<variant>")


#: Makes ``from_json`` refuse what JSON does not allow, as ``try_parse_json`` does.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def body_data_with_repeats(body: Column) -> Column:
    """The ``data`` array of a body that repeats members, which a VARIANT cannot hold; NULL when it cannot be read.

    Each element is a struct of the known members, of which the last counts if
    one is repeated; an element that is no object is NULL.
    """
    data = "struct<data: array<string>>"  # elements as JSON text
    members = f"struct<{', '.join(f'{m}: variant' for m in EVENT_MEMBERS)}>"
    alone = F.from_json(_whole("[", body, "]"), f"array<{data}>", STRICT)
    elements = F.when(F.size(alone) == 1, F.from_json(_whole('{"body":', body, "}"), f"struct<body: {data}>", STRICT)["body"]["data"])
    return F.transform(elements, lambda e: F.when(e.startswith("{"), F.from_json(e, members, STRICT)))


def _decoded(member: Callable[[str], Column]) -> Column:
    """Struct of member texts and kinds, given how to get a member as VARIANT."""
    fields = []
    for name in EVENT_MEMBERS:
        fields += [member(name).cast("string").alias(name), json_kind(member(name)).alias(f"{name}_kind")]
    return F.struct(*fields)


def decode_element(e: Column) -> Column:
    """Struct of member texts and kinds; NULL when the element is not an object."""
    return F.when(json_kind(e) == "object", _decoded(lambda name: F.try_variant_get(e, f"$.{name}", "variant")))


def decode_events(body: Column) -> Column:
    """``array<struct>`` of decoded elements, NULL unless the body is one JSON object with a data array."""
    return F.coalesce(
        F.transform(body_data(body), decode_element),
        F.transform(body_data_with_repeats(body), lambda e: F.when(e.isNotNull(), _decoded(lambda name: e[name]))),
    )


# Up to the next number: other characters, and whole strings.  The number itself follows.
_NEXT_NUMBER = r'\G((?:[^"0-9\-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
_NUMBER_MEMBER = r'"\s*:\s*-?[0-9]'


def numbers_as_strings(body: Column) -> Column:
    """The body with every number turned into a string that begins with ``#``; NULL if no member is a number."""
    return F.when(body.rlike(_NUMBER_MEMBER), F.regexp_replace(body, _NEXT_NUMBER, '$1"#$2"'))


def with_written_numbers(events: Column, quoted: Column) -> Column:
    """Decoded ``events`` with numbers as the body writes them (``1.50e3`` instead of ``1500.0``).

    ``quoted`` holds the events decoded from ``numbers_as_strings``, NULL if there are none.
    """
    def as_written(e: Column, q: Column) -> Column:
        fields = []
        for name in EVENT_MEMBERS:
            kind = e[f"{name}_kind"]
            number = F.when(kind == "number", F.substring(q[name], 2, 1 << 30))
            fields += [F.coalesce(number, e[name]).alias(name), kind.alias(f"{name}_kind")]
        return F.when(e.isNotNull(), F.struct(*fields))

    return F.when(quoted.isNull(), events).otherwise(F.zip_with(events, quoted, as_written))


def event_count(body: Column) -> Column:
    """Number of elements of ``data``, NULL unless the body is one JSON object with a data array."""
    return F.coalesce(F.array_size(body_data(body)), F.array_size(body_data_with_repeats(body)))

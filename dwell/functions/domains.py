"""Domain rules: the normalisation applied on upload and the privacy scrub.

``valid_domain`` (N) follows the upload validator step by step:

1. strip surrounding white space and lower-case;
2. the lowered text must contain a dot (tested before anything is cut);
3. remove one leading ``http://`` or ``https://``;
4. keep the text before the first ``/``, then before the first ``:``;
5. remove one leading ``www.``;
6. the result must have 1 to 255 characters.

The rules keep some surprising outcomes on purpose, because stored data
was produced by them: ``localhost/a.b`` becomes ``localhost``,
``user:pw@a.test`` becomes ``user`` and ``a.test?q=1`` keeps its query.
``scrub_domain`` is the stricter host extraction used for the privacy
scrub; it understands any scheme, credentials, queries and fragments.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import STRIP_PATTERN, WHITESPACE_CLASS, contains_whitespace, strip_whitespace

MAX_DOMAIN_LENGTH = 255


def lowered(raw: Column) -> Column:
    """Stripped and lower-cased raw text, the input of every later step."""
    return F.lower(strip_whitespace(raw))


def _drop_prefix(text: Column, prefix: str) -> Column:
    return F.when(text.startswith(prefix), F.substring(text, len(prefix) + 1, 1 << 30)).otherwise(text)


def valid_domain(raw: Column) -> Column:
    """N(raw) when the value is valid, else NULL (step by step).

    Prefix tests and ``substring_index`` cuts on the lowered text.  The
    lowered text is referenced several times; inside one projection
    Spark's code generation computes it once, so this is the fastest
    form wherever the result is projected.
    """
    low = lowered(raw)
    no_scheme = (
        F.when(low.startswith("http://"), F.substring(low, 8, 1 << 30))
        .when(low.startswith("https://"), F.substring(low, 9, 1 << 30))
        .otherwise(low)
    )
    host = _drop_prefix(F.substring_index(F.substring_index(no_scheme, "/", 1), ":", 1), "www.")
    return F.when(low.contains(".") & F.length(host).between(1, MAX_DOMAIN_LENGTH), host)


# Steps 2 to 6 as one anchored pattern over the lowered text.  The
# lookahead is the dot test; the possessive ``?+`` groups remove at most
# one scheme and one ``www.`` and never give them back; the capture is N,
# which must be 1 to 255 characters and run up to the first ``/`` or
# ``:`` (or the end).  Text that breaks a rule does not match, and
# ``regexp_extract`` then returns ''.
DOMAIN_PATTERN = (
    r"^(?=[\s\S]*\.)(?:https?://)?+(?:www\.)?+"
    rf"([^/:]{{1,{MAX_DOMAIN_LENGTH}}})(?:[/:]|\z)"
)


def valid_domain_by_pattern(raw: Column) -> Column:
    """N(raw) when valid, else NULL, with a single regular expression.

    Same result as :func:`valid_domain`.  Use it where expressions are
    not shared: in filters (the optimizer copies a projected expression
    into a pushed-down predicate) and in lambdas of ``transform``.
    """
    return F.nullif(F.regexp_extract(lowered(raw), DOMAIN_PATTERN, 1), F.lit(""))


def domain_is_valid(raw: Column) -> Column:
    """True when the lowered text has a dot and N(raw) has 1 to 255 characters.

    NULL input gives false, never NULL.
    """
    return valid_domain_by_pattern(raw).isNotNull()


def scrub_domain(raw: Column) -> Column:
    """Host of a stored domain value, or NULL when there is no dotted host.

    Removes a leading scheme of any kind, credentials up to the last ``@``
    before the path, then everything from the first ``/``, ``?``, ``#`` or
    ``:``, and one leading ``www.``.  A host that still contains white
    space is not a host and gives NULL.
    """
    text = lowered(raw)
    no_scheme = F.regexp_replace(text, r"^[a-z0-9+.\-]+://", "")
    no_credentials = F.regexp_replace(no_scheme, r"^[^/?#]*@", "")
    host = F.regexp_extract(no_credentials, r"^([^/?#:]*)", 1)
    host = _drop_prefix(host, "www.")
    return F.when(
        (host != "") & host.contains(".") & ~contains_whitespace(host), host
    )


# DuckDB forms of the same rules, used by the SQL cross-checks.

def lowered_sql(x: str) -> str:
    return f"lower(regexp_replace({x}, '{STRIP_PATTERN}', '', 'g'))"


def normalize_domain_sql(x: str) -> str:
    no_scheme = f"regexp_replace({lowered_sql(x)}, '^https?://', '')"
    host = f"regexp_extract({no_scheme}, '^([^/:]*)', 1)"
    return f"regexp_replace({host}, '^www\\.', '')"


def domain_is_valid_sql(x: str) -> str:
    return (
        f"coalesce(contains({lowered_sql(x)}, '.') AND "
        f"length({normalize_domain_sql(x)}) BETWEEN 1 AND {MAX_DOMAIN_LENGTH}, false)"
    )


def scrub_domain_sql(x: str) -> str:
    text = lowered_sql(x)
    no_scheme = f"regexp_replace({text}, '^[a-z0-9+.\\-]+://', '')"
    no_credentials = f"regexp_replace({no_scheme}, '^[^/?#]*@', '')"
    host = f"regexp_replace(regexp_extract({no_credentials}, '^([^/?#:]*)', 1), '^www\\.', '')"
    ws = WHITESPACE_CLASS
    return f"CASE WHEN {host} <> '' AND contains({host}, '.') AND NOT regexp_matches({host}, '{ws}') THEN {host} END"

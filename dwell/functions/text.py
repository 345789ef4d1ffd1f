"""White space handling that matches Python's ``str.strip``.

``str.isspace`` is true for the Unicode White_Space characters plus the
four ASCII information separators U+001C to U+001F.  Spark's default
``trim`` only removes spaces, so stripping passes the explicit set below
to ``btrim``, which is a plain character scan (no regular expression).
``WHITESPACE_CLASS`` is the same set as a regular-expression class,
valid in Java and in RE2 (DuckDB), for the SQL cross-checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters for which Python's str.isspace() is true: tab, line feed,
# vertical tab, form feed, carriage return, U+001C-U+001F, space, NEL,
# no-break space, ogham space mark, U+2000-U+200A, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

STRIP_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space as ``str.strip()`` does."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def contains_whitespace(col: Column) -> Column:
    return col.rlike(WHITESPACE_CLASS)

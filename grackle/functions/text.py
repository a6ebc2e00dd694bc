"""String expressions that stay inside the JVM (whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of the word counts: space, tab, line feed, carriage
# return and form feed.  Every other character, U+00A0 included, belongs
# to a token.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"

# A whole-string integer: optional sign, then digits only.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"

# A whole-string decimal number: optional sign, digits with an optional
# fraction (or a fraction alone), optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

# Leading and trailing characters up to U+0020, as removed by a classic
# "trim": spaces, tabs and all control characters, but not U+00A0.
_EDGE_CONTROL = "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z"


def control_trim(col: Column | str) -> Column:
    """Remove characters <= U+0020 from both ends of a string.

    Spark's ``trim`` removes spaces only; names in page dumps also carry
    tabs and other control characters around them.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def tokens(col: Column | str) -> Column:
    """Array of whitespace-separated tokens, without empty strings.

    Splitting a line with leading separators yields one empty string
    first; a blank line yields only empty strings; both are dropped.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, TOKEN_SEPARATORS), lambda t: t != F.lit(""))

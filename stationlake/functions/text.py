"""Text predicates and trimming that treat every kind of white space alike.

Spark's ``trim`` removes only the ASCII space, so a flag holding a tab or a
name padded with no-break spaces would look non-blank. These helpers use one
character class that covers ASCII controls, the Unicode separators and the
C1 next-line character, matching what Python's ``str.strip`` removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace defines it, written for Java regex.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"

_BLANK = rf"^{WHITESPACE_CLASS}*$"
_EDGES = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, the empty string, or only white space (tabs included)."""
    c = _col(c)
    return c.isNull() | c.rlike(_BLANK)


def strip_spaces(c: Column | str) -> Column:
    """Remove white space of every kind from both ends."""
    return F.regexp_replace(_col(c), _EDGES, "")


def is_decimal_number(c: Column | str) -> Column:
    """True when the text is a decimal number (NULL for NULL input)."""
    return _col(c).rlike(_DECIMAL)

"""Text cleaning rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailwatch.schema import MISSING_TOKENS, UNKNOWN_MARKERS

# Characters a general-purpose string strip removes from both ends: ASCII white space and
# separator controls, next line, no-break space and the Unicode space separators.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def is_missing(c: Column) -> Column:
    """True when the value is null or exactly one of the missing-value tokens."""
    return c.isNull() | c.isin(MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    return F.when(~is_missing(c), c)


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing white space, including tabs and no-break spaces
    (a character-set trim, much cheaper than a regular expression)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def fill_unknown(c: Column) -> Column:
    """Null, empty, 'nan' and 'None' (exact, case-sensitive) become 'unknown'."""
    return F.when(c.isNull() | c.isin(UNKNOWN_MARKERS), F.lit("unknown")).otherwise(c)


def fill_volume(c: Column) -> Column:
    """Missing or NaN volume becomes 0."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)

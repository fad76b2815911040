"""Word expressions made of Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_between(text: Column, between: str) -> Column:
    """The parts of a text between matches of the character class ``between``."""
    return F.array_remove(F.split(text, f"{between}+"), "")


def fold_ascii(text: Column) -> Column:
    """A-Z as a-z; other capitals stay. The general function is much faster, and right for
    texts of ASCII characters alone."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))

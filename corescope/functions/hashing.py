"""Repeatable hash fractions used for splitting and sampling.

A row's fraction is the first eight hex digits of the lower-case MD5 of a
text, read as an unsigned 32-bit integer and divided by 2^32. It depends only
on the text, never on row order or partitioning, and DuckDB or any other
engine with MD5 reproduces it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_prefix(text: Column) -> Column:
    """First eight hex digits of MD5(text) as a non-negative bigint."""
    return F.conv(F.substring(F.md5(text.cast("string")), 1, 8), 16, 10).cast("bigint")


def md5_fraction(text: Column) -> Column:
    """MD5 prefix of ``text`` scaled to [0, 1)."""
    return md5_prefix(text) / F.lit(TWO_POW_32)

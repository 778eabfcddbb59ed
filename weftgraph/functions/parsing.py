"""Strict field parsing as column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign and decimal digits; the range check is done by try_cast.
_INTEGER = r"^[+-]?[0-9]+\z"


def trim_chars(col: Column, chars: str) -> Column:
    """Remove the given characters from both ends of a string."""
    return F.btrim(col, F.lit(chars))


def strict_long(col: Column) -> Column:
    """A base-10 64-bit integer, or null when the text is not exactly one."""
    return F.when(col.rlike(_INTEGER), col.try_cast("bigint"))


def with_parsed(df: DataFrame, **cols: Column) -> DataFrame:
    """``df`` with more columns, each worked out once a row.

    Spark repeats the expression of an ordinary new column wherever later
    columns and filters use it; the rows of a generator are computed only once.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))

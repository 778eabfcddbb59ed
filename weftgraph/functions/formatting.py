"""Text forms of numbers and routes used by the line writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(col: Column) -> Column:
    """A double as a plain decimal with at least one digit after the point.

    Spark's own text form is used when it has no exponent; otherwise the value
    goes through an exact decimal and loses its trailing zeros. Infinity stays
    'Infinity'.
    """
    plain = col.cast("string")
    widened = F.regexp_replace(
        F.regexp_replace(col.cast("decimal(38,18)").cast("string"), "0+$", ""),
        r"\.$",
        ".0",
    )
    return F.when(plain.contains("E"), widened).otherwise(plain)


def path_text(path: Column, sep: str = ", ") -> Column:
    """A route array as ids joined by a separator."""
    return F.array_join(F.transform(path, lambda x: x.cast("string")), sep)


def plain_name(name: Column) -> Column:
    """A name for comparison: lower case, each run of white space one blank, none at the ends."""
    return F.lower(F.trim(F.regexp_replace(name, r"\p{IsWhite_Space}+", " ")))

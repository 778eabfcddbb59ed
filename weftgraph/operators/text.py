"""Counting and filtering text lines by literal substrings.

Matching is case-sensitive and by code point, with no normalisation. Any
number of needles is counted in one scan, as one aggregate with a conditional
count per needle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lines_containing(lines: DataFrame, needle: str, col: str = "line") -> DataFrame:
    """Lines that contain ``needle``; an empty needle matches every line."""
    return lines.filter(F.col(col).contains(F.lit(needle)))


def count_lines_containing(lines: DataFrame, needles: Sequence[str], col: str = "line") -> DataFrame:
    """``(needle, lines)``: how many lines contain each distinct needle (0 if none)."""
    uniq = list(dict.fromkeys(needles))
    if not uniq:
        return lines.sparkSession.createDataFrame([], "needle string, lines bigint")
    counts = lines.agg(*[F.count_if(F.col(col).contains(F.lit(n))).alias(f"_c{i}") for i, n in enumerate(uniq)])
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"_c{i}").alias("lines")) for i, n in enumerate(uniq)])
    return counts.select(F.inline(pairs))


def line_counts(lines: DataFrame, a: str = "a", b: str = "b", col: str = "line") -> DataFrame:
    """One row: lines containing ``a`` and lines containing ``b``."""
    return lines.agg(
        F.count_if(F.col(col).contains(F.lit(a))).alias(f"lines_with_{a}"),
        F.count_if(F.col(col).contains(F.lit(b))).alias(f"lines_with_{b}"),
    )

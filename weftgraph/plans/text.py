"""Jobs on the plain text file (one table row per line)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators.text import count_lines_containing, line_counts, lines_containing as _containing
from weftgraph.plans.common import publish_lines
from weftgraph.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_lines").select("line")


def lines_containing(spark: SparkSession, folder: str, needle: str = "a") -> DataFrame:
    """Lines containing ``needle`` (case-sensitive, literal)."""
    return _containing(_lines(spark, folder), needle)


def count_lines_containing_many(
    spark: SparkSession, folder: str, needles: Sequence[str] = ("a", "b", "the", "é")
) -> DataFrame:
    """How many lines contain each needle, counted in one scan."""
    return count_lines_containing(_lines(spark, folder), needles)


def line_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lines containing 'a' and lines containing 'b'; the counts are also written as a text line."""
    counts = line_counts(_lines(spark, folder)).cache()
    text = counts.select(
        F.format_string("Lines with a: %d, Lines with b: %d", "lines_with_a", "lines_with_b").alias("line")
    )
    publish_lines(spark, text, "line-report", out_dir)
    return counts

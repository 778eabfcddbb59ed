"""Ranked and filtered reports over result tables.

``global_position`` numbers rows 1.. in a total order without gathering them
in one task: the rows are range-sorted, each sorted partition counts its rows,
and the per-partition offsets (one row per partition, so always small) are
broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.functions.formatting import decimal_text
from weftgraph.operators.rounds import cut_lineage
from weftgraph.session import ensure_checkpoint_dir


def with_names(result: DataFrame, names: DataFrame, id_col: str = "id") -> DataFrame:
    """Inner join to a raw name table: unnamed ids drop out, an id with k rows gives k rows."""
    return names.join(result, id_col, "inner")


def lookup(result: DataFrame, ids: Sequence[int], id_col: str = "id") -> DataFrame:
    """Rows for the given ids; an unknown id yields no row, a repeated id one."""
    wanted = sorted({int(i) for i in ids})
    return result.filter(F.col(id_col).isin(wanted))


def above(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Rows with ``col`` strictly above a value."""
    return df.filter(F.col(col) > F.lit(threshold))


def above_fraction_of_max(df: DataFrame, col: str, fraction: float = 0.5) -> DataFrame:
    """Rows strictly above ``fraction`` times the column's maximum (one-row broadcast)."""
    top = df.agg(F.max(col).alias("_max"))
    return (
        df.crossJoin(F.broadcast(top))
        .filter(F.col(col) > F.lit(fraction) * F.col("_max"))
        .drop("_max")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k (at most k rows move)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_vertex(df: DataFrame, col: str = "rank", id_col: str = "id") -> DataFrame:
    """The row with the largest ``col`` (ties to the least id); no row when empty."""
    return df.orderBy(F.desc(col), F.asc(id_col)).limit(1)


def sort_by_rank(df: DataFrame, col: str = "rank", id_col: str = "id") -> DataFrame:
    """A global descending sort by ``col``, ties by ascending id (range-partitioned)."""
    return df.orderBy(F.desc(col), F.asc(id_col))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Every row with its position 1.. in ``order``, computed across partitions."""
    ensure_checkpoint_dir(df.sparkSession)
    ranked = cut_lineage(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + local + 1)
        .drop("_pid", "_mono", "_off")
    )


def rank_report_lines(report: DataFrame, rank: str = "rank", name: str = "name", position: str = "position") -> DataFrame:
    """``(line_no, line)`` of a rank report: a max line, a dash line, then one
    ``(rank,name)`` line per row in position order, each but the last
    followed by `` ...``. A null name is written as ``null``."""
    n = report.agg(F.count(F.lit(1)).alias("_rows"))
    shown_name = F.coalesce(F.col(name), F.lit("null"))
    body = report.crossJoin(F.broadcast(n)).select(
        (F.col(position) + 2).cast("bigint").alias("line_no"),
        F.concat(
            F.lit("("), decimal_text(F.col(rank)), F.lit(","), shown_name, F.lit(")"),
            F.when(F.col(position) < F.col("_rows"), F.lit(" ...")).otherwise(F.lit("")),
        ).alias("line"),
    )
    first = report.filter(F.col(position) == 1)
    head = first.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).cast("bigint").alias("line_no"),
                         F.concat(F.lit("max: "), decimal_text(F.col(rank)), F.lit(" name: "), shown_name).alias("line")),
                F.struct(F.lit(2).cast("bigint").alias("line_no"), F.lit("------").alias("line")),
            )
        )
    )
    return head.unionByName(body)

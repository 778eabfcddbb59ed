"""Data-quality checks of vertex and edge tables.

Each check is a handful of partially aggregated group-bys; the one-row report
is assembled from one-row aggregates, so nothing large is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one(df: DataFrame, **aggs) -> DataFrame:
    return df.agg(*[c.alias(n) for n, c in aggs.items()])


def dangling_endpoints(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, edges)`` for endpoints with no vertex row; a self-loop counts once."""
    touch = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
    counts = touch.groupBy("id").agg(F.count(F.lit(1)).alias("edges"))
    return counts.join(vertex_ids.select("id").distinct(), "id", "left_anti")


def repeated_ids(vertices: DataFrame, attr: str = "name") -> DataFrame:
    """``(id, rows, names)`` for ids with two or more rows; ``names`` counts distinct non-null values."""
    per = vertices.groupBy("id", attr).agg(F.count(F.lit(1)).alias("_n"))
    out = per.groupBy("id").agg(F.sum("_n").alias("rows"), F.count(attr).alias("names"))
    return out.filter(F.col("rows") >= 2)


def asymmetric_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b, forward, backward)`` for unordered pairs ``a < b`` whose two
    directions differ as multisets of non-null weights."""
    e = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
        (F.col("src") < F.col("dst")).alias("fwd"), "weight",
    )
    per_w = e.groupBy("a", "b", "weight").agg(
        F.count_if(F.col("fwd")).alias("f"), F.count_if(~F.col("fwd")).alias("r")
    )
    per_pair = per_w.groupBy("a", "b").agg(
        F.sum("f").alias("forward"), F.sum("r").alias("backward"),
        F.max((F.col("weight").isNotNull() & (F.col("f") != F.col("r"))).cast("int")).alias("_diff"),
    )
    return per_pair.filter(F.col("_diff") == 1).select("a", "b", "forward", "backward")


def edge_quality(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """One row counting the kinds of dirt in an edge table."""
    e = edges.select("src", "dst", "weight")
    basic = _one(
        e,
        edges=F.count(F.lit(1)),
        self_loops=F.count_if(F.col("src") == F.col("dst")),
        null_weights=F.count_if(F.col("weight").isNull()),
        zero_weights=F.count_if(F.col("weight") == 0),
    )
    rows = e.groupBy("src", "dst", "weight").agg(F.count(F.lit(1)).alias("_n"))
    distinct_rows = _one(rows, _distinct=F.count(F.lit(1)))
    pairs = rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_weights"))
    parallel = _one(pairs, parallel_pairs=F.count_if(F.col("_weights") > 1))
    rev = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    one_way = _one(
        pairs.filter(F.col("src") != F.col("dst")).join(rev, ["src", "dst"], "left_anti"),
        one_way_pairs=F.count(F.lit(1)),
    )
    dangling = _one(dangling_endpoints(vertex_ids, e), dangling_ids=F.count(F.lit(1)))
    one_rows = [basic, distinct_rows, parallel, one_way, dangling]
    row = reduce(lambda x, y: x.crossJoin(F.broadcast(y)), one_rows)
    return row.select(
        "edges", "self_loops",
        (F.col("edges") - F.col("_distinct")).alias("repeated_rows"),
        "parallel_pairs", "null_weights", "zero_weights", "dangling_ids", "one_way_pairs",
    )

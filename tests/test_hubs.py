"""A hub's edges are joined in several tasks, and the result is that of a plain join."""

from pyspark.sql import functions as F

from weftgraph.operators.graph import Graph
from weftgraph.operators.hubs import hub_salts, join_spread


def test_a_hub_is_joined_in_several_tasks(spark):
    edges = spark.range(1, 2001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    rows = spark.range(0, 2001).select("id", (F.col("id") * 2).alias("value"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_spread(edges, "src", "dst", rows, "id", hub_salts(edges, "src"))
        tasks = joined.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(r["count"] for r in tasks) == 2000
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < 1500


def test_triplets_of_a_star(spark):
    pairs = [(0, i) for i in range(1, 50)] + [(i, 0) for i in range(1, 50)] + [(0, 0), (0, 0), (3, 4)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    found = Graph.from_edges(edges).triplets().select("src.id", "edge.src", "edge.dst", "dst.id").collect()
    assert sorted(map(tuple, found)) == sorted((a, a, b, b) for a, b in pairs)


def test_no_hub_without_edges(spark):
    assert hub_salts(spark.createDataFrame([], "src long, dst long"), "src") is None

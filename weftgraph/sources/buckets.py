"""Edges stored in sorted buckets by source, which later jobs join on the source without a shuffle."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from weftgraph.session import shuffle_partitions


def _name(path: str) -> str:
    return "edges_by_source_" + hashlib.md5(path.encode()).hexdigest()


def store_by_source(edges: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write ``edges`` to ``path`` in place of what was stored there; each bucket is one sorted file."""
    buckets = buckets or shuffle_partitions(edges.sparkSession)
    writer = edges.repartition(buckets, "src").write.mode("overwrite").option("path", path)
    writer.bucketBy(buckets, "src").sortBy("src").saveAsTable(_name(path))


def stored_by_source(spark: SparkSession, path: str, buckets: int | None = None) -> DataFrame:
    """The edges at ``path``. A session whose catalog does not know them yet is told of their buckets."""
    if not spark.catalog.tableExists(_name(path)):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        clustered = f"CLUSTERED BY (src) SORTED BY (src) INTO {buckets or shuffle_partitions(spark)} BUCKETS"
        spark.sql(f"CREATE TABLE {_name(path)} ({columns}) USING parquet {clustered} LOCATION '{path}'")
    return spark.table(_name(path))

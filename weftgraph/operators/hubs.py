"""Joining vertex rows to edges when a few hubs hold many of the edges.

A plain join on an endpoint sends all edges of one vertex to one task. Here the
edges of a hub are spread over several salts by their other endpoint, and the
hub's vertex row is copied once for each salt.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.session import shuffle_partitions


def hub_salts(edges: DataFrame, key: str) -> DataFrame | None:
    """``(_hub, _salts)`` for each ``key`` with more than one partition's fair share of the edges.

    There are fewer such keys than shuffle partitions, whatever the data size.
    None when no key is that frequent.
    """
    spark = edges.sparkSession
    fair = max(1, math.ceil(edges.count() / shuffle_partitions(spark)))
    rows = edges.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > fair).collect()
    if not rows:
        return None
    return spark.createDataFrame([(r[key], math.ceil(r["n"] / fair)) for r in rows], "_hub long, _salts int")


def join_spread(edges: DataFrame, key: str, other: str, rows: DataFrame, row_id: str, hubs: DataFrame | None) -> DataFrame:
    """Inner join of ``edges`` to ``rows`` on ``key = row_id``, a hub's edges in several tasks.

    ``hubs`` comes from :func:`hub_salts`; parallel edges of one pair stay together.
    """
    same = F.col(key) == F.col(row_id)
    if hubs is None:
        return edges.join(rows, same)
    salts = F.coalesce("_salts", F.lit(1))
    salted = edges.join(F.broadcast(hubs), F.col(key) == F.col("_hub"), "left")
    salted = salted.withColumn("_salt", F.pmod(F.xxhash64(other), salts).cast("int")).drop("_hub", "_salts")
    copies = rows.join(F.broadcast(hubs), F.col(row_id) == F.col("_hub"), "left")
    copies = copies.withColumn("_copy", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_hub", "_salts")
    return salted.join(copies, same & (F.col("_salt") == F.col("_copy"))).drop("_salt", "_copy")

"""Skew-aware edge layout shared by the iterative operators.

Iterative jobs join a vertex-sized table (ranks, a frontier) with the edges on
one endpoint every round. The edges are therefore shuffled once and kept, hashed
by ``key``. Joining a vertex table shuffles only the vertex table, which is built
into a hash table per partition.

Some keys (the hub authors) hold more than one partition's fair share of the
rows. Their edges are split over several salts by a hash of the other endpoint, and
the vertex row of such a key is copied once per salt, so no task holds a hub's
whole neighbourhood. The vertex table is still read once per round, so several
rounds can be chained before one is saved.

The table of hot keys has fewer rows than there are partitions (each holds
more than ``1/partitions`` of all rows), so broadcasting it is safe at any
data size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.session import shuffle_partitions

SALT = "_salt"


@dataclass
class EdgeLayout:
    """Edges kept by ``key``, with the hot keys.

    ``kept`` has columns ``key``, ``other``, the aggregated edge values, and
    ``_deg`` (rows with that key) when built ``with_degree``; with hot keys it also
    has ``_salt``. ``split`` has ``_hk`` (key), ``_nsalt`` and ``_hdeg``.
    """

    kept: DataFrame
    split: DataFrame
    key: str
    other: str
    partitions: int
    rows: int = 0
    hot_keys: int = 0

    @property
    def edges(self) -> DataFrame:
        """All kept edge rows (without the salt)."""
        return self.kept.drop(SALT)

    def join_on_key(self, df: DataFrame, id_col: str, how: str = "inner") -> DataFrame:
        """Join vertex rows to their edges on ``key``; the edges never move.

        ``how="left"`` keeps every edge row (vertex columns null when absent).
        """
        if how not in ("inner", "left"):
            raise ValueError("how must be 'inner' or 'left'")
        same = F.col(self.key) == F.col(id_col)
        if self.hot_keys:
            salts = df.join(F.broadcast(self.split.select("_hk", "_nsalt")), F.col(id_col) == F.col("_hk"), "left")
            df = salts.withColumn("_vsalt", F.explode(F.sequence(F.lit(0), F.coalesce("_nsalt", F.lit(1)) - 1))).drop("_hk", "_nsalt")
            same = same & (F.col(SALT) == F.col("_vsalt"))
        # The vertex side is the hash-join build side: one partition of it
        # holds about 1/partitions of the vertices.
        return self.kept.join(df.hint("shuffle_hash"), same, how).drop(SALT, "_vsalt")

    def unpersist(self) -> None:
        self.kept.unpersist()
        self.split.unpersist()


# Edge rows per kept partition the layout aims for when no count is given.
ROWS_PER_PARTITION = 1_000_000


def layout_partitions(edges: DataFrame, total: int, requested: int | None) -> int:
    """The partition count of a kept layout: as asked, or enough partitions for
    about ``ROWS_PER_PARTITION`` rows each and at least
    ``spark.sql.shuffle.partitions``: with fewer, a join would shuffle the kept
    edges again to reach that setting."""
    if requested:
        return int(requested)
    return max(shuffle_partitions(edges.sparkSession), math.ceil(total / ROWS_PER_PARTITION))


def build_layout(
    edges: DataFrame,
    key: str,
    other: str,
    partitions: int | None = None,
    aggs: dict[str, Column] | None = None,
    with_degree: bool = False,
    shares: bool = False,
    min_split_rows: int = 1,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> EdgeLayout:
    """Shuffle the edges once into the kept layout.

    With ``aggs``, parallel edges of one ``(key, other)`` pair become one row
    of those aggregates (in the same shuffle); otherwise every edge row stays.
    ``with_degree`` adds ``_deg``, the number of edge rows with that key.
    With ``shares``, ``other`` becomes a list of the endpoints that have an equal
    ``share`` of the key's edge rows; no list is longer than a partition's rows.
    """
    deg = edges.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist(level)
    total = deg.agg(F.sum("_n")).first()[0] or 0
    partitions = layout_partitions(edges, total, partitions)
    fair = max(int(math.ceil(total / max(partitions, 1))), min_split_rows, 1)
    split = (
        deg.filter(F.col("_n") > fair)
        .select(
            F.col(key).alias("_hk"),
            F.ceil(F.col("_n") / F.lit(fair)).cast("int").alias("_nsalt"),
            F.col("_n").alias("_hdeg"),
        )
        .persist(level)
    )
    # Fewer hot keys than partitions: each holds more than total/partitions rows.
    hot_keys = split.count()
    deg.unpersist()
    by = [key, SALT] if hot_keys else [key]
    kept, aggs = edges, dict(aggs or {})
    if hot_keys:
        kept = kept.join(F.broadcast(split), F.col(key) == F.col("_hk"), "left").drop("_hk")
        kept = kept.withColumn(SALT, F.coalesce(F.pmod(F.xxhash64(F.col(other)), F.col("_nsalt")), F.lit(0)).cast("int")).drop("_nsalt")
        if aggs or with_degree or shares:
            aggs["_hdeg"] = F.max("_hdeg")
    if with_degree or shares:
        aggs["_rows"] = F.count(F.lit(1))
    kept = kept.repartition(partitions, *by)
    if aggs:
        kept = kept.groupBy(*by, other).agg(*[c.alias(n) for n, c in aggs.items()])
    if shares:
        lists = [F.collect_list(other).alias(other)] + ([F.max("_hdeg").alias("_hdeg")] if hot_keys else [])
        kept = kept.groupBy(*by, "_rows").agg(*lists)
        own = F.sum(F.col("_rows") * F.size(other)).over(Window.partitionBy(*by))
        kept = kept.withColumn("share", F.col("_rows") / (F.coalesce("_hdeg", own) if hot_keys else own)).drop("_rows")
    elif with_degree:
        own = F.sum("_rows").over(Window.partitionBy(*by))
        kept = kept.withColumn("_deg", F.coalesce("_hdeg", own) if hot_keys else own).drop("_rows")
    else:
        kept = kept.sortWithinPartitions(*by)
    kept = kept.drop("_hdeg").persist(level)
    kept.count()
    return EdgeLayout(kept=kept, split=split, key=key, other=other, partitions=partitions, rows=total, hot_keys=hot_keys)

"""How many vertices lie within a few steps of each vertex, from mergeable sketches.

Listing everyone within k steps grows with the square of a hub's neighbours. A
sketch of distinct ids has a fixed greatest size, and the sketch of a
neighbourhood is the union of its members' sketches.

A hub's sketch is large and many neighbours need it. The receivers are therefore dealt
into parts, and each part gets a sketch once, however many of its members need it.
Within a part the receivers come in order, so that their sketches are united
one after another and never sorted.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators.density import neighbours
from weftgraph.operators.hubs import hub_salts
from weftgraph.session import session_with, shuffle_partitions
from weftgraph.sources.tables import saved

#: 2 ** 12 counters: a standard error of 1.6 %, so that 15 % is nine times as much.
PRECISION = 12
#: Pairs of a receiver and a neighbour in one part.
PAIRS_PER_PART = 1_000_000
#: Both sides of the join meet by part alone, and groups are formed from sorted rows.
_IN_ORDER = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.execution.useObjectHashAggregateExec": "false"}


def _dealt(near: DataFrame, session: SparkSession) -> DataFrame:
    """``near(id, other)`` with the ``part`` of each receiver ``id``, in order.

    A receiver with more neighbours than a fair share is in several parts, as ``hub`` tells.
    """
    parts = max(shuffle_partitions(near.sparkSession), math.ceil(near.count() / PAIRS_PER_PART))
    hubs = hub_salts(near, "id")
    if hubs is None:
        salted = near.withColumns({"hub": F.lit(False), "salt": F.lit(0).cast("long")})
    else:
        salted = near.join(F.broadcast(hubs), F.col("id") == F.col("_hub"), "left")
        salted = salted.select("id", "other", F.col("_hub").isNotNull().alias("hub"), F.coalesce(F.pmod(F.xxhash64("other"), "_salts"), F.lit(0)).alias("salt"))
    part = F.pmod(F.xxhash64("id", "salt"), F.lit(parts)).cast("int")
    dealt = saved(salted.select(part.alias("part"), "id", "other", "hub"), "neighbours", session=session)
    # Kept, as a sort below a join is otherwise taken for needless.
    dealt = dealt.repartition(parts, "part").sortWithinPartitions("part", "id", "hub").persist(StorageLevel.MEMORY_AND_DISK)
    dealt.count()
    return dealt


def _heard(dealt: DataFrame, sketches: DataFrame) -> DataFrame:
    """``(part, id, hub, sketch)``: the union of the ``sketches`` of a receiver's neighbours in each of its parts."""
    needed = dealt.select("part", "other").distinct()
    sent = needed.join(sketches.withColumnRenamed("id", "_id"), F.col("other") == F.col("_id")).drop("_id")
    joined = dealt.join(sent.hint("shuffle_hash"), ["part", "other"])
    return joined.groupBy("part", "id", "hub").agg(F.hll_union_agg("sketch").alias("sketch"))


def _united(dealt: DataFrame, sketches: DataFrame, last: bool) -> DataFrame:
    """``(id, sketch)`` with the union of the neighbours' ``sketches``; in the ``last`` step ``(id, people)``."""
    heard = _heard(dealt, sketches)
    if not last:
        return saved(heard.select("id", "sketch"), "sketches").groupBy("id").agg(F.hll_union_agg("sketch").alias("sketch"))
    # Only a hub's sketches, one from each of its parts, are still to be united.
    people = F.when(~F.col("hub"), F.hll_sketch_estimate("sketch"))
    heard = saved(heard.select("id", "hub", people.alias("people"), F.when(F.col("hub"), F.col("sketch")).alias("sketch")), "people")
    hubs = heard.where("hub").groupBy("id").agg(F.hll_union_agg("sketch").alias("sketch"))
    return heard.where("not hub").select("id", "people").union(hubs.select("id", F.hll_sketch_estimate("sketch")))


def people_within(edges: DataFrame, steps: int, precision: int = PRECISION) -> DataFrame:
    """``(id, people)`` for each vertex with a neighbour: about how many others are within ``steps`` steps."""
    spark = edges.sparkSession
    pairs = saved(neighbours(edges), "neighbours")
    near = pairs.union(pairs.select("id", "id").distinct())
    sketches = near.groupBy("id").agg(F.hll_sketch_agg("other", precision).alias("sketch"))
    if steps == 1:
        return sketches.select("id", _others(F.hll_sketch_estimate("sketch")))
    ordered = session_with(spark, _IN_ORDER)
    dealt = _dealt(near, ordered)
    found = saved(sketches, "sketches", session=ordered)
    for step in range(2, steps + 1):
        found = _united(dealt, found, last=step == steps)
    found = saved(found.select("id", _others(F.col("people"))), "people", session=spark)
    dealt.unpersist()
    return found


def _others(people: Column) -> Column:
    """All but the vertex itself."""
    return (people - 1).cast("double").alias("people")

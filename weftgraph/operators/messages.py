"""Message passing with column expressions.

``aggregate_messages`` sends one optional message per edge and merges the
messages per receiving vertex with a built-in aggregate. ``propagate`` repeats
that until no messages remain: the vertex program, message rule and merge
rule are all ``Column`` expressions, so Catalyst compiles them and no Python
runs per row.

State: each vertex has an ``id`` and a struct column ``state``. The rules:

- ``update(state, msg) -> Column``: the new state struct;
- ``send(src, edge, dst) -> Column``: the message along an edge, or null for
  none (``src``/``dst`` are structs ``(id, state)``, ``edge`` the edge row);
- ``merge(msgs) -> Column``: an aggregate over the messages to one vertex.

``update`` first runs on every vertex with the initial message. Afterwards it
runs only on vertices that received a message, and only edges whose source
received one (``active="out"``), or either end (``"either"``), send.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.operators.graph import Graph
from weftgraph.operators.hubs import hub_salts, join_spread
from weftgraph.operators.layout import build_layout
from weftgraph.operators.rounds import cut_lineage
from weftgraph.session import ensure_checkpoint_dir

Send = Callable[[Column, Column, Column], Column]
Update = Callable[[Column, Column], Column]
Merge = Callable[[Column], Column]


def aggregate_messages(graph: Graph, send: Send, merge: Merge) -> DataFrame:
    """``(id, msg)``: merged messages per destination vertex, one pass over the triplets."""
    t = graph.triplets()
    m = t.select(F.col("dst.id").alias("id"), send(F.col("src"), F.col("edge"), F.col("dst")).alias("msg"))
    return m.filter(F.col("msg").isNotNull()).groupBy("id").agg(merge(F.col("msg")).alias("msg"))


def propagate(
    vertices: DataFrame,
    edges: DataFrame,
    initial_msg: Column,
    update: Update,
    send: Send,
    merge: Merge,
    max_iter: int | None = None,
    active: str = "out",
    partitions: int | None = None,
) -> DataFrame:
    """Run the rules to a fixpoint; returns ``(id, state)``.

    ``vertices`` has ``id`` and ``state``; ``edges`` has ``src``, ``dst`` and
    any attributes, each edge row kept. The edges are laid out once by source
    (salted for hub vertices); per round only the active vertices and their
    messages move.
    """
    if active not in ("out", "either"):
        raise ValueError("active must be 'out' or 'either'")
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    eattrs = [c for c in edges.columns if c not in ("src", "dst")]
    layout = build_layout(edges, key="src", other="dst", partitions=partitions)
    parts = layout.partitions
    receivers = hub_salts(edges, "dst")
    v = vertices.select("id", update(F.col("state"), initial_msg).alias("state"), F.lit(True).alias("_active"))
    v = cut_lineage(v.repartition(parts, "id"))
    rounds = 0
    while max_iter is None or rounds < max_iter:
        senders = v.filter(F.col("_active")) if active == "out" else v
        s = senders.select(F.col("id").alias("_sid"), F.struct("id", "state").alias("_src"), F.col("_active").alias("_sa"))
        out = layout.join_on_key(s, "_sid", "inner")
        d = v.select(F.col("id").alias("_did"), F.struct("id", "state").alias("_dst"), F.col("_active").alias("_da"))
        trip = join_spread(out, "dst", "src", d, "_did", receivers)
        if active == "either":
            trip = trip.filter(F.col("_sa") | F.col("_da"))
        edge = F.struct(F.col("src"), F.col("dst"), *[F.col(c) for c in eattrs])
        msgs = (
            trip.select(F.col("dst").alias("id"), send(F.col("_src"), edge, F.col("_dst")).alias("msg"))
            .filter(F.col("msg").isNotNull())
            .groupBy("id")
            .agg(merge(F.col("msg")).alias("msg"))
        )
        j = v.join(msgs, "id", "left")
        got = F.col("msg").isNotNull()
        v = cut_lineage(
            j.select(
                "id",
                F.when(got, update(F.col("state"), F.col("msg"))).otherwise(F.col("state")).alias("state"),
                got.alias("_active"),
            )
        )
        rounds += 1
        if v.filter(F.col("_active")).isEmpty():
            break
    layout.unpersist()
    return v.select("id", "state")

"""Connected groups of vertices, along links of either direction or along directed edges both ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.operators.graph import endpoint_ids
from weftgraph.operators.hubs import hub_salts, join_spread
from weftgraph.operators.rounds import cut_lineage
from weftgraph.session import ensure_checkpoint_dir
from weftgraph.sources.tables import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(src, dst)``; root is the least node of its component.

    Nodes without a link to another node are left out. Alternates two steps:
    each node hands its greater neighbours, then its smaller ones, to the least
    of them. The links shrink to one star per component in a few rounds. Each
    step is a written table, and only a checksum reaches the driver.
    """
    pairs = links.where("src <> dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    pairs, known = saved(pairs.distinct(), "links"), None
    while True:
        ends = pairs.select(F.inline(F.array(F.struct(F.col("high").alias("id"), "low"), F.struct(F.col("low").alias("id"), "low"))))
        least = ends.groupBy("id").agg(F.min("low").alias("least"))
        handed = join_spread(pairs, "low", "high", least, "id", hub_salts(pairs, "low"))
        handed = saved(handed.select("high", F.col("least").alias("low")).distinct(), "links")
        least = handed.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("least"))
        lower = join_spread(handed, "high", "low", least, "id", hub_salts(handed, "high")).where("low <> least")
        pairs = saved(lower.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least).distinct(), "links")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    roots = pairs.select("low").distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots.select("low", "low"))


def circles(edges: DataFrame) -> DataFrame:
    """(node, root) where vertices that reach one another share the least of their ids as root.

    Vertices on no cycle have themselves as root, or no row. Each turn finds, for every vertex, the least id that leads to it and the least
    it leads to. Where both are the same, that is its root. Edges whose ends
    differ in either lie on no cycle and are dropped; the others go to the next
    turn. A turn takes as many rounds as its longest shortest path has edges.
    """
    edges = saved(edges.where("src <> dst").select("src", "dst").distinct(), "edges")
    found = edges.sparkSession.createDataFrame([], "node long, root long")
    while not edges.isEmpty():
        marks = _least_reached(edges)
        found = found.union(marks.where("before = after").select("id", "before"))
        # A settled vertex needs no further edges.
        unsettled = marks.where("before <> after")
        kept = edges
        for end, other in (("src", "dst"), ("dst", "src")):
            rows = unsettled.select(F.col("id").alias(f"{end}_id"), F.struct("before", "after").alias(f"{end}_marks"))
            kept = join_spread(kept, end, other, rows, f"{end}_id", hub_salts(edges, end))
        edges = saved(kept.where("src_marks = dst_marks").select("src", "dst"), "edges")
    return found


def _least_reached(edges: DataFrame) -> DataFrame:
    """(id, before, after) for each endpoint: the least id that leads to it, and the least it leads to."""
    ensure_checkpoint_dir(edges.sparkSession)
    ways = saved(
        edges.select(
            F.inline(
                F.array(
                    F.struct(F.col("src").alias("at"), F.col("dst").alias("to"), F.lit(True).alias("along")),
                    F.struct(F.col("dst").alias("at"), F.col("src").alias("to"), F.lit(False).alias("along")),
                )
            )
        ),
        "edges",
    )
    hubs = hub_salts(ways, "at")
    marks = endpoint_ids(edges).select("id", F.col("id").alias("before"), F.col("id").alias("after"), F.lit(True).alias("moved"))
    while True:
        sent = join_spread(ways, "at", "to", marks.where("moved"), "id", hubs)
        sent = sent.groupBy("to").agg(F.min(F.when(F.col("along"), F.col("before"))).alias("b"), F.min(F.when(~F.col("along"), F.col("after"))).alias("a"))
        joined = marks.join(sent, F.col("id") == F.col("to"), "left")
        moved = F.coalesce(F.col("b") < F.col("before"), F.lit(False)) | F.coalesce(F.col("a") < F.col("after"), F.lit(False))
        marks = cut_lineage(joined.select("id", F.least("before", "b").alias("before"), F.least("after", "a").alias("after"), moved.alias("moved")))
        if marks.where("moved").isEmpty():
            return marks.drop("moved")


def with_sizes(vertices: DataFrame, members: DataFrame) -> DataFrame:
    """(id, root, size) for each of ``vertices(id)``; one without a row in ``members(node, root)`` is alone."""
    members = saved(members, "members")
    sizes = members.groupBy(F.col("root").alias("_root")).agg(F.count(F.lit(1)).alias("size"))
    sized = join_spread(members, "root", "node", sizes, "_root", hub_salts(members, "root"))
    return vertices.join(sized, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("root", "id").alias("root"), F.coalesce("size", F.lit(1)).cast("long").alias("size")
    )

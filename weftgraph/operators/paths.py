"""Shortest paths, hop distances and reachability as frontier loops.

All of these are synchronous Bellman-Ford over a keyed label table. A label
is ``(dist, hops, path)`` ordered in that sequence: least total weight, then
fewest edges, then the lexicographically least route. Shortest labels are
closed under taking prefixes, so relaxing only strict improvements converges
to exactly that answer, in as many rounds as the longest chosen route has
edges. Only vertices whose label improved in the last round (the frontier)
send along their out-edges.

Scale notes: the edges are shuffled once into the salted layout, keyed by the
endpoint the frontier leaves from; the label table holds one row per
``(group, vertex)`` and is checkpointed in the shared folder every round, so
each round shuffles only vertex-sized data: the frontier, the candidate
labels (merged per vertex before they move) and the label table. Given a
``state_dir``, rounds are also saved as tables so that a stopped job can resume. No path or frontier is collected to the driver; the
driver only learns how many labels changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weftgraph.operators.graph import Graph
from weftgraph.operators.layout import EdgeLayout, build_layout
from weftgraph.operators.rounds import RoundStore, cut_lineage, edge_identity
from weftgraph.session import ensure_checkpoint_dir, shuffle_partitions

INF = float("inf")


class NegativeCycleError(RuntimeError):
    """Distances still decrease: a negative cycle is reachable from a source."""


def path_layout(
    edges: DataFrame, partitions: int | None, weight: str | None = "weight", reverse: bool = False
) -> EdgeLayout:
    """Edges keyed by the endpoint a route leaves from, parallel edges merged to
    their least weight. Rows with a null weight are not used. ``weight=None``
    gives every edge length 1; ``reverse`` follows edges from ``dst`` to ``src``."""
    key, other = ("dst", "src") if reverse else ("src", "dst")
    if weight is None:
        e = edges.select(key, other, F.lit(1.0).alias("_w"))
    else:
        e = edges.filter(F.col(weight).isNotNull()).select(key, other, F.col(weight).cast("double").alias("_w"))
    return build_layout(e, key=key, other=other, partitions=partitions, aggs={"w": F.min("_w")})


def _relax(
    layout: EdgeLayout,
    targets: DataFrame,
    seeds: DataFrame,
    *,
    group: str | None,
    with_path: bool,
    max_rounds: int | None,
    round_limit: int | None,
    store: RoundStore | None,
    partitions: int,
    save_every: int = 4,
) -> DataFrame:
    """The label table after relaxing to a fixpoint (or ``max_rounds`` rounds).

    ``targets`` has the keys of every label row (``group``, ``id``); ``seeds``
    the keys that start at distance 0. Returns keys, ``dist`` (null when not
    reached), ``hops`` and, ``with_path``, ``path``.
    """
    spark = targets.sparkSession
    ensure_checkpoint_dir(spark)
    keys = ([group] if group else []) + ["id"]
    labels = ["dist", "hops"] + (["path"] if with_path else [])
    start = (store.latest() or 0) if store else 0
    if start:
        state = store.load(start, "labels")
    else:
        s = seeds.select(*keys).distinct().withColumn("_seed", F.lit(True))
        state = targets.select(*keys).join(s, keys, "left")
        seeded = F.col("_seed").isNotNull()
        cols = {
            "dist": F.when(seeded, F.lit(0.0)).cast("double"),
            "hops": F.when(seeded, F.lit(0)).cast("int"),
            "round": F.when(seeded, F.lit(0)).otherwise(F.lit(-1)),
        }
        if with_path:
            cols["path"] = F.when(seeded, F.array(F.col("id"))).cast(T.ArrayType(T.LongType()))
        state = state.withColumns(cols).select(*keys, *labels, "round")
    state = cut_lineage(state.repartition(partitions, *keys))
    r = start
    while max_rounds is None or r < max_rounds:
        r += 1
        frontier = state.filter(F.col("round") == r - 1).select(
            *([group] if group else []), F.col("id").alias("_from"), *labels
        )
        cand = layout.join_on_key(frontier, "_from", "inner")
        new = {
            "dist": F.col("dist") + F.col("w"),
            "hops": F.col("hops") + 1,
        }
        if with_path:
            new["path"] = F.array_append(F.col("path"), F.col(layout.other))
        cand = cand.select(
            *([group] if group else []),
            F.col(layout.other).alias("id"),
            *[c.alias(n) for n, c in new.items()],
        )
        if with_path:
            best = cand.groupBy(*keys).agg(F.min(F.struct(*labels)).alias("_b"))
            best = best.select(*keys, *[F.col(f"_b.{n}").alias(f"_n_{n}") for n in labels])
        else:
            best = cand.groupBy(*keys).agg(F.min("dist").alias("_n_dist"), F.min("hops").alias("_n_hops"))
        j = state.join(best, keys, "left")
        if with_path:
            improves = F.struct(*[F.col(f"_n_{n}") for n in labels]) < F.struct(*[F.col(n) for n in labels])
        else:
            improves = F.col("_n_dist") < F.col("dist")
        better = F.col("_n_dist").isNotNull() & (F.col("dist").isNull() | improves)
        upd = {n: F.when(better, F.col(f"_n_{n}")).otherwise(F.col(n)) for n in labels}
        if not with_path:
            # hops follows the chosen distance; with unit weights it equals it
            upd["hops"] = F.when(better, F.col("_n_hops")).otherwise(F.col("hops"))
        upd["round"] = F.when(better, F.lit(r)).otherwise(F.col("round"))
        state = cut_lineage(j.select(*keys, *[c.alias(n) for n, c in upd.items()]))
        changed = state.filter(F.col("round") == r)
        if with_path:
            stats = changed.agg(
                F.count(F.lit(1)).alias("n"),
                F.max((F.size(F.array_distinct("path")) < F.size("path")).cast("int")).alias("cyc"),
            ).first()
            if stats["cyc"]:
                raise NegativeCycleError("a route repeats a vertex: a negative cycle is reachable")
            n_changed = stats["n"]
        else:
            n_changed = 0 if changed.isEmpty() else 1
        if store and (r % save_every == 0 or n_changed == 0):
            store.save(r, {"labels": state})
        if n_changed == 0:
            break
        if round_limit is not None and r >= round_limit:
            raise NegativeCycleError(f"distances still decrease after {r} rounds")
    return state.drop("round")


def _round_store(edges: DataFrame, state_dir: str | None, fingerprint: str) -> RoundStore | None:
    """Where rounds are saved for a later run; nowhere without a ``state_dir``, as no run could find them."""
    if not state_dir:
        return None
    return RoundStore(edges.sparkSession, state_dir, f"{fingerprint} {edge_identity(edges)}")


def shortest_paths(
    graph: Graph,
    source: int,
    weight: str | None = "weight",
    with_path: bool = True,
    allow_negative: bool = False,
    state_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``(id, dist, path)`` (or ``(id, dist)``) from ``source`` to every vertex.

    Routes follow edges from ``src`` to ``dst``; edges with a null weight are
    not used; ``weight=None`` counts edges. Unreachable vertices have
    ``dist = +Infinity`` and an empty path, as does every vertex when the
    source is not a vertex. With ``allow_negative`` the job fails on a
    reachable negative cycle instead of looping.
    """
    spark = graph.edges.sparkSession
    layout = path_layout(graph.edges, partitions, weight)
    parts = layout.partitions
    targets = graph.vertex_ids()
    seeds = targets.filter(F.col("id") == F.lit(source))
    limit = None
    if allow_negative:
        limit = targets.count() + 1
    store = _round_store(graph.edges, state_dir, f"paths source={source} weight={weight} path={with_path}")
    out = _relax(layout, targets, seeds, group=None, with_path=with_path, max_rounds=None,
                 round_limit=limit, store=store, partitions=parts)
    dist = F.coalesce(F.col("dist"), F.lit(INF)).alias("dist")
    if with_path:
        res = out.select("id", dist, F.coalesce("path", F.array().cast(T.ArrayType(T.LongType()))).alias("path"))
    else:
        res = out.select("id", dist)
    return _detach(res, layout)


def _detach(df: DataFrame, layout: EdgeLayout) -> DataFrame:
    """Results depend on checkpointed labels only, so the layout can go."""
    layout.unpersist()
    return df


def multi_source_distances(
    graph: Graph,
    sources: Sequence[int],
    weight: str | None = "weight",
    reverse: bool = False,
    max_rounds: int | None = None,
    state_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``(source, id, dist, hops)`` for each source that is a vertex and each vertex it reaches.

    With ``reverse`` the distance is measured from each vertex *to* the source
    (edges followed from ``dst`` to ``src``). ``max_rounds`` bounds the number
    of edges on a route.
    """
    spark = graph.edges.sparkSession
    src_list = sorted({int(s) for s in sources})
    layout = path_layout(graph.edges, partitions, weight, reverse=reverse)
    parts = layout.partitions
    ids = graph.vertex_ids()
    if not src_list:
        return _detach(ids.limit(0).select(F.lit(None).cast("bigint").alias("source"), "id",
                                           F.lit(None).cast("double").alias("dist"),
                                           F.lit(None).cast("int").alias("hops")), layout)
    targets = ids.select(F.explode(F.array(*[F.lit(s).cast("bigint") for s in src_list])).alias("source"), "id")
    seeds = targets.filter(F.col("source") == F.col("id"))
    store = _round_store(
        graph.edges, state_dir,
        f"multi sources={src_list} weight={weight} reverse={reverse} max={max_rounds}",
    )
    out = _relax(layout, targets, seeds, group="source", with_path=False, max_rounds=max_rounds,
                 round_limit=None, store=store, partitions=parts)
    return _detach(out.filter(F.col("dist").isNotNull()).select("source", "id", "dist", "hops"), layout)


def landmark_distances(graph: Graph, landmarks: Sequence[int], partitions: int | None = None) -> DataFrame:
    """``(id, landmark, hops)``: fewest edges from each vertex to each landmark it reaches.

    Weights are ignored. Landmarks that are not vertices, and unreachable
    pairs, give no row.
    """
    d = multi_source_distances(graph, landmarks, weight=None, reverse=True, partitions=partitions)
    return d.select("id", F.col("source").alias("landmark"), F.col("hops").cast("int").alias("hops"))


def landmark_map(graph: Graph, distances: DataFrame) -> DataFrame:
    """``(id, hops MAP<landmark, hops>)`` per vertex; empty when no landmark is reached."""
    per = distances.groupBy("id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("landmark", "hops")))).alias("hops")
    )
    empty = F.create_map().cast(T.MapType(T.LongType(), T.IntegerType()))
    return graph.vertex_ids().join(per, "id", "left").select("id", F.coalesce("hops", empty).alias("hops"))


def k_hop_neighborhood(graph: Graph, source: int, k: int, partitions: int | None = None) -> DataFrame:
    """``(id, hops)`` for vertices within ``k`` directed edges of ``source``."""
    d = multi_source_distances(graph, [source], weight=None, max_rounds=k, partitions=partitions)
    return d.select("id", F.col("hops").cast("int").alias("hops"))


def reachable_from(graph: Graph, sources: Sequence[int], partitions: int | None = None) -> DataFrame:
    """``(source, id)`` for every vertex that a path of one or more edges joins to a source.

    The last edge of such a path leaves a vertex that the source reaches, or
    the source itself, so a source is its own partner only on a cycle.
    """
    before = multi_source_distances(graph, sources, weight=None, partitions=partitions).select("source", F.col("id").alias("src"))
    return before.join(graph.edges.select("src", "dst").distinct(), "src").select("source", F.col("dst").alias("id")).distinct()


def transitive_closure(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(src, dst)`` for every pair joined by a directed path of one or more edges.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one edge, and drops pairs already known. Each round
    shuffles all known pairs once more to find the new ones among them.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    layout = path_layout(edges, partitions, weight=None)
    # the pair tables grow with the closure, not with the edges
    parts = partitions or shuffle_partitions(spark)
    known: list[DataFrame] = []
    new = cut_lineage(edges.select("src", "dst").distinct().repartition(parts, "src", "dst"))
    while not new.isEmpty():
        known.append(new)
        step = layout.join_on_key(new.select(F.col("src").alias("_a"), F.col("dst").alias("_via")), "_via")
        cand = step.select(F.col("_a").alias("src"), F.col(layout.other).alias("dst")).distinct()
        cand = cand.repartition(parts, "src", "dst")
        for old in known:
            cand = cand.join(old, ["src", "dst"], "left_anti")
        new = cut_lineage(cand)
    layout.unpersist()
    out = known[0] if known else edges.select("src", "dst").limit(0)
    for d in known[1:]:
        out = out.unionByName(d)
    return out

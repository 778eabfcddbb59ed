"""Jobs on the co-author graph: ``authors`` (vertices) and ``coauthor_edges``.

The graph's vertices are every author id plus every edge endpoint; its edges
are every edge row, repeats, parallel edges and self-loops kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.functions.formatting import decimal_text, path_text
from weftgraph.operators import quality, reports
from weftgraph.operators.graph import Graph, symmetrize
from weftgraph.operators.messages import propagate
from weftgraph.operators.pagerank import pagerank, pagerank_until_converged
from weftgraph.operators.paths import (
    k_hop_neighborhood as _k_hop,
    landmark_distances,
    landmark_map as _landmark_map,
    multi_source_distances as _multi_source,
    shortest_paths,
)
from weftgraph.plans.common import authors, coauthor_edges, coauthor_graph, publish, publish_lines

# ---------------------------------------------------------------- structure


def graph_vertices(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The vertex table, one row per id with its least non-null name ('' if none); written out."""
    g = coauthor_graph(spark, folder, names=True)
    v = g.vertices.select(F.col("id").alias("author_id"), "name")
    return publish(spark, v, "graph-vertices", out_dir, "vertices")


def symmetrize_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge row and its reverse; nothing merged."""
    return symmetrize(coauthor_edges(spark, folder))


def edge_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Each edge row with the names of both endpoints."""
    g = coauthor_graph(spark, folder, names=True)
    t = g.triplets()
    return t.select(
        F.col("edge.src").alias("src"), F.col("edge.dst").alias("dst"), F.col("edge.weight").alias("weight"),
        F.col("src.name").alias("src_name"), F.col("dst.name").alias("dst_name"),
    )


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree of every vertex (0 when it has no out-edge)."""
    return coauthor_graph(spark, folder).out_degrees().withColumnRenamed("id", "author_id")


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree of every vertex (0 when it has no in-edge)."""
    return coauthor_graph(spark, folder).in_degrees().withColumnRenamed("id", "author_id")


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices have each out-degree."""
    d = coauthor_graph(spark, folder).out_degrees()
    return d.groupBy("out_degree").agg(F.count(F.lit(1)).alias("vertices"))


def degree_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` vertices with most out-edges, ties to the least id."""
    d = coauthor_graph(spark, folder).out_degrees()
    top = reports.top_k(d, [F.desc("out_degree"), F.asc("id")], k)
    return top.select(F.col("position").cast("int"), F.col("id").alias("author_id"), "out_degree")


def weights_as_double(spark: SparkSession, folder: str) -> DataFrame:
    """Edge attributes recomputed: weights as doubles."""
    g = Graph(authors(spark, folder), coauthor_edges(spark, folder))
    return g.map_edges(weight=F.col("weight").cast("double")).edges


def cheapest_in_edge(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination, the least incoming weight and the least source carrying it."""
    e = coauthor_edges(spark, folder).filter(F.col("weight").isNotNull())
    best = e.groupBy("dst").agg(F.min(F.struct("weight", "src")).alias("b"))
    return best.select(F.col("dst").alias("author_id"), F.col("b.weight").alias("weight"), F.col("b.src").alias("src"))


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per vertex: name, number of coauthors, the coauthor of greatest weight (ties to the least id), and PageRank."""
    g = coauthor_graph(spark, folder, names=True)
    pairs = symmetrize(g.edges).filter("src <> dst").groupBy("src", "dst").agg(F.max("weight").alias("weight"))
    nearest = F.min(F.when(F.col("weight").isNotNull(), F.struct((-F.col("weight")).alias("w"), "dst")))
    circle = pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("coauthors"), nearest.alias("near"))
    rows = g.vertices.join(circle, "id", "left").join(_ranks(spark, folder), "id")
    return rows.select(
        F.col("id").alias("author_id"), "name", F.coalesce("coauthors", F.lit(0)).cast("bigint").alias("coauthors"),
        F.col("near.dst").alias("closest"), "rank",
    )


def write_edge_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Edges as ``src dst`` text lines, readable by the whitespace edge-list reader."""
    e = coauthor_edges(spark, folder)
    lines = e.select(F.format_string("%d %d", "src", "dst").alias("line"))
    path = publish_lines(spark, lines, "edge-list", out_dir)
    return spark.read.text(path).withColumnRenamed("value", "line")


# ------------------------------------------------------------------ quality


def edge_quality_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row counting self-loops, repeats, parallel pairs, null and zero
    weights, dangling ids and one-way pairs; written beside the load."""
    rep = quality.edge_quality(authors(spark, folder).select("id"), coauthor_edges(spark, folder))
    return publish(spark, rep, "edge-quality", out_dir, "report")


def duplicate_author_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with two or more author rows and how many distinct names they carry."""
    return quality.repeated_ids(authors(spark, folder)).withColumnRenamed("id", "author_id")


def dangling_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoints without an author row and how many edge rows touch them."""
    d = quality.dangling_endpoints(authors(spark, folder).select("id"), coauthor_edges(spark, folder))
    return d.withColumnRenamed("id", "author_id")


def asymmetric_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs not listed both ways with the same multiset of weights."""
    return quality.asymmetric_pairs(coauthor_edges(spark, folder))


# ----------------------------------------------------------------- pagerank


def _ranks(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return pagerank(coauthor_graph(spark, folder), **kw)


def pagerank_scores(
    spark: SparkSession, folder: str, iterations: int = 20, state_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """PageRank of every vertex after 20 rounds; resumable, and written as the rank table."""
    r = _ranks(spark, folder, iterations=iterations, state_dir=state_dir)
    r = r.select(F.col("id").alias("author_id"), "rank")
    return publish(spark, r, "pagerank", out_dir, "ranks")


def pagerank_converged(spark: SparkSession, folder: str, tol: float = 1e-4) -> DataFrame:
    """PageRank propagated until no change exceeds the tolerance."""
    r = pagerank_until_converged(coauthor_graph(spark, folder), tol=tol)
    return r.select(F.col("id").alias("author_id"), "rank")


def pagerank_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """20 rounds from 1.0, rescaled to sum to the vertex count."""
    r = _ranks(spark, folder, initial_rank=1.0, normalize=True)
    return r.select(F.col("id").alias("author_id"), "rank")


def pagerank_undirected(spark: SparkSession, folder: str) -> DataFrame:
    """20 rounds with every edge also taken in reverse."""
    g = coauthor_graph(spark, folder).symmetrize()
    return pagerank(g).select(F.col("id").alias("author_id"), "rank")


def isolated_vertex_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the distinct author ids with no edges at all: all at the reset value."""
    v = authors(spark, folder).select("id")
    no_edges = spark.createDataFrame([], "src bigint, dst bigint")
    g = Graph.build(v, no_edges)
    return pagerank(g).select(F.col("id").alias("author_id"), "rank")


def rank_named(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks joined to the raw author rows (one row per author row)."""
    r = _ranks(spark, folder)
    return reports.with_names(r, authors(spark, folder)).select(F.col("id").alias("author_id"), "name", "rank")


def rank_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with its position in descending rank order (ties by id)."""
    r = _ranks(spark, folder)
    pos = reports.global_position(r, [F.desc("rank"), F.asc("id")])
    return pos.select(F.col("position").cast("bigint"), F.col("id").alias("author_id"), "rank")


def top_author(spark: SparkSession, folder: str) -> DataFrame:
    """The named author row with the highest rank."""
    named = reports.with_names(_ranks(spark, folder), authors(spark, folder))
    top = named.orderBy(F.desc("rank"), F.asc("id"), F.asc_nulls_last("name")).limit(1)
    return top.select(F.col("id").alias("author_id"), "name", "rank")


def rank_top_k(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-ranked vertices, ties by id."""
    top = reports.top_k(_ranks(spark, folder), [F.desc("rank"), F.asc("id")], k)
    return top.select(F.col("position").cast("int"), F.col("id").alias("author_id"), "rank")


def rank_above_threshold(spark: SparkSession, folder: str, threshold: float = 1.0) -> DataFrame:
    """Vertices with rank strictly above a value."""
    return reports.above(_ranks(spark, folder), "rank", threshold).select(F.col("id").alias("author_id"), "rank")


def influential_report(ranks: DataFrame, names: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Named rows strictly above ``fraction`` of the top named rank, with positions."""
    named = reports.with_names(ranks, names)
    kept = reports.above_fraction_of_max(named, "rank", fraction)
    pos = reports.global_position(kept, [F.desc("rank"), F.asc("id"), F.asc_nulls_last("name")])
    return pos.select(F.col("position").cast("int"), F.col("id").alias("author_id"), "name", "rank")


def influential_authors(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Authors strictly above half of the highest named 20-round rank; written as the report table."""
    rep = influential_report(_ranks(spark, folder), authors(spark, folder))
    return publish(spark, rep, "influential-authors", out_dir, "report")


def write_rank_report_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The influential-authors report as text: max line, dash line, tuple lines."""
    rep = influential_report(_ranks(spark, folder), authors(spark, folder))
    lines = reports.rank_report_lines(rep)
    lines = publish(spark, lines, "rank-report", out_dir, "numbered")
    publish_lines(spark, lines.orderBy("line_no"), "rank-report", out_dir)
    return lines


# --------------------------------------------------------------- shortest paths


def sssp_paths(
    spark: SparkSession, folder: str, source: int = 17, state_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Least-weight distance and route from ``source`` to every vertex; resumable, written out."""
    sp = shortest_paths(coauthor_graph(spark, folder), source, state_dir=state_dir)
    return publish(spark, sp.withColumnRenamed("id", "author_id"), "sssp-paths", out_dir, "paths")


def sssp_distances(spark: SparkSession, folder: str, source: int = 17) -> DataFrame:
    """Least-weight distance from ``source`` to every vertex, without routes."""
    sp = shortest_paths(coauthor_graph(spark, folder), source, with_path=False)
    return sp.withColumnRenamed("id", "author_id")


def author_paths_to(
    spark: SparkSession, folder: str, source: int = 17, targets: Sequence[int] = (67123, 376),
    state_dir: str | None = None,
) -> DataFrame:
    """Routes from ``source`` reported for the target vertices only."""
    sp = shortest_paths(coauthor_graph(spark, folder), source, state_dir=state_dir)
    return reports.lookup(sp, targets).withColumnRenamed("id", "author_id")


def path_lines(paths: DataFrame, id_col: str = "author_id") -> DataFrame:
    """``(id,(dist,List(a, b, ...)))`` text lines."""
    return paths.select(
        F.concat(
            F.lit("("), F.col(id_col).cast("string"), F.lit(",("), decimal_text(F.col("dist")),
            F.lit(",List("), path_text(F.col("path")), F.lit(")))"),
        ).alias("line")
    )


def write_path_lines(
    spark: SparkSession, folder: str, source: int = 17, targets: Sequence[int] = (67123, 376), out_dir: str | None = None
) -> DataFrame:
    """The target routes written as tuple text lines."""
    lines = path_lines(author_paths_to(spark, folder, source, targets))
    path = publish_lines(spark, lines, "path-lines", out_dir)
    return spark.read.text(path).withColumnRenamed("value", "line")


def sssp_hop_histogram(spark: SparkSession, folder: str, source: int = 17) -> DataFrame:
    """Reachable vertices per route length, with the largest distance at each length."""
    sp = shortest_paths(coauthor_graph(spark, folder), source)
    reach = sp.filter(F.size("path") > 0)
    return reach.groupBy((F.size("path") - 1).cast("int").alias("hops")).agg(
        F.count(F.lit(1)).alias("vertices"), F.max("dist").alias("max_dist")
    )


def unreachable_authors(spark: SparkSession, folder: str, source: int = 17) -> DataFrame:
    """Author ids that no route from ``source`` reaches."""
    sp = shortest_paths(coauthor_graph(spark, folder), source, with_path=False)
    gone = sp.filter(F.col("dist") == F.lit(float("inf"))).select("id")
    return authors(spark, folder).select("id").distinct().join(gone, "id", "left_semi").withColumnRenamed("id", "author_id")


def farthest_authors(spark: SparkSession, folder: str, source: int = 17) -> DataFrame:
    """Reachable vertices at the greatest finite distance, with their routes."""
    sp = shortest_paths(coauthor_graph(spark, folder), source)
    reach = sp.filter(F.col("dist") < F.lit(float("inf")))
    top = reach.agg(F.max("dist").alias("_m"))
    far = reach.crossJoin(F.broadcast(top)).filter(F.col("dist") == F.col("_m"))
    return far.select(F.col("id").alias("author_id"), "dist", "path")


def multi_source_distances(spark: SparkSession, folder: str, sources: Sequence[int] = (17, 42, 101)) -> DataFrame:
    """Least-weight distances from each source to each vertex it reaches."""
    d = _multi_source(coauthor_graph(spark, folder), sources)
    return d.select("source", F.col("id").alias("author_id"), "dist")


def k_hop_neighborhood(spark: SparkSession, folder: str, source: int = 101, k: int = 2) -> DataFrame:
    """Vertices within ``k`` directed edges of ``source`` and their hop count."""
    return _k_hop(coauthor_graph(spark, folder), source, k).withColumnRenamed("id", "author_id")


def landmark_hops(spark: SparkSession, folder: str, landmarks: Sequence[int] = (17, 42)) -> DataFrame:
    """Fewest directed edges from each vertex to each landmark it reaches."""
    d = landmark_distances(coauthor_graph(spark, folder), landmarks)
    return d.select(F.col("id").alias("author_id"), "landmark", "hops")


def landmark_map(spark: SparkSession, folder: str, landmarks: Sequence[int] = (17, 42)) -> DataFrame:
    """Per vertex, a map from reachable landmark to hop count (empty if none)."""
    g = coauthor_graph(spark, folder).with_saved_vertices()
    m = _landmark_map(g, landmark_distances(g, landmarks))
    return m.withColumnRenamed("id", "author_id")


def undirected_landmarks(spark: SparkSession, folder: str, landmarks: Sequence[int] = (1, 4)) -> DataFrame:
    """Hop maps to landmarks with every edge taken both ways; vertices are the endpoints."""
    g = Graph.from_edges(symmetrize(coauthor_edges(spark, folder).select("src", "dst"))).with_saved_vertices()
    m = _landmark_map(g, landmark_distances(g, landmarks))
    return m.withColumnRenamed("id", "author_id")


def message_passing(spark: SparkSession, folder: str, source: int = 17, max_iter: int | None = None) -> DataFrame:
    """Least-weight distances from ``source`` written as a vertex program.

    State is ``struct(dist)``; an edge sends ``dist(src) + weight`` when that
    improves ``dist(dst)``; messages merge by ``min``. Null weights send
    nothing.
    """
    g = coauthor_graph(spark, folder)
    inf = F.lit(float("inf"))
    v = g.vertices.select("id", F.struct(F.when(F.col("id") == source, F.lit(0.0)).otherwise(inf).alias("dist")).alias("state"))

    def update(state, msg):
        return F.struct(F.least(state["dist"], msg).alias("dist"))

    def send(src, edge, dst):
        cand = src["state"]["dist"] + edge["weight"].cast("double")
        return F.when(cand < dst["state"]["dist"], cand)

    out = propagate(v, g.edges, inf, update, send, F.min, max_iter=max_iter)
    return out.select(F.col("id").alias("author_id"), F.col("state.dist").alias("dist"))



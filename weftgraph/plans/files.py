"""Jobs that start from the raw text files (one table row per text line).

Each parser writes its typed rows and a quarantine of invalid lines with the
reason; nothing fails on a bad line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators import reports
from weftgraph.operators.graph import Graph
from weftgraph.operators.pagerank import pagerank
from weftgraph.operators.paths import shortest_paths
from weftgraph.operators.rounds import edge_identity
from weftgraph.plans.common import coauthor_edges, coauthor_graph, parsed_author_file, parsed_edge_file, publish, publish_lines
from weftgraph.plans.coauthor import influential_report
from weftgraph.session import run_dir
from weftgraph.sources.adjacency import adjacency_lines, parse_adjacency_lines
from weftgraph.sources.buckets import store_by_source, stored_by_source
from weftgraph.sources.tables import read_table, saved
from weftgraph.sources.text import parse_delimited_edges, parse_follower_lines, parse_user_lines, read_edge_list, read_lines


def _ingest(spark, rows, bad, job, out_dir):
    out = out_dir or run_dir(spark, job)
    publish(spark, bad, job, out, "quarantine")
    return publish(spark, rows, job, out, "rows")


def ingest_author_file(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``name<TAB>id`` lines into ``(author_id, name)`` plus a quarantine."""
    rows, bad = parsed_author_file(spark, folder)
    return _ingest(spark, rows, bad, "ingest-authors", out_dir)


def ingest_coauthor_file(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``src<TAB>dst<TAB>weight`` lines into typed edges plus a quarantine."""
    rows, bad = parsed_edge_file(spark, folder)
    return _ingest(spark, rows, bad, "ingest-coauthors", out_dir)


def ingest_unweighted_edges(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The edge file as ranking needs it: two ids a line, weight 0 and never read, plus a quarantine."""
    rows, bad = parse_delimited_edges(read_table(spark, folder, "coauthor_lines"))
    return _ingest(spark, rows.withColumn("weight", F.col("weight").cast("int")), bad, "ingest-unweighted", out_dir)


def ingest_follower_file(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whitespace follower lines into edges of weight 1 plus a quarantine of
    invalid non-comment lines."""
    rows, bad = parse_follower_lines(read_table(spark, folder, "follower_lines"))
    return _ingest(spark, rows, bad, "ingest-followers", out_dir)


def ingest_user_file(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``id,name`` lines into ``(user_id, name)`` plus a quarantine."""
    rows, bad = parse_user_lines(read_table(spark, folder, "user_lines"))
    return _ingest(spark, rows, bad, "ingest-users", out_dir)


def _file_graph(spark: SparkSession, folder: str, out: str):
    names, bad_names = parsed_author_file(spark, folder)
    edges, bad_edges = parsed_edge_file(spark, folder)
    publish(spark, bad_names, "files", out, "author_quarantine")
    publish(spark, bad_edges, "files", out, "edge_quarantine")
    names = names.select(F.col("author_id").alias("id"), "name")
    return names, Graph.build(names.select("id"), edges)


def influential_authors_from_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse both raw files, rank by 20-round PageRank, report above half the top rank."""
    out = out_dir or run_dir(spark, "influential-files")
    names, g = _file_graph(spark, folder, out)
    rep = influential_report(pagerank(g), names)
    return publish(spark, rep, "influential-files", out, "report")


def author_paths_from_files(
    spark: SparkSession, folder: str, source: int = 17, targets: Sequence[int] = (67123, 376),
    out_dir: str | None = None,
) -> DataFrame:
    """Parse both raw files, then least-weight routes from ``source`` to the targets.

    Negative weights are errors in the file: those edges are written to a table
    of their own, and no route uses them. Their endpoints stay vertices.
    """
    out = out_dir or run_dir(spark, "paths-files")
    _, g = _file_graph(spark, folder, out)
    publish(spark, g.edges.where("weight < 0"), "paths-files", out, "negative_edges")
    sp = shortest_paths(Graph(g.vertices, g.edges.where("weight >= 0")), source)
    return reports.lookup(sp, targets).withColumnRenamed("id", "author_id")


def degrees_from_text_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the co-author edges as text files, load the graph from them, and count each vertex's edges.

    Fails if the loaded pairs, repeats included, are not those of the table.
    """
    pairs = coauthor_edges(spark, folder).select("src", "dst")
    path = publish_lines(spark, pairs.select(F.format_string("%d %d", "src", "dst").alias("line")), "edge-files", out_dir)
    loaded = saved(read_edge_list(spark, path).edges.select("src", "dst"), "loaded-edges")
    if edge_identity(loaded) != edge_identity(pairs):
        raise ValueError(f"the edges read from {path} differ from the table's")
    ends = loaded.select(F.explode(F.array(F.struct(F.col("src").alias("vertex_id"), F.lit(1).alias("out")), F.struct(F.col("dst").alias("vertex_id"), F.lit(0).alias("out")))).alias("e"))
    return ends.groupBy("e.vertex_id").agg(F.sum("e.out").alias("out_degree"), F.sum(1 - F.col("e.out")).alias("in_degree"))


def corrected_author_names(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every author's name, corrected from the raw author file where that has one.

    Writes the invalid lines, and the ids in the file that the graph lacks.
    """
    out = out_dir or run_dir(spark, "corrected-names")
    lines, bad = parsed_author_file(spark, folder)
    publish(spark, bad, "corrected-names", out, "quarantine")
    given = lines.where(F.trim("name") != "").groupBy(F.col("author_id").alias("id")).agg(F.min("name").alias("given"))
    graph = coauthor_graph(spark, folder, names=True).map_vertices(old=F.col("name"))
    missing = lines.select(F.col("author_id").alias("id")).distinct().join(graph.vertex_ids(), "id", "left_anti")
    publish(spark, missing, "corrected-names", out, "unknown_ids")
    fixed = graph.join_vertices(given, name=F.col("given")).map_vertices(corrected=F.col("name") != F.col("old"))
    return fixed.vertices.select(F.col("id").alias("author_id"), "name", "corrected")


def graph_as_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each author's coauthors as JSON lines, and load the edges back from them.

    Lines that are no such objects are set aside. Fails if the loaded edges,
    repeats included, are not those of the table.
    """
    out = out_dir or run_dir(spark, "json")
    graph = coauthor_graph(spark, folder, names=True).cache()
    path = publish_lines(spark, adjacency_lines(graph), "json", out)
    rows, bad = parse_adjacency_lines(read_lines(spark, path))
    publish(spark, bad, "json", out, "quarantine")
    loaded = publish(spark, rows, "json", out, "edges")
    written = edge_identity(graph.edges.select("src", "dst", "weight"))
    graph.release()
    if edge_identity(loaded.where("dst is not null").select("src", "dst", "weight")) != written:
        raise ValueError(f"the edges read from {path} differ from the table's")
    return loaded


def edges_by_source(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The co-author edges stored in buckets by source, as a later session reads them."""
    path = f"{out_dir or run_dir(spark, 'edges-by-source')}/edges"
    store_by_source(coauthor_edges(spark, folder), path)
    return stored_by_source(spark.newSession(), path)

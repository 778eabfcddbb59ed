"""Loaders for the project's tables and the output helper shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.operators.graph import Graph
from weftgraph.session import run_dir
from weftgraph.sources.tables import read_table, saved
from weftgraph.sources.text import parse_author_lines, parse_edge_lines, parse_follower_lines, parse_user_lines


def authors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw author rows as ``(id, name)``; ids may repeat and names may be null."""
    return read_table(spark, folder, "authors").select(F.col("author_id").alias("id"), "name")


def coauthor_edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coauthor_edges").select("src", "dst", "weight")


def coauthor_graph(spark: SparkSession, folder: str, names: bool = False, edges: DataFrame | None = None) -> Graph:
    """Vertices: every author id plus every endpoint; edges: every row.

    With ``names`` each vertex carries the least non-null name ('' if none).
    """
    v = authors(spark, folder)
    if not names:
        v = v.select("id")
    e = coauthor_edges(spark, folder) if edges is None else edges
    return Graph.build(v, e, {"name": ""})


def follower_edges(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = parse_follower_lines(read_table(spark, folder, "follower_lines"))
    return rows


def follower_graph(spark: SparkSession, folder: str) -> Graph:
    """Vertices are the endpoints of valid follower lines, each with attribute 1; the lines are parsed once."""
    return Graph.from_edges(saved(follower_edges(spark, folder), "links"), default=1)


def user_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = parse_user_lines(read_table(spark, folder, "user_lines"))
    return rows


def parsed_author_file(spark: SparkSession, folder: str):
    return parse_author_lines(read_table(spark, folder, "author_lines"))


def parsed_edge_file(spark: SparkSession, folder: str):
    return parse_edge_lines(read_table(spark, folder, "coauthor_lines"))


def publish(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None = None, table: str = "result") -> DataFrame:
    """Write a result table as Parquet and return it read back."""
    path = f"{out_dir or run_dir(spark, job)}/{table}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_lines(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None = None, line: str = "line") -> str:
    """Write one text line per row to a text folder; returns the folder."""
    path = f"{out_dir or run_dir(spark, job)}/lines"
    df.select(F.col(line).alias("value")).write.mode("overwrite").text(path)
    return path

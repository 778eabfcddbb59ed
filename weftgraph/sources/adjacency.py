"""A graph as JSON lines: one object for a vertex, with its name and its out-edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.operators.graph import Graph
from weftgraph.operators.hubs import hub_salts, join_spread

_SCHEMA = "id long, name string, edges array<struct<dst: long, weight: long>>"
#: Edges in one line, about; a hub has several lines.
EDGES_PER_LINE = 1000


def adjacency_lines(graph: Graph) -> DataFrame:
    """``(line)``: JSON objects of id, name and edges; every vertex has at least one."""
    rows = graph.edges.select("src", "dst", "weight")
    degrees = graph.out_degrees().select("id", F.ceil(F.col("out_degree") / EDGES_PER_LINE).alias("lines"))
    named = graph.vertices.select("id", "name").join(degrees, "id")
    edges = join_spread(rows, "src", "dst", named, "id", hub_salts(rows, "src"))
    part = F.pmod(F.xxhash64("dst", "weight"), F.col("lines"))
    full = edges.groupBy("id", "name", part.alias("part")).agg(F.collect_list(F.struct("dst", "weight")).alias("edges")).drop("part")
    bare = named.where("lines = 0").select("id", "name", F.array().cast("array<struct<dst: bigint, weight: bigint>>").alias("edges"))
    return full.union(bare).select(F.to_json(F.struct("id", "name", "edges")).alias("line"))


def parse_adjacency_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(src, name, dst, weight)``, with null dst and weight for a vertex without edges, and the lines that are no such objects."""
    parsed = lines.select("line", F.from_json("line", _SCHEMA).alias("v"))
    valid = F.col("v.id").isNotNull() & F.col("v.name").isNotNull() & F.col("v.edges").isNotNull()
    rows = parsed.where(valid).select(F.col("v.id").alias("src"), F.col("v.name").alias("name"), F.explode_outer("v.edges").alias("e"))
    return rows.select("src", "name", "e.dst", "e.weight"), parsed.where(~F.coalesce(valid, F.lit(False))).select("line")

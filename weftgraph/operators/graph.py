"""The property graph: a vertex DataFrame and an edge DataFrame.

Vertices carry an ``id`` column plus attributes; edges carry ``src`` and
``dst`` plus attributes. Parallel edges, repeated rows and self-loops are
kept: the graph is a multigraph, as the edge tables are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weftgraph.operators.hubs import hub_salts, join_spread
from weftgraph.sources.tables import saved


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids among edge endpoints, as a column ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


class Graph:
    """An immutable pair of DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``."""

    def __init__(self, vertices: DataFrame, edges: DataFrame, listed: DataFrame | None = None):
        """``listed(id)``, if given, are ids that make up all vertices together with the endpoints of the edges."""
        self.vertices = vertices
        self.edges = edges
        self._listed = listed

    # ----------------------------------------------------------- construction
    @classmethod
    def build(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        defaults: Mapping[str, object] | None = None,
    ) -> "Graph":
        """A graph whose vertex set is every vertex row id plus every endpoint.

        A repeated vertex id keeps, per attribute, the least non-null value; an
        endpoint without a vertex row, or with only null values, gets the
        default. Isolated vertices, parallel edges and self-loops are kept.
        """
        attrs = [c for c in vertices.columns if c != "id"]
        defaults = dict(defaults or {})
        ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
        ends = ends.select("id", *[F.lit(None).cast(vertices.schema[a].dataType).alias(a) for a in attrs])
        merged = vertices.select("id", *attrs).unionByName(ends)
        aggs = [F.min(a).alias(a) for a in attrs] or [F.count(F.lit(1)).alias("_n")]
        out = merged.groupBy("id").agg(*aggs)
        cols = [F.col("id")]
        for a in attrs:
            c = F.col(a)
            if a in defaults:
                c = F.coalesce(c, F.lit(defaults[a]))
            cols.append(c.alias(a))
        return cls(out.select(*cols), edges, vertices.select("id"))

    @classmethod
    def from_edges(cls, edges: DataFrame, default: object = 1) -> "Graph":
        """A graph whose vertices are the distinct endpoints, each with ``attr = default``."""
        none = edges.select(F.col("src").alias("id")).where(F.lit(False))
        return cls(endpoint_ids(edges).withColumn("attr", F.lit(default)), edges, none)

    @classmethod
    def from_rows(
        cls,
        spark: SparkSession,
        vertex_rows: Iterable[tuple],
        edge_rows: Iterable[tuple],
        vertex_schema: str = "id long, attr long",
        edge_schema: str = "src long, dst long, attr long",
    ) -> "Graph":
        """A graph from in-memory rows (ids may repeat; edges may be empty)."""
        v = spark.createDataFrame(list(vertex_rows), vertex_schema)
        e = spark.createDataFrame(list(edge_rows), edge_schema)
        return cls.build(v, e)

    # ------------------------------------------------------------------ views
    def cache(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "Graph":
        """The same graph, kept by the executors once computed, for jobs that read it several times."""
        return Graph(self.vertices.persist(level), self.edges.persist(level))

    def with_saved_vertices(self) -> "Graph":
        """The same graph, its vertices written once, for jobs that would look them up in the edges several times."""
        return Graph(saved(self.vertices, "vertices"), self.edges, self._listed)

    def release(self) -> None:
        """Give up what :meth:`cache` keeps."""
        self.vertices.unpersist()
        self.edges.unpersist()

    def vertex_ids(self) -> DataFrame:
        return self.vertices.select("id")

    def listed_ids(self) -> DataFrame:
        """Ids, some perhaps repeated, that hold every vertex without edges: jobs that go through all edges meet the others there."""
        return self.vertex_ids() if self._listed is None else self._listed

    def only_vertices(self, rows: DataFrame) -> DataFrame:
        """``rows(id, ...)`` of vertices and endpoints without those of endpoints that are no vertices."""
        return rows.join(self.vertex_ids(), "id", "left_semi") if self._listed is None else rows

    def out_degrees(self, include_zero: bool = True) -> DataFrame:
        """``(id, out_degree)``: every edge row with that source, repeats included."""
        deg = self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
        if not include_zero:
            return deg
        return (
            self.vertex_ids()
            .join(deg, "id", "left")
            .select("id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))
        )

    def in_degrees(self, include_zero: bool = True) -> DataFrame:
        """``(id, in_degree)``: every edge row with that destination."""
        deg = self.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
        if not include_zero:
            return deg
        return (
            self.vertex_ids()
            .join(deg, "id", "left")
            .select("id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"))
        )

    def symmetrize(self) -> "Graph":
        """Every edge plus its reverse, nothing merged (a narrow transformation)."""
        return Graph(self.vertices, symmetrize(self.edges), self._listed)

    def triplets(self) -> DataFrame:
        """Each edge with the attributes of both endpoints: ``src``, ``edge``, ``dst`` structs."""
        eattrs = [c for c in self.edges.columns if c not in ("src", "dst")]
        v = self.vertices
        s = v.select(F.col("id").alias("_sid"), F.struct(*[F.col(c) for c in v.columns]).alias("src"))
        d = v.select(F.col("id").alias("_did"), F.struct(*[F.col(c) for c in v.columns]).alias("dst"))
        e = self.edges.select(
            F.col("src").alias("_es"), F.col("dst").alias("_ed"),
            F.struct(F.col("src"), F.col("dst"), *[F.col(c) for c in eattrs]).alias("edge"),
        )
        with_src = join_spread(e, "_es", "_ed", s, "_sid", hub_salts(e, "_es"))
        return join_spread(with_src, "_ed", "_es", d, "_did", hub_salts(e, "_ed")).select("src", "edge", "dst")

    def map_vertices(self, **cols: Column) -> "Graph":
        """Recompute vertex attributes from column expressions."""
        return Graph(self.vertices.withColumns(cols), self.edges)

    def map_edges(self, **cols: Column) -> "Graph":
        """Recompute edge attributes from column expressions."""
        return Graph(self.vertices, self.edges.withColumns(cols))

    def join_vertices(self, updates: DataFrame, **cols: Column) -> "Graph":
        """Apply per-vertex updates ``(id, ...)``; vertices without an update keep their state.

        ``cols`` gives the new value of each attribute where an update exists.
        """
        u = updates.withColumn("_hit", F.lit(True))
        j = self.vertices.join(u, "id", "left")
        new = {k: F.when(F.col("_hit"), c).otherwise(F.col(k)) for k, c in cols.items()}
        keep = self.vertices.columns
        return Graph(j.withColumns(new).select(*keep), self.edges)


def symmetrize(edges: DataFrame) -> DataFrame:
    """Emit each edge row and its reverse, attributes copied, duplicates kept."""
    attrs = [c for c in edges.columns if c not in ("src", "dst")]
    fwd = F.struct(F.col("src").alias("src"), F.col("dst").alias("dst"), *[F.col(a) for a in attrs])
    rev = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), *[F.col(a) for a in attrs])
    return edges.select(F.inline(F.array(fwd, rev)))


def edges_from_pairs(spark: SparkSession, pairs: Iterable[tuple[int, int]]) -> DataFrame:
    """Edges from in-memory pairs, ids widened to 64-bit."""
    schema = T.StructType([T.StructField("src", T.LongType(), False), T.StructField("dst", T.LongType(), False)])
    return spark.createDataFrame([(int(a), int(b)) for a, b in pairs], schema)

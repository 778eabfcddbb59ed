"""Exact search for the greatest inner products with a forest of M-trees.

Inner products are turned into distances: with one more component that lifts
every stored vector to the norm of the longest one, the nearest vectors are
those with the greatest inner product. Each tree keeps its vectors in pages
below routing vectors with a covering radius. Every routing vector and every
vector in a page also stores its distance to the routing vector above, so the
triangle inequality rules many out before their distance is computed. The
search opens the closest page first and stops when no page can hold a better
vector.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.sources.tables import saved

#: Vectors in one tree, in one page, and branches of an inner node.
TREE, PAGE, BRANCHES = 4096, 1024, 4
QUERY_BLOCK = 1024


class MTree:
    """Nodes as parallel lists: routing vector, covering radius, node above, and a page or None."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: int):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        flat = vectors.astype(np.float64)
        points = np.column_stack([flat, np.sqrt(np.maximum(longest - (flat * flat).sum(axis=1), 0))])
        self.routers: list[int] = []
        self.radii: list[float] = []
        self.above: list[int] = []
        self.pages: list[tuple[np.ndarray, np.ndarray] | None] = []
        self._add(points, np.arange(len(ids)), 0, -1)

    def _add(self, points: np.ndarray, members: np.ndarray, router: int, above: int) -> None:
        distances = np.linalg.norm(points[members] - points[router], axis=1)
        own = len(self.routers)
        self.routers.append(router)
        self.radii.append(float(distances.max()))
        self.above.append(above)
        self.pages.append(None)
        if len(members) <= PAGE:
            order = np.argsort(distances, kind="stable")
            self.pages[own] = members[order], distances[order]
            return
        # Routing vectors far from each other; members go to the nearest.
        routers, nearest, closest = [], np.zeros(len(members), np.int64), np.full(len(members), np.inf)
        for number in range(BRANCHES):
            routers.append(int(members[np.argmax(closest) if number else 0]))
            distances = np.linalg.norm(points[members] - points[routers[-1]], axis=1)
            nearest[distances < closest] = number
            closest = np.minimum(closest, distances)
        groups = [members[nearest == b] for b in range(BRANCHES)]
        if max(map(len, groups)) == len(members):  # all vectors alike
            groups = np.array_split(members, -(-len(members) // PAGE))
            routers = [int(g[0]) for g in groups]
        for group, head in zip(groups, routers):
            if len(group):
                self._add(points, group, head, own)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query id, id, score) of the ``k`` best vectors for each query but itself; ties go to smaller ids.

        Every query opens its pages by ascending lower bound until none can
        improve its result. Queries that open the same page share the work.
        """
        level = (queries.astype(np.float64) ** 2).sum(axis=1) + self.longest
        slack = 1e-6 * (1 + np.sqrt(level))
        distances = np.sqrt(np.maximum(level[:, None] - 2.0 * (queries @ self.vectors[self.routers].T), 0))
        bounds = np.maximum(distances - self.radii, 0)
        for node in range(1, len(self.above)):  # nodes above come first
            bounds[:, node] = np.maximum(bounds[:, node], bounds[:, self.above[node]])
        leaves = np.array([n for n, page in enumerate(self.pages) if page is not None])
        order = leaves[np.argsort(bounds[:, leaves], axis=1, kind="stable")]
        lowest = -np.inf if self.vectors.dtype == np.float64 else -(1 << 62)
        ids, scores = np.full((len(queries), k), -1), np.full((len(queries), k), lowest, self.vectors.dtype)
        reach, every = np.full(len(queries), np.inf), np.arange(len(queries))
        for step in range(len(leaves)):
            page = order[:, step]
            live = bounds[every, page] <= reach + slack
            if not live.any():
                break
            for node in np.unique(page[live]).tolist():
                asking = np.flatnonzero(live & (page == node))
                members, to_router = self.pages[node]
                # Only members about as far from the routing vector as a query can be in its reach.
                span = (reach + slack)[asking]
                first = np.searchsorted(to_router, (distances[asking, node] - span).min(), "left")
                last = np.searchsorted(to_router, (distances[asking, node] + span).max(), "right")
                near = members[first:last]
                found = queries[asking] @ self.vectors[near].T
                found[query_ids[asking][:, None] == self.ids[near][None, :]] = lowest
                better = (found >= scores[asking, -1:]).any(axis=1) if len(near) else np.zeros(len(asking), bool)
                asking, found = asking[better], found[better]
                all_scores = np.concatenate([scores[asking], found], axis=1)
                all_ids = np.concatenate([ids[asking], np.broadcast_to(self.ids[near], found.shape)], axis=1)
                best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                scores[asking] = np.take_along_axis(all_scores, best, axis=1)
                ids[asking] = np.take_along_axis(all_ids, best, axis=1)
                full = asking[scores[asking, -1] > lowest]
                reach[full] = np.sqrt(np.maximum(level[full] - 2.0 * scores[full, -1], 0))
        real = scores > lowest
        return np.repeat(query_ids, real.sum(axis=1)), ids[real], scores[real].astype(np.int64)


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """Rows (query_id, rank, key, score): the ``k`` rows of greatest inner product for each query row.

    Components are first turned into ``floor(scale * x)``. Vectors that are
    null, or hold null or non-finite components, and rows without a key take no
    part; missing trailing components count as zero. A row is never its own
    answer, nor are rows that repeat its key. Ties go to the smaller key.
    """
    spark = vectors.sparkSession
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = saved(vectors.where(F.col(key).isNotNull() & sound).select(F.col(key).cast("long").alias("id"), whole.alias("v"), is_query.alias("asks")), "vectors")
    norm = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    count, asking, longest, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(norm), F.max(F.size("v"))).first()
    trees, blocks = -(-count // TREE), max(1, -(-asking // QUERY_BLOCK))
    exact = np.float64 if (longest or 0) < 1 << 51 else np.int64

    def matrix(rows: pa.Table) -> np.ndarray:
        lists = rows.column("v").to_pylist()
        return np.array([v + [0] * (width - len(v)) for v in lists], np.int64).reshape(len(lists), width)

    def build(rows: pa.Table) -> pa.Table:
        tree = MTree(rows.column("id").to_numpy(), matrix(rows).astype(exact), longest)
        return pa.table({"tree": rows.column("tree")[:1], "index": pa.array([pickle.dumps(tree, 5)], pa.binary())})

    def pack(rows: pa.Table) -> pa.Table:
        return pa.table({"ids": pa.array([rows.column("id").to_numpy().tobytes()], pa.binary()), "queries": pa.array([matrix(rows).tobytes()], pa.binary())})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                tree = pickle.loads(batch.column("index")[at].as_py())
                ids = np.frombuffer(batch.column("ids")[at].as_py(), np.int64)
                queries = np.frombuffer(batch.column("queries")[at].as_py(), np.int64).reshape(len(ids), -1).astype(exact)
                found = tree.search(ids, queries, k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["query_id", "id", "score"])

    forest = rows.withColumn("tree", F.pmod(F.xxhash64("id", "v"), F.lit(max(trees, 1))).cast("int")).groupBy("tree").applyInArrow(build, "tree int, index binary")
    asked = rows.where("asks").groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks))).applyInArrow(pack, "ids binary, queries binary")
    # Every block of queries visits every tree.
    visits = asked.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(max(trees, 1) - 1))))
    found = saved(forest, "forest").join(visits, "tree").select("index", "ids", "queries").mapInArrow(look_up, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")

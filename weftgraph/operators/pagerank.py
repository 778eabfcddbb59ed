"""PageRank as a Spark job.

Static PageRank follows the classic GraphX definition: every vertex starts at
``reset`` (0.15), and each synchronous round sets
``r(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))`` over the edge rows
``u -> v``. Edge attributes are ignored, parallel edges and self-loops count,
rank reaching a vertex without out-edges is not passed on, and nothing is
normalised unless asked.

Scale notes: the edges are built once into blocks (:mod:`weftgraph.operators.blocks`), and
each round moves only the sums that the parts of the graph send each other. Every few
rounds the ranks are saved, which cuts the lineage and, given a folder, lets a stopped job resume.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.operators.blocks import EdgeBlocks
from weftgraph.operators.graph import Graph
from weftgraph.operators.layout import EdgeLayout, build_layout
from weftgraph.operators.rounds import RoundStore, cut_lineage, edge_identity
from weftgraph.session import ensure_checkpoint_dir, run_dir
from weftgraph.sources.tables import saved


def rank_layout(edges: DataFrame, partitions: int | None = None, min_split_rows: int = 1) -> EdgeLayout:
    """Out-neighbours by source, those that get the same ``share`` of its rank in one list ``dst``.

    Parallel edges count: ``share`` is the number of edge rows to a neighbour over all rows of the source.
    """
    return build_layout(
        edges.select("src", "dst"),
        key="src",
        other="dst",
        partitions=partitions,
        min_split_rows=min_split_rows,
        shares=True,
    )


#: Rounds of a search for the final ranks between two looks at whether it has ended.
CHAINED = 10


def pagerank(
    graph: Graph,
    iterations: int = 20,
    reset: float = 0.15,
    initial_rank: float | None = None,
    normalize: bool = False,
    state_dir: str | None = None,
    save_every: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """``(id, rank)`` for every vertex after exactly ``iterations`` rounds.

    ``initial_rank`` defaults to ``reset``. With ``normalize`` the ranks are
    rescaled to sum to the vertex count. Given a ``state_dir`` that holds saved
    rounds of an earlier run with the same parameters and edges, the job
    resumes from the latest of them that is not beyond ``iterations``. Without
    one no rounds are saved.
    """
    spark = graph.edges.sparkSession
    ensure_checkpoint_dir(spark)
    initial = reset if initial_rank is None else float(initial_rank)
    store = RoundStore(
        spark,
        state_dir or run_dir(spark, "pagerank"),
        f"pagerank reset={reset!r} initial={initial!r}" + (f" {edge_identity(graph.edges)}" if state_dir else ""),
    )
    blocks = EdgeBlocks(graph, partitions)
    done = start = store.latest(at_most=iterations) or 0
    state = blocks.start(reset if start else initial, known=store.load(start, "ranks") if start else None)
    # Without edges every vertex is at the reset value after the first round.
    last = iterations if blocks.rows else min(iterations, max(start, 1))
    while done < last:
        rounds = min(save_every - done % save_every, last - done)
        state, done = blocks.after(state, lambda _, total: (reset + (1.0 - reset) * total)[None], rounds), done + rounds
        if done < last or state_dir:
            state = cut_lineage(state)
        if state_dir and blocks.rows:
            store.save(done, {"ranks": blocks.values(state, "rank")})
    # Reports read the ranks several times.
    out = saved(graph.only_vertices(blocks.values(state, "rank")), "ranks")
    blocks.unpersist()
    if normalize:
        totals = out.agg(F.count(F.lit(1)).alias("_n"), F.sum("rank").alias("_s"))
        out = out.crossJoin(F.broadcast(totals)).select(
            "id", (F.col("rank") * F.col("_n") / F.col("_s")).alias("rank")
        )
    return out


def pagerank_until_converged(
    graph: Graph,
    tol: float = 1e-4,
    reset: float = 0.15,
    max_rounds: int | None = None,
    state_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``(id, rank)`` by propagating rank changes until none exceeds ``tol``.

    Every vertex starts with ``rank = delta = reset``. A vertex whose delta
    was set in the previous round (all vertices in the first) and exceeds
    ``tol`` sends ``delta / outdeg`` along each out-edge; a receiver sets
    ``delta = (1 - reset) * sum`` and adds it to its rank. It stops when
    nothing is sent.
    """
    spark = graph.edges.sparkSession
    ensure_checkpoint_dir(spark)
    store = RoundStore(
        spark,
        state_dir or run_dir(spark, "pagerank-converged"),
        f"pagerank-converged reset={reset!r} tol={tol!r}" + (f" {edge_identity(graph.edges)}" if state_dir else ""),
    )

    def take(kept: np.ndarray, total: np.ndarray) -> np.ndarray:
        delta = (1.0 - reset) * total
        return np.stack([kept[0] + delta, np.where(delta > tol, delta, 0.0)])

    blocks = EdgeBlocks(graph, partitions)
    done = store.latest(at_most=max_rounds) or 0
    known = store.load(done, "state") if done else None
    state = blocks.start(reset, reset if reset > tol and not done else 0.0, known=known)
    # Rounds after the last change send nothing and leave the ranks as they are.
    while (max_rounds is None or done < max_rounds) and not state.where("active > 0").isEmpty():
        rounds = CHAINED if max_rounds is None else min(CHAINED, max_rounds - done)
        state, done = cut_lineage(blocks.after(state, take, rounds)), done + rounds
        if state_dir:
            store.save(done, {"state": blocks.values(state, "rank", "delta")})
    out = saved(graph.only_vertices(blocks.values(state, "rank")), "ranks")
    blocks.unpersist()
    return out

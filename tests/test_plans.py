"""Physical plans stay in the JVM, prune columns, and keep the edges in place."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from tests.conftest import data_dir
from weftgraph.operators.graph import Graph
from weftgraph.operators.layout import build_layout
from weftgraph.operators.pagerank import pagerank, pagerank_until_converged, rank_layout
from weftgraph.plans import coauthor, text
from weftgraph.plans.common import follower_graph

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(coauthor.out_degrees(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "weight" not in plan


def _shuffled_below_join(node, below_join=False, shuffled=False):
    """Whether kept rows pass an exchange on their way into a join."""
    name = node.nodeName()
    if name == "InMemoryTableScan":
        return below_join and shuffled
    below_join, shuffled = below_join or "Join" in name, below_join and (shuffled or name == "Exchange")
    below = node.children()
    return any(_shuffled_below_join(below.apply(i), below_join, shuffled) for i in range(below.size()))


def test_round_plan_does_not_move_edges(spark):
    e = spark.read.parquet(f"{data_dir('sf0.001')}/coauthor_edges.parquet")
    ranks = spark.range(5_000_000).groupBy("id").agg(F.count("*").alias("rank"))  # partitioned like the last round's ranks

    layout = rank_layout(e, None)

    def moves(kept):
        step = kept.join_on_key(ranks, "id", "left").groupBy("dst").agg(F.sum("rank"))
        planned = step._jdf.queryExecution().executedPlan()  # not run yet, so the whole tree is there
        assert not any(n in planned.toString() for n in PYTHON_NODES)
        return _shuffled_below_join(planned.executedPlan() if planned.nodeName() == "AdaptiveSparkPlan" else planned)

    assert not moves(layout)
    assert moves(replace(layout, kept=layout.kept.repartition(5, layout.other)))  # a plan that does shuffle them


def test_hot_keys_are_few(spark):
    e = spark.read.parquet(f"{data_dir('sf0.001')}/coauthor_edges.parquet")
    for parts in (4, 16, 64):
        lay = build_layout(e.select("src", "dst"), "src", "dst", partitions=parts)
        assert lay.split.count() < parts
        lay.unpersist()


def test_a_round_looks_up_each_source_once(spark):
    e = spark.createDataFrame([(1, i % 3) for i in range(90)] + [(i, 1) for i in range(2, 50)], "src long, dst long")
    layout = rank_layout(e, 4)
    rows = layout.edges.where("src = 1").collect()
    assert len(rows) <= layout.partitions + 1  # one list for each task that holds a part of the hub
    assert sorted(v for r in rows for v in r["dst"]) == [0, 1, 2] and {r["share"] for r in rows} == {30 / 90}
    layout.unpersist()


def _is_stored(df):
    """Whether ``df`` only reads a table, so that reading it again computes nothing."""
    return df._jdf.queryExecution().optimizedPlan().children().isEmpty()


def test_ranks_are_computed_once_for_all_reports(spark):
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 3)], "src long, dst long")
    assert _is_stored(pagerank(Graph.from_edges(e), iterations=7))
    assert _is_stored(pagerank_until_converged(Graph.from_edges(e)))


def test_follower_lines_are_parsed_once_for_all_passes(spark):
    graph = follower_graph(spark, data_dir("sf0.001"))
    assert _is_stored(graph.edges) and _is_stored(graph.with_saved_vertices().vertices)

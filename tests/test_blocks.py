"""Edges in blocks: sums along edges are right whatever the parts, and a round leaves the edges in place."""

import random
from collections import Counter, defaultdict

import pytest

from weftgraph.operators.blocks import EdgeBlocks
from weftgraph.operators.graph import Graph
from weftgraph.operators.pagerank import pagerank


def _rule(_, total):
    return total[None]


def test_sums_reach_every_vertex_and_each_copy_of_a_hub(spark):
    draw = random.Random(5)
    rows = [(-7, v) for v in range(200)] + [(v, -7) for v in range(0, 200, 3)] + [(-7, -7)] * 2
    rows += [(draw.randrange(80), draw.randrange(80)) for _ in range(150)]
    listed = spark.createDataFrame([(5,), (5,), (900,)], "id long")
    degree, want = Counter(a for a, _ in rows), dict.fromkeys({v for r in rows for v in r} | {900}, 1.0)
    for _ in range(2):
        sums = defaultdict(float)
        for a, b in rows:
            sums[b] += want[a] / degree[a]
        want = {v: sums[v] for v in want}
    for parts in (1, 9):
        blocks = EdgeBlocks(Graph.build(listed, spark.createDataFrame(rows, "src long, dst long")), parts)
        found = blocks.values(blocks.after(blocks.start(1.0), _rule, 2), "sum").collect()
        assert len(found) == len(want)
        assert {r["id"]: r["sum"] for r in found} == pytest.approx(want)
        blocks.unpersist()


def _exchanges(node):
    """How often rows are shuffled in a plan, not counting how its kept tables were made."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    below = node.children()
    return (node.nodeName() == "Exchange") + sum(_exchanges(below.apply(i)) for i in range(below.size()))


def test_a_round_moves_no_edges(spark):
    blocks = EdgeBlocks(Graph.from_edges(spark.range(500).selectExpr("id src", "id * 7 % 500 dst")))
    blocks.start(1.0).collect()
    first, second = (_exchanges(blocks.after(blocks.start(1.0), _rule, n)._jdf.queryExecution().executedPlan()) for n in (2, 3))
    assert second - first == 1  # the sums, not the blocks
    blocks.unpersist()


def test_a_hub_that_only_sends_has_its_values(spark):
    edges = spark.createDataFrame([(v, 100) for v in range(8) for _ in range(20)], "src long, dst long")
    assert {r["id"]: r["rank"] for r in pagerank(Graph.from_edges(edges), 3, partitions=30).collect()} == pytest.approx(dict.fromkeys(range(8), 0.15) | {100: 0.15 + 0.85 * 8 * 0.15})


def test_endpoints_that_are_no_vertices_get_no_rank(spark):
    graph = Graph(spark.createDataFrame([(1,), (2,)], "id long"), spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long"))
    assert {r["id"] for r in pagerank(graph, iterations=2).collect()} == {1, 2}

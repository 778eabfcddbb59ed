"""Graph operators on small graphs built in the test, checked against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests import brute
from weftgraph.operators.graph import Graph, edges_from_pairs, symmetrize
from weftgraph.operators.layout import build_layout
from weftgraph.operators.messages import propagate
from weftgraph.operators.pagerank import pagerank, pagerank_until_converged
from weftgraph.operators.paths import (
    NegativeCycleError,
    k_hop_neighborhood,
    landmark_distances,
    landmark_map,
    multi_source_distances,
    shortest_paths,
    transitive_closure,
)

PAIRS = [(1, 2), (1, 5), (2, 3), (2, 5), (3, 4), (4, 5), (4, 6)]


def _ranks(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def test_landmarks_golden_symmetric(spark):
    g = Graph.from_edges(symmetrize(edges_from_pairs(spark, PAIRS)))
    got = {r["id"]: r["hops"] for r in landmark_map(g, landmark_distances(g, [1, 4])).collect()}
    assert got == {1: {1: 0, 4: 2}, 2: {1: 1, 4: 2}, 3: {1: 2, 4: 1}, 4: {1: 2, 4: 0}, 5: {1: 1, 4: 1}, 6: {1: 3, 4: 1}}


def test_landmarks_follow_edge_direction(spark):
    g = Graph.from_edges(edges_from_pairs(spark, PAIRS))
    got = {r["id"]: r["hops"] for r in landmark_map(g, landmark_distances(g, [1, 4])).collect()}
    assert got == {1: {1: 0, 4: 3}, 2: {4: 2}, 3: {4: 1}, 4: {4: 0}, 5: {}, 6: {}}


@pytest.mark.parametrize(
    "edges,kw,want",
    [
        ("sym", {}, [0.817192, 1.184051, 0.840513, 1.267744, 1.185703, 0.507123]),
        ("sym", {"iterations": 5}, [0.522770, 0.745450, 0.541789, 0.830259, 0.739987, 0.356847]),
        ("sym", {"initial_rank": 1.0}, [0.845415, 1.225885, 0.869310, 1.309159, 1.228629, 0.521602]),
        ("dir", {}, [0.150000, 0.213750, 0.240844, 0.354717, 0.455349, 0.300755]),
    ],
)
def test_pagerank_fixed_values(spark, edges, kw, want):
    e = edges_from_pairs(spark, PAIRS)
    if edges == "sym":
        e = symmetrize(e)
    got = _ranks(pagerank(Graph.from_edges(e), **kw))
    assert [round(got[v] + 1e-10, 6) for v in range(1, 7)] == want


def test_pagerank_until_converged_values(spark):
    g = Graph.from_edges(symmetrize(edges_from_pairs(spark, PAIRS)))
    got = _ranks(pagerank_until_converged(g, tol=1e-4))
    assert [round(got[v] + 1e-10, 6) for v in range(1, 7)] == [0.844879, 1.225551, 0.868069, 1.309017, 1.227090, 0.520866]


def test_pagerank_rank_sum_formula(spark):
    g = Graph.from_edges(symmetrize(edges_from_pairs(spark, PAIRS)))
    total = sum(_ranks(pagerank(g)).values())
    assert total == pytest.approx(6 * (1 - 0.85**21), rel=1e-12)


def test_repeated_ids_and_no_edges(spark):
    v = spark.createDataFrame([(0, 0), (1, 1), (1, 2), (2, 3), (2, 3), (2, 3)], "id long, attr long")
    e = spark.createDataFrame([], "src long, dst long")
    g = Graph.build(v, e)
    assert sorted(tuple(r) for r in g.vertices.collect()) == [(0, 0), (1, 1), (2, 3)]
    assert _ranks(pagerank(g)) == {0: 0.15, 1: 0.15, 2: 0.15}


def _star_edges(spark, seed=3):
    # a hub (vertex 0) with most of the edges, plus a random sparse rest
    rnd = random.Random(seed)
    rows = [(0, d) for d in range(1, 300)] + [(0, 7)] * 5
    rows += [(rnd.randrange(1, 60), rnd.randrange(0, 60)) for _ in range(200)]
    return rows


def test_hub_is_split_and_pagerank_matches_python(spark):
    rows = _star_edges(spark)
    e = spark.createDataFrame(rows, "src long, dst long")
    layout = build_layout(e, "src", "dst", partitions=8)
    assert layout.split.count() == 1
    assert layout.kept.select("_salt").distinct().count() > 1
    g = Graph.from_edges(e)
    want = brute.pagerank({v for r in rows for v in r}, rows)
    for parts in (1, 8):
        got = _ranks(pagerank(g, partitions=parts))
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_shortest_paths_fixture(spark):
    rows = [(1, 2, 1), (1, 3, 1), (2, 4, 2), (3, 4, 2), (1, 4, 9), (4, 5, 1), (1, 5, 4), (5, 6, 0), (5, 6, 7),
            (6, 6, 1), (7, 1, 1), (6, 9, 2)]
    e = spark.createDataFrame(rows, "src long, dst long, weight long")
    v = spark.createDataFrame([(i, f"n{i}") for i in range(1, 9)], "id long, name string")
    got = {r["id"]: (r["dist"], r["path"]) for r in shortest_paths(Graph.build(v, e, {"name": ""}), 1).collect()}
    inf = float("inf")
    assert got == {1: (0.0, [1]), 2: (1.0, [1, 2]), 3: (1.0, [1, 3]), 4: (3.0, [1, 2, 4]), 5: (4.0, [1, 5]),
                   6: (4.0, [1, 5, 6]), 7: (inf, []), 8: (inf, []), 9: (6.0, [1, 5, 6, 9])}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shortest_paths_random_against_python(spark, seed):
    rnd = random.Random(seed)
    n = 40
    rows = [(rnd.randrange(n), rnd.randrange(n), rnd.choice([None, 0, 1, 1, 2, 3, 5])) for _ in range(160)]
    rows += [(0, d, 1) for d in range(1, 12)]
    e = spark.createDataFrame(rows, "src long, dst long, weight long")
    g = Graph.from_edges(e)
    verts = {r[0] for r in rows} | {r[1] for r in rows}
    want = brute.shortest(verts, rows, 0)
    got = {r["id"]: (r["dist"], r["path"]) for r in shortest_paths(g, 0, partitions=4).collect()}
    assert got.keys() == verts
    for v in verts:
        if v in want:
            assert got[v] == (want[v][0], list(want[v][2]))
            # the route's weights add up to its distance
            p = got[v][1]
            ws = [min(w for s, d, w in rows if s == a and d == b and w is not None) for a, b in zip(p, p[1:])]
            assert sum(ws) == got[v][0]
        else:
            assert got[v] == (float("inf"), [])


def test_negative_cycle_fails(spark):
    e = spark.createDataFrame([(1, 2, 1), (2, 3, -2), (3, 2, 1), (3, 4, 1)], "src long, dst long, weight long")
    with pytest.raises(NegativeCycleError):
        shortest_paths(Graph.from_edges(e), 1, allow_negative=True).collect()


def test_negative_weights_without_cycle(spark):
    rows = [(1, 2, 4), (1, 3, 1), (3, 2, -2), (2, 4, 1)]
    e = spark.createDataFrame(rows, "src long, dst long, weight long")
    got = {r["id"]: (r["dist"], r["path"]) for r in shortest_paths(Graph.from_edges(e), 1, allow_negative=True).collect()}
    assert got == {1: (0.0, [1]), 2: (-1.0, [1, 3, 2]), 3: (1.0, [1, 3]), 4: (0.0, [1, 3, 2, 4])}


def test_source_not_a_vertex(spark):
    e = spark.createDataFrame([(1, 2, 1)], "src long, dst long, weight long")
    got = shortest_paths(Graph.from_edges(e), 99).collect()
    assert sorted((r["id"], r["dist"], r["path"]) for r in got) == [(1, float("inf"), []), (2, float("inf"), [])]


def test_unweighted_hops_and_multi_source(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(30), rnd.randrange(30)) for _ in range(90)]
    g = Graph.from_edges(edges_from_pairs(spark, pairs))
    got = {(r["source"], r["id"]): r["hops"] for r in multi_source_distances(g, [0, 3], weight=None).collect()}
    want = {(s, v): h for s in (0, 3) if s in {x for p in pairs for x in p} for v, h in brute.hops_from(pairs, s).items()}
    assert got == want
    k2 = {r["id"]: r["hops"] for r in k_hop_neighborhood(g, 0, 2).collect()}
    assert k2 == {v: h for v, h in brute.hops_from(pairs, 0).items() if h <= 2}


def test_transitive_closure_against_python(spark):
    rnd = random.Random(9)
    pairs = [(rnd.randrange(25), rnd.randrange(25)) for _ in range(40)] + [(3, 3)]
    got = {(r["src"], r["dst"]) for r in transitive_closure(edges_from_pairs(spark, pairs)).collect()}
    assert got == brute.closure(pairs)


def test_message_passing_equals_shortest_distances(spark):
    rnd = random.Random(4)
    rows = [(rnd.randrange(30), rnd.randrange(30), rnd.randrange(0, 5)) for _ in range(120)]
    e = spark.createDataFrame(rows, "src long, dst long, weight long")
    g = Graph.from_edges(e)
    inf = F.lit(float("inf"))
    v = g.vertices.select("id", F.struct(F.when(F.col("id") == 0, 0.0).otherwise(inf).alias("dist")).alias("state"))
    out = propagate(
        v, g.edges, inf,
        lambda s, m: F.struct(F.least(s["dist"], m).alias("dist")),
        lambda src, edge, dst: F.when(src["state"]["dist"] + edge["weight"] < dst["state"]["dist"],
                                      src["state"]["dist"] + edge["weight"]),
        F.min,
    )
    got = {r["id"]: r["dist"] for r in out.select("id", "state.dist").collect()}
    want = {r["id"]: r["dist"] for r in shortest_paths(g, 0, with_path=False).collect()}
    assert got == want


def test_degrees_and_triplets(spark):
    v = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (5, "e")], "id long, name string")
    e = spark.createDataFrame([(1, 2, 1), (1, 2, 1), (2, 3, None), (3, 3, 4)], "src long, dst long, weight long")
    g = Graph.build(v, e, {"name": ""})
    assert sorted(tuple(r) for r in g.vertices.collect()) == [(1, "a"), (2, "b"), (3, ""), (5, "e")]
    assert sorted(tuple(r) for r in g.out_degrees().collect()) == [(1, 2), (2, 1), (3, 1), (5, 0)]
    assert sorted(tuple(r) for r in g.in_degrees().collect()) == [(1, 0), (2, 2), (3, 2), (5, 0)]
    t = g.triplets().select("src.name", "edge.weight", "dst.name").collect()
    assert sorted(tuple(r) for r in t) == sorted([("a", 1, "b"), ("a", 1, "b"), ("b", None, ""), ("", 4, "")])
    assert symmetrize(e).count() == 8


def test_aggregate_messages_and_vertex_updates(spark):
    from weftgraph.operators.messages import aggregate_messages

    v = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "id long, x double")
    e = spark.createDataFrame([(1, 2, 10), (3, 2, 20), (1, 3, 5), (2, 2, 1)], "src long, dst long, weight long")
    g = Graph(v, e)
    sums = aggregate_messages(g, lambda s, ed, d: s["x"] * ed["weight"], F.sum)
    assert sorted(tuple(r) for r in sums.collect()) == [(2, 72.0), (3, 5.0)]
    least = aggregate_messages(g, lambda s, ed, d: F.when(s["x"] < d["x"], ed["weight"]), F.min)
    assert sorted(tuple(r) for r in least.collect()) == [(2, 10), (3, 5)]
    g2 = g.join_vertices(sums.withColumnRenamed("msg", "m"), x=F.col("x") + F.col("m"))
    assert sorted(tuple(r) for r in g2.vertices.collect()) == [(1, 1.0), (2, 74.0), (3, 8.0)]
    g3 = g.map_vertices(x=F.col("x") * 2).map_edges(weight=F.col("weight").cast("double"))
    assert sorted(r["x"] for r in g3.vertices.collect()) == [2.0, 4.0, 6.0]
    assert dict(g3.edges.dtypes)["weight"] == "double"


def test_file_readers(spark, tmp_path):
    from weftgraph.sources.text import read_edge_list, read_edges, read_vertices

    (tmp_path / "v.txt").write_text("Ada Example\t17\nBo\t42\nbad\n")
    (tmp_path / "u.txt").write_text("17,ada,Ada Example\n42,\nx,y\n")
    (tmp_path / "e.txt").write_text("17\t42\t3\n17\t42\n")
    (tmp_path / "f.txt").write_text("# comment\n17 42\n42\t17\n\n")
    v, bad = read_vertices(spark, str(tmp_path / "v.txt"))
    assert sorted(tuple(r) for r in v.collect()) == [(17, "Ada Example"), (42, "Bo")] and bad.count() == 1
    u, _ = read_vertices(spark, str(tmp_path / "u.txt"), sep=",", id_field=0, name_field=1)
    assert sorted(tuple(r) for r in u.collect()) == [(17, "ada"), (42, "")]
    w, _ = read_edges(spark, str(tmp_path / "e.txt"))
    assert [tuple(r) for r in w.collect()] == [(17, 42, 3)]
    z, _ = read_edges(spark, str(tmp_path / "e.txt"), weight_field=None)
    assert sorted(tuple(r) for r in z.collect()) == [(17, 42, 0), (17, 42, 0)]
    g = read_edge_list(spark, str(tmp_path / "f.txt"))
    assert sorted(tuple(r) for r in g.vertices.collect()) == [(17, 1), (42, 1)]

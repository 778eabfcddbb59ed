"""Streams with restarts, edges in buckets, and graphs as JSON."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_resume_and_streams import _drop_last_commit, _split_table
from weftgraph.operators.graph import Graph
from weftgraph.plans import files
from weftgraph.plans.common import coauthor_edges
from weftgraph.sources.adjacency import adjacency_lines, parse_adjacency_lines
from weftgraph.sources.buckets import store_by_source, stored_by_source
from weftgraph.sources.tables import read_table
from weftgraph.streaming import upkeep


def _replayed(start, out):
    start().awaitTermination()
    _drop_last_commit(out)
    start().awaitTermination()


def test_groups_split_and_join(spark):
    groups = spark.createDataFrame([(v, 1) for v in (1, 2, 3, 4)] + [(5, 5), (6, 5)], "node long, root long")
    edges = spark.createDataFrame([(1, 2), (4, 3), (5, 6), (6, 9), (2, 1)], "src long, dst long")
    changes = spark.createDataFrame([(2, 3, "delete"), (1, 2, "delete"), (6, 9, "upsert")], "src long, dst long, op string")
    assert {tuple(r) for r in upkeep.regrouped(groups, edges, changes).collect()} == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 5), (9, 5)}


def test_hours_add_up_through_a_replay(spark, tmp_path):
    log, out = read_table(spark, data_dir("sf0.001"), "edge_updates"), str(tmp_path / "out")
    _split_table(spark, log.orderBy(F.rand(6)), str(tmp_path / "in"), 3)
    _replayed(lambda: upkeep.start_changes_per_hour(spark, str(tmp_path / "in"), out, files_per_trigger=1), out)
    once = log.dropDuplicates(["update_id"]).withColumn("hour", F.date_trunc("hour", "updated_at"))
    late = F.col("ingested_at") > F.col("hour") + F.expr("interval 2 hours")
    want = once.groupBy("hour").agg(F.count_if(~late), F.count_if(late))
    assert {tuple(r) for r in upkeep.changes_per_hour_result(spark, out).collect()} == {tuple(r) for r in want.collect()}
    assert spark.read.parquet(f"{out}/late").count() == once.where(late).count()


def test_stored_edges_stay_in_place(spark, tmp_path):
    edges, path = coauthor_edges(spark, data_dir("sf0.001")), str(tmp_path / "edges")
    for _ in range(2):
        store_by_source(edges, path, 8)
    later = stored_by_source(spark.newSession(), path, 8)
    assert sorted(map(repr, later.collect())) == sorted(map(repr, edges.collect()))
    ranks = later.sparkSession.range(10**9).toDF("src")
    plan = later.join(ranks.hint("merge"), "src")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_graph_survives_json(spark):
    # Names made up for the test.
    names = [(1, 'Ann "A" Lee\nJr.'), (2, ""), (3, "Łucja  Ö\r"), (4, " tab\t ")]
    rows = [(1, 2, None), (1, 2, None), (1, 1, 5), (3, 1, 0)] + [(2, v % 4 + 1, v) for v in range(2500)]
    graph = Graph.build(spark.createDataFrame(names, "id long, name string"), spark.createDataFrame(rows, "src long, dst long, weight long"), {"name": ""})
    lines = adjacency_lines(graph)
    assert lines.count() > 4
    bad = ["", "[]", "{}", '{"id": "x", "name": "", "edges": []}', "no json"]
    found, aside = parse_adjacency_lines(lines.union(spark.createDataFrame([(b,) for b in bad], "line string")))
    known = dict(names)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((s, known[s], d, w)) for s, d, w in rows + [(4, None, None)])
    assert sorted(r["line"] for r in aside.collect()) == sorted(bad)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_names_are_corrected(spark, scale, tmp_path):
    folder = data_dir(scale)
    given = {}
    for r in read_table(spark, folder, "author_lines").collect():
        fields = r["line"].split("\t")
        number = fields[1].strip(" \t\r") if len(fields) > 1 else ""
        if number.lstrip("+-").isascii() and number.lstrip("+-").isdigit() and fields[0].strip(" "):
            given[int(number)] = min(fields[0], given.get(int(number), fields[0]))
    old = {}
    for r in read_table(spark, folder, "authors").where("name is not null").collect():
        old[r["author_id"]] = min(r["name"], old.get(r["author_id"], r["name"]))
    found = files.corrected_author_names(spark, folder, str(tmp_path)).collect()
    for r in found:
        before = old.get(r["author_id"], "")
        name = given.get(r["author_id"], before)
        assert (r["name"], r["corrected"]) == (name, name != before)
    unknown = {r["id"] for r in spark.read.parquet(os.path.join(tmp_path, "unknown_ids")).collect()}
    assert not unknown & {r["author_id"] for r in found}

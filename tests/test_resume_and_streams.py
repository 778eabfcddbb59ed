"""Stopped jobs resume from saved rounds; restarted streams neither lose nor double-count."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from weftgraph.operators import rounds
from weftgraph.operators.graph import Graph, edges_from_pairs
from weftgraph.operators.pagerank import pagerank
from weftgraph.operators.paths import shortest_paths
from weftgraph.operators.text import line_counts
from weftgraph.sources.text import parse_follower_lines
from weftgraph.streaming import jobs


class Stop(Exception):
    pass


def _stop_on_save(monkeypatch, nth):
    real = rounds.RoundStore.save
    calls = {"n": 0}

    def save(self, k, tables, keep=2):
        calls["n"] += 1
        if calls["n"] == nth:
            raise Stop(f"stopped before saving round {k}")
        return real(self, k, tables, keep)

    monkeypatch.setattr(rounds.RoundStore, "save", save)


def test_pagerank_resumes_from_saved_round(spark, tmp_path, monkeypatch):
    rnd = random.Random(2)
    g = Graph.from_edges(edges_from_pairs(spark, [(rnd.randrange(40), rnd.randrange(40)) for _ in range(150)]))
    want = {r["id"]: r["rank"] for r in pagerank(g).collect()}
    state = str(tmp_path / "state")
    _stop_on_save(monkeypatch, 2)
    with pytest.raises(Stop):
        pagerank(g, state_dir=state, save_every=5)
    monkeypatch.undo()
    assert rounds.RoundStore(spark, state, f"pagerank reset=0.15 initial=0.15 {rounds.edge_identity(g.edges)}").latest() == 5
    got = {r["id"]: r["rank"] for r in pagerank(g, state_dir=state, save_every=5).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)


def test_shortest_paths_resume_from_saved_round(spark, tmp_path, monkeypatch):
    # a long chain with shortcuts, so the loop runs for many rounds
    rows = [(i, i + 1, 1) for i in range(14)] + [(0, 5, 7), (3, 9, 10), (2, 4, 2)]
    g = Graph.from_edges(spark.createDataFrame(rows, "src long, dst long, weight long"))
    want = sorted(tuple(r) for r in shortest_paths(g, 0).collect())
    state = str(tmp_path / "paths")
    _stop_on_save(monkeypatch, 2)
    with pytest.raises(Stop):
        shortest_paths(g, 0, state_dir=state)
    monkeypatch.undo()
    got = sorted(tuple(r) for r in shortest_paths(g, 0, state_dir=state).collect())
    assert got == want


def test_saved_rounds_of_other_parameters_are_refused(spark, tmp_path):
    g = Graph.from_edges(edges_from_pairs(spark, [(1, 2), (2, 1)]))
    state = str(tmp_path / "s")
    pagerank(g, iterations=5, state_dir=state).collect()
    with pytest.raises(ValueError):
        pagerank(g, iterations=5, reset=0.2, state_dir=state).collect()


def _split_table(spark, df, folder, parts, only=None):
    """Write the rows as ``parts`` Parquet files (all, or the chosen indexes)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([r.asDict() for r in df.collect()])
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        if only is not None and i not in only:
            continue
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p, coerce_timestamps="us")
        paths.append(p)
    return paths


def _drop_last_commit(out_dir):
    commits = os.path.join(out_dir, "_progress", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_line_count_stream_restarts_exactly_once(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "doc_lines.parquet"))
    src = tmp_path / "in"
    _split_table(spark, lines, str(src), 4, only={0, 1})
    out = str(tmp_path / "out")
    jobs.start_line_counts(spark, str(src), out, files_per_trigger=1).awaitTermination()
    _split_table(spark, lines, str(src), 4, only={2, 3})
    jobs.start_line_counts(spark, str(src), out, files_per_trigger=1).awaitTermination()
    want = line_counts(lines).first().asDict()
    assert jobs.line_counts_result(spark, out).first().asDict() == want
    # a batch whose commit was lost is replayed on restart, and still counted once
    _drop_last_commit(out)
    jobs.start_line_counts(spark, str(src), out, files_per_trigger=1).awaitTermination()
    assert jobs.line_counts_result(spark, out).first().asDict() == want


def test_follower_in_degree_stream_restarts(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "follower_lines.parquet"))
    src = tmp_path / "in"
    paths = _split_table(spark, lines, str(src), 3)
    out = str(tmp_path / "out")
    jobs.start_follower_in_degrees(spark, str(src), out, files_per_trigger=1).awaitTermination()
    _drop_last_commit(out)
    jobs.start_follower_in_degrees(spark, str(src), out, files_per_trigger=1).awaitTermination()
    rows, _ = parse_follower_lines(lines)
    want = sorted(tuple(r) for r in rows.groupBy("dst").count().collect())
    got = sorted(tuple(r) for r in jobs.follower_in_degrees_result(spark, out).collect())
    assert got == want
    assert len(paths) == 3


def test_edge_file_stream_ingest(spark, tmp_path):
    from weftgraph.sources.text import parse_edge_lines

    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "coauthor_lines.parquet"))
    src = tmp_path / "in"
    _split_table(spark, lines, str(src), 3)
    out = str(tmp_path / "out")
    jobs.start_edge_file_ingest(spark, str(src), out, files_per_trigger=1).awaitTermination()
    _drop_last_commit(out)
    jobs.start_edge_file_ingest(spark, str(src), out, files_per_trigger=1).awaitTermination()
    rows, _ = parse_edge_lines(lines)
    assert sorted(tuple(r) for r in jobs.edge_file_result(spark, out).collect()) == sorted(tuple(r) for r in rows.collect())

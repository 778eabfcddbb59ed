"""Jobs compared with plain Python over the small tables, and safe resuming."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from weftgraph.functions.parsing import strict_long
from weftgraph.operators.graph import Graph
from weftgraph.operators.pagerank import pagerank
from weftgraph.plans import files
from weftgraph.plans.common import coauthor_edges
from weftgraph.session import run_dir


def test_degrees_survive_text_files(spark):
    folder = data_dir("sf0.001")
    rows, pairs = files.degrees_from_text_files(spark, folder).collect(), coauthor_edges(spark, folder).collect()
    assert sum(r["out_degree"] for r in rows) == sum(r["in_degree"] for r in rows) == len(pairs)
    assert {r["vertex_id"] for r in rows} == {v for p in pairs for v in (p["src"], p["dst"])}


def test_resumed_ranks_stop_at_the_round_asked_for(spark):
    one = Graph.from_edges(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "src long, dst long"))
    other = Graph.from_edges(spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long"))
    saved = run_dir(spark, "test")
    pagerank(one, 20, state_dir=saved).count()
    ranks = [{r["id"]: r["rank"] for r in pagerank(one, 5, state_dir=d).collect()} for d in (saved, None)]
    assert ranks[0] == pytest.approx(ranks[1])
    with pytest.raises(ValueError):
        pagerank(other, 20, state_dir=saved)


def test_integers_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("42",), ("42\r",), ("42\n",)], "t string")
    assert [r[0] for r in texts.select(strict_long(F.col("t"))).collect()] == [42, None, None]


def test_routes_from_files_leave_out_negative_edges(spark, tmp_path):
    # Made-up files: the negative self-loop and the negative edge are deliberate errors.
    edges = ["17\t5\t4", "5\t5\t-4", "5\t376\t3", "17\t376\t9", "17\t67123\t-1", "no edge"]
    for name, lines in {"coauthor_lines": edges, "author_lines": ["Ann\t17", "Bo\tx"]}.items():
        spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{tmp_path}/{name}.parquet")
    got = files.author_paths_from_files(spark, str(tmp_path), targets=(376, 67123, 376, 8), out_dir=f"{tmp_path}/out")
    assert {r["author_id"]: (r["dist"], r["path"]) for r in got.collect()} == {376: (7.0, [17, 5, 376]), 67123: (float("inf"), [])}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/negative_edges").collect()} == {(5, 5, -4), (17, 67123, -1)}

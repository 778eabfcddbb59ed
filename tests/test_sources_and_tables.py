"""Readers, the change log, reports and text counts on rows built in the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weftgraph.operators import reports
from weftgraph.operators.quality import asymmetric_pairs, edge_quality, repeated_ids
from weftgraph.operators.text import count_lines_containing, line_counts, lines_containing
from weftgraph.sources.text import (
    parse_author_lines,
    parse_edge_lines,
    parse_follower_lines,
    parse_user_lines,
    read_lines,
)


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_author_lines(spark):
    rows, bad = parse_author_lines(
        _lines(spark, ['"Open\t2', "\t3", "Plain\t4\textra", "Plain\tx", "Plain", "", " Pad \t 12 \r", "id\t9x"])
    )
    assert sorted(tuple(r) for r in rows.collect()) == [(2, '"Open'), (3, ""), (4, "Plain"), (12, " Pad ")]
    assert sorted(r["line"] for r in bad.collect()) == ["", "Plain", "Plain\tx", "id\t9x"]


def test_edge_lines(spark):
    rows, bad = parse_edge_lines(
        _lines(spark, ["1\t2\t3", "1\t2", "1\t2\t-4\tx", " 5 \t6\t7\r", "1 2 3", "a\t2\t3", "", "9\t9\t99999999999999999999"])
    )
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 2, -4), (1, 2, 3), (5, 6, 7)]
    assert bad.count() == 5


def test_follower_lines(spark):
    rows, bad = parse_follower_lines(
        _lines(spark, ["# note", "", "1   2", "  3\t4 extra", "5", "x 6", "7 7", "8 9 # trailing"])
    )
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 2, 1), (3, 4, 1), (7, 7, 1), (8, 9, 1)]
    assert sorted(r["line"] for r in bad.collect()) == ["5", "x 6"]


def test_user_lines(spark):
    rows, bad = parse_user_lines(_lines(spark, ["7,", "8", ' 9 ,"a,b",c', "x,y", "10,ann,Ann Example", "10,bo"]))
    assert sorted(tuple(r) for r in rows.collect()) == [(7, ""), (9, '"a'), (10, "ann"), (10, "bo")]
    assert bad.count() == 2


def test_read_lines_from_text(spark, tmp_path):
    p = tmp_path / "f.txt"
    p.write_text("banana\nApple\nbob\n\n")
    lines = read_lines(spark, str(p))
    assert line_counts(lines).first().asDict() == {"lines_with_a": 1, "lines_with_b": 2}
    assert [r["line"] for r in lines_containing(lines, "").collect()] == ["banana", "Apple", "bob", ""]


def test_count_many_needles(spark):
    lines = _lines(spark, ["the café", "thé", "abc", "abc", "ÁB"])
    got = {r["needle"]: r["lines"] for r in count_lines_containing(lines, ["a", "é", "the", "a", "zz"]).collect()}
    assert got == {"a": 3, "é": 2, "the": 1, "zz": 0}


def _log(spark):
    # a made-up change log: copies, invalid ops, ties and a late arrival
    t = dt.datetime
    rows = [
        (1, 1, 2, "upsert", 5, t(2024, 1, 1), t(2024, 1, 1)),
        (2, 1, 2, " Delete ", None, t(2024, 1, 2), t(2024, 1, 2)),
        (2, 1, 2, " Delete ", None, t(2024, 1, 2), t(2024, 1, 2)),
        (3, 1, 2, "UPSERT", 7, t(2024, 1, 2), t(2024, 1, 9)),
        (4, 2, 1, "upsert", None, t(2024, 1, 3), t(2024, 1, 3)),
        (5, 3, 4, "merge", 1, t(2024, 1, 3), t(2024, 1, 3)),
        (6, 3, 4, None, 1, t(2024, 1, 3), t(2024, 1, 3)),
        (7, 5, 6, "delete", None, t(2024, 1, 4), t(2024, 1, 4)),
    ]
    return spark.createDataFrame(
        rows, "update_id long, src long, dst long, op string, weight long, updated_at timestamp, ingested_at timestamp"
    )


def test_quality_checks(spark):
    v = spark.createDataFrame([(1, "a"), (1, "a"), (1, "A"), (2, None), (2, None)], "id long, name string")
    e = spark.createDataFrame(
        [(1, 2, 1), (1, 2, 1), (2, 1, 1), (1, 3, None), (1, 3, 2), (3, 3, 0), (4, 1, 2)], "src long, dst long, weight long"
    )
    rep = edge_quality(v.select("id"), e).first().asDict()
    assert rep == {"edges": 7, "self_loops": 1, "repeated_rows": 1, "parallel_pairs": 1, "null_weights": 1,
                   "zero_weights": 1, "dangling_ids": 2, "one_way_pairs": 2}
    assert sorted(tuple(r) for r in repeated_ids(v).collect()) == [(1, 3, 2), (2, 2, 0)]
    assert sorted(tuple(r) for r in asymmetric_pairs(e).collect()) == [(1, 2, 2, 1), (1, 3, 2, 0), (1, 4, 0, 1)]


def test_global_position_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), (F.col("id") % 97).cast("double").alias("rank")
    )
    pos = reports.global_position(df, [F.desc("rank"), F.asc("id")]).collect()
    got = sorted((r["position"], r["id"]) for r in pos)
    want = [(i + 1, x) for i, x in enumerate(sorted(range(5000), key=lambda x: (-(x % 97), x)))]
    assert got == want


def test_rank_report_lines(spark):
    rep = spark.createDataFrame([(1, 9, "ann", 2.5), (2, 4, None, 1.25), (3, 5, "bo", 1.0 / 3)],
                                "position int, id long, name string, rank double")
    lines = [r["line"] for r in reports.rank_report_lines(rep).orderBy("line_no").collect()]
    assert lines == ["max: 2.5 name: ann", "------", "(2.5,ann) ...", "(1.25,null) ...", "(0.3333333333333333,bo)"]
    empty = rep.limit(0)
    assert reports.rank_report_lines(empty).count() == 0


def test_top_k_and_above_fraction(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, 3.0), (4, 1.4), (5, 1.6)], "id long, rank double")
    top = reports.top_k(df, [F.desc("rank"), F.asc("id")], 3).collect()
    assert [(r["position"], r["id"]) for r in top] == [(1, 2), (2, 3), (3, 5)]
    kept = sorted(r["id"] for r in reports.above_fraction_of_max(df, "rank", 0.5).collect())
    assert kept == [2, 3, 5]


def test_top_vertex_and_sort(spark):
    df = spark.createDataFrame([(3, 2.0), (1, 2.0), (2, 0.5)], "id long, rank double")
    assert [tuple(r) for r in reports.top_vertex(df).collect()] == [(1, 2.0)]
    assert [r["id"] for r in reports.sort_by_rank(df).collect()] == [1, 3, 2]
    assert reports.top_vertex(df.limit(0)).count() == 0


def test_each_line_is_split_only_once(spark):
    for parse in (parse_author_lines, parse_edge_lines, parse_follower_lines, parse_user_lines):
        rows, _ = parse(_lines(spark, ["1\t2\t3"]))
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1

"""Shards against the rows they were made from, on small tables made up here."""

import random

import pytest

from weftgraph.llm.shards import into_shards

SCHEMA = "doc_id long, text string, shard string, size int"
_draw = random.Random(3)


def _placed(spark, rows, shards, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [(tuple(r["document"]), r["size"], r["shard"], r["slot"]) for r in into_shards(docs, shards, **options).collect()]
    assert sorted(map(repr, (f[0] for f in found))) == sorted(map(repr, rows))
    for number in {f[2] for f in found}:
        assert sorted(f[3] for f in found if f[2] == number) == list(range(sum(f[2] == number for f in found)))
    assert all(size == len((document[1] or "").encode()) + 16 for document, size, _, _ in found)
    return found


@pytest.mark.parametrize("part_bytes", [256 << 20, 5000])
def test_shards_are_near_equal_with_a_third_copies(spark, part_bytes):
    rows = [(i, "same page " * 20 if i % 3 == 0 else "é" * _draw.randrange(300), "x", 1) for i in range(900)]
    found = _placed(spark, rows, 7, part_bytes=part_bytes)
    sizes = [sum(f[1] for f in found if f[2] == number) for number in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(f[1] for f in found)
    # Copies lie side by side, so few shards hold them.
    assert len({f[2] for f in found if f[0][1].startswith("same")}) <= 5


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, None, None, None), (1, "", "a", 2), (1, "", "a", 2), (2, None, "b", 3), (3, "long " * 50_000, None, None)]
    found = _placed(spark, rows, 4)
    assert {f[2] for f in found} <= set(range(4))
    assert _placed(spark, [(5, "one", "c", 4)], 3)[0][3] == 0
    assert _placed(spark, [], 3) == []

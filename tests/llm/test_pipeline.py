"""The five stages on small rows made up here, with odd texts and clashing column names."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, topic string, n_tokens string, weight string, leaks string"
_rng = random.Random(3)
_vocabularies = {lang: ["".join(_rng.choices(letters, k=_rng.randint(2, 8))) for _ in range(300)] for lang, letters in (("aa", "aeioulmnrst"), ("bb", "bcdfghkpwyz"))}


def prose(lang, n=120):
    return " ".join(_rng.choices(_vocabularies[lang], k=n))


ITEM = prose("aa", 40)
TWICE = prose("bb")
TEXTS = [(n, prose(lang), lang) for n, lang in enumerate(["aa", "bb"] * 30)] + [
    (100, TWICE, "bb"), (100, TWICE, "bb"), (101, TWICE + " " + _vocabularies["bb"][0], None), (102, f"{prose('aa', 60)} {ITEM}", "aa"),
    (103, None, "aa"), (104, "", None), (105, " 12 ½ ", "bb"), (None, prose("aa", 20_000), "aa"),
]


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, t, lang, "s" if i != 5 else None, f"topic {i}", f"tokens {i}", None, f"leaks {i}") for i, t, lang in TEXTS]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_decides_and_keeps_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {(r["doc_id"], r["text"]): (r["source"], r["topic"], r["n_tokens"], r["weight"], r["leaks"]) for r in docs.collect()}
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        rows = docs.collect()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert all(given[r["doc_id"], r["text"]] == (r["source"], r["topic"], r["n_tokens"], r["weight"], r["leaks"]) for r in rows)
        kept.append({r["doc_id"] for r in rows})
    everything = {i for i, _, _ in TEXTS}
    assert everything - kept[0] == {103, 104, 105}
    assert len(kept[0] - kept[1]) == 1 and kept[0] - kept[1] < {100, 101}
    assert kept[1] - kept[2] == {102}
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == len(rows) and {r["doc_id"] for r in tokens} == kept[3]


def test_an_empty_table_comes_out_empty(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.collect() == []

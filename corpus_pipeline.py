"""From raw documents to a token file, in five stages.

Each stage takes all rows that the one before it kept. ``run`` applies them in
order and stores every stage's result in the shared folder. Columns that a
stage does not need pass through it unchanged, whatever their names, and an
empty table comes out empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm import language_id, raking, simhash, tiling
from weftgraph.llm.queries import MIXTURE, stored_tokens
from weftgraph.llm.storage import documents
from weftgraph.sources.tables import read_table, saved


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents far from every language; the prediction replaces the given language.

    Null texts and texts without a letter go.
    """
    model = language_id.fit_languages(docs)
    found = docs.withColumn("_found", language_id.identify(docs, model)).where("not _found.rejected")
    return found.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; of repeated rows one stays."""
    return simhash.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that leak benchmark items; texts without words leak none."""
    leaks = tiling.with_leaks(docs, read_table(spark, folder, "benchmark"), "_leaks")
    return leaks.where(F.size("_leaks") == 0).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw or repeat documents so that sources, languages and text forms come closer to equal shares."""
    drawn = raking.mixture(docs, MIXTURE, {"topic": raking.text_form(F.col("text"))}, "_mixture").where("_mixture.sampled")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_mixture.copies"))).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token file and list each document's place in it."""
    return stored_tokens(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("token output", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` of folder ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

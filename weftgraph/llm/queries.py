"""The operators applied to a folder of tables, one function (spark, folder) for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm import language_id, metric_tree, passages, personal_data, phrases, raking, shards, simhash, tiling, token_files, windows
from weftgraph.llm.storage import documents, id_remainder
from weftgraph.session import run_dir
from weftgraph.sources.tables import read_table

#: The mixture moves each marginal a little towards equal shares.
MIXTURE = {"source": 0.9, "lang": 0.9, "topic": 0.9}


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item's words in tiles, with the item."""
    return tiling.contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as one token file, read it back, and return each document's place and checksum."""
    return stored_tokens(documents(spark, folder))


def stored_tokens(docs: DataFrame) -> DataFrame:
    path = f"{run_dir(docs.sparkSession, 'tokens')}/file"
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(docs.sparkSession, path).withColumnRenamed("key", "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the least document id of its group."""
    return simhash.near_duplicates(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a third of the documents is held out from learning."""
    docs = documents(spark, folder)
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = language_id.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight, chance and copies in a mixture raked over source, language and text form."""
    form = raking.text_form(F.col("text"))
    mixed = raking.mixture(documents(spark, folder), MIXTURE, {"topic": form})
    return mixed.select("doc_id", "source", "lang", form.alias("topic"), "mixture.*")


def repeated_windows_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word count and digest after removal of 13-word windows seen in earlier documents."""
    return windows.without_repeats(documents(spark, folder))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's count of addresses, cards and phone numbers, and the places to redact."""
    return personal_data.find(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of greatest inner product for every twentieth vector, among all others."""
    return metric_tree.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size and digest after removal of all 400-byte strings that occur more than once."""
    return passages.without_repeats(documents(spark, folder))


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes: each one's size, checksum, shard and slot."""
    placed = shards.into_shards(documents(spark, folder), 40)
    checksum = F.crc32(F.coalesce("document.text", F.lit("")).cast("binary")).alias("text_crc32")
    return placed.select(
        "document.doc_id", "size", checksum, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to four words, with the counts behind their scores."""
    found = phrases.collocations(documents(spark, folder), F.coalesce("lang", F.lit("und")))
    return found.withColumnRenamed("group", "lang").withColumn("rank", F.col("rank").cast("long"))

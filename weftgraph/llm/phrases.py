"""Phrases that occur more often than their words would suggest, by dynamic itemset counting.

The corpus is cut into a few stretches that are scanned in turn, round and
round. Single words are counted from the first scan. A longer phrase is counted
from the scan after both of its subphrases (without its last word, and without
its first) have reached the threshold, and for one full cycle, so every stretch
counts once. The lengths thus overlap instead of taking a pass each, and a phrase
that is rarer than the threshold in any part is never counted at all.

Tasks know the frequent subphrases from a bit table of fixed size. A false hit in
it only means that a phrase is counted in vain. Phrases are told apart by 64-bit
hashes while counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.llm.blocks import BLOCK_BYTES, mixed, word_hashes
from weftgraph.sources.tables import saved, temporary

#: ASCII capitals in lower case; each character that ends a piece of text becomes a line break, a tab a blank.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
#: Text that is hashed together, unless a single piece is longer.
_STRETCH = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bits in one row of a bit table.
_ROW_BITS = 32768


def _stretches(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Texts joined up to about ``_STRETCH`` bytes, with the end and the group of each part."""
    parts, ends, groups, size = [], [], [], 0
    for batch in rows:
        for text, group in zip(batch.column("text"), batch.column("group_hash").to_pylist()):
            plain, at = text.as_py().translate(_PLAIN), 0
            while at < len(plain) or not at:
                cut = len(plain)
                if cut - at > _STRETCH:  # phrases never cross a line break
                    cut = plain.rfind(b"\n", at, at + _STRETCH) + 1 or plain.find(b"\n", at + _STRETCH) + 1 or cut
                parts.append(plain[at:cut])
                size += cut - at + 1
                ends.append(size)
                groups.append(group)
                at = max(cut, 1)
                if size >= _STRETCH:
                    yield b"\n".join(parts), np.array(ends), np.array(groups, np.int64)
                    parts, ends, groups, size = [], [], [], 0
    if parts:
        yield b"\n".join(parts), np.array(ends), np.array(groups, np.int64)


def _phrases(data: bytes, ends: np.ndarray, groups: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Word starts and, for each length, the hash at every word and whether a phrase of that length starts there."""
    hashes, starts = word_hashes(data)
    piece = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)
    owner = groups.view(np.uint64)[np.searchsorted(ends, starts, "right")]
    keys, whole = [mixed(hashes ^ owner)], [np.ones(len(starts), bool)]
    for length in range(2, longest + 1):
        count = max(0, len(starts) - length + 1)
        keys.append(mixed(keys[-1][:count] * _STEP + hashes[length - 1 :]))
        whole.append(piece[:count] == piece[length - 1 :])
    return starts, keys, whole


def _held(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys & np.uint64(8 * len(table) - 1)
    return (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bit_table(keys: DataFrame, bits: int) -> np.ndarray:
    """The bits of all ``keys(phrase)``, the table being ``bits`` long."""
    place = F.col("phrase").bitwiseAND(F.lit(bits - 1))
    rows = keys.groupBy(F.floor(place / _ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(place % _ROW_BITS).alias("bits")).collect()
    table = np.zeros(bits // 8, np.uint8)
    for row in rows:
        at = row["row"] * _ROW_BITS // 8
        table[at : at + _ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def _counting(step: int, cycle: int, longest: int, frequent: Callable[[int], np.ndarray | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count, in one scan, the phrases that started within the last cycle."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, complete = frequent(step - 1), frequent(step - cycle - 1)
        for data, ends, groups in _stretches(rows):
            starts, keys, whole = _phrases(data, ends, groups, longest)
            # A group's words are counted under its own hash, as a phrase of no words.
            active = {0: groups[np.searchsorted(ends, starts, "right")], 1: keys[0]} if step < cycle else {}
            for length in range(2, longest + 1) if now is not None else ():
                count = len(keys[length - 1])
                known = _held(now, keys[length - 2])
                chosen = whole[length - 1] & known[:count] & known[1 : count + 1]
                if complete is not None:
                    old = _held(complete, keys[length - 2])
                    chosen &= ~(old[:count] & old[1 : count + 1])
                active[length] = keys[length - 1][chosen]
            for words, hashes in active.items():
                found, times = np.unique(hashes, return_counts=True)
                columns = [pa.array(np.full(len(found), words, np.int8)), pa.array(found.view(np.int64)), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["words", "phrase", "n"])

    return count


def _spelling(longest: int, frequent: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text of each phrase that the bit table holds, once for each stretch."""

    def spell(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent()
        for data, ends, groups in _stretches(rows):
            starts, keys, whole = _phrases(data, ends, groups, longest)
            for length, (hashes, valid) in enumerate(zip(keys, whole), 1):
                at = np.flatnonzero(valid & _held(table, hashes))
                found, first = np.unique(hashes[at], return_index=True)
                at = at[first]
                # A phrase ends where the next word starts, but for blanks.
                after = np.append(starts, len(data))[at + length]
                words = [b" ".join(data[a:e].split()[:length]) for a, e in zip(starts[at].tolist(), after.tolist())]
                texts = pa.array([w.decode("utf-8", "replace") for w in words], pa.string())
                owner = groups[np.searchsorted(ends, starts[at], "right")] if len(at) else groups[:0]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(owner), texts], ["hash", "group_hash", "phrase"])

    return spell


def frequent_phrases(docs: DataFrame, group: Column, text: str = "text", longest: int = 4, threshold: int = 30, cycle: int = 4) -> DataFrame:
    """(group, phrase, words, n) of all phrases that occur ``threshold`` times in a group.

    One more row for each group, with a null phrase of 0 words, counts all its
    words. ``cycle`` is the number of stretches. Each scan reads one of them;
    scanning ends when every phrase has been counted for a full cycle.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    files = cycle * max(spark.sparkContext.defaultParallelism, -(-size // (cycle * BLOCK_BYTES)))
    rows = docs.select(group.alias("group"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("group_hash", F.xxhash64("group")).repartition(files).withColumn("stretch", F.spark_partition_id() % cycle)
    bits = min(1 << 27, max(_ROW_BITS, 1 << (size // 32).bit_length()))
    with temporary(rows, "stretches", "stretch") as stretches, ExitStack() as last:
        tables, reached, counts, step = {}, [], None, 0
        while step <= cycle or reached[step - 1] != reached[step - cycle - 1]:
            scan = _counting(step, cycle, longest, lambda at, tables=tables: tables[at].value if at in tables else None)
            new = stretches.where(F.col("stretch") == step % cycle).select("text", "group_hash").mapInArrow(scan, "words byte, phrase long, n long")
            new = new.groupBy("words", "phrase").agg(F.sum("n").alias("n")).withColumn("since", F.lit(step))
            if counts is not None:
                # What was first seen a cycle ago is complete, and of no use if it is rare.
                old = counts.where((F.col("n") >= threshold) | (F.col("since") > step - cycle))
                new = old.union(new).groupBy("words", "phrase").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
            following = ExitStack()
            counts = following.enter_context(temporary(new, "phrase-counts"))
            last.close()
            last.push(following)
            frequent = counts.where(F.col("n") >= threshold)
            parts = frequent.where(F.col("words").between(1, longest - 1))
            reached.append(parts.count())
            tables = {at: table for at, table in tables.items() if at >= step - cycle}
            tables[step] = spark.sparkContext.broadcast(_bit_table(parts, bits))
            step += 1

        # Most phrases occur in the first stretch; the others only look for what is still missing.
        missing, spelt = frequent.where("words > 0").select("phrase"), []
        for part in range(cycle):
            table = spark.sparkContext.broadcast(_bit_table(missing, bits))
            texts = stretches.where(F.col("stretch") == part).select("text", "group_hash")
            texts = texts.mapInArrow(_spelling(longest, lambda table=table: table.value), "hash long, group_hash long, phrase string")
            texts = texts.groupBy("hash").agg(F.min("group_hash").alias("group_hash"), F.min("phrase").alias("phrase"))
            spelt.append(saved(texts.join(missing.toDF("hash"), "hash", "left_semi"), "phrase-texts"))
            missing = saved(missing.join(spelt[-1].select("hash"), F.col("phrase") == F.col("hash"), "left_anti"), "missing")
            table.unpersist()
        groups = stretches.groupBy("group_hash").agg(F.first("group").alias("group"))
        whole = groups.select(F.col("group_hash").alias("hash"), "group_hash", F.lit(None).cast("string").alias("phrase"))
        found = frequent.select("words", F.col("phrase").alias("hash"), "n").join(reduce(DataFrame.union, spelt, whole), "hash")
        return saved(found.join(groups, "group_hash").select("group", "phrase", "words", "n"), "phrases")


def collocations(
    docs: DataFrame, group: Column, text: str = "text", longest: int = 4, threshold: int = 30, top: int = 2000, scale: int = 2_000_000,
) -> DataFrame:
    """Each group's ``top`` phrases as (group, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A to Z only) and split into pieces at line breaks and
    ``.,;:!?``; phrases of 2 to ``longest`` words lie within a piece. ``a`` counts
    a phrase, ``l`` and ``r`` its two sides at the cut where ``scale * a / (l + r)``,
    rounded down, is least. A phrase goes if at least 80 % of its occurrences may lie
    in one longer phrase. Null texts have no words and repeated rows count each
    time. A null group is a group; an empty table gives no rows.
    """
    found = frequent_phrases(docs, group, text, longest, threshold)
    phrases = found.where("words > 1").withColumn("parts", F.split("phrase", " "))

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("parts", first, length), " ")

    known = found.where("words > 0").select(F.col("group").alias("_group"), F.col("phrase").alias("_phrase"), F.col("n").alias("_n"))
    cuts = phrases.select("group", "phrase", "parts", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", part(F.lit(1), F.col("cut"))).withColumn("right", part(F.col("cut") + 1, F.size("parts")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known, F.col("group").eqNullSafe(F.col("_group")) & (F.col(side) == F.col("_phrase"))).withColumn(count, F.col("_n")).drop(*known.columns)
    score = F.expr(f"(cast({scale} as decimal(10, 0)) * cast(a as decimal(19, 0))) div cast(l + r as decimal(19, 0))")
    least = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")
    scored = cuts.groupBy("group", "phrase", "a").agg(least).select("group", "phrase", "a", "least.score", "least.l", "least.r")

    # Every phrase inside a longer one, with the count of the most frequent such.
    spans = [F.struct(F.lit(first).alias("first"), F.lit(length).alias("length")) for length in range(2, longest) for first in range(1, longest - length + 2)]
    inner = phrases.select("group", "parts", "n", F.explode(F.array(*spans)).alias("span")).where("span.length < size(parts) and span.first + span.length <= size(parts) + 1")
    inner = inner.groupBy(F.col("group").alias("_group"), part(F.col("span.first"), F.col("span.length")).alias("_phrase")).agg(F.max("n").alias("_n"))
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("phrase") == F.col("_phrase")) & (F.col("_n") * 5 >= F.col("a") * 4)
    kept = scored.join(inner, same, "left_anti")

    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", place).where(F.col("rank") <= top)
    words = found.where("words = 0").select(F.col("group").alias("_group"), F.col("n").alias("n"))
    return best.join(words, F.col("group").eqNullSafe(F.col("_group"))).select("group", "rank", "phrase", "a", "l", "r", "n", "score")

"""Near-duplicate groups by SimHash fingerprints and bit-sliced comparison.

Fingerprints that differ in few bits must agree in whole blocks of bits, so
candidates meet in buckets keyed by pairs of blocks. Inside a bucket the
fingerprints are stored as vertical bit planes: one pass over the planes adds
up the distances of many pairs at once in carry-save counters, and stops as
soon as every pair in the slab is over the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.operators.components import components
from weftgraph.sources.tables import saved

#: Fingerprints compared as one block; larger buckets are split into parts that meet pairwise.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(spans), 1 << 16):
        hashes = b"".join([digest(joined[a:b], seed) for a, b in spans[at : at + (1 << 16)]])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        full = len(bits) // 255 * 255
        votes += bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        votes += bits[full:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(spans)).view(">i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of each text as a long; null and wordless texts give zero."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j of fingerprints at most ``radius`` bits apart."""
    n = len(prints)
    lanes = -(-n // 64)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8)).reshape(n, 64)
    columns = np.zeros((64, lanes * 64), np.uint8)
    columns[:, :n] = bits.T
    planes = np.packbits(columns, axis=1).view(np.uint64)
    flips = (bits.astype(np.uint64) * np.uint64(0xFFFFFFFFFFFFFFFF)).T[:, :, None]
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius  # counters overflow exactly beyond the radius
    later = np.arange(lanes * 64)[None, :] > np.arange(n)[:, None]
    later[:, n:] = False
    dropped = ~np.packbits(later, axis=1).view(np.uint64)
    left, right = [], []
    for at in range(0, n, 256):
        over = dropped[at : at + 256].copy()
        counters = [np.full_like(over, np.uint64(0xFFFFFFFFFFFFFFFF) if start >> d & 1 else np.uint64(0)) for d in range(digits)]
        for plane in range(64):
            carry = planes[plane][None, :] ^ flips[plane, at : at + 256]
            for counter in counters:
                overflow = counter & carry
                counter ^= carry
                carry = overflow
            over |= carry
            if plane % 8 == 7 and (over == np.uint64(0xFFFFFFFFFFFFFFFF)).all():
                break
        else:
            i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1))
            left.append(i + at)
            right.append(j)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def local_groups(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least index in each index's group, for links between 0..n-1."""
    heads = np.arange(n)
    while True:
        before = heads.copy()
        low = np.minimum(heads[left], heads[right])
        np.minimum.at(heads, heads[left], low)
        np.minimum.at(heads, heads[right], low)
        heads = heads[heads]
        if (heads == before).all():
            return heads


def _stars(prints: np.ndarray, radius: int) -> pd.DataFrame:
    """For each fingerprint linked to a smaller-indexed group head, the pair (src, dst)."""
    heads = local_groups(len(prints), *close_pairs(prints, radius))
    linked = heads != np.arange(len(prints))
    return pd.DataFrame({"src": prints[linked], "dst": prints[heads[linked]]})


def linked_prints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs (src, dst) that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    Only as many pairs come out as keep every group connected. With
    ``max_distance + 2`` blocks of bits, two close fingerprints share at least
    two blocks unchanged, and so meet in the bucket of that pair of blocks.
    """
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(blocks, 2))]
    keyed = prints.select(
        "fp",
        F.explode(F.array(*[F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])).alias("k"),
    ).select("fp", "k.band", "k.bits")
    crowded = keyed.groupBy("band", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = keyed.join(crowded, ["band", "bits"]).select(
        "fp", "band", "bits", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")
    ).withColumn("own", F.pmod(F.xxhash64("fp"), "parts").cast("int"))
    met = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "fp", "band", "bits", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi")
    )
    group = ["band", "bits", "lo", "hi"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by group. Whole groups are packed into one block:
        # comparing rows of different groups as well only finds further true links.
        held = pd.DataFrame({c: [] for c in ["fp", *group]}, dtype="int64")
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            changes = np.flatnonzero((held[group].values[1:] != held[group].values[:-1]).any(axis=1)) + 1
            done = 0
            for start, end in zip(np.concatenate(([0], changes)), changes):
                if end - done > BLOCK and start > done:
                    yield _stars(np.unique(held["fp"].values[done:start]), max_distance)
                    done = start
            if len(changes) and changes[-1] > done:
                yield _stars(np.unique(held["fp"].values[done : changes[-1]]), max_distance)
                done = changes[-1]
            held = held.iloc[done:]
        if len(held):
            yield _stars(np.unique(held["fp"].values), max_distance)

    return met.repartition(*group).sortWithinPartitions(*group).mapInPandas(compare, "src long, dst long").distinct()


def group_prints(rows: DataFrame, member: Column, max_distance: int = 2) -> DataFrame:
    """For each distinct ``fp`` of ``rows``, the least ``member`` of its connected group.

    Returns (fp, head). Equal fingerprints are linked; a null member is never
    the least unless the group has no other.
    """
    prints = saved(rows.groupBy("fp").agg(F.min(member).alias("least")), "prints")
    roots = components(linked_prints(prints.select("fp"), max_distance))
    rooted = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    heads = rooted.groupBy("root").agg(F.min("least").alias("head"))
    return rooted.join(heads, "root").select("fp", "head")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row (key, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the least key that chains of links at ``max_distance``
    or fewer bits reach. Repeated rows each return; texts that are null, empty
    or without words share fingerprint zero; null keys keep their row.
    """
    rows = saved(docs.select(F.col(key).alias("key"), fingerprint_column(F.col(text), shingle).alias("fp")), "fingerprints")
    heads = group_prints(rows, F.col("key"), max_distance)
    return rows.join(heads, "fp").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("head").alias("component_id")
    )


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only one row of each near-duplicate group: that with the least key.

    Among repeated rows with the least key the first one stored stays.
    """
    row, order = "_simhash_row", "_simhash_fp"
    staged = saved(
        docs.withColumn(order, fingerprint_column(F.col(text), shingle)).withColumn(row, F.monotonically_increasing_id()), "deduplicated"
    )
    # Null keys sort after all others.
    member = F.struct(F.col(key).isNull().alias("absent"), F.col(key).alias("id"), F.col(row).alias("row"))
    heads = group_prints(staged.select(F.col(order).alias("fp"), row, key), member, max_distance)
    kept = heads.select(F.col("head.row").alias(row)).distinct()
    return staged.join(kept, row, "left_semi").select(*docs.columns)

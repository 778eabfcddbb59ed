"""Removal of repeated word windows.

Every window of ``width`` words has a Rabin-Karp hash. All distinct windows
are counted across the corpus; a window that an earlier document holds too is
repeated, and the words under overlapping repeated windows form the intervals
to remove. The document with the least key keeps its words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.blocks import by_bucket, in_blocks, mixed, texts_hashed
from weftgraph.llm.tiling import run_hashes


def _window_keys(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Hashes of all windows within texts, the text of each, and the word counts."""
    keys, owners, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], []
    for covered, hashes, counts in texts_hashed(texts):
        owner = np.repeat(np.arange(covered.start, covered.stop, dtype=np.int32), counts)
        runs = mixed(run_hashes(hashes, width))
        inside = owner[: len(runs)] == owner[width - 1 :] if len(runs) else np.zeros(0, bool)
        keys.append(runs[inside])
        owners.append(owner[: len(runs)][inside])
        sizes += counts.tolist()
    return np.concatenate(keys), np.concatenate(owners), sizes


def _distinct(keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and the least rank of each."""
    order = np.argsort(keys)
    keys, ranks = keys[order], ranks[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)) != 0) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.minimum.reduceat(ranks, first) if len(first) else ranks


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13) -> DataFrame:
    """One row (key, n_words, n_removed, kept_sha256) for each document after removal.

    A word goes if a window over it also starts in a document with a smaller
    key. Windows are judged on the input. Null texts have no words; rows with
    equal keys do not clear each other, and a null key counts as the least.
    ``kept_sha256`` covers the kept words joined by single blanks.
    """
    blocks, number = in_blocks(docs, F.col(text), F.col(key).cast("long").alias("key"))

    def local(rows: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray], list[int]]:
        texts = [t.encode("utf-8", "replace") for t in rows.column("text").to_pylist()]
        ids = rows.column("key").fill_null(-(1 << 63)).to_numpy()
        known, ranks = np.unique(ids, return_inverse=True)
        keys, owners, sizes = _window_keys(texts, width)
        ranks = ranks.astype(np.uint16 if len(known) < 1 << 16 else np.uint32)
        return texts, known, ranks, keys, owners, _distinct(keys, ranks[owners]), sizes

    def send(rows: pa.Table) -> pa.Table:
        _, known, _, _, _, (distinct, least), _ = local(rows)
        cuts = by_bucket(distinct, number)
        block = rows.column("block")[0].as_py()
        lists = [(b, distinct[a:e], least[a:e]) for b, (a, e) in enumerate(zip(cuts[:-1], cuts[1:])) if e > a]
        found = [np.unique(ranks) for _, _, ranks in lists]
        columns = [
            pa.array([b for b, _, _ in lists], pa.int32()),
            pa.array([block] * len(lists), pa.int32()),
            pa.array([keys.tobytes() for _, keys, _ in lists], pa.binary()),
            pa.array([np.searchsorted(own, ranks).astype(ranks.dtype).tobytes() for own, (_, _, ranks) in zip(found, lists)], pa.binary()),
            pa.array([known[own].tobytes() for own in found], pa.binary()),
        ]
        return pa.Table.from_arrays(columns, ["bucket", "block", "keys", "ranks", "ids"])

    def judge(lists: pa.Table) -> pa.Table:
        rows = lists.select(["block", "keys", "ranks", "ids"]).to_pylist()
        keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
        ids = []
        for r, own in zip(rows, keys):
            kind = np.uint16 if len(r["ranks"]) == 2 * len(own) else np.uint32
            ids.append(np.frombuffer(r["ids"], np.int64)[np.frombuffer(r["ranks"], kind)])
        joined, owners = np.concatenate(keys), np.concatenate(ids)
        distinct, least = _distinct(joined, owners)
        earlier = least[np.searchsorted(distinct, joined)] < owners
        ends = np.cumsum([len(k) for k in keys])
        flags = [np.packbits(part).tobytes() for part in np.split(earlier, ends[:-1])]
        columns = [pa.array([r["block"] for r in rows], pa.int32()), lists.column("bucket").combine_chunks(), pa.array(flags, pa.binary())]
        return pa.Table.from_arrays(columns, ["block", "bucket", "flags"])

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts, _, ranks, keys, owners, (distinct, least), sizes = local(rows)
        cuts, earlier = by_bucket(distinct, number), np.zeros(len(distinct), bool)
        for answer in answers.to_pylist():
            a, e = cuts[answer["bucket"]], cuts[answer["bucket"] + 1]
            earlier[a:e] = np.unpackbits(np.frombuffer(answer["flags"], np.uint8), count=e - a)
        at = np.searchsorted(distinct, keys)
        repeated = earlier[at] | (least[at] < ranks[owners])
        first = np.searchsorted(owners, np.arange(len(texts) + 1))
        removed, digests = [], []
        for number_, (content, size) in enumerate(zip(texts, sizes)):
            kept = content.split()
            hit = np.flatnonzero(repeated[first[number_] : first[number_ + 1]])
            if len(hit):
                covered = np.zeros(size + 1, np.int64)
                np.add.at(covered, hit, 1)
                np.add.at(covered, hit + width, -1)
                kept = [kept[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0).tolist()]
            removed.append(size - len(kept))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        columns = [rows.column("key").combine_chunks(), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
        return pa.Table.from_arrays(columns, ["key", "n_words", "n_removed", "kept_sha256"])

    requests = blocks.groupBy("block").applyInArrow(send, "bucket int, block int, keys binary, ranks binary, ids binary")
    answers = requests.groupBy("bucket").applyInArrow(judge, "block int, bucket int, flags binary")
    cleaned = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, "key long, n_words long, n_removed long, kept_sha256 string")
    return cleaned.withColumnRenamed("key", key)

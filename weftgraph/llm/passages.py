"""Removal of byte strings that occur more than once in a corpus.

Every byte under a string of ``length`` bytes that also starts elsewhere goes.
Strings are grouped by an anchor, the 32 bytes of least hash inside them, so
equal strings share their anchor. A run of neighbouring strings with one anchor
forms a context. Blocks first compare anchors and whole contexts: an anchor
that is unique in the corpus clears its context, and a context that occurs
again as a whole is repeated throughout. Only contexts that share an anchor
but differ, at the edges of repeated passages, compare their single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.blocks import DOWN, STRETCH, UP, by_bucket, in_blocks, mixed

ANCHOR = 32
_PLACE = np.uint64(STRETCH - 1)
#: Answers for a context: it occurs again as a whole; its strings have to be compared.
REPEATED, COMPARED = 1, 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _joined(texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in joined stretches: the bytes, and for each piece its text, its place there and in the stretch.

    A text longer than half a stretch is cut into pieces that overlap by ``length - 1`` bytes.
    """
    pieces, size, step = [], 0, STRETCH // 2 - length + 1
    for number, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, step):
            part = text[at : at + step + length - 1]
            if size + len(part) > STRETCH:
                yield _stretch(pieces)
                pieces, size = [], 0
            pieces.append((part, number, at))
            size += len(part)
    if pieces:
        yield _stretch(pieces)


def _stretch(pieces: list[tuple[bytes, int, int]]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    parts, numbers, places = zip(*pieces)
    return b"".join(parts), np.array(numbers), np.array(places), np.cumsum([0, *map(len, parts)])


class _Contexts:
    """The contexts of one stretch: text, first string, number of strings, anchor hash, whole hash."""

    def __init__(self, data: bytes, numbers: np.ndarray, places: np.ndarray, edges: np.ndarray, length: int):
        codes = np.frombuffer(data, np.uint8)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum((codes + np.uint64(1)) * UP[: len(codes)], dtype=np.uint64)))
        self.length = length
        grams = self.hashes(np.arange(len(codes) - ANCHOR + 1), ANCHOR)
        least = _least(grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), length - ANCHOR + 1) & _PLACE
        inside = np.ones(len(least), bool)
        for edge in edges[1:-1].tolist():  # strings across two texts do not count
            inside[max(0, edge - length + 1) : edge] = False
        starts = np.flatnonzero(inside)
        anchors = least[starts].astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1) != 0)
        self.start, self.strings = starts[first], np.diff(first, append=len(starts))
        self.anchor = grams[anchors[first]]
        shape = mixed((anchors[first] - self.start + 1 << 20 | self.strings).astype(np.uint64))
        self.whole = self.hashes(self.start, self.strings + length - 1) ^ shape
        piece = np.searchsorted(edges, self.start, "right") - 1
        self.text, self.place = numbers[piece], places[piece] + self.start - edges[piece]

    def hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[starts + sizes] - self.sums[starts]) * DOWN[starts])

    def strings_of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all strings of the chosen contexts, and the context of each."""
        counts = self.strings[chosen]
        owner = np.repeat(np.flatnonzero(chosen), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.hashes(self.start[owner] + offset, self.length), np.stack([owner, offset])


def _packed(block: int, cuts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each bucket that has entries, with its part of every column as bytes."""
    full = [b for b in range(len(cuts) - 1) if cuts[b + 1] > cuts[b]]
    data = {"bucket": pa.array(full, pa.int32()), "block": pa.array([block] * len(full), pa.int32())}
    return pa.table(data | {n: pa.array([c[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()) for n, c in columns.items()})


def _answered(lists: pa.Table, answers: np.ndarray, sizes: list[int]) -> pa.Table:
    parts = [p.tobytes() for p in np.split(answers.astype(np.uint8), np.cumsum(sizes)[:-1])]
    return pa.table({"bucket": lists.column("bucket"), "block": lists.column("block"), "answers": pa.array(parts, pa.binary())})


def _collected(answers: pa.Table, cuts: np.ndarray) -> np.ndarray:
    out = np.zeros(cuts[-1], np.uint8)
    for bucket, values in zip(answers.column("bucket").to_pylist(), answers.column("answers").to_pylist()):
        out[cuts[bucket] : cuts[bucket + 1]] = np.frombuffer(values, np.uint8)
    return out


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """One row (key, n_bytes, n_removed, n_spans, kept_sha256) for each document after removal.

    Strings are judged on the input, as UTF-8 bytes, and never cross
    documents; all their occurrences go, in the same document as well. Null
    texts are empty. ``kept_sha256`` covers the bytes that stay.
    """
    blocks, buckets = in_blocks(docs, F.col(text), F.col(key).alias("key"))

    def texts_of(rows: pa.Table) -> list[bytes]:
        return [t.encode("utf-8", "replace") for t in rows.column("text").to_pylist()]

    def contexts(texts: list[bytes]) -> Iterator[_Contexts]:
        return (_Contexts(*stretch, length) for stretch in _joined(texts, length))

    def distinct_contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (anchor, whole) pairs in order, whether each occurs twice, the bucket cuts, and each context's pair."""
        pairs = [np.stack([c.anchor, c.whole]) for c in contexts(texts)]
        anchor, whole = np.concatenate([np.zeros((2, 0), np.uint64), *pairs], axis=1)
        order = np.lexsort((whole, anchor))
        a, w = anchor[order], whole[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (w[1:] != w[:-1])
        number = np.cumsum(new) - 1
        pair = np.empty(len(a), np.int64)
        pair[order] = number
        return a[new], w[new], np.bincount(number, minlength=new.sum()) > 1, by_bucket(a[new], buckets), pair

    def send_contexts(rows: pa.Table) -> pa.Table:
        anchor, whole, twice, cuts, _ = distinct_contexts(texts_of(rows))
        return _packed(rows.column("block")[0].as_py(), cuts, {"keys": anchor, "wholes": whole, "twice": twice})

    def judge_contexts(lists: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in lists.column("keys").to_pylist()]
        anchor, whole = np.concatenate(keys), np.frombuffer(b"".join(lists.column("wholes").to_pylist()), np.uint64)
        twice = np.frombuffer(b"".join(lists.column("twice").to_pylist()), bool)
        # The lowest block speaks for equal contexts, however the lists arrive.
        block = np.repeat(lists.column("block").to_numpy(), [len(k) for k in keys])
        order = np.lexsort((block, whole, anchor))
        a, w = anchor[order], whole[order]
        new_anchor, new = np.ones(len(a), bool), np.ones(len(a), bool)
        new_anchor[1:] = a[1:] != a[:-1]
        new[1:] = new_anchor[1:] | (w[1:] != w[:-1])
        group, family = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
        repeated = (np.bincount(group) > 1) | (np.bincount(group, twice[order]) > 0)
        differing = np.bincount(family, new) > 1
        answers = np.empty(len(a), np.uint8)
        # One of several equal contexts is enough for the others to compare with.
        answers[order] = REPEATED * repeated[group] + COMPARED * (differing[family] & new)
        return _answered(lists, answers, [len(k) for k in keys])

    def compared_strings(texts: list[bytes], verdict: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct string hashes of the compared contexts, whether each occurs twice, and all hashes in order."""
        hashes, done, used = [np.zeros(0, np.uint64)], 0, np.zeros(len(verdict), bool)
        for c in contexts(texts):
            own = pair[done : done + len(c.start)]
            done += len(own)
            chosen = (verdict[own] & COMPARED > 0) & ~used[own]
            first = np.zeros(len(own), bool)
            first[np.unique(own, return_index=True)[1]] = True
            used[own[chosen]] = True
            hashes.append(c.strings_of(chosen & first)[0])
        every = np.concatenate(hashes)
        distinct, counts = np.unique(every, return_counts=True)
        return distinct, counts > 1, every

    def send_strings(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts_of(rows)
        _, _, _, cuts, pair = distinct_contexts(texts)
        distinct, twice, _ = compared_strings(texts, _collected(answers, cuts), pair)
        return _packed(rows.column("block")[0].as_py(), by_bucket(distinct, buckets), {"keys": distinct, "twice": twice})

    def judge_strings(lists: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in lists.column("keys").to_pylist()]
        twice = np.frombuffer(b"".join(lists.column("twice").to_pylist()), bool)
        _, place, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        repeated = (counts > 1) | (np.bincount(place, twice) > 0)
        return _answered(lists, repeated[place], [len(k) for k in keys])

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts_of(rows)
        _, _, _, cuts, pair = distinct_contexts(texts)
        on_strings = answers.column("strings").to_numpy(zero_copy_only=False).astype(bool)
        verdict = _collected(answers.filter(pa.array(~on_strings)), cuts)
        distinct, _, every = compared_strings(texts, verdict, pair)
        repeated = _collected(answers.filter(pa.array(on_strings)), by_bucket(distinct, buckets)).astype(bool)
        covered, done = [np.zeros(len(t) + 1, np.int32) for t in texts], 0
        for c in contexts(texts):
            own = verdict[pair[done : done + len(c.start)]]
            done += len(own)
            runs = [np.stack([c.text, c.place, c.place + c.strings - 1 + length])[:, own & REPEATED > 0]]
            hashes, (owner, offset) = c.strings_of(own == COMPARED)
            hit = repeated[np.searchsorted(distinct, hashes)]
            at = c.place[owner[hit]] + offset[hit]
            runs.append(np.stack([c.text[owner[hit]], at, at + length]))
            marks = np.concatenate(runs, axis=1)
            order = np.argsort(marks[0], kind="stable")
            numbers, firsts = np.unique(marks[0][order], return_index=True)
            for number, part in zip(numbers.tolist(), np.split(order, firsts[1:])):
                np.add.at(covered[number], marks[1][part], 1)
                np.add.at(covered[number], marks[2][part], -1)
        sizes, removed, spans, digests = [], [], [], []
        for content, marks in zip(texts, covered):
            gone = np.cumsum(marks[:-1]) > 0
            sizes.append(len(content))
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone, prepend=False) & gone).sum()))
            kept = np.frombuffer(content, np.uint8)[~gone].tobytes() if removed[-1] else content
            digests.append(hashlib.sha256(kept).hexdigest())
        numbers = [pa.array(c, pa.int64()) for c in (sizes, removed, spans)]
        return pa.Table.from_arrays([rows.column("key").combine_chunks(), *numbers, pa.array(digests, pa.string())], ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    reply = "bucket int, block int, answers binary"
    by_context = (
        blocks.groupBy("block").applyInArrow(send_contexts, "bucket int, block int, keys binary, wholes binary, twice binary")
        .groupBy("bucket").applyInArrow(judge_contexts, reply)
    )
    by_string = (
        blocks.groupBy("block").cogroup(by_context.groupBy("block")).applyInArrow(send_strings, "bucket int, block int, keys binary, twice binary")
        .groupBy("bucket").applyInArrow(judge_strings, reply)
    )
    verdicts = by_context.withColumn("strings", F.lit(False)).unionAll(by_string.withColumn("strings", F.lit(True)))
    kind = docs.schema[key].dataType.simpleString()
    cleaned = blocks.groupBy("block").cogroup(verdicts.groupBy("block")).applyInArrow(remove, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return cleaned.withColumnRenamed("key", key)

"""Benchmark decontamination by greedy string tiling.

A document is compared only with the benchmark items it shares a seed with, a
run of ``min_match`` words, or the whole item where that is shorter. For such a
pair the longest run of words that neither side has used yet is found by
Karp-Rabin hashing, marked as a tile on both sides, and the search repeats until
no run as long as a seed is left. Tiles may lie in any order, so reordered
passages are caught. The share of the item's words under tiles is its coverage.
In scripts without blanks between words, each character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.sources.tables import saved

#: Benchmark words held in memory at once; a larger benchmark is taken in several passes.
PASS_WORDS = 2_000_000
_FACTOR = 0x9E3779B97F4A7C15
#: Letters, digits and all non-ASCII characters belong to words; the rest separates them.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Characters of scripts without blanks between words (Thai, Lao, Burmese, Khmer, kana, Chinese), with the marks on them.
_UNSPACED = re.compile(
    "[\u0e01-\u0e30\u0e32\u0e33\u0e40-\u0e46\u0e50-\u0e59\u0e81-\u0eb0\u0eb2\u0eb3\u0ebd-\u0ec6\u0ed0-\u0edf\u1000-\u102a\u103f-\u1049\u1050-\u1055\u1780-\u17b3\u17e0-\u17e9"
    "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
    "[\u0e31\u0e34-\u0e3a\u0e47-\u0e4e\u0eb1\u0eb4-\u0ebc\u0ec8-\u0ece\u102b-\u103e\u17b4-\u17d3]*"
)
#: Punctuation of these scripts.
_PAUSES = re.compile("[\u104a\u104b\u17d4-\u17da\u3000-\u3003\u3008-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")

#: All bytes but those that a character of these scripts can begin with.
_SPACED_BYTES = bytes(b for b in range(256) if b not in (0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0))


def words(text: str | None) -> list[bytes]:
    text = (text or "").lower()
    raw = text.encode("utf-8", "replace")
    if raw.translate(None, _SPACED_BYTES):
        raw = _UNSPACED.sub(r" \g<0> ", _PAUSES.sub(" ", text)).encode("utf-8", "replace")
    return raw.translate(_WORD_BYTES).split()


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` codes, built by doubling."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    count = len(codes) - length + 1
    out, done, power, span = np.zeros(count, np.uint64), 0, codes.copy(), 1
    factor = _FACTOR
    while True:
        if length & span:
            out = out * np.uint64(factor) + power[done : done + count]
            done += span
        if done == length:
            return out
        power = power[: len(power) - span] * np.uint64(factor) + power[span:]
        factor, span = factor * factor % (1 << 64), span * 2


def _free_runs(codes: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``length`` words without a marked one."""
    used = np.concatenate(([0], np.cumsum(~free)))
    starts = np.flatnonzero(used[length:] == used[:-length]) if len(codes) >= length else np.zeros(0, np.int64)
    return starts, run_hashes(codes, length)[starts]


def tiles(text: np.ndarray, item: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (text start, item start, length) of two word-code arrays; code 0 never matches."""
    free_text, free_item, found = text != 0, np.ones(len(item), bool), []

    def shared(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        at, own = _free_runs(text, free_text, length)
        to, other = _free_runs(item, free_item, length)
        hit = np.isin(own, other)
        return at[hit], own[hit], to, other

    top = len(item)
    while True:
        low, high = min_match - 1, top
        while low < high:  # the longest run that both sides still share
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(shared(middle)[0]) else (low, middle - 1)
        if low < min_match:
            return found
        top = low
        at, own, to, other = shared(low)
        places: dict[int, list[int]] = {}
        for j, h in zip(to.tolist()[::-1], other.tolist()[::-1]):
            places.setdefault(h, []).append(j)
        marked = len(found)
        for i, h in zip(at.tolist(), own.tolist()):
            left = places.get(h)
            while left and not free_item[left[-1] : left[-1] + low].all():
                left.pop()
            if left and free_text[i : i + low].all() and (text[i : i + low] == item[left[-1] : left[-1] + low]).all():
                j = left.pop()
                free_text[i : i + low] = free_item[j : j + low] = False
                found.append((i, j, low))
            if not any(places.values()):
                break
        if len(found) == marked:  # equal hashes of different words
            top -= 1


class _Index:
    """The words and seeds of some benchmark items."""

    def __init__(self, items: list[tuple[int, list[bytes]]], min_match: int):
        names = sorted({w for _, ws in items for w in ws})
        codes = np.random.default_rng(1).integers(1, 1 << 63, len(names), dtype=np.uint64)
        self.code = dict(zip(names, codes.tolist()))
        self.items = [(key, np.array([self.code[w] for w in ws], np.uint64)) for key, ws in items]
        lengths = np.array([min(min_match, len(codes)) for _, codes in self.items], np.int64)
        self.seeds = {int(n): self._seeds(np.flatnonzero(lengths == n), int(n)) for n in np.unique(lengths)}

    def _seeds(self, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted seeds of some items, the item of each, and which leading bits occur."""
        each = [run_hashes(self.items[i][1], length) for i in owners]
        seeds, owner = np.concatenate(each), np.repeat(owners, [len(s) for s in each])
        order = np.argsort(seeds, kind="stable")
        maybe = np.zeros(1 << 20, bool)
        maybe[seeds >> np.uint64(44)] = True
        return seeds[order], owner[order], maybe

    def coverage(self, text: str | None, threshold: float) -> list[dict]:
        ws = words(text)
        codes = np.fromiter(map(self.code.get, ws, repeat(0)), np.uint64, len(ws))
        return [leak for length in self.seeds for leak in self._covered(codes, length, threshold)]

    def _covered(self, codes: np.ndarray, length: int, threshold: float) -> list[dict]:
        """The leaks of items whose seeds have ``length`` words."""
        seeds, owner_of, maybe = self.seeds[length]
        hashes = run_hashes(codes, length)
        at = np.flatnonzero(maybe[hashes >> np.uint64(44)])
        first, last = (np.searchsorted(seeds, hashes[at], side) for side in ("left", "right"))
        at, first, last = (x[last > first] for x in (at, first, last))
        if not len(at):
            return []
        found = []
        heads = np.repeat(at, last - first)
        offsets = np.arange(len(heads)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        owners = owner_of[np.repeat(first, last - first) + offsets]
        order = np.argsort(owners, kind="stable")
        owners, heads = owners[order], heads[order]
        for owner, start, end in zip(*np.unique(owners, return_index=True), [*np.unique(owners, return_index=True)[1][1:], len(owners)]):
            key, item = self.items[owner]
            # Only the stretches of the text that hold seeds can hold tiles.
            inside = np.unique(heads[start:end, None] + np.arange(length))
            breaks = np.flatnonzero(np.diff(inside) > 1) + 1
            tiled = tiles(np.insert(codes[inside], breaks, 0), item, length)
            share = sum(size for _, _, size in tiled) / len(item)
            if share >= threshold:
                found.append({"item_id": key, "coverage": share, "tiles": len(tiled)})
        return found


def _passes(benchmark: DataFrame, item: str, text: str, min_match: int) -> Iterator[_Index]:
    """The benchmark in indexes of at most ``PASS_WORDS`` words, or one item."""
    held, size = [], 0
    for row in benchmark.select(F.col(item).cast("long").alias("i"), F.col(text).alias("t")).orderBy("i", "t").toLocalIterator():
        ws = words(row["t"])
        if not ws:
            continue
        if held and size + len(ws) > PASS_WORDS:
            yield _Index(held, min_match)
            held, size = [], 0
        held.append((row["i"], ws))
        size += len(ws)
    yield _Index(held, min_match)


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    into: str = "leaks",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    min_match: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """``docs`` with a column ``into``: the benchmark items each text covers to ``threshold`` or more.

    Each entry is (item_id, coverage, tiles). Letter case and punctuation are
    ignored. An item shorter than ``min_match`` words is found where a text holds
    it whole. Texts and items without words match nothing; repeated items are
    listed once for each row.
    """
    kind = "array<struct<item_id: long, coverage: double, tiles: int>>"
    context, out = docs.sparkSession.sparkContext, docs.withColumn(into, F.array().cast(kind))

    def matcher(index: _Index) -> Column:
        shared = context.broadcast(index)

        @F.pandas_udf(kind)
        def leaks(texts: pd.Series) -> pd.Series:
            return pd.Series([shared.value.coverage(t, threshold) for t in texts], dtype=object)

        return leaks(F.col(text))

    for number, index in enumerate(_passes(benchmark, item, item_text, min_match)):
        out = saved(out, "leaks") if number else out
        out = out.withColumn(into, F.concat(into, matcher(index)) if number else matcher(index))
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options: object) -> DataFrame:
    """One row (key, item_id, coverage, tiles) for each benchmark item that a document leaks."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = with_leaks(rows, benchmark, "leaks", **options).select(F.col("key").alias(key), F.explode("leaks").alias("leak"))
    return found.select(key, "leak.*")

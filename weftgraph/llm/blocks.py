"""Exact lookups between blocks of documents and buckets of keys.

A corpus holds far more word windows than documents. Instead of one row for
each window, every block of documents sends each bucket one packed, sorted
list of the distinct 64-bit keys it holds. A bucket sees all lists for its
share of the key space and returns one answer for each entry, in the same
order. A key that is frequent in the corpus costs one entry for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text held in one block, unless a single document is longer.
BLOCK_BYTES = 16 << 20
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
#: Bytes hashed together, which bounds the working memory.
STRETCH = 1 << 20
_BASE = 0xD1342543DE82EF95


def _powers(base: int) -> np.ndarray:
    steps = np.full(STRETCH, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


UP, DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def in_blocks(docs: DataFrame, text: Column, *columns: Column, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` as (block, text, columns...) spread over blocks of about ``block_bytes``, and their number."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // block_bytes))
    content = F.coalesce(text, F.lit(""))
    block = F.pmod(F.xxhash64(content, *columns), F.lit(blocks)).cast("int")
    return docs.select(block.alias("block"), content.alias("text"), *columns).repartition(blocks, "block"), blocks


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    return (values ^ values >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of ``data``; blanks and the bytes 9 to 13 separate words."""
    whole, at, hashes, places = np.frombuffer(data, np.uint8), 0, [], []
    while at < len(whole):
        part = whole[at : at + STRETCH]
        blank = _BLANK[part]
        if at + len(part) < len(whole):  # end the stretch between words
            last = len(part) - np.argmax(blank[::-1]) if blank.any() else 0
            if not last:
                return _long_words(data)
            part, blank = part[:last], blank[:last]
        edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate(([np.uint64(0)], np.cumsum((part + np.uint64(1)) * UP[: len(part)], dtype=np.uint64)))
        hashes.append(mixed((sums[ends] - sums[starts]) * DOWN[starts]))
        places.append(starts + at)
        at += len(part)
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([np.zeros(0, np.int64), *places])


def _long_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """:func:`word_hashes` for data with a word longer than a stretch."""
    hashes, places, at = [], [], 0
    for word in data.split():
        at = data.index(word, at)
        value = 0
        for piece in range(0, len(word), STRETCH):
            codes = np.frombuffer(word[piece : piece + STRETCH], np.uint8) + np.uint64(1)
            value += int(np.sum(codes * UP[: len(codes)], dtype=np.uint64)) * pow(_BASE, piece, 1 << 64)
        hashes.append(value % (1 << 64))
        places.append(at)
        at += len(word)
    return mixed(np.array(hashes, np.uint64)), np.array(places, np.int64)


def texts_hashed(texts: list[bytes]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Word hashes of many texts, joined in stretches: (texts covered, hashes, word count of each text)."""
    start, size = 0, 0
    for number, text in enumerate(texts):
        size += len(text)
        if size >= STRETCH // 2 or number == len(texts) - 1:
            covered = texts[start : number + 1]
            hashes, places = word_hashes(b"\n".join(covered))
            ends = np.cumsum([len(t) + 1 for t in covered])
            yield slice(start, number + 1), hashes, np.diff(np.searchsorted(places, ends), prepend=0)
            start, size = number + 1, 0


def by_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted, evenly spread ``keys``, and the end."""
    limits = [(b << 64) // buckets for b in range(1, buckets)]
    return np.concatenate(([0], np.searchsorted(keys, np.array(limits, np.uint64)), [len(keys)])).astype(np.int64)

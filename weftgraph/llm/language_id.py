"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed three-byte letter sequences. Each
language keeps a few centroids, found by spherical k-means on a bounded sample
of labelled texts, so that upper case, tables or accents may form clusters of
their own. A text takes the language of the centroid with the greatest cosine.

Short texts lie further from every centroid than long ones do. Held-out texts
of each language therefore show which cosine is usual for how many different
sequences, and a text that reaches only a small part of that is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.storage import unit_hash
from weftgraph.sources.tables import saved

SLOTS = 4096
UNKNOWN = "und"
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One random code per byte value and position; all non-letters below 128 share a code."""
    codes = np.random.default_rng(7).integers(0, SLOTS, (3, 256), dtype=np.uint16)
    plain = [b for b in range(128) if not chr(b).isalpha()]
    codes[:, plain] = codes[:, [32]]
    return codes[0], codes[1], codes[2]


_FIRST, _SECOND, _THIRD = _tables()
_BLANK = int(_FIRST[32] ^ _SECOND[32] ^ _THIRD[32])
#: Bytes looked at together, which bounds the memory for a very long text.
_STRETCH = 1 << 22
#: Lengths, in letter sequences, at which held-out texts are measured besides their own.
_LENGTHS = (8, 16, 32, 64, 128, 256, 512, 1024, 2048)


def has_letter(text: str) -> bool:
    """Whether ``text`` holds a letter; fractions and numbers in circles are none."""
    return any(found[0].isalpha() for found in _MAYBE_LETTER.finditer(text))


def sequence_counts(text: str) -> np.ndarray:
    """How often each slot's letter sequences occur in the whole text."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(SLOTS, np.int64)
    for at in range(0, len(raw) - 2, _STRETCH):
        part = raw[at : at + _STRETCH + 2]
        slots = _FIRST[part[:-2]] ^ _SECOND[part[1:-1]] ^ _THIRD[part[2:]]
        counts += np.bincount(slots, minlength=SLOTS)
    counts[_BLANK] = 0
    return counts


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def _clusters(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from mutually distant starting rows."""
    centres = [_unit_rows(rows.mean(axis=0, keepdims=True))[0]]
    for _ in range(min(k, len(rows)) - 1):
        centres.append(rows[np.argmin((rows @ np.array(centres).T).max(axis=1))])
    centroids = np.array(centres)
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        sums = [rows[nearest == c].sum(axis=0) for c in range(len(centroids))]
        centroids = _unit_rows(np.array([s if s.any() else c for s, c in zip(sums, centroids)]))
    return centroids.astype(np.float32)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit_rows(np.log1p(counts.astype(np.float32)) * weights)


def _shortened(counts: np.ndarray) -> np.ndarray:
    """Each row of counts, and what it would be if its text had each of the shorter ``_LENGTHS``."""
    rng, rows = np.random.default_rng(3), [*counts]
    for row in counts:
        drawn = rng.permutation(np.repeat(np.arange(SLOTS), row))
        rows += [np.bincount(drawn[:n], minlength=SLOTS) for n in _LENGTHS if n < len(drawn)]
    return np.array(rows)


def _usual_cosines(counts: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """The median cosine of texts with 1, 2, 4, ... different sequences, up to all slots."""
    sizes = np.log2(np.maximum((counts > 0).sum(axis=1), 1)).round().astype(int)
    seen = np.unique(sizes)
    return np.interp(np.arange(SLOTS.bit_length()), seen, [np.median(cosines[sizes == s]) for s in seen])


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with the language and the least cosines of each, and the slot weights.

    ``least`` has a column for each power of two of different sequences in a text.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: the nearest centroid, its cosine, and whether that is too low for the text's length."""
        counts = np.array([sequence_counts(t) for t in texts]).reshape(-1, SLOTS)
        cosines = _vectors(counts, self.weights) @ self.centroids.T
        best, top = cosines.argmax(axis=1), cosines.max(axis=1)
        size = np.log2(np.maximum((counts > 0).sum(axis=1), 1))
        low = size.astype(int)
        high = np.minimum(low + 1, self.least.shape[1] - 1)
        limit = self.least[best, low] + (size - low) * (self.least[best, high] - self.least[best, low])
        return best, top, top < limit


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    sample_per_language: int = 300,
    clusters: int = 3,
    least_share: float = 0.4,
) -> LanguageModel:
    """Learn centroids from about ``sample_per_language`` labelled texts of each language.

    The sample is drawn by a hash of ``key`` and the text's length, so it does
    not depend on partitioning. Rows without text, letters or label teach
    nothing; with no usable row the model knows no language and rejects all.
    A text is rejected below ``least_share`` of the cosine that held-out texts
    of its length and language usually have.
    """
    spark = labelled.sparkSession
    rows = labelled.select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")
    ).where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.lit(float(sample_per_language)) / F.col("n")
    drawn = rows.join(F.broadcast(sizes), "lang").where(unit_hash("key", F.length("text"), seed=6) < chance)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[has_letter(t) for t in batch["text"]]]
            vectors = [sequence_counts(t).astype(np.int32).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "counts": vectors})

    sample = saved(drawn.select("lang", "text").mapInPandas(counted, "lang string, counts binary"), "language_sample")

    def presence(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(group["counts"]), np.int32).reshape(-1, SLOTS)
        held = (counts > 0).sum(axis=0).astype(np.int64).tobytes()
        return pd.DataFrame({"n": [len(counts)], "held": [held]})

    seen = sample.groupBy("lang").applyInPandas(presence, "n long, held binary").collect()
    total = sum(r["n"] for r in seen)
    held = sum((np.frombuffer(r["held"], np.int64) for r in seen), np.zeros(SLOTS, np.int64))
    weights = np.log((1 + total) / (1 + held)).astype(np.float32) + np.float32(0.1)

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.frombuffer(b"".join(group.sort_values("counts")["counts"]), np.int32).reshape(-1, SLOTS)
        rows, held_out = _vectors(counts, weights), np.arange(len(counts)) % 4 == 1
        tested = _shortened(counts[held_out] if held_out.any() else counts)
        others = _clusters(rows[~held_out], clusters)
        least = least_share * _usual_cosines(tested, (_vectors(tested, weights) @ others.T).max(axis=1))
        found = _clusters(rows, clusters)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.tobytes() for c in found], "least": [least.tolist()] * len(found)})

    learned = sample.groupBy("lang").applyInPandas(centres, "lang string, centroid binary, least array<double>").collect()
    learned = sorted(learned, key=lambda r: (r["lang"], r["centroid"]))
    matrix = np.frombuffer(b"".join(r["centroid"] for r in learned), np.float32).reshape(-1, SLOTS)
    return LanguageModel([r["lang"] for r in learned], matrix, weights, np.array([r["least"] for r in learned]))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column ``struct<lang_pred, score, rejected>`` for the texts of ``docs``.

    ``score`` is the cosine to the nearest centroid; a text too far from it for
    its length is rejected. A null text, or one without a letter, is ``und``
    with score 0 and rejected. Ties go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            langs = np.full(len(batch), UNKNOWN, object)
            scores, rejected = np.zeros(len(batch)), np.ones(len(batch), bool)
            usable = [i for i, t in enumerate(batch) if t is not None and has_letter(t)]
            for at in range(0, len(usable) if model.languages else 0, 256):
                rows = usable[at : at + 256]
                best, cosines, rejected[rows] = model.nearest([batch.iloc[i] for i in rows])
                langs[rows] = np.array(model.languages, object)[best]
                scores[rows] = np.clip(cosines, 0, 1)
            yield pd.DataFrame({"lang_pred": langs, "score": scores, "rejected": rejected})

    return nearest(F.col(text))

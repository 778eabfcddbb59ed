"""Phrase counts and scores against plain Python, on small texts made up here."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from weftgraph.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n int, words string"
_draw = random.Random(11)
_words = ["Of", "the", "new", "york", "Ünï", "“so”", "a", "b-c", "x", "stock"]


def _text(length):
    return "".join(_draw.choice(_words) + _draw.choice([" "] * 9 + ["\t ", ". ", "\n", "; ", "\r\n"]) for _ in range(length))


TEXTS = [("xx", _text(400)), ("xx", _text(3000)), (None, _text(900)), (None, None), ("yy", ""), ("yy", " \t\n"), ("zz", "stock market crash " * 300), ("yy", "one two")]
TEXTS += [("xx", "new york stock exchange, of the")] * 40


def _expected(rows, threshold, top):
    counts, whole = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            whole[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if n >= threshold}
    inside = {(lang, w[i : i + k]) for (lang, w), n in frequent.items() for k in range(2, len(w)) for i in range(len(w) - k + 1) if 5 * n >= 4 * frequent[lang, w[i : i + k]]}
    ranked = defaultdict(list)
    for (lang, w), a in frequent.items():
        if len(w) > 1 and (lang, w) not in inside:
            sides = [(counts[lang, w[:k]], counts[lang, w[k:]]) for k in range(1, len(w))]
            left, right = min(sides, key=lambda s: 2_000_000 * a // sum(s))
            ranked[lang].append((-(2_000_000 * a // (left + right)), -a, " ".join(w).encode(), left, right))
    return {(lang, place, p.decode(), -a, x, y, whole[lang], -score) for lang, found in ranked.items() for place, (score, a, p, x, y) in enumerate(sorted(found)[:top], 1)}


def test_long_texts_are_cut_between_pieces(monkeypatch):
    def counted(size):
        monkeypatch.setattr(phrases, "_STRETCH", size)
        batch = pa.RecordBatch.from_arrays([pa.array([(t or "").encode() for _, t in TEXTS]), pa.array(range(len(TEXTS)))], ["text", "group_hash"])
        stretches = list(phrases._stretches(iter([batch])))
        found = Counter()
        for part in stretches:
            _, keys, whole = phrases._phrases(*part, 4)
            found.update((length, key) for length, (k, w) in enumerate(zip(keys, whole)) for key in k[w].tolist())
        return len(stretches), found

    one, many = counted(4 << 20), counted(500)
    assert one[0] == 1 and many[0] > 10 and one[1] == many[1]


def test_collocations(spark):
    docs = spark.createDataFrame([(i, text, lang, 1, "w") for i, (lang, text) in enumerate(TEXTS)], SCHEMA).repartition(3)
    found = {tuple(r) for r in phrases.collocations(docs, F.col("lang"), threshold=20, top=60).collect()}
    assert found == _expected(TEXTS, 20, 60)
    assert found and phrases.collocations(docs.where("doc_id < 0"), F.col("lang")).collect() == []

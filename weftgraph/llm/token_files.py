"""Token ids in directly addressable codes.

A token file is a table of segments, each holding the ids of whole documents
in ascending key order. An id is cut into 8-bit chunks. Level 0 stores the
lowest chunk of every id, level 1 the next chunk of the ids that need one, and
so on; a bitmap per level tells which ids continue, and a rank directory
counts the set bits before each 512-bit stretch. The id at any position is
found by one rank per level, without decoding its neighbours.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

STRETCH = 512
SEGMENT_TOKENS = 1 << 18
_LEVEL = "struct<chunks: binary, continues: binary, ranks: binary>"
SEGMENT = f"part int, before long, keys array<long>, lengths array<long>, n_tokens long, levels array<{_LEVEL}>"
_LEVEL_ARROW = pa.struct([(name, pa.binary()) for name in ("chunks", "continues", "ranks")])
_LONGS = pa.list_(pa.int64())
_ARROW = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("keys", _LONGS), ("lengths", _LONGS), ("n_tokens", pa.int64()), ("levels", pa.list_(_LEVEL_ARROW))])


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a segment; ids are unsigned 32-bit."""
    levels = []
    while len(ids) or not levels:
        continues = ids > 255
        bitmap = np.packbits(continues, bitorder="little")
        stretches = np.add.reduceat(continues, np.arange(0, len(ids), STRETCH), dtype=np.int64) if len(ids) else np.zeros(0, np.int64)
        ranks = (np.cumsum(stretches) - stretches).astype("<u4")
        levels.append({"chunks": ids.astype(np.uint8).tobytes(), "continues": bitmap.tobytes(), "ranks": ranks.tobytes()})
        ids = ids[continues] >> np.uint32(8)
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment, from the last level up."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8)
        continues = np.unpackbits(np.frombuffer(level["continues"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        whole = chunks.astype(np.uint32)
        if len(ids):
            whole[continues] |= ids << np.uint32(8)
        ids = whole
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The single id at ``position`` of a segment, read without decoding the others."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << 8 * depth
        if not level["continues"][position >> 3] >> (position & 7) & 1:
            break
        stretch = position // STRETCH
        before = int.from_bytes(level["continues"][stretch * STRETCH // 8 : position // 8 + 1], "little") & ((1 << position % STRETCH) - 1)
        position = int.from_bytes(level["ranks"][4 * stretch : 4 * stretch + 4], "little") + before.bit_count()
    return value


class WordEncoder:
    """Encodes whole texts, running the tokenizer once for each distinct word.

    The tokenizer splits a text before every blank that a non-blank follows, so
    words can be encoded apart and joined again. It also keeps letters together
    and apart from the marks after them, so words of Latin letters go straight
    to its merge rules. Texts with runs of white space, unusual white space or one of
    the tokenizer's added tokens go to it whole. Frequent words stay known between calls; the store is
    emptied by halves when it is full.
    """

    UNUSUAL = re.compile(r"[\s\x00](?:(?<=[^ \n])|\s)")
    LIMIT = 400_000
    #: The byte-level alphabet: bytes without a visible Latin-1 character are numbered from 256.
    ALPHABET = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if not (33 <= b <= 126 or b >= 161 and b != 173))}
    AFTER_LATIN = "\u0250"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        self.line = self._whole("\n")
        self.fixed = {"\n": self.line, "\x00": b"", "": self._whole(" ")}
        self.recent, self.older = dict(self.fixed), {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """The ids of a blank and letters."""
        spelled = chr(self.ALPHABET[32]) + (word if word.isascii() else word.encode().decode("latin-1").translate(self.ALPHABET))
        return b"".join([token.id.to_bytes(4, "little") for token in self.merge(spelled)])

    def _marks(self, marks: str) -> bytes:
        """The ids of marks without a blank before them."""
        known = self.recent.get("\x00" + marks)
        if known is None:
            known = self.recent["\x00" + marks] = self._whole(marks)
        return known

    def _learn(self, words: set[str]) -> None:
        others = []
        for word in words:
            known = self.older.get(word)
            if known is None:
                stem = word.rstrip(punctuation)
                if not (stem.isalpha() and (stem.isascii() or max(stem) < self.AFTER_LATIN)):
                    others.append(word)
                    continue
                known = self.recent.get(stem) or self._letters(stem)
                if len(stem) < len(word):
                    known += self._marks(word[len(stem) :])
            self.recent[word] = known
        if others:
            raw = self._whole("\n".join(w[1:] if w[0] == "\x00" else f" {w}" for w in others))
            cuts = (4 * np.flatnonzero(np.frombuffer(raw, "<u4") == int.from_bytes(self.line, "little"))).tolist()
            for word, a, b in zip(others, [-4, *cuts], [*cuts, len(raw)], strict=True):
                self.recent[word] = raw[a + 4 : b]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.UNUSUAL.search(text) or any(token in text for token in self.added):
            return self._whole(text)
        if len(self.recent) > self.LIMIT:
            self.recent, self.older = dict(self.fixed), self.recent
        words = ("\x00" + text.replace("\n", " \n \x00")).split(" ")
        missing = set(words).difference(self.recent)
        if missing:
            self._learn(missing)
        return b"".join(map(self.recent.__getitem__, words))


_encoders: dict[int, WordEncoder] = {}


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text", partitions: int | None = None) -> None:
    """Encode every text, end each with ``end_id``, and write the token file to folder ``path``.

    Documents are stored in ascending key order, null keys first and repeated
    keys by text. Null texts are empty. An empty table gives a file without segments.
    """
    spark = docs.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    content = F.coalesce(F.col(text), F.lit(""))
    ordered = docs.select(F.col(key).cast("long").alias("key"), content.alias("text")).repartitionByRange(parts, "key").sortWithinPartitions("key", "text")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    name, shared = zlib.crc32(definition.encode()), spark.sparkContext.broadcast(definition)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders[name] = WordEncoder(shared.value)
        encoder, part, end = _encoders[name], TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        keys, texts, size, before = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = {"part": part, "before": before, "keys": keys, "lengths": [len(t) // 4 for t in texts], "n_tokens": len(ids), "levels": encode_levels(ids)}
            return pa.RecordBatch.from_pylist([row], _ARROW)

        for batch in batches:
            for key, content in zip(batch.column("key").to_pylist(), batch.column("text")):
                keys.append(key)
                texts.append(encoder.encode(content.as_py()) + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    keys, texts, size, before = [], [], 0, before + size
        if keys:
            yield segment()

    ordered.mapInArrow(segments, SEGMENT).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row (key, start, n_tokens, ids_crc32) for each document of a token file, decoded from it.

    ``start`` counts the ids of all documents before it.
    """
    stored = spark.read.schema(SEGMENT).parquet(path)
    # One row for each written part: as many as there were shuffle partitions.
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    starts, total = {}, 0
    for row in sorted(sizes, key=lambda r: r["part"]):
        starts[row["part"]] = total
        total += row["n"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                raw = memoryview(decode_levels(row["levels"]).astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                columns = [row["keys"], begins + (starts[row["part"]] + row["before"]), row["lengths"], sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(unpack, "key long, start long, n_tokens long, ids_crc32 long")

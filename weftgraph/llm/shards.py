"""Division of a corpus into shards of equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their key, so
copies lie side by side and the order is otherwise random. Splitters of this
order are found by counting: every round sums the exact bytes below a list of
candidate boundaries, then places new candidates only around the splitters that
are still off target. When all are settled, the documents move once, straight
to their part of a shard.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weftgraph.sources.tables import temporary

#: Candidate boundaries for each unsettled splitter and round.
PROBES = 8
_HALF, _WHOLE = 1 << 63, 1 << 64
_END = _WHOLE * _WHOLE - 1


def _mark(place: int) -> tuple[int, int]:
    """A place in the order, counted from 0, as the pair of signed hashes that rows carry."""
    return place // _WHOLE - _HALF, place % _WHOLE - _HALF


def _place(mark: Row) -> int:
    return (mark["text_hash"] + _HALF) * _WHOLE + mark["key_hash"] + _HALF


def _passed(number: int) -> Column:
    """How many of the ``number`` sorted ``marks`` are at or before ``place``, by binary search."""

    def step(found: Column, width: Column) -> Column:
        return F.when(F.get("marks", found + width - 1) <= F.col("place"), found + width).otherwise(found)

    widths = [F.lit(1 << bit) for bit in reversed(range(max(1, number.bit_length())))]
    return F.aggregate(F.array(*widths), F.lit(0), step)


def _table(keys: DataFrame, marks: list[int], **columns: list[int]) -> DataFrame:
    """One row holding the marks and further arrays, to be broadcast."""
    schema = ", ".join(["marks array<struct<text_hash: long, key_hash: long>>", *(f"{name} array<long>" for name in columns)])
    return F.broadcast(keys.sparkSession.createDataFrame([([_mark(m) for m in marks], *columns.values())], schema))


def _below(keys: DataFrame, marks: list[int]) -> list[tuple[int, int, int, int]]:
    """For each of the sorted ``marks`` and the end: exact bytes and rows before it, and the
    least and greatest place of the rows since the mark before it."""
    gaps = keys.crossJoin(_table(keys, marks)).groupBy(_passed(len(marks)).alias("gap"))
    sums = gaps.agg(F.sum("size"), F.count(F.lit(1)), F.min("place"), F.max("place")).collect()
    found = {r[0]: (r[1], r[2], _place(r[3]), _place(r[4])) for r in sums}
    gaps = (found.get(gap, (0, 0, 0, 0)) for gap in range(len(marks) + 1))
    return list(accumulate(gaps, lambda a, b: (a[0] + b[0], a[1] + b[1], *b[2:])))


def splitters(keys: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """(place, rows before it) of the ``parts - 1`` boundaries that cut ``keys(place, size)`` into equal bytes.

    A boundary is settled once the bytes before it miss their target by at most
    ``tolerance`` of a part, or when no two rows between it and the next one can be parted.
    """
    marks = []
    while True:
        known = dict(zip([0, *marks, _END], [(0, 0, 0, 0), *_below(keys, marks)]))
        places, sizes, whole = list(known), [counts[0] for counts in known.values()], known[_END][0]
        chosen, near, probes = [], set(), {}
        for target in (whole * i / parts for i in range(1, parts)):
            after = min(bisect_right(sizes, target), len(places) - 1)
            low, high = places[after - 1], places[after]
            near |= {low, high}
            chosen.append(min(low, high, key=lambda p: abs(known[p][0] - target)))
            first, last = known[high][2:]
            if first < last and abs(known[chosen[-1]][0] - target) > tolerance * whole / parts:
                probes[first, last] = probes.get((first, last), 0) + PROBES
        if not probes:
            return [(place, known[place][1]) for place in chosen]
        for (first, last), number in probes.items():
            steps = {first + (last - first) * i // number for i in range(1, number + 1)}
            # Between texts where there are several: copies then stay together.
            near |= steps if first // _WHOLE == last // _WHOLE else {s // _WHOLE * _WHOLE for s in steps}
        marks = sorted(near - {0, _END})


def into_shards(
    docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text", row_bytes: int = 16,
    tolerance: float = 0.001, part_bytes: int = 256 << 20,
) -> DataFrame:
    """Every row of ``docs`` as (document, size, shard, slot), shards being near equal in bytes.

    ``document`` is a struct of all columns, so that no name can clash. ``size``
    is the text's UTF-8 bytes, none for a null text, plus ``row_bytes``. ``slot``
    numbers a shard's rows from 0 without gaps. Copies of a text share a shard
    unless a boundary has to fall among them; only rows equal in text and key are
    never parted. With fewer rows than shards, some shards stay empty. An empty
    table gives no rows. A shard is sorted in several tasks of about ``part_bytes``.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + row_bytes).cast("long").alias("size")
    place = F.struct(F.xxhash64(text).alias("text_hash"), F.xxhash64(key).alias("key_hash")).alias("place")
    with temporary(docs.select(place, size), "shard-keys") as keys:
        whole = keys.agg(F.sum("size")).first()[0] or 0
        each = max(1, -(-whole // (shards * part_bytes)))
        cuts = splitters(keys, shards * each, tolerance)
    before = [0, *(rows for _, rows in cuts)]
    first = [rows - before[part // each * each] for part, rows in enumerate(before)]
    limits = _table(docs, [place for place, _ in cuts], first=first)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), size, place).crossJoin(limits)
    rows = rows.withColumn("part", _passed(len(cuts))).withColumn("first", F.get("first", "part"))
    rows = rows.drop("marks").repartitionById(shards * each, "part").sortWithinPartitions("place")
    # Each task holds one part, so the number of a row within its task is its place in the part.
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return rows.select("document", "size", F.floor(F.col("part") / each).cast("int").alias("shard"), (F.col("first") + number).alias("slot"))

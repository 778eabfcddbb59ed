"""Repair of damaged conversations by weighted interval parsing.

A conversation is sound if it is empty, or an optional system turn and then
pairs of a user's and an assistant's turn. Edits make it so: keep a turn, give
it another role, delete it or insert an empty one. The repair grammar is in
Chomsky normal form. Its symbols are pairs of states, "from after X to after Y",
where a state is the last role written. A binary rule chains two symbols that
meet in a state, and a single turn derives a symbol by an edit, with insertions
before and after it.

Every span of turns has a cell with the least (cost, audit) of each symbol; the
audit spells the edits. Cells are filled bottom-up, from single turns to runs of
them to whole conversations. The rules allow any derivation to be cut at any turn,
so one cut of a span gives the same minimum as all would. That makes the work
linear, and lets a long conversation be parsed by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.operators.reports import global_position
from weftgraph.sources.tables import saved

#: Turns, then spans, that one cell of the next level covers.
SPAN = 64
#: The states: nothing written yet (-), or the initial of the last role written.
_SYMBOLS = ["--", "-s", "-u", "-a", "ss", "su", "sa", "uu", "ua", "au", "aa"]
_CUTS = {s: [(s[0] + mid, mid + s[1]) for mid in "-sua" if s[0] + mid in _SYMBOLS and mid + s[1] in _SYMBOLS] for s in _SYMBOLS}
#: The roles that may follow each state.
_NEXT = {"s": "-", "u": "-sa", "a": "u"}
_NEVER = (1 << 30, "")
_BLANK = r"\x20\x09-\x0D"


def _chained(left: dict[str, tuple[int, str]], right: dict[str, tuple[int, str]]) -> dict[str, tuple[int, str]]:
    """The cell of two adjacent spans."""
    return {s: min((left[a][0] + right[b][0], left[a][1] + right[b][1]) for a, b in cuts) for s, cuts in _CUTS.items()}


def _edited(edits: list[tuple[str, int, str]], stay: tuple[int, str]) -> dict[str, tuple[int, str]]:
    """A cell from (role written, cost, edit) of each way to write a turn, and that of writing nothing."""
    cell = {s: stay if s[0] == s[1] else _NEVER for s in _SYMBOLS}
    for role, cost, edit in edits:
        for before in _NEXT.get(role, ""):
            cell[before + role] = min(cell[before + role], (cost, edit))
    return cell


def _turn_cells() -> list[dict[str, tuple[int, str]]]:
    """The cells of a turn to be deleted, then of kept ones: by initial s, u, a or another, sound before truncated."""
    inserted = _edited([("u", 2, "I"), ("a", 2, "I")], (0, ""))
    inserted = _chained(inserted, inserted)
    edits = [[]] + [[(role, cut, "K"), ("u", 2 + cut, "R"), ("a", 2 + cut, "R")] for role in "sua?" for cut in (0, 1)]
    return [_chained(_chained(inserted, _edited(e, (3, "D"))), inserted) for e in edits]


def _cell(symbols: dict[str, Column], first: Column, last: Column, illegal: Column) -> Column:
    return F.struct(*[c.alias(s) for s, c in symbols.items()], first.alias("first"), last.alias("last"), illegal.alias("illegal"))


def _chain(left: Column, right: Column) -> Column:
    """:func:`_chained` for columns, with the count of neighbouring roles that may not follow one another."""

    def least(cuts: list[tuple[str, str]]) -> Column:
        ways = [F.struct((left[a]["cost"] + right[b]["cost"]).alias("cost"), F.concat(left[a]["audit"], right[b]["audit"]).alias("audit")) for a, b in cuts]
        return F.least(*ways) if len(ways) > 1 else ways[0]

    meeting = F.when(F.concat(left["last"], right["first"]).isin("su", "ua", "au"), 0).otherwise(1)
    return _cell({s: least(cuts) for s, cuts in _CUTS.items()}, left["first"], right["last"], left["illegal"] + right["illegal"] + meeting)


def _parsed(turns: DataFrame) -> DataFrame:
    """One (conversation, cell) for each conversation of ``turns(conversation, position, initial, kind)``."""
    literal = F.array(*[
        F.struct(*[F.struct(F.lit(cost).cast("long").alias("cost"), F.lit(audit).alias("audit")).alias(s) for s, (cost, audit) in cell.items()])
        for cell in _turn_cells()
    ])
    of_kind = F.get(literal, F.col("kind"))
    cell = _cell({s: of_kind[s] for s in _SYMBOLS}, F.col("initial"), F.col("initial"), F.lit(0).cast("long"))
    cells = turns.select("conversation", F.col("position").alias("at"), cell.alias("cell"))
    while True:
        run = F.sort_array(F.collect_list(F.struct("at", "cell")))
        runs = cells.groupBy("conversation", F.floor(F.col("at") / SPAN).alias("at")).agg(run.alias("run"))
        whole = F.aggregate(F.slice("run", 2, SPAN), F.col("run")[0]["cell"], lambda left, right: _chain(left, right["cell"]))
        cells = saved(runs.select("conversation", "at", whole.alias("cell")), "spans")
        if cells.where("at > 0").isEmpty():
            return cells.drop("at")


def _edits(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each written turn of an audit: its place, the position it comes from (null: inserted) and its new role (null: its own)."""
    for batch in rows:
        for row in batch.to_pylist():
            audit = np.frombuffer(row["audit"].encode(), np.uint8)
            position = row["start"] + np.cumsum(audit != ord("I")) - 1
            written = np.flatnonzero(audit != ord("D"))
            edit, place = audit[written], np.arange(len(written))
            # Pairs are even, so an odd number of turns starts with a system turn.
            roles = np.where((place + len(written)) % 2 == 0, "user", "assistant")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(written), row["start"])),
                    pa.array(place),
                    pa.array(position[written], mask=edit == ord("I")),
                    pa.array(roles.astype(object), pa.string(), mask=edit == ord("K")),
                ],
                ["start", "place", "position", "new_role"],
            )


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the repaired turns.

    The first table has one row for each key: ``start`` (its number), the key,
    ``gaps`` in the turn numbers, counts of ``blank``, ``duplicate`` and
    ``truncated`` turns (the first fault of each counts), ``illegal`` neighbours,
    and the least ``cost`` with its ``audit``, the first in ASCII order among
    equals. The second has (start, place, role, text).

    Keeping a turn is free, a new role costs 2, an insertion 2 and a deletion 3;
    a truncated turn that stays costs 1 more. Blank turns and repeats of a role and
    text must go. Turns are taken in order of their number, nulls first, then of
    role and text. A null role or text is one blank; a null key is a
    conversation of its own. An empty table gives two empty tables.
    """
    rows = turns.select(
        F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row"),
    )
    rows = saved(global_position(rows, ["key", "turn", "role", "text", "row"]).drop("row"), "turns")
    first = rows.groupBy("key", "role", F.sha2("text", 256).alias("digest")).agg(F.min("position").alias("position"))
    last = F.substring(F.regexp_replace("text", f"[{_BLANK}]+\\z", ""), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("again"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    marked = rows.join(first.select("position", F.lit(False).alias("again")), "position", "left").na.fill({"again": True})
    marked = marked.select("key", "turn", "position", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))

    counts = [F.count(F.when(F.col("fault") == name, 1)).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")
    found = marked.groupBy("key").agg(F.min("position").alias("start"), gaps, *counts)
    group = F.struct(F.col("key"))
    initial = F.when(F.col("initial") == "s", 1).when(F.col("initial") == "u", 3).when(F.col("initial") == "a", 5).otherwise(7)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(initial + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    cells = _parsed(marked.select(group.alias("conversation"), "position", "initial", kind.alias("kind")))
    best = F.least(F.col("cell")["--"], F.col("cell")["-a"])
    cells = cells.select(F.col("conversation.key").alias("_key"), F.col("cell.illegal").alias("illegal"), best.alias("best"))
    report = found.join(cells, F.col("key").eqNullSafe(F.col("_key")))
    report = saved(report.select("start", F.col("key").alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "best.cost", "best.audit"), "repairs")

    edits = report.select("start", "audit").mapInArrow(_edits, "start long, place long, position long, new_role string")
    kept = edits.where("position is not null").join(rows, "position").select("start", "place", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = edits.where("position is null").select("start", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.union(inserted)


def digests(turns: DataFrame) -> DataFrame:
    """(start, sha256) of each repaired conversation as lines ``role:text``, read in order without holding it whole."""

    def digest(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in rows:
            done = []
            for start, line in zip(batch.column("start").to_pylist(), batch.column("line").to_pylist()):
                if start != now:
                    done += [(now, state.hexdigest())] if state else []
                    now, state = start, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["start", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([state.hexdigest()])], ["start", "sha256"])

    lines = turns.select("start", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return lines.repartition("start").sortWithinPartitions("start", "place").drop("place").mapInArrow(digest, "start long, sha256 string")

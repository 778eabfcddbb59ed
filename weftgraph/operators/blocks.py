"""Edges in blocks, for jobs that send numbers along all edges round after round.

The vertices are spread over parts by a hash of their id. A part keeps the edges that leave
its vertices as arrays of positions, so a round looks up no ids: each part adds up what
it sends to each vertex and hands every other part one array of sums, in an order that both
agreed on when the blocks were built. Only these arrays move.

A hub, whose edges exceed a part's fair share, has a copy in several parts. Each copy
receives all that is sent to the hub and passes it on along its own share of the edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.operators.graph import Graph
from weftgraph.session import shuffle_partitions

#: A part's edges are held by one task at a time, in a few arrays.
EDGES_PER_PART = 2_000_000

_LINKS = "part int, other int, ids binary, degree binary, edges binary, first binary, pick binary, sizes binary"
_BLOCK = "part int, ids binary, degree binary, edges binary, first binary, pick binary, sizes binary, places binary"
_ROWS = "part int, other int, active long, values binary"
_TYPES = {"ids": np.int64, "degree": np.int64, "sizes": np.int64}

#: From what each vertex keeps (one row a value) and the sum it received to its new state.
#: The last row of a state is what the vertex sends next, an equal part along each edge; the others are kept.
Rule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _array(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(list(c), kinds[kind]) for (name, kind), c in zip(fields, columns)})


def _links(part: int, src: np.ndarray, dst: np.ndarray, home: np.ndarray, parts: int, hubs: np.ndarray) -> pa.Table:
    """A part's edges by target, and for every part the ids to which it will be sent sums.

    ``home`` is the part of each target, ``hubs`` has the rows id, copies and number of edges.
    """
    sources, source = np.unique(src, return_inverse=True)
    order = np.argsort(dst, kind="stable")
    targets, first = np.unique(dst[order], return_index=True)
    degree, copies = np.bincount(source), np.ones(len(targets), np.int64)
    _, at, hub = np.intersect1d(sources, hubs[0], assume_unique=True, return_indices=True)
    degree[at] = hubs[2][hub]
    _, at, hub = np.intersect1d(targets, hubs[0], assume_unique=True, return_indices=True)
    copies[at] = hubs[1][hub]
    pick = np.repeat(np.arange(len(targets), dtype=np.int32), copies)
    copy = np.arange(len(pick)) - np.repeat(np.cumsum(copies) - copies, copies)
    to = (home[order[first]][pick] + copy) % parts
    pick, sizes = pick[np.argsort(to, kind="stable")], np.bincount(to, minlength=parts)
    arrays = (sources, degree, source[order].astype(np.int32), first.astype(np.int32), pick, sizes)
    rows = [(part, -1, *[a.tobytes() for a in arrays])]
    for other, ids in enumerate(np.split(targets[pick], np.cumsum(sizes)[:-1])):
        if len(ids):
            rows.append((other, part, ids.tobytes(), *[None] * 5))
    return _table(rows, _LINKS)


def _block(vertices: pa.Table, links: pa.Table) -> pa.Table:
    """The part's vertices with its edges, and the ``places`` of the sums that will arrive, by sender."""
    found = [vertices["id"].to_numpy(), *[_array(v, np.int64) for v in links["ids"]]]
    ids = np.unique(np.concatenate(found).astype(np.int64))
    degree, own = np.zeros(len(ids), np.int64), [b"", b"", b"", b""]
    places = [np.empty(0, np.int32)]
    for link in links.sort_by("other").to_batches():
        for i in range(link.num_rows):
            at = np.searchsorted(ids, _array(link["ids"][i], np.int64)).astype(np.int32)
            if link["other"][i].as_py() >= 0:
                places.append(at)
                continue
            degree[at] = _array(link["degree"][i], np.int64)
            own = [at[_array(link["edges"][i], np.int32)].tobytes(), *[link[c][i].as_py() for c in ("first", "pick", "sizes")]]
    part = (vertices if vertices.num_rows else links)["part"][0].as_py()
    row = (part, ids.tobytes(), degree.tobytes(), *own, np.concatenate(places).tobytes())
    return _table([row], _BLOCK)


def _round(block: pa.Table, rows: pa.Table, rule: Rule | None, send: bool) -> pa.Table:
    """One part's step: take in what arrived by ``rule`` (None: nothing was sent yet), then send or return the state."""
    part = block["part"][0].as_py()
    b = {c: _array(block[c][0], _TYPES.get(c, np.int32)) for c in block.column_names if c != "part"}
    n, rows = len(b["ids"]), rows.sort_by("other")
    others, values = rows["other"].to_pylist(), [_array(v, np.float64) for v in rows["values"]]
    state = values.pop(0).reshape(-1, n) if others and others[0] < 0 else np.empty((0, n))
    if rule:
        state = rule(state, np.bincount(b["places"], np.concatenate(values or [np.empty(0)]), n))
    active = int(np.count_nonzero(state[-1]))
    if not send:
        return _table([(part, -1, active, state.tobytes())], _ROWS)
    out = [(part, -1, active, state[:-1].tobytes())] if len(state) > 1 else []
    if len(b["first"]):
        share = state[-1] / np.maximum(b["degree"], 1)
        sums = np.add.reduceat(share[b["edges"]], b["first"])[b["pick"]]
        sums = np.split(sums, np.cumsum(b["sizes"])[:-1])
        out += [(other, part, None, s.tobytes()) for other, s in enumerate(sums) if len(s)]
    return _table(out, _ROWS)


class EdgeBlocks:
    """The edges of ``graph`` in blocks, kept by the executors until :meth:`unpersist`.

    Every edge row counts, repeats and self-loops too. The vertices are those of the graph and
    all endpoints. States are DataFrames with one row a part.
    """

    def __init__(self, graph: Graph, partitions: int | None = None):
        edges = graph.edges.select("src", "dst").dropna()
        spark = edges.sparkSession
        degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).persist()
        self.rows = degrees.agg(F.sum("n")).first()[0] or 0
        self.parts = parts = int(partitions or max(shuffle_partitions(spark), math.ceil(self.rows / EDGES_PER_PART)))
        fair = max(1, math.ceil(self.rows / parts))
        # Fewer than parts: each holds more than a part's fair share.
        hubs = degrees.where(F.col("n") > fair).sort("src").collect()
        degrees.unpersist()
        hubs = [(r["src"], math.ceil(r["n"] / fair), r["n"]) for r in hubs]
        self._hubs = F.broadcast(spark.createDataFrame(hubs, "_hub long, _copies int, _n long")) if hubs else None
        known = np.array(hubs, np.int64).reshape(-1, 3).T
        sent = edges
        copy = F.lit(0)
        if hubs:
            sent = edges.join(self._hubs, F.col("src") == F.col("_hub"), "left")
            copy = F.coalesce(F.pmod(F.xxhash64("dst"), "_copies"), F.lit(0))
        sent = sent.select(self._part("src", copy).alias("part"), "src", "dst").repartition(parts, "part")

        def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = list(batches)
            if not batches:
                return
            part, *columns = (np.concatenate([b[c].to_numpy() for b in batches]) for c in ("part", "src", "dst", "home"))
            batches.clear()
            for p in np.unique(part):
                yield from _links(int(p), *[c[part == p] for c in columns], parts, known).to_batches()

        links = sent.withColumn("home", self._part("dst")).mapInArrow(link, _LINKS)
        members = graph.listed_ids().dropna()
        if hubs:  # its first copy may hold no edges, but reports its values
            members = members.union(self._hubs.select("_hub"))
        members = members.withColumn("part", self._part("id"))
        blocks = members.groupBy("part").cogroup(links.groupBy("part")).applyInArrow(_block, _BLOCK)
        self._blocks = blocks.repartition(parts, "part").persist(StorageLevel.MEMORY_AND_DISK)

    def _part(self, vertex: str, copy: Column | None = None) -> Column:
        home = F.pmod(F.xxhash64(vertex), F.lit(self.parts))
        return (home if copy is None else F.pmod(home + copy, F.lit(self.parts))).cast("int")

    def _placed(self, rows: DataFrame) -> DataFrame:
        """``rows(id, ...)`` with their ``part``, those of a hub once for each copy."""
        if self._hubs is None:
            return rows.withColumn("part", self._part("id"))
        copies = F.explode(F.sequence(F.lit(0), F.coalesce("_copies", F.lit(1)) - 1))
        rows = rows.join(self._hubs, F.col("id") == F.col("_hub"), "left").withColumn("_copy", copies)
        return rows.withColumn("part", self._part("id", F.col("_copy"))).drop("_hub", "_copies", "_n", "_copy")

    def _with_blocks(self, rows: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return self._blocks.groupBy("part").cogroup(rows.groupBy("part")).applyInArrow(step, schema)

    def start(self, *values: float, known: DataFrame | None = None) -> DataFrame:
        """The state in which each vertex has ``values``, or those in the columns of ``known(id, ...)`` where it is listed."""
        names = [c for c in known.columns if c != "id"] if known is not None else []

        def fill(block: pa.Table, rows: pa.Table | None = None) -> pa.Table:
            ids = _array(block["ids"][0], np.int64)
            state = np.repeat(np.array(values, np.float64)[:, None], len(ids), 1)
            if rows is not None and rows.num_rows:
                _, at, row = np.intersect1d(ids, rows["id"].to_numpy(), return_indices=True)
                state[:, at] = [rows[c].to_numpy()[row] for c in names]
            return _table([(block["part"][0].as_py(), -1, int(np.count_nonzero(state[-1])), state.tobytes())], _ROWS)

        if known is None:
            return self._blocks.select("part", "ids").groupBy("part").applyInArrow(lambda block: fill(block), _ROWS)
        return self._with_blocks(self._placed(known.dropna()), fill, _ROWS)

    def after(self, state: DataFrame, rule: Rule, rounds: int) -> DataFrame:
        """The state after some rounds, in each of which all vertices send and then follow ``rule``.

        Its column ``active`` counts the vertices of a part that have something to send.
        """
        def step(rule: Rule | None, send: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
            return lambda block, rows: _round(block, rows, rule, send)

        for i in range(rounds + 1 if rounds else 0):
            state = self._with_blocks(state, step(rule if i else None, i < rounds), _ROWS)
        return state

    def values(self, state: DataFrame, *names: str) -> DataFrame:
        """``(id, ...)``: the first values of each vertex's state under the given names."""
        def rows(block: pa.Table, state: pa.Table) -> pa.Table:
            ids = _array(block["ids"][0], np.int64)
            found = _array(state["values"][0], np.float64).reshape(-1, len(ids))
            part = np.full(len(ids), block["part"][0].as_py(), np.int32)
            return pa.table({"part": part, "id": ids} | dict(zip(names, found)))

        found = self._with_blocks(state, rows, "part int, id long, " + ", ".join(f"{n} double" for n in names))
        return found.where(F.col("part") == self._part("id")).drop("part")

    def unpersist(self) -> None:
        self._blocks.unpersist()

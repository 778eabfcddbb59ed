"""Saved rounds of iterative jobs.

Each saved round is a set of Parquet tables in ``<folder>/round-NNNNNN/``
followed by a ``_DONE`` marker that records the job's parameters. A job given
the same folder after a stop resumes from the latest complete round with the
same parameters. Reading a saved round back also cuts the lineage, so plans
stay short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARK = "_DONE"


def edge_identity(edges: DataFrame) -> str:
    """The number of edge rows and a sum of their hashes, whatever their order: other edges differ in it."""
    count, total = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first()
    return f"edges={count}:{total or 0}"


class RoundStore:
    def __init__(self, spark: SparkSession, folder: str, fingerprint: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fingerprint = fingerprint
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: list[int] = []

    def _round_dir(self, k: int) -> str:
        return f"{self.folder}/round-{k:06d}"

    def latest(self, at_most: int | None = None) -> int | None:
        """The newest complete round saved with the same parameters, if any, up to round ``at_most``."""
        root = self._Path(self.folder)
        if not self._fs.exists(root):
            return None
        best = None
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if not name.startswith("round-"):
                continue
            mark = self._Path(st.getPath(), _MARK)
            if not self._fs.exists(mark):
                continue
            if self._read_text(mark) != self.fingerprint:
                raise ValueError(
                    f"{self.folder} holds rounds of a run with other parameters; use another folder"
                )
            k = int(name.split("-", 1)[1])
            if at_most is None or k <= at_most:
                best = k if best is None or k > best else best
        return best

    def load(self, k: int, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._round_dir(k)}/{name}")

    def save(self, k: int, tables: dict[str, DataFrame], keep: int = 2) -> dict[str, DataFrame]:
        """Write the tables of round ``k``, mark it complete and read it back."""
        d = self._round_dir(k)
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{d}/{name}")
        self._write_text(self._Path(f"{d}/{_MARK}"), self.fingerprint)
        self._made.append(k)
        # Older rounds that this run wrote itself are no longer needed.
        while len(self._made) > keep:
            old = self._made.pop(0)
            self._fs.delete(self._Path(self._round_dir(old)), True)
        return {name: self.load(k, name) for name in tables}

    def _write_text(self, path, text: str) -> None:
        out = self._fs.create(path, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path) -> str:
        stream = self._fs.open(path)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in Spark's checkpoint folder.

    The rows are cached first so that writing the checkpoint does not compute
    them a second time; the cache is released once the files are written.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out

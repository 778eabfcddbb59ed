"""The tables of a folder of Parquet files, and tables written on the way to a result."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from weftgraph.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str, compression: str = "zstd", session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return it as read back, by ``session`` if given.

    Later readers neither recompute it nor depend on the executors that made it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, name: str, *partition_by: str) -> Iterator[DataFrame]:
    """:func:`saved` for a table that only the enclosed steps read; its files are removed after them.

    Columns of ``partition_by``, the last ones of ``df``, become folders.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

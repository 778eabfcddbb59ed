"""Shared folders for saved rounds, lineage cuts and job outputs.

Iterative jobs write their state to the folder the cluster names in
``spark.checkpoint.dir`` so that a lost executor, or a restarted application,
can pick up from durable files instead of recomputing a long lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            base = None
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder that every "
            "executor can reach (for example on HDFS or object storage)"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/weftgraph/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's own checkpoint() at the shared folder when unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/weftgraph/rdd")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session of the same application with the settings of ``spark`` and these besides, which ``spark`` does not get."""
    new = spark.newSession()
    for name, value in ({k: v for k, v in spark.conf.getAll.items() if spark.conf.isModifiable(k)} | settings).items():
        new.conf.set(name, value)
    return new

"""Streams that keep derived tables current: groups of connected vertices, and changes per hour.

A batch reads what the batches before it left and writes its own state under its
number, replacing what an earlier try of the same batch may have left. A replay
therefore ends in the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weftgraph.operators.components import components, with_sizes
from weftgraph.operators.updates import DELETE, UPSERT, apply_winners, valid_changes
from weftgraph.plans.common import coauthor_edges, coauthor_graph
from weftgraph.session import run_dir
from weftgraph.sources.tables import saved
from weftgraph.streaming.jobs import stream_table

#: The state before the first batch.
START = -1


def _before(spark: SparkSession, path: str, batch: int | None = None) -> DataFrame:
    """The newest state under ``path`` that is older than ``batch``, or the newest of all."""
    states = spark.read.parquet(path)
    older = states if batch is None else states.where(F.col("batch") < batch)
    return states.where(F.col("batch") == older.agg(F.max("batch")).first()[0]).drop("batch")


def _run(stream: DataFrame, out_dir: str, write) -> StreamingQuery:
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/_progress").trigger(availableNow=True).start()


def regrouped(groups: DataFrame, edges: DataFrame, changes: DataFrame) -> DataFrame:
    """``groups(node, root)`` after ``changes(src, dst, op)`` led to ``edges``.

    New edges join whole groups. A group is taken apart into its vertices and
    edges only if it lost the last edge between two of them.
    """
    changes = saved(changes.where("src <> dst"), "changes")
    linked = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    parted = changes.where(F.col("op") == DELETE).select("src", "dst").join(linked, ["src", "dst"], "left_anti")
    broken = parted.join(groups, F.col("src") == F.col("node")).select("root").distinct()
    loose = saved(groups.join(broken, "root", "left_semi").select("node"), "loose")
    stands_for = saved(groups.join(broken, "root", "left_anti").select("node", "root").union(loose.select("node", "node")), "groups")
    within = edges.join(loose, F.col("src") == F.col("node"), "left_semi").select("src", "dst")
    links = within.union(changes.where(F.col("op") == UPSERT).select("src", "dst"))
    for end in ("src", "dst"):
        links = links.join(stands_for, F.col(end) == F.col("node"), "left").withColumn(end, F.coalesce("root", end)).select("src", "dst")
    joined = saved(components(links).select(F.col("node").alias("part"), F.col("root").alias("whole")).distinct(), "groups")
    known = stands_for.join(joined, F.col("root") == F.col("part"), "left").select("node", F.coalesce("whole", "root").alias("root"))
    return known.union(joined.join(stands_for, F.col("part") == F.col("node"), "left_anti").select("part", "whole"))


def start_author_groups(spark: SparkSession, log_path: str, edges: DataFrame, out_dir: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the groups of connected vertices current while changes to ``edges`` stream in."""
    first = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/groups/batch={START}/_SUCCESS")
    if not first.getFileSystem(spark._jsc.hadoopConfiguration()).exists(first):
        none = valid_changes(spark.read.parquet(log_path)).limit(0).select("src", "dst", F.struct("updated_at", "update_id", "op", "weight").alias("c"))
        none.write.mode("overwrite").parquet(f"{out_dir}/winners/batch={START}")
        components(edges).write.mode("overwrite").parquet(f"{out_dir}/groups/batch={START}")

    def write(batch: DataFrame, number: int) -> None:
        old = _before(spark, f"{out_dir}/winners", number)
        new = valid_changes(batch).select("src", "dst", F.struct("updated_at", "update_id", "op", "weight").alias("c"))
        old.union(new).groupBy("src", "dst").agg(F.max("c").alias("c")).write.mode("overwrite").parquet(f"{out_dir}/winners/batch={number}")
        winners = spark.read.parquet(f"{out_dir}/winners/batch={number}").select("src", "dst", "c.op", "c.weight")
        changed = winners.join(new.select("src", "dst").distinct(), ["src", "dst"], "left_semi")
        groups = regrouped(_before(spark, f"{out_dir}/groups", number), saved(apply_winners(edges, winners), "edges"), changed)
        groups.write.mode("overwrite").parquet(f"{out_dir}/groups/batch={number}")

    return _run(stream_table(spark, log_path, files_per_trigger), out_dir, write)


def author_groups_result(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    winners = _before(spark, f"{out_dir}/winners").select("src", "dst", "c.op", "c.weight")
    graph = coauthor_graph(spark, folder, edges=apply_winners(coauthor_edges(spark, folder), winners))
    return with_sizes(graph.vertex_ids(), _before(spark, f"{out_dir}/groups")).toDF("author_id", "component", "size")


def stream_author_groups(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every author's group of connected coauthors after the change log has streamed in."""
    out = out_dir or run_dir(spark, "stream-groups")
    start_author_groups(spark, f"{folder}/edge_updates.parquet", coauthor_edges(spark, folder), out).awaitTermination()
    return author_groups_result(spark, folder, out)


def start_changes_per_hour(spark: SparkSession, log_path: str, out_dir: str, grace: str = "1 hour", files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the changes of each hour; those that arrive more than ``grace`` after its end are late.

    Late changes go to a table of their own. The ids of counted changes are kept
    by month, and a batch reads only the months that it has changes for, so hours
    that nothing arrives for any more cost nothing.
    """

    def write(batch: DataFrame, number: int) -> None:
        hour = F.date_trunc("hour", "updated_at")
        late = F.col("ingested_at") > hour + F.expr("interval 1 hour") + F.expr(f"interval {grace}")
        rows = batch.dropDuplicates(["update_id"]).withColumns({"hour": hour, "late": late, "month": F.date_format(hour, "yyyy-MM")})
        rows = saved(rows, "changes")
        if number:
            months = [r["month"] for r in rows.select("month").distinct().collect()]
            counted = spark.read.schema("update_id long, batch int, month string").parquet(f"{out_dir}/counted")
            rows = rows.join(counted.where((F.col("batch") < number) & F.col("month").isin(months)).select("update_id"), "update_id", "left_anti")
        rows.where("late").drop("late", "month").write.mode("overwrite").parquet(f"{out_dir}/late/batch={number}")
        counts = rows.groupBy("hour").agg(F.count(F.when(~F.col("late"), 1)).alias("on_time"), F.count(F.when(F.col("late"), 1)).alias("late"))
        counts.write.mode("overwrite").parquet(f"{out_dir}/hours/batch={number}")
        rows.select("update_id", "month").repartition("month").write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/counted/batch={number}")

    return _run(stream_table(spark, log_path, files_per_trigger), out_dir, write)


def changes_per_hour_result(spark: SparkSession, out_dir: str) -> DataFrame:
    hours = spark.read.schema("hour timestamp, on_time long, late long").parquet(f"{out_dir}/hours")
    return hours.groupBy("hour").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))


def stream_changes_per_hour(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Edge changes per hour as they stream in, apart from those that came after the hour had closed."""
    out = out_dir or run_dir(spark, "stream-hours")
    start_changes_per_hour(spark, f"{folder}/edge_updates.parquet", out).awaitTermination()
    return changes_per_hour_result(spark, out)

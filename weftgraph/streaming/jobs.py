"""Streaming jobs over growing tables.

Each job reads its input with ``readStream`` and writes through
``foreachBatch``. A micro-batch writes its output under its own batch id
(``.../batch=N``) with overwrite, so when a restarted query replays a batch
whose offsets were logged but not committed, the replay replaces its earlier
output instead of adding to it. Progress lives in the query's checkpoint
folder; results are read by reducing the per-batch outputs.

The reductions are chosen so that replays and redelivered rows change
nothing: counts are summed once per batch id, and change-log winners are
maxima, which absorb copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weftgraph.operators.text import line_counts
from weftgraph.operators.updates import apply_winners, quarantine_changes, valid_changes
from weftgraph.plans.common import coauthor_edges, publish
from weftgraph.session import run_dir
from weftgraph.sources.text import parse_edge_lines, parse_follower_lines


def stream_table(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (a folder, or a single file) as a stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def _batch_writer(out_dir: str, make):
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in make(batch).items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")

    return write


def _start(stream: DataFrame, out_dir: str, make, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(_batch_writer(out_dir, make)).option(
        "checkpointLocation", f"{out_dir}/_progress"
    )
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema + ", batch bigint")
    return spark.read.parquet(path)


# ------------------------------------------------------------- line counts


def start_line_counts(spark: SparkSession, lines_path: str, out_dir: str, **kw) -> StreamingQuery:
    """Per batch, the lines containing 'a' and 'b'."""
    return _start(stream_table(spark, lines_path, kw.pop("files_per_trigger", None)), out_dir,
                  lambda b: {"counts": line_counts(b)}, **kw)


def line_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_parts(spark, f"{out_dir}/counts", "lines_with_a bigint, lines_with_b bigint")
    return parts.agg(
        F.coalesce(F.sum("lines_with_a"), F.lit(0)).cast("bigint").alias("lines_with_a"),
        F.coalesce(F.sum("lines_with_b"), F.lit(0)).cast("bigint").alias("lines_with_b"),
    )


def stream_line_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Running counts of lines containing 'a' and 'b', read as a stream."""
    out = out_dir or run_dir(spark, "stream-lines")
    start_line_counts(spark, f"{folder}/doc_lines.parquet", out).awaitTermination()
    return line_counts_result(spark, out)


# ------------------------------------------------------ follower in-degrees


def start_follower_in_degrees(spark: SparkSession, lines_path: str, out_dir: str, **kw) -> StreamingQuery:
    """A stateful streaming count of follower edges per followed user.

    The state store keeps the running counts; each batch emits the users whose
    count changed (update mode), stored under the batch id.
    """
    lines = stream_table(spark, lines_path, kw.pop("files_per_trigger", None))
    rows, _ = parse_follower_lines(lines)
    counts = rows.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    w = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out_dir, lambda b: {"updates": b}))
        .option("checkpointLocation", f"{out_dir}/_progress")
    )
    w = w.trigger(availableNow=True) if kw.get("available_now", True) else w.trigger(processingTime="10 seconds")
    return w.start()


def follower_in_degrees_result(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_parts(spark, f"{out_dir}/updates", "user_id bigint, followers bigint")
    latest = parts.groupBy("user_id").agg(F.max_by("followers", "batch").alias("followers"))
    return latest.select("user_id", F.col("followers").cast("bigint"))


def stream_follower_in_degrees(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per followed user, the number of valid follower lines, kept by a stream."""
    out = out_dir or run_dir(spark, "stream-followers")
    start_follower_in_degrees(spark, f"{folder}/follower_lines.parquet", out).awaitTermination()
    return follower_in_degrees_result(spark, out)


# -------------------------------------------------------- edge file ingest


def start_edge_file_ingest(spark: SparkSession, lines_path: str, out_dir: str, **kw) -> StreamingQuery:
    """Parse each batch of raw edge lines into typed edges and a quarantine."""

    def make(b: DataFrame):
        rows, bad = parse_edge_lines(b)
        return {"edges": rows, "quarantine": bad}

    return _start(stream_table(spark, lines_path, kw.pop("files_per_trigger", None)), out_dir, make, **kw)


def edge_file_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_parts(spark, f"{out_dir}/edges", "src bigint, dst bigint, weight bigint").select("src", "dst", "weight")


def stream_edge_file_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The typed edge table after the whole raw edge file has streamed in."""
    out = out_dir or run_dir(spark, "stream-edge-file")
    start_edge_file_ingest(spark, f"{folder}/coauthor_lines.parquet", out).awaitTermination()
    return edge_file_result(spark, out)


# -------------------------------------------------------------- edge updates


def start_edge_updates(spark: SparkSession, log_path: str, out_dir: str, **kw) -> StreamingQuery:
    """Per batch, the winning valid change per pair, and the invalid changes."""

    def make(b: DataFrame):
        v = valid_changes(b)
        win = v.groupBy("src", "dst").agg(F.max(F.struct("updated_at", "update_id", "op", "weight")).alias("c"))
        return {"winners": win, "quarantine": quarantine_changes(b)}

    return _start(stream_table(spark, log_path, kw.pop("files_per_trigger", None)), out_dir, make, **kw)


def merged_edges_result(spark: SparkSession, out_dir: str, edges: DataFrame) -> DataFrame:
    """The edge table with every change seen so far applied."""
    schema = "src bigint, dst bigint, c struct<updated_at: timestamp, update_id: bigint, op: string, weight: bigint>"
    parts = _read_parts(spark, f"{out_dir}/winners", schema)
    win = parts.groupBy("src", "dst").agg(F.max("c").alias("c"))
    win = win.select("src", "dst", F.col("c.op").alias("op"), F.col("c.weight").alias("weight"))
    return apply_winners(edges, win)


def stream_edge_updates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The co-author edge table kept merged with the change log read as a stream."""
    out = out_dir or run_dir(spark, "stream-updates")
    start_edge_updates(spark, f"{folder}/edge_updates.parquet", out).awaitTermination()
    merged = merged_edges_result(spark, out, coauthor_edges(spark, folder))
    return publish(spark, merged, "stream-updates", out, "merged")

"""Line-oriented readers: one row per text line, parsed with column expressions.

Every parser returns ``(rows, quarantine)``. ``rows`` holds the typed rows of
valid lines; ``quarantine`` holds each invalid line with a ``reason``. Nothing
fails on a bad line, and no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.functions.parsing import strict_long, trim_chars, with_parsed

# Characters removed around numeric fields of the tab-separated files.
_FIELD_BLANKS = " \t\r"


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line of a text file or folder, in a column ``line``."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if min_partitions is not None and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def _split(lines: DataFrame, col: str, pattern: str) -> DataFrame:
    return with_parsed(lines, _f=F.split(F.col(col), pattern, -1))


def _quarantine(df: DataFrame, col: str, reason: Column) -> DataFrame:
    return df.filter(reason.isNotNull()).select(F.col(col).alias("line"), reason.alias("reason"))


def parse_author_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``name<TAB>id`` lines into ``(author_id, name)``.

    The id is the second field with blanks, tabs and carriage returns trimmed;
    the name is the first field unchanged. Extra fields are ignored.
    """
    df = _split(lines, col, "\t")
    n = F.size("_f")
    raw_id = F.when(n >= 2, trim_chars(F.col("_f")[1], _FIELD_BLANKS))
    df = with_parsed(df, _id=strict_long(raw_id))
    reason = (
        F.when(n < 2, F.lit("too_few_fields"))
        .when(F.col("_id").isNull(), F.lit("bad_id"))
    )
    rows = df.filter(reason.isNull()).select(
        F.col("_id").alias("author_id"), F.col("_f")[0].alias("name")
    )
    return rows, _quarantine(df, col, reason)


def parse_edge_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``src<TAB>dst<TAB>weight`` lines into typed weighted edges.

    Each of the first three fields, trimmed, must be a 64-bit integer; negative
    weights are kept. Extra fields are ignored.
    """
    df = _split(lines, col, "\t")
    n = F.size("_f")
    parsed = [
        strict_long(F.when(n >= 3, trim_chars(F.col("_f")[i], _FIELD_BLANKS))) for i in range(3)
    ]
    df = with_parsed(df, _s=parsed[0], _d=parsed[1], _w=parsed[2])
    reason = (
        F.when(n < 3, F.lit("too_few_fields"))
        .when(F.col("_s").isNull(), F.lit("bad_src"))
        .when(F.col("_d").isNull(), F.lit("bad_dst"))
        .when(F.col("_w").isNull(), F.lit("bad_weight"))
    )
    rows = df.filter(reason.isNull()).select(
        F.col("_s").alias("src"), F.col("_d").alias("dst"), F.col("_w").alias("weight")
    )
    return rows, _quarantine(df, col, reason)


def parse_follower_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Whitespace edge-list lines (``follower followed``) into edges of weight 1.

    Empty lines and lines starting with ``#`` are skipped without a quarantine
    row. Other lines are split on runs of blanks and tabs; the first two tokens
    must be 64-bit integers and further tokens are ignored.
    """
    line = F.col(col)
    skipped = (line == "") | line.startswith("#")
    tokens = F.split(trim_chars(line, " \t"), "[ \t]+", -1)
    df = with_parsed(lines.filter(~skipped), _t=F.when(trim_chars(line, " \t") == "", F.array()).otherwise(tokens))
    n = F.size("_t")
    df = with_parsed(df, _s=strict_long(F.when(n >= 2, F.col("_t")[0])), _d=strict_long(F.when(n >= 2, F.col("_t")[1])))
    reason = (
        F.when(n < 2, F.lit("too_few_tokens"))
        .when(F.col("_s").isNull(), F.lit("bad_src"))
        .when(F.col("_d").isNull(), F.lit("bad_dst"))
    )
    rows = df.filter(reason.isNull()).select(
        F.col("_s").alias("src"), F.col("_d").alias("dst"), F.lit(1).alias("weight")
    )
    return rows, _quarantine(df, col, reason)


def parse_user_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``id,name[,ignored...]`` lines into ``(user_id, name)``.

    Quotes are ordinary characters; the id is the first field trimmed of
    blanks; the second field, possibly empty, is the name.
    """
    df = _split(lines, col, ",")
    n = F.size("_f")
    df = with_parsed(df, _id=strict_long(F.when(n >= 2, trim_chars(F.col("_f")[0], " \t"))))
    reason = (
        F.when(n < 2, F.lit("too_few_fields"))
        .when(F.col("_id").isNull(), F.lit("bad_id"))
    )
    rows = df.filter(reason.isNull()).select(
        F.col("_id").alias("user_id"), F.col("_f")[1].alias("name")
    )
    return rows, _quarantine(df, col, reason)


def parse_vertex_lines(
    lines: DataFrame, sep: str = "\t", id_field: int = 1, name_field: int = 0, col: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Delimited vertex lines into ``(id, name)``: the id field trimmed of blanks,
    tabs and carriage returns must be a 64-bit integer; the name field is kept
    unchanged. Both files of the co-author and follower data are this shape,
    with opposite field orders."""
    df = _split(lines, col, re.escape(sep))
    n = F.size("_f")
    need = max(id_field, name_field) + 1
    df = with_parsed(df, _id=strict_long(F.when(n >= need, trim_chars(F.col("_f")[id_field], _FIELD_BLANKS))))
    reason = F.when(n < need, F.lit("too_few_fields")).when(F.col("_id").isNull(), F.lit("bad_id"))
    rows = df.filter(reason.isNull()).select(F.col("_id").alias("id"), F.col("_f")[name_field].alias("name"))
    return rows, _quarantine(df, col, reason)


def read_vertices(
    spark: SparkSession, path: str, sep: str = "\t", id_field: int = 1, name_field: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Read a vertex text file (``name<TAB>id`` by default; ``sep=",", id_field=0,
    name_field=1`` for ``id,name`` files)."""
    return parse_vertex_lines(read_lines(spark, path), sep, id_field, name_field)


def read_edges(
    spark: SparkSession, path: str, sep: str = "\t", weight_field: int | None = 2, default_weight: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Read a delimited edge file into ``(src, dst, weight)``.

    With ``weight_field=None`` only two fields are needed and every edge gets
    ``default_weight``.
    """
    lines = read_lines(spark, path)
    if sep == "\t" and weight_field == 2:
        return parse_edge_lines(lines)
    return parse_delimited_edges(lines, sep, weight_field, default_weight)


def parse_delimited_edges(
    lines: DataFrame, sep: str = "\t", weight_field: int | None = None, default_weight: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Delimited ``src``, ``dst`` lines into ``(src, dst, weight)``; by default the weight is never read."""
    df = _split(lines, "line", re.escape(sep))
    n = F.size("_f")
    need = 2 if weight_field is None else max(2, weight_field) + 1
    vals = {
        "_s": strict_long(F.when(n >= need, trim_chars(F.col("_f")[0], _FIELD_BLANKS))),
        "_d": strict_long(F.when(n >= need, trim_chars(F.col("_f")[1], _FIELD_BLANKS))),
    }
    if weight_field is None:
        vals["_w"] = F.lit(default_weight).cast("bigint")
    else:
        vals["_w"] = strict_long(F.when(n >= need, trim_chars(F.col("_f")[weight_field], _FIELD_BLANKS)))
    df = with_parsed(df, **vals)
    reason = (
        F.when(n < need, F.lit("too_few_fields"))
        .when(F.col("_s").isNull(), F.lit("bad_src"))
        .when(F.col("_d").isNull(), F.lit("bad_dst"))
        .when(F.col("_w").isNull(), F.lit("bad_weight"))
    )
    rows = df.filter(reason.isNull()).select(
        F.col("_s").alias("src"), F.col("_d").alias("dst"), F.col("_w").alias("weight")
    )
    return rows, _quarantine(df, "line", reason)


def read_edge_list(spark: SparkSession, path: str):
    """A whitespace edge list as a graph: vertices are the endpoints, attribute 1."""
    from weftgraph.operators.graph import Graph

    rows, _ = parse_follower_lines(read_lines(spark, path))
    return Graph.from_edges(rows, default=1)


def write_lines(df: DataFrame, path: str, line: Column | str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row to a folder of text files."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).text(path)

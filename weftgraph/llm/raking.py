"""Mixing a corpus to target shares by iterative proportional fitting.

Tokens are summed into cells, one for each combination of source, language
and topic. Raking scales the cells until their sums agree with the target
share of every source, language and topic at once. A cell's scale is the number
of copies expected of each of its documents: a document with 0.8 is kept four
times in five, and one with 2.5 comes two or three times. So the expected
mixture has the target shares and the wanted size, however rare a cell is.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.storage import unit_hash
from weftgraph.sources.tables import saved, temporary

WORD = r"[^\x20\x09-\x0D]+"


def text_form(text: Column) -> Column:
    """A plain topic label from the form of a text: table, notice, passage or article."""
    text = F.coalesce(text, F.lit(""))
    return (
        F.when(F.contains(text, F.lit(" | ")), "table")
        .when(F.contains(text, F.lit("!!")), "notice")
        .when(F.length(text) < 1500, "passage")
        .otherwise("article")
    )


#: What a marginal aims for: a temperature, or the wanted shares of some of its values.
Target = float | Mapping[str | None, float]


def _target_shares(cells: DataFrame, column: str, target: Target, mass: str) -> DataFrame:
    """``(_value, _share)`` for each value of ``column``; the shares sum to one."""
    sums = cells.groupBy(F.col(column).alias("_value")).agg(F.sum(mass).cast("double").alias("_sum"))
    if isinstance(target, Mapping):
        rest = 1.0 - sum(target.values())
        if rest < -1e-9 or min(target.values(), default=0.0) < 0:
            raise ValueError(f"the shares of {column} must be positive and sum to at most one")
        given = F.lit(None).cast("double")
        for value, wanted in target.items():
            given = F.when(F.col("_value").eqNullSafe(F.lit(value)), F.lit(float(wanted))).otherwise(given)
        others = sums.where(given.isNull()).agg(F.sum("_sum")).first()[0]
        share = F.coalesce(given, F.col("_sum") * (max(rest, 0.0) / (others or 1.0)))
    else:
        share = F.pow("_sum", F.lit(float(target)))
    whole = sums.agg(F.sum(share)).first()[0]
    return sums.select("_value", (share / (whole or 1.0)).alias("_share"))


def rake(
    cells: DataFrame, targets: Mapping[str, Target], mass: str = "tokens", into: str = "scale", tolerance: float = 1e-4, max_sweeps: int = 50
) -> DataFrame:
    """``cells`` with a column ``into`` of scales that make the scaled ``mass`` meet every marginal target.

    ``targets`` names the marginal columns. With a number, the target share of a
    value is its present share raised to that temperature, made to sum to one: 1
    keeps the present mixture and 0 makes all values equal. With a mapping such
    as ``{"books": 0.3}`` the named values get these shares, and the others
    divide the rest as they do now; shares of values that no cell has go to all
    others in proportion. Null is a value like any other.

    Sweeps end when no scale moves by more than ``tolerance`` of itself. A
    warning names the columns where a share is still over 1 % off its target,
    as happens where no scales can meet all targets.
    """
    total = cells.agg(F.sum(mass)).first()[0] or 0
    fitted = cells.withColumn(into, F.lit(1.0))
    for number, (column, target) in enumerate(targets.items()):
        shares = _target_shares(cells, column, target, mass)
        fitted = fitted.join(shares, F.col(column).eqNullSafe(F.col("_value"))).drop("_value").withColumnRenamed("_share", f"_share_{number}")
    scaled = F.sum(F.col(mass) * F.col(into))
    with ExitStack() as sweeps:
        fitted = sweeps.enter_context(temporary(fitted, "cells"))
        for _ in range(max_sweeps):
            step = fitted.withColumn("_before", F.col(into))
            for number, column in enumerate(targets):
                present = step.groupBy(F.col(column).alias("_value")).agg(scaled.alias("_present"))
                factor = F.when(F.col("_present") > 0, total * F.col(f"_share_{number}") / F.col("_present")).otherwise(0.0)
                step = step.join(present, F.col(column).eqNullSafe(F.col("_value"))).withColumn(into, F.col(into) * factor).drop("_value", "_present")
            fitted = sweeps.enter_context(temporary(step, "cells"))
            moved = fitted.where("_before > 0").agg(F.max(F.abs(F.col(into) / F.col("_before") - 1))).first()[0]
            fitted = fitted.drop("_before")
            if moved is None or moved <= tolerance:
                break
        missed = []
        for number, column in enumerate(targets):
            reached = fitted.groupBy(column, f"_share_{number}").agg(scaled.alias("_reached")).where(f"_share_{number} > 0")
            error = reached.agg(F.max(F.abs(F.col("_reached") / (F.col(f"_share_{number}") * total) - 1))).first()[0]
            if (error or 0) > 0.01:
                missed.append(f"{column} by {error:.1%}")
        if missed:
            warnings.warn(f"shares miss their targets: {', '.join(missed)}", stacklevel=2)
        return saved(fitted.select(*cells.columns, into), "scales")


def mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    labels: Mapping[str, Column] | None = None,
    into: str = "mixture",
    key: str = "doc_id",
    text: str = "text",
    seed: int = 7,
    size: float = 1.0,
) -> DataFrame:
    """``docs`` with a column ``into``: struct (n_tokens, weight, probability, copies, sampled).

    ``targets`` is as in :func:`rake`; ``labels`` gives the marginals that are
    no columns of ``docs``, or that replace one here. All columns of ``docs``
    stay as they are, whatever their names. The mixture is expected to hold
    ``size`` times the tokens of ``docs``.

    ``weight`` is the expected number of copies, the cell's scale times
    ``size``; ``copies`` is that number rounded up or down by a number drawn
    from the key and the text, so repeated rows are all decided alike.
    ``sampled`` tells whether there is any copy, and ``probability`` its chance.
    Null, empty and blank texts carry no tokens and take the scale of their
    cell, or 1 where the whole cell is empty. An empty table gives an empty one.
    """
    marginals = {name: (labels or {}).get(name, F.col(name)) for name in targets}
    tokens = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    drawn = unit_hash(key, F.xxhash64(text), seed=seed)
    rows = docs.select(F.struct("*").alias("_row"), F.struct(*[c.alias(n) for n, c in marginals.items()]).alias("_cell"), tokens.alias("_tokens"), drawn.alias("_drawn"))
    cells = rows.groupBy("_cell").agg(F.sum("_tokens").alias("_tokens")).where("_tokens > 0").select("_cell.*", "_tokens")
    scaled = rake(saved(cells, "cells"), targets, "_tokens", "_scale")
    scaled = scaled.select(F.struct(*targets).alias("_scaled"), "_scale")
    weight = F.coalesce("_scale", F.lit(1.0)) * size
    copies = (F.floor(weight) + (F.col("_drawn") < weight - F.floor(weight)).cast("int")).cast("int")
    decided = F.struct(
        F.col("_tokens").alias("n_tokens"),
        weight.alias("weight"),
        F.least(weight, F.lit(1.0)).alias("probability"),
        copies.alias("copies"),
        (copies > 0).alias("sampled"),
    )
    # The cells are few beside the documents, but their number is unbounded: Spark picks the join by their size.
    placed = rows.join(scaled, F.col("_cell").eqNullSafe(F.col("_scaled")), "left")
    return placed.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != into], decided.alias(into))

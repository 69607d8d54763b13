"""Building blocks shared by the indicators: level filters and stage pairing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.accounts import with_account_level
from erario.schema import LEVEL_FUNCTION


def rows_of_level(ledger: DataFrame, *levels: str) -> DataFrame:
    """Ledger rows of the given account levels (the level is derived if absent)."""
    ledger = with_account_level(ledger)
    cond = F.col("account_level").isin(*levels) if len(levels) > 1 else (
        F.col("account_level") == F.lit(levels[0])
    )
    return ledger.where(cond)


def function_rows(ledger: DataFrame) -> DataFrame:
    """Rows of function level: the only level whose sums never count money twice."""
    return rows_of_level(ledger, LEVEL_FUNCTION)


def stage_sums(
    rows: DataFrame,
    keys: Sequence[str],
    stages: Mapping[str, str | Sequence[str]],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One pass over the rows: a conditional sum and a row-exists flag per stage.

    `stages` maps an output name to one stage label or several. The sum is
    NULL when the stage has no non-NULL amount; `has_<name>` tells whether the
    key has at least one row of the stage, NULL amount or not. This replaces a
    two-sided join of per-stage totals with a single aggregate: one scan and
    one shuffle, with partial aggregation before the shuffle.
    """
    wanted: list[str] = []
    aggs: list[Column] = []
    for name, labels in stages.items():
        labels = (labels,) if isinstance(labels, str) else tuple(labels)
        wanted.extend(labels)
        in_stage = F.col("stage").isin(*labels)
        aggs.append(F.sum(F.when(in_stage, F.col("amount"))).alias(name))
        aggs.append(F.bool_or(in_stage).alias(f"has_{name}"))
    return (
        rows.where(F.col("stage").isin(*sorted(set(wanted))))
        .groupBy(*keys)
        .agg(*aggs, *extra)
    )


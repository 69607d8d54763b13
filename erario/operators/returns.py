"""Scores of filed returns: how many faults each one has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.accounts import with_account_level
from erario.operators.common import rows_of_level
from erario.operators.quality import (
    hierarchy_reconciliation,
    stage_consistency,
    total_reconciliation,
    with_label_problem,
)
from erario.schema import ALL_STAGES, LEDGER_COLUMNS, LEVEL_FUNCTION, LEVEL_SUBFUNCTION
from erario.session import materialise

RETURN = ("entity", "year")


def account_sums(ledger: DataFrame) -> DataFrame:
    """One row per return, stage and account: its summed `amount` and its rows by kind.

    `row_count` counts all rows, `unreadable` those without an amount and `repeated` those that are
    copies of another; `in_conflict` tells whether the amounts differ. Rows are dealt once by return,
    and copies are counted where they lie. The rows of a return stay together, so they
    take little room, and later sums by return are nearly complete before they are dealt again.
    """
    key = [*RETURN, "stage", "account"]
    rows = ledger.where(F.col("entity").isNotNull()).select(*LEDGER_COLUMNS).repartition(*RETURN)
    copies = rows.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    sums = copies.groupBy(*key).agg(
        F.sum(F.col("amount") * F.col("copies")).alias("amount"),
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.col("amount").isNull(), F.col("copies")).otherwise(0)).alias("unreadable"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.coalesce(F.min("amount") < F.max("amount"), F.lit(False)).alias("in_conflict"),
    )
    return with_account_level(sums)


def return_quality(ledger: DataFrame, functions: DataFrame, subfunctions: DataFrame) -> DataFrame:
    """One row per return, a named entity's filing of one year, with its faults of each kind.

    Counts unreadable amounts, repeated rows, accounts with contradictory amounts, sums that
    do not add up (functions, grand totals, stages) and labels off the code lists, and lists
    the stages without any row. Rows without an entity belong to no return.

    The ledger is read once. Its sums by account are stored, and all checks work on them.
    """
    sums = materialise(account_sums(ledger), "account-sums")
    stages_filed = F.array(*[F.when(F.bool_or(F.col("stage") == s), F.lit(s)) for s in ALL_STAGES])
    returns = sums.groupBy(*RETURN).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("unreadable").alias("unreadable_count"),
        F.sum("repeated").alias("repeated_count"),
        F.count_if("in_conflict").alias("conflict_count"),
        F.array_sort(F.array_except(F.array(*map(F.lit, ALL_STAGES)), stages_filed)).alias("missing_stages"),
    )
    labels = (
        rows_of_level(sums, LEVEL_FUNCTION, LEVEL_SUBFUNCTION)
        .select(*RETURN, "account", "account_level")
        .distinct()
    )
    faults = {
        "function_gap_count": hierarchy_reconciliation(sums),
        "total_gap_count": total_reconciliation(sums),
        "stage_gap_count": stage_consistency(sums),
        "label_problem_count": with_label_problem(labels, functions, subfunctions),
    }
    # Every fault becomes a row of its return, so one aggregate counts all kinds.
    found = reduce(
        DataFrame.unionByName, [rows.select(*RETURN, F.lit(kind).alias("kind")) for kind, rows in faults.items()]
    )
    counts = found.groupBy(*RETURN).agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in faults])
    return returns.join(counts, list(RETURN), "left").select(
        *RETURN, "row_count", "unreadable_count", "repeated_count", "conflict_count",
        *[F.coalesce(kind, F.lit(0)).alias(kind) for kind in faults],
        "missing_stages",
    )

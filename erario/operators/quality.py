"""Ledger quality checks: profile, duplicates, conflicts, naming and hierarchy gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.accounts import (
    function_code,
    normalised_label,
    residual_function_code,
    subfunction_code,
)
from erario.functions.text import sorted_distinct, strip_ws
from erario.operators.common import function_rows, rows_of_level, stage_sums
from erario.schema import (
    LEDGER_COLUMNS,
    LEVEL_FUNCTION,
    LEVEL_RESIDUAL,
    LEVEL_SUBFUNCTION,
    LEVEL_TOTAL,
    STAGE_CARRY_PROCESSED,
    STAGE_CARRY_UNPROCESSED,
    STAGE_COMMITTED,
    STAGE_PAID,
    STAGE_SETTLED,
)


def ledger_profile(ledger: DataFrame, columns=LEDGER_COLUMNS) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values for every ledger column.

    One narrow aggregate per column: each reads a single Parquet column and
    counts its distinct values with partial aggregation, so no row is
    multiplied by the number of columns.
    """
    parts = [
        ledger.select(c).agg(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.count(F.lit(1)) - F.count(c)).alias("null_count"),
            F.count_distinct(c).alias("distinct_count"),
        )
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dealt_by_return(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns of all rows, dealt by entity and year where these are among them.

    Few rows are alike, so grouping them before they are dealt would only cost memory. The
    rows of a return stay together and repeat each other's texts, so they take little room.
    """
    key = [c for c in ("entity", "year") if c in columns]
    return ledger.select(*columns).repartition(*(key or columns))


def duplicate_rows(ledger: DataFrame, columns=LEDGER_COLUMNS) -> DataFrame:
    """Full rows that occur at least twice, NULL equal to NULL, with their copies."""
    return (
        _dealt_by_return(ledger, columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def conflicting_amounts(ledger: DataFrame) -> DataFrame:
    """(entity, year, stage, account) keys filed with two or more distinct amounts."""
    key = ["entity", "year", "stage", "account"]
    return (
        _dealt_by_return(ledger, [*key, "amount"])
        .groupBy(*key)
        .agg(
            F.count_distinct("amount").alias("amount_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .where(F.col("amount_count") >= 2)
    )


def entity_name_conflicts(ledger: DataFrame) -> DataFrame:
    """Entity codes filed under two or more distinct names."""
    rows = ledger.where(F.col("entity_code").isNotNull() & F.col("entity").isNotNull())
    return (
        rows.groupBy("entity_code")
        .agg(
            F.count_distinct("entity").alias("name_count"),
            sorted_distinct("entity").alias("names"),
            sorted_distinct("year").alias("years"),
        )
        .where(F.col("name_count") >= 2)
    )


def account_code_validation(
    ledger: DataFrame, functions: DataFrame, subfunctions: DataFrame
) -> DataFrame:
    """Function and subfunction labels whose code is unknown or whose name differs.

    The code lists are fixed-size reference tables (27 functions and about a
    hundred subfunctions); labels are grouped before the lookup.
    """
    labels = (
        rows_of_level(ledger, LEVEL_FUNCTION, LEVEL_SUBFUNCTION)
        .groupBy("account", "account_level")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return with_label_problem(labels, functions, subfunctions).select(
        "account", "account_level", "problem", "row_count"
    )


def with_label_problem(labels: DataFrame, functions: DataFrame, subfunctions: DataFrame) -> DataFrame:
    """The rows whose function or subfunction label has a problem, with that problem."""
    t = strip_ws("account")
    coded = labels.select(
        "*",
        function_code("account").alias("fcode"),
        F.when(F.col("account_level") == LEVEL_SUBFUNCTION, subfunction_code("account")).alias(
            "scode"
        ),
        strip_ws(F.substr(t, F.instr(t, "-") + F.lit(1))).alias("name"),
    )
    fn = functions.select(
        F.col("function_code").alias("fcode"), F.col("function_name").alias("fname")
    )
    sf = subfunctions.select(
        F.col("subfunction_code").alias("scode"), F.col("subfunction_name").alias("sname")
    )
    joined = coded.join(F.broadcast(fn), "fcode", "left").join(F.broadcast(sf), "scode", "left")
    is_sub = F.col("account_level") == LEVEL_SUBFUNCTION
    expected = F.when(is_sub, F.col("sname")).otherwise(F.col("fname"))
    problem = (
        F.when(F.col("fname").isNull(), F.lit("unknown_function"))
        .when(is_sub & F.col("sname").isNull(), F.lit("unknown_subfunction"))
        .when(~F.col("name").eqNullSafe(expected), F.lit("name_mismatch"))
    )
    return joined.select(*labels.columns, problem.alias("problem")).where(F.col("problem").isNotNull())


def label_spelling_variants(ledger: DataFrame) -> DataFrame:
    """Normalised labels reached from two or more distinct stored labels.

    Labels are counted first, so each distinct one is normalised once.
    """
    labels = (
        ledger.where(F.col("account").isNotNull())
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return (
        labels.select("account", "row_count", normalised_label("account").alias("normalized"))
        .groupBy("normalized")
        .agg(
            F.count_distinct("account").alias("variant_count"),
            sorted_distinct("account").alias("variants"),
            F.sum("row_count").alias("row_count"),
        )
        .where(F.col("variant_count") >= 2)
    )


def hierarchy_reconciliation(ledger: DataFrame) -> DataFrame:
    """Functions that differ from the sum of their subfunctions and residual."""
    rows = rows_of_level(ledger, LEVEL_FUNCTION, LEVEL_SUBFUNCTION, LEVEL_RESIDUAL).where(
        F.col("entity").isNotNull()
    )
    level = F.col("account_level")
    code = F.when(level == LEVEL_RESIDUAL, residual_function_code("account")).otherwise(
        function_code("account")
    )
    sums = (
        rows.withColumn("function_code", code)
        .groupBy("entity", "year", "stage", "function_code")
        .agg(
            F.sum(F.when(level == LEVEL_FUNCTION, F.col("amount"))).alias("function_amount"),
            F.sum(F.when(level != LEVEL_FUNCTION, F.col("amount"))).alias("parts_amount"),
        )
    )
    return _gaps(sums, "function_amount", "parts_amount").select(
        "entity", "year", "stage", "function_code", "function_amount", "parts_amount",
        (F.col("function_amount") - F.col("parts_amount")).alias("difference"),
    )


def total_reconciliation(ledger: DataFrame) -> DataFrame:
    """Grand totals that differ from the sum of the functions."""
    rows = rows_of_level(ledger, LEVEL_FUNCTION, LEVEL_TOTAL).where(F.col("entity").isNotNull())
    level = F.col("account_level")
    sums = rows.groupBy("entity", "year", "stage").agg(
        F.sum(F.when(level == LEVEL_TOTAL, F.col("amount"))).alias("totals_amount"),
        F.sum(F.when(level == LEVEL_FUNCTION, F.col("amount"))).alias("functions_amount"),
    )
    return _gaps(sums, "totals_amount", "functions_amount").select(
        "entity", "year", "stage", "totals_amount", "functions_amount",
        (F.col("totals_amount") - F.col("functions_amount")).alias("difference"),
    )


def _gaps(df: DataFrame, a: str, b: str) -> DataFrame:
    one_null = F.col(a).isNull() != F.col(b).isNull()
    differ = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    return df.where(one_null | differ)


FIVE_STAGES = {
    "committed": STAGE_COMMITTED,
    "settled": STAGE_SETTLED,
    "paid": STAGE_PAID,
    "carry_unprocessed": STAGE_CARRY_UNPROCESSED,
    "carry_processed": STAGE_CARRY_PROCESSED,
}


def stage_consistency(ledger: DataFrame) -> DataFrame:
    """Function entries whose carry-over stages break the stage identities."""
    rows = function_rows(ledger).where(F.col("entity").isNotNull())
    sums = stage_sums(rows, ["entity", "year", "account"], FIVE_STAGES)
    names = list(FIVE_STAGES)
    checked = sums.where(F.greatest(*[F.col(n).isNull() for n in names]) == F.lit(False))
    out = checked.select(
        "entity", "year", "account", *names,
        (F.col("carry_unprocessed") == F.col("committed") - F.col("settled")).alias("unprocessed_ok"),
        (F.col("carry_processed") == F.col("settled") - F.col("paid")).alias("processed_ok"),
    )
    return out.where(~(F.col("unprocessed_ok") & F.col("processed_ok")))


def missing_filers(ledger: DataFrame) -> DataFrame:
    """(entity_code, year) pairs where a code that filed elsewhere did not file.

    The years of the table are a scalar array (years are few and fixed), so
    each code's missing years come from an array difference, not a cross join.
    """
    all_years = ledger.agg(F.array_sort(F.collect_set("year"))).scalar()
    codes = (
        ledger.where(F.col("entity_code").isNotNull())
        .groupBy("entity_code")
        .agg(F.collect_set("year").alias("filed"), F.min("entity").alias("name"))
    )
    return codes.select(
        "entity_code",
        F.explode(F.array_except(all_years, F.col("filed"))).alias("year"),
        "name",
    )


def subfunction_cross_functions(ledger: DataFrame) -> DataFrame:
    """Subfunction codes used under two or more function codes."""
    rows = rows_of_level(ledger, LEVEL_SUBFUNCTION).select(
        function_code("account").alias("fcode"),
        subfunction_code("account").alias("subfunction_code"),
        "entity",
    )
    # Pre-aggregate to distinct (code, function, entity) before the distinct counts.
    slim = rows.groupBy("subfunction_code", "fcode", "entity").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        slim.groupBy("subfunction_code")
        .agg(
            F.count_distinct("fcode").alias("function_count"),
            F.count_distinct("entity").alias("entity_count"),
            F.sum("n").alias("row_count"),
        )
        .where(F.col("function_count") >= 2)
    )


__all__ = [
    "account_code_validation",
    "conflicting_amounts",
    "duplicate_rows",
    "entity_code_history",
    "entity_name_conflicts",
    "hierarchy_reconciliation",
    "label_spelling_variants",
    "ledger_profile",
    "missing_filers",
    "stage_consistency",
    "subfunction_cross_functions",
    "total_reconciliation",
]


def entity_code_history(ledger: DataFrame) -> DataFrame:
    """Per entity code and year: the names and states it was filed under, and its rows."""
    rows = ledger.where(F.col("entity_code").isNotNull())
    return rows.groupBy("entity_code", "year").agg(
        sorted_distinct("entity").alias("names"),
        sorted_distinct("state").alias("states"),
        F.count(F.lit(1)).alias("row_count"),
    )

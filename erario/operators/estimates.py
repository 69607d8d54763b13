"""Estimates for years that are only partly filed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.accounts import function_code
from erario.functions.ratios import safe_ratio
from erario.operators.common import function_rows
from erario.schema import STAGE_PAID

MONEY = "decimal(38,2)"


def partial_year_estimate(ledger: DataFrame) -> DataFrame:
    """What each function's payments of a year will total once everyone has filed.

    Entities that have filed the year before but not this one are expected to grow as those
    that filed both. A year nobody is missing from keeps its total. Years without a filed year
    before them have no estimate.
    """
    coded = ledger.where(F.col("entity_code").isNotNull())
    filed = coded.groupBy("entity_code").agg(F.collect_set("year").alias("years"))
    paid = (
        function_rows(coded).where(F.col("stage") == STAGE_PAID)
        .groupBy("entity_code", "year", function_code("account").alias("function_code"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("paid"))
        .join(filed, "entity_code")
    )
    year, amount = F.col("year"), F.col("paid")
    filed_before, files_next = F.array_contains("years", year - 1), F.array_contains("years", year + 1)

    def total(where):
        return F.sum(F.when(where, amount).otherwise(0)).cast(MONEY)

    yearly = paid.groupBy("function_code", "year").agg(
        total(F.lit(True)).alias("paid"),
        total(filed_before).alias("matched"),
        total(files_next).alias("matched_next"),
        total(~files_next).alias("awaited_next"),
    )
    before = yearly.select(
        "function_code", (year + 1).alias("year"),
        F.col("matched_next").alias("matched_prev"), F.col("awaited_next").alias("awaited_prev"),
    )
    # One row for each year after a filed one; entities of both years are counted in it.
    following = filed.select("years", F.explode("years").alias("before")).groupBy((F.col("before") + 1).alias("year")).agg(
        F.count_if(F.array_contains("years", F.col("before") + 1)).alias("matched_count")
    )
    growth = safe_ratio(F.col("matched"), F.col("matched_prev"))
    awaited = F.coalesce("awaited_prev", F.lit(0)).cast(MONEY)
    own = F.col("paid").cast("double")
    estimate = F.when(F.col("awaited_prev") == 0, own).otherwise(own + F.col("awaited_prev").cast("double") * F.col("growth"))
    return (
        yearly.join(following, "year")
        .join(before, ["function_code", "year"], "left")
        .withColumns({"growth": growth, "awaited_prev": awaited})
        .select("function_code", "year", "paid", "matched_count", "growth", "awaited_prev", estimate.alias("estimated_paid"))
    )

"""The project's saved indicators: coverage, execution rate and ranking,
per-capita spend, focus against the mean, and the subfunction breakdown.

Every function takes a ledger DataFrame (nine columns, `account_level`
optional) and returns a lazy DataFrame. Money stays decimal until a ratio is
taken; ratios are doubles.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.accounts import with_account_level
from erario.functions.ratios import mean_of_money, round_half_away, safe_pct, safe_ratio
from erario.operators.common import function_rows, rows_of_level, stage_sums
from erario.schema import (
    LEVEL_SUBFUNCTION,
    STAGE_COMMITTED,
    STAGE_PAID,
)

# Share of the best-covered year's entity count a year needs to be complete.
DEFAULT_MIN_SHARE = 0.9
# The project's defaults: focus entity, focus functions and trend years.
DEFAULT_FOCUS = "Porto Alvorada"
DEFAULT_FOCUS_PREFIXES = ("10 -", "12 -")
DEFAULT_TREND_YEARS = (2020, 2024)
DEFAULT_BREAKDOWN_FUNCTION = "10"

PAIR_STAGES = {"committed": STAGE_COMMITTED, "paid": STAGE_PAID}


def coverage(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL entity names per year, over all stages and accounts."""
    return (
        ledger.groupBy("year")
        .agg(F.count_distinct("entity").alias("entity_count"))
        .orderBy("year")
    )


def _complete_year_list(
    ledger: DataFrame, min_entities: int | None, min_share: float
) -> tuple[DataFrame, Column, Column]:
    """One coverage pass folded into a single row: the (year, entity_count)
    pairs (one per fiscal year, so a short array), the kept pairs and the
    latest kept year."""
    cov = ledger.groupBy("year").agg(F.count_distinct("entity").alias("entity_count"))
    folded = cov.agg(F.collect_list(F.struct("year", "entity_count")).alias("years"))
    if min_entities is not None:
        threshold = F.lit(int(min_entities))
    else:
        share = F.lit(Decimal(str(min_share)))  # exact decimal: no binary rounding at the boundary
        best = F.array_max(F.transform("years", lambda y: y["entity_count"]))
        threshold = F.ceil(best * share)
    kept = F.filter("years", lambda y: y["entity_count"] >= threshold)
    latest = F.array_max(F.transform(kept, lambda y: y["year"]))
    return folded, kept, latest


def complete_years(
    ledger: DataFrame,
    min_entities: int | None = None,
    min_share: float = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """Years with at least `min_entities` entities; the latest is the reference.

    Without `min_entities`, the threshold is `min_share` of the best-covered
    year. Coverage is computed once; the threshold and the latest year are
    taken from the folded per-year array in the same row.
    """
    folded, kept, latest = _complete_year_list(ledger, min_entities, min_share)
    return (
        folded.select(F.explode(kept).alias("y"), latest.alias("latest"))
        .select(
            F.col("y.year").alias("year"),
            F.col("y.entity_count").alias("entity_count"),
            (F.col("y.year") == F.col("latest")).alias("is_reference"),
        )
        .orderBy("year")
    )


def reference_year(
    ledger: DataFrame,
    min_entities: int | None = None,
    min_share: float = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """One row with the latest complete year, or no row."""
    folded, _, latest = _complete_year_list(ledger, min_entities, min_share)
    return folded.select(latest.alias("year")).where(F.col("year").isNotNull())


def _reference_year_value(
    ledger: DataFrame, year: int | None, min_entities: int | None, min_share: float
) -> Column:
    if year is not None:
        return F.lit(int(year))
    return reference_year(ledger, min_entities, min_share).scalar()


def execution_pairs(ledger: DataFrame, keys: Sequence[str], rows: DataFrame | None = None) -> DataFrame:
    """Committed and paid sums per key, for keys with both a committed and a paid row."""
    rows = function_rows(ledger) if rows is None else rows
    if "entity" in keys:
        rows = rows.where(F.col("entity").isNotNull())
    pairs = stage_sums(rows, keys, PAIR_STAGES)
    return pairs.where(F.col("has_committed") & F.col("has_paid")).select(
        *keys, "committed", "paid"
    )


def execution_rate(ledger: DataFrame, rows: DataFrame | None = None, ordered: bool = True) -> DataFrame:
    """Paid / committed x 100 per entity, account and year, to one decimal."""
    pairs = execution_pairs(ledger, ["entity", "account", "year"], rows)
    out = pairs.select(
        "entity",
        "account",
        "year",
        "committed",
        "paid",
        round_half_away(safe_pct(F.col("paid"), F.col("committed")), 1).alias("execution_pct"),
    )
    if not ordered:
        return out
    return out.orderBy(
        F.col("year").desc(),
        F.col("account").asc_nulls_last(),
        F.col("execution_pct").desc_nulls_last(),
        F.col("entity").asc_nulls_last(),
    )


def execution_rate_top(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The first k rows of the execution rate in its order (a top-k, not a full sort)."""
    return execution_rate(ledger).limit(k)


def year_filter(years: DataFrame) -> Column:
    """`year` is one of the years of a small frame (one row per year).

    The years become one array through a scalar subquery, so the filter needs
    no join: a join on a handful of year values would put whole years into
    single tasks.
    """
    chosen = years.agg(F.collect_set("year")).scalar()
    return F.coalesce(F.array_contains(chosen, F.col("year")), F.lit(False))


def yearly_rates(ledger: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Unrounded paid / committed x 100 per entity-year over all function rows."""
    rows = function_rows(ledger)
    if years is not None:
        rows = rows.where(year_filter(years))
    pairs = execution_pairs(ledger, ["entity", "year"], rows)
    return pairs.select("entity", "year", safe_pct(F.col("paid"), F.col("committed")).alias("rate"))


def execution_ranking(ledger: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Entities by the mean of their yearly execution rates (a mean over years)."""
    rates = yearly_rates(ledger, years)
    return (
        rates.groupBy("entity")
        .agg(round_half_away(F.avg("rate"), 1).alias("mean_execution_pct"))
        .orderBy(F.col("mean_execution_pct").desc_nulls_last(), F.col("entity").asc_nulls_last())
    )


def execution_ranking_complete_years(
    ledger: DataFrame, min_entities: int | None = None, min_share: float = DEFAULT_MIN_SHARE
) -> DataFrame:
    """The execution ranking over complete years only."""
    years = complete_years(ledger, min_entities, min_share)
    return execution_ranking(ledger, years)


def per_capita(
    ledger: DataFrame,
    year: int | None = None,
    min_entities: int | None = None,
    min_share: float = DEFAULT_MIN_SHARE,
    ordered: bool = True,
) -> DataFrame:
    """Paid per inhabitant per entity, function and population in one year.

    Without `ordered` the rows come in no order, for use in further aggregates.
    """
    ref = _reference_year_value(ledger, year, min_entities, min_share)
    rows = function_rows(ledger).where(
        (F.col("stage") == F.lit(STAGE_PAID)) & (F.col("year") == ref)
    )
    amounts = (
        rows.groupBy("entity", "account", "population")
        .agg(F.sum("amount").alias("paid"))
        .select(
            "entity",
            "account",
            "population",
            "paid",
            round_half_away(safe_ratio(F.col("paid"), F.col("population")), 2).alias(
                "paid_per_capita"
            ),
        )
    )
    if not ordered:
        return amounts
    return amounts.orderBy(
        F.col("account").asc_nulls_last(),
        F.col("paid_per_capita").desc_nulls_last(),
        F.col("entity").asc_nulls_last(),
        F.col("population").asc_nulls_last(),
    )


def _starts_with_any(c: Column, prefixes: Sequence[str]) -> Column:
    cond = None
    for p in prefixes:
        e = c.startswith(p)
        cond = e if cond is None else cond | e
    return cond


def focus_vs_mean(
    ledger: DataFrame,
    focus: str = DEFAULT_FOCUS,
    prefixes: Sequence[str] = DEFAULT_FOCUS_PREFIXES,
    years: tuple[int, int] = DEFAULT_TREND_YEARS,
) -> DataFrame:
    """Focus entity's paid total against the per-row mean, per year and function."""
    rows = function_rows(ledger).where(
        (F.col("stage") == F.lit(STAGE_PAID))
        & F.col("year").between(int(years[0]), int(years[1]))
        & _starts_with_any(F.col("account"), prefixes)
    )
    is_focus = F.coalesce(F.col("entity").contains(focus), F.lit(False))
    focus_sum = F.sum(F.when(is_focus, F.col("amount")))
    return (
        rows.groupBy("year", "account")
        .agg(
            F.coalesce(focus_sum, F.lit(0).cast("decimal(28,2)")).alias("focus_paid"),
            mean_of_money(F.sum("amount"), F.count("amount")).alias("mean_paid"),
        )
        .orderBy("account", "year")
    )


def subfunction_breakdown(
    ledger: DataFrame,
    function: str = DEFAULT_BREAKDOWN_FUNCTION,
    year: int | None = None,
    min_entities: int | None = None,
    min_share: float = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """Paid total per subfunction of one function in the reference year."""
    ref = _reference_year_value(ledger, year, min_entities, min_share)
    rows = rows_of_level(ledger, LEVEL_SUBFUNCTION).where(
        (F.col("stage") == F.lit(STAGE_PAID))
        & (F.col("year") == ref)
        & F.col("account").startswith(f"{function}.")
    )
    return (
        rows.groupBy("account")
        .agg(F.sum("amount").alias("paid"))
        .orderBy(F.col("paid").desc_nulls_last(), F.col("account").asc_nulls_last())
    )


def load_audit(ledger: DataFrame) -> DataFrame:
    """Rows and distinct entities per year, plus a grand-total row with year NULL."""
    counts = (F.count(F.lit(1)).alias("row_count"), F.count_distinct("entity").alias("entity_count"))
    # The total is an aggregate of its own, so an empty ledger has one too.
    total = ledger.agg(*counts).select(F.lit(None).cast("int").alias("year"), "row_count", "entity_count")
    return ledger.groupBy("year").agg(*counts).unionByName(total).orderBy(F.col("year").asc_nulls_last())


def distinct_years(ledger: DataFrame) -> DataFrame:
    return ledger.select("year").distinct().orderBy("year")


def classify_accounts(ledger: DataFrame) -> DataFrame:
    """Each distinct stored label with its level and row count.

    Labels are counted first and classified afterwards, so the regular
    expressions run once per distinct label rather than once per row.
    """
    labels = ledger.groupBy("account").agg(F.count(F.lit(1)).alias("row_count"))
    return with_account_level(labels).select("account", "account_level", "row_count")


def stage_totals(ledger: DataFrame) -> DataFrame:
    """Money, rows and entities per year and stage over function rows only."""
    return (
        function_rows(ledger)
        .groupBy("year", "stage")
        .agg(
            F.sum("amount").alias("amount"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("entity").alias("entity_count"),
        )
        .orderBy("year", "stage")
    )

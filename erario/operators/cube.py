"""The table behind a dashboard: indicators for every combination of entity, function
and year, and for all their subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.ratios import round_half_away, safe_pct, safe_ratio
from erario.operators.common import function_rows, stage_sums
from erario.schema import STAGE_COMMITTED, STAGE_PAID


def indicator_cube(ledger: DataFrame) -> DataFrame:
    """Committed, paid, execution rate and paid per inhabitant in all eight groupings of
    entity, account and year, where NULL stands for all values of a column.

    An entity counts once in each subtotal, and so do its inhabitants of a year: the
    largest population on its function rows of that year. Subtotals over several years
    have no population. An empty ledger gives no row.
    """
    details = stage_sums(
        function_rows(ledger).where(F.col("entity").isNotNull()),
        ["entity", "account", "year"],
        {"committed": STAGE_COMMITTED, "paid": STAGE_PAID},
        extra=[F.max("population").alias("population")],
    )

    # Marking one row per entity, entity-year and entity-account turns the distinct counts
    # into sums, which are combined before the shuffle. An entity has a few hundred rows here.
    def is_first(*keys: str) -> F.Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy("account", "year")) == 1

    marked = details.select(
        "entity", "account", "year", "committed", "paid",
        is_first("entity").alias("first_of_entity"),
        is_first("entity", "account").alias("first_of_account"),
        is_first("entity", "year").alias("first_of_year"),
        F.max("population").over(Window.partitionBy("entity", "year")).alias("people"),
    )
    has_entity, has_account, has_year = (F.grouping(c) == 0 for c in ("entity", "account", "year"))
    entity_count = (
        F.when(has_entity, F.lit(1))
        .when(has_account & has_year, F.count(F.lit(1)))
        .when(has_account, F.count_if("first_of_account"))
        .when(has_year, F.count_if("first_of_year"))
        .otherwise(F.count_if("first_of_entity"))
    )
    population = F.when(
        has_year,
        F.when(has_entity, F.max("people"))
        .when(has_account, F.sum("people"))
        .otherwise(F.sum(F.when(F.col("first_of_year"), F.col("people")))),
    )
    totals = marked.cube("entity", "account", "year").agg(
        F.sum("committed").alias("committed"),
        F.sum("paid").alias("paid"),
        entity_count.cast("bigint").alias("entity_count"),
        population.alias("population"),
    )
    return totals.select(
        "entity", "account", "year", "committed", "paid",
        round_half_away(safe_pct(F.col("paid"), F.col("committed")), 1).alias("execution_pct"),
        "entity_count", "population",
        round_half_away(safe_ratio(F.col("paid"), F.col("population")), 2).alias("paid_per_capita"),
    )

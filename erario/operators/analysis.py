"""Further analyses of execution, carry-over, per-capita spend and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.accounts import function_code
from erario.functions.ratios import round_half_away, safe_pct, safe_ratio
from erario.functions.text import strip_ws
from erario.operators.common import function_rows, rows_of_level, stage_sums
from erario.operators.indicators import (
    DEFAULT_MIN_SHARE,
    _reference_year_value,
    execution_pairs,
    execution_rate,
    per_capita,
)
from erario.operators.positions import with_position
from erario.operators.quality import FIVE_STAGES
from erario.schema import (
    LEVEL_SUBFUNCTION,
    STAGE_CARRY_PROCESSED,
    STAGE_CARRY_UNPROCESSED,
    STAGE_COMMITTED,
    STAGE_PAID,
    TOTAL_EXCEPT_INTRA,
    TOTAL_INTRA,
)


def rates_above_100(ledger: DataFrame) -> DataFrame:
    """Function entries paid above committed, beside all five stage totals."""
    rows = function_rows(ledger).where(F.col("entity").isNotNull())
    sums = stage_sums(rows, ["entity", "account", "year"], FIVE_STAGES)
    kept = sums.where(
        F.col("committed").isNotNull()
        & F.col("paid").isNotNull()
        & (F.col("committed") > 0)
        & (F.col("paid") > F.col("committed"))
    )
    return kept.select(
        "entity", "account", "year", *FIVE_STAGES,
        round_half_away(safe_pct(F.col("paid"), F.col("committed")), 1).alias("execution_pct"),
    )


def carryover_by_function(ledger: DataFrame) -> DataFrame:
    """Share of committed money carried over unpaid, per year and function."""
    sums = stage_sums(
        function_rows(ledger),
        ["year", "account"],
        {"committed": STAGE_COMMITTED, "carry_over": (STAGE_CARRY_UNPROCESSED, STAGE_CARRY_PROCESSED)},
    )
    out = sums.select(
        "year", "account", "committed", "carry_over",
        round_half_away(safe_pct(F.col("carry_over"), F.col("committed")), 1).alias("carry_pct"),
    )
    # One year holds one row per function label: a small window group.
    w = Window.partitionBy("year").orderBy(F.col("carry_pct").desc_nulls_last(), F.col("account").asc_nulls_last())
    return out.withColumn("position", F.row_number().over(w))


def carryover_by_entity(ledger: DataFrame) -> DataFrame:
    """Entities ranked per year by the share of committed money carried over unpaid.

    A return without carry-over amounts has no share and stands last.
    """
    sums = stage_sums(
        function_rows(ledger).where(F.col("entity").isNotNull()),
        ["entity", "year"],
        {"committed": STAGE_COMMITTED, "carry_over": (STAGE_CARRY_UNPROCESSED, STAGE_CARRY_PROCESSED)},
    )
    shares = sums.select(
        "entity", "year", "committed", "carry_over",
        round_half_away(safe_pct(F.col("carry_over"), F.col("committed")), 1).alias("carry_pct"),
    )
    # A year holds every entity, so positions are counted over all tasks.
    return with_position(shares, ["year"], [F.col("carry_pct").desc_nulls_last(), F.col("entity").asc()])


def execution_rate_by_stage_flow(ledger: DataFrame) -> DataFrame:
    """Committed, settled and paid per entity, function and year, with both carry-over
    stages and the share that each step passes on."""
    rows = function_rows(ledger).where(F.col("entity").isNotNull())
    sums = stage_sums(rows, ["entity", "account", "year"], FIVE_STAGES)

    def passed_on(part: str, whole: str):
        return round_half_away(safe_pct(F.col(part), F.col(whole)), 1)

    return sums.select(
        "entity", "account", "year", "committed", "settled", "paid", "carry_unprocessed", "carry_processed",
        passed_on("settled", "committed").alias("settled_pct"),
        passed_on("paid", "settled").alias("paid_pct"),
        passed_on("paid", "committed").alias("execution_pct"),
    )


def yearly_money_by_code(ledger: DataFrame) -> DataFrame:
    """`committed, paid, carry_over` of each entity code, function code and year.

    Codes are used, so respelled names do not break a series of years.
    """
    return stage_sums(
        function_rows(ledger.where(F.col("entity_code").isNotNull())).withColumn("function_code", function_code("account")),
        ["entity_code", "function_code", "year"],
        {
            "committed": STAGE_COMMITTED,
            "paid": STAGE_PAID,
            "carry_over": (STAGE_CARRY_UNPROCESSED, STAGE_CARRY_PROCESSED),
        },
    )


def excess_paid_vs_carryover(ledger: DataFrame) -> DataFrame:
    """Functions in which an entity paid more than it committed in a year, and whether the
    money carried over from the year before covers the excess.

    Entities and functions are matched by code, so respelled names do not break a series.
    Without a carry-over of the year before, `is_covered` is NULL.
    """
    coded = ledger.where(F.col("entity_code").isNotNull())
    sums = yearly_money_by_code(ledger)
    # One row per year in each group: the frame is exactly the year before.
    year_before = Window.partitionBy("entity_code", "function_code").orderBy("year").rangeBetween(-1, -1)
    excesses = sums.withColumn("prior_carry_over", F.first("carry_over").over(year_before)).where(
        F.col("paid") > F.col("committed")
    )
    names = coded.groupBy("entity_code").agg(F.min("entity").alias("name"))
    excess = F.col("paid") - F.col("committed")
    return excesses.join(names, "entity_code").select(
        "entity_code", "function_code", "year", "name", "committed", "paid",
        excess.alias("excess"), "prior_carry_over",
        (F.col("prior_carry_over") >= excess).alias("is_covered"),
    )


def carryover_settlement(ledger: DataFrame) -> DataFrame:
    """Payments beyond the year's commitments, matched to the money carried over from
    earlier years, oldest first.

    Columns: `entity_code, function_code, payment_year, origin_year, settled`. What no earlier
    carry-over covers has no `origin_year`.

    All carry-overs of a series lie one behind the other on a line, in the order of their years.
    Each excess takes the stretch that follows the one before it, but only as far as
    carry-overs of earlier years reach; what it cannot take is lost for later years. The
    end of each stretch follows from running totals: the excesses so far, less the most that any of
    them had to leave. A carry-over settles an excess where the two stretches overlap.
    """
    key = ["entity_code", "function_code"]
    so_far = Window.partitionBy(*key).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*key).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy(*key).orderBy("year")
    money, nothing = "decimal(38,2)", F.lit(0).cast("decimal(38,2)")
    debt = F.greatest(F.coalesce(F.col("carry_over"), nothing), nothing).cast(money)
    excess = F.greatest(F.coalesce(F.col("paid") - F.col("committed"), nothing), nothing).cast(money)

    series = yearly_money_by_code(ledger).select(*key, "year", debt.alias("debt"), excess.alias("excess"))
    series = series.withColumns({
        "owed": F.coalesce(F.sum("debt").over(before), nothing).cast(money),
        "spent": F.sum("excess").over(so_far).cast(money),
    })
    lost = F.least(nothing, F.min((F.col("owed") - F.col("spent")).cast(money)).over(so_far))
    series = series.withColumn("end", (F.col("spent") + lost).cast(money))
    # One element for each year before, so these arrays are short.
    origin = F.struct(F.col("year").alias("year"), F.col("owed").alias("start"), (F.col("owed") + F.col("debt")).cast(money).alias("end"))
    series = series.withColumns({
        "start": F.coalesce(F.lag("end").over(in_order), nothing),
        "origins": F.collect_list(F.when(F.col("debt") > 0, origin)).over(before),
    }).where("excess > 0")
    covered = F.transform(
        "origins",
        lambda o: F.struct(
            o["year"].alias("origin_year"),
            (F.least(F.col("end"), o["end"]) - F.greatest(F.col("start"), o["start"])).cast(money).alias("settled"),
        ),
    )
    uncovered = F.struct(
        F.lit(None).cast("int").alias("origin_year"),
        (F.col("excess") - (F.col("end") - F.col("start"))).cast(money).alias("settled"),
    )
    return series.select(
        *key, F.col("year").alias("payment_year"), F.inline(F.concat(covered, F.array(uncovered)))
    ).where("settled > 0")


def best_worst_by_function(ledger: DataFrame) -> DataFrame:
    """Highest and lowest execution rate per function and year, ties to the smaller name."""
    rates = execution_rate(ledger, ordered=False).where(F.col("execution_pct").isNotNull())
    pct, ent = F.col("execution_pct"), F.col("entity")
    return rates.groupBy("account", "year").agg(
        F.min_by(ent, F.struct(F.negative(pct), ent)).alias("best_entity"),
        F.max(pct).alias("best_pct"),
        F.min_by(ent, F.struct(pct, ent)).alias("worst_entity"),
        F.min(pct).alias("worst_pct"),
        F.count(F.lit(1)).alias("entity_count"),
    )


def execution_rate_by_state(ledger: DataFrame) -> DataFrame:
    """Pooled execution rate per state and year over function rows."""
    rows = function_rows(ledger).where(F.col("state").isNotNull())
    sums = stage_sums(
        rows,
        ["state", "year"],
        {"committed": STAGE_COMMITTED, "paid": STAGE_PAID},
        extra=[F.count_distinct("entity").alias("entity_count")],
    )
    return sums.where(F.col("has_committed") & F.col("has_paid")).select(
        "state", "year", "committed", "paid",
        round_half_away(safe_pct(F.col("paid"), F.col("committed")), 1).alias("execution_pct"),
        "entity_count",
    )


def execution_trend_by_function(ledger: DataFrame) -> DataFrame:
    """Pooled execution rate per function and year, with the previous year's rate."""
    pairs = execution_pairs(ledger, ["entity", "account", "year"])
    agg = pairs.groupBy("account", "year").agg(
        F.sum("committed").alias("committed"),
        F.sum("paid").alias("paid"),
        F.count(F.lit(1)).alias("entity_count"),
    )
    agg = agg.withColumn(
        "execution_pct", round_half_away(safe_pct(F.col("paid"), F.col("committed")), 1)
    )
    # At most one row per year in a function's group: the frame is exactly year - 1.
    prev = Window.partitionBy("account").orderBy("year").rangeBetween(-1, -1)
    return agg.withColumn("prev_execution_pct", F.first("execution_pct").over(prev))


def subfunction_execution_rate(ledger: DataFrame) -> DataFrame:
    """Execution rate per entity, subfunction and year (residual rows excluded)."""
    rows = rows_of_level(ledger, LEVEL_SUBFUNCTION)
    return execution_rate(ledger, rows=rows, ordered=False)


def state_function_totals(ledger: DataFrame) -> DataFrame:
    """Committed and paid per state, function and year, with the entities behind them."""
    rows = function_rows(ledger).where(F.col("state").isNotNull())
    st = F.col("stage")
    return rows.groupBy("state", "year", "account").agg(
        F.sum(F.when(st == STAGE_COMMITTED, F.col("amount"))).alias("committed"),
        F.sum(F.when(st == STAGE_PAID, F.col("amount"))).alias("paid"),
        F.count_distinct("entity").alias("entity_count"),
    )


def function_share(ledger: DataFrame) -> DataFrame:
    """Each function's share of the entity-year's paid money across functions."""
    rows = function_rows(ledger).where(
        (F.col("stage") == STAGE_PAID) & F.col("entity").isNotNull()
    )
    paid = rows.groupBy("entity", "year", "account").agg(F.sum("amount").alias("paid"))
    # An entity-year holds one row per function label: a small window group.
    total = F.sum("paid").over(Window.partitionBy("entity", "year"))
    return paid.select(
        "entity", "year", "account", "paid",
        safe_pct(F.col("paid"), total).alias("share_pct"),
    )


def intra_budget_share(ledger: DataFrame) -> DataFrame:
    """Intra-budget share of paid spending per entity and year, from the two totals."""
    t = strip_ws("account")
    rows = ledger.where(
        (F.col("stage") == STAGE_PAID) & F.col("entity").isNotNull() & t.isin(TOTAL_INTRA, TOTAL_EXCEPT_INTRA)
    )
    sums = rows.groupBy("entity", "year").agg(
        F.sum(F.when(t == TOTAL_INTRA, F.col("amount"))).alias("intra"),
        F.sum(F.when(t == TOTAL_EXCEPT_INTRA, F.col("amount"))).alias("other"),
    )
    return sums.select(
        "entity", "year", "intra", "other",
        safe_pct(F.col("intra"), F.col("intra") + F.col("other")).alias("intra_pct"),
    )


def per_capita_change(ledger: DataFrame) -> DataFrame:
    """Year-over-year change of paid per inhabitant, per entity and function."""
    rows = function_rows(ledger).where(
        (F.col("stage") == STAGE_PAID) & F.col("entity").isNotNull()
    )
    yearly = rows.groupBy("entity", "account", "year").agg(
        F.sum("amount").alias("paid"), F.max("population").alias("population")
    )
    yearly = yearly.select(
        "entity", "account", "year",
        safe_ratio(F.col("paid"), F.col("population")).alias("per_capita"),
    )
    # At most seven years per (entity, account): the frame is exactly year - 1.
    prev = Window.partitionBy("entity", "account").orderBy("year").rangeBetween(-1, -1)
    with_prev = yearly.select(
        "*",
        F.count(F.lit(1)).over(prev).alias("_has_prev"),
        F.first("per_capita").over(prev).alias("prev_per_capita"),
    )
    return with_prev.where(F.col("_has_prev") > 0).select(
        "entity", "account", "year", "per_capita", "prev_per_capita",
        safe_pct(F.col("per_capita") - F.col("prev_per_capita"), F.col("prev_per_capita")).alias(
            "change_pct"
        ),
    )


def peer_comparison(ledger: DataFrame, year: int | None = None, min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Each per-capita value against the mean of its function over all entities."""
    pc = per_capita(ledger, year=year, min_share=min_share, ordered=False)
    means = pc.groupBy("account").agg(F.avg("paid_per_capita").alias("peer_mean"))
    # The means table has one row per function label; adaptive execution
    # broadcasts it when its measured size allows, else it is shuffled.
    return pc.join(means, "account", "inner").select(
        "entity", "account", "population", "paid_per_capita", "peer_mean",
        safe_ratio(F.col("paid_per_capita"), F.col("peer_mean")).alias("ratio"),
    )


def subfunction_concentration(
    ledger: DataFrame, year: int | None = None, min_share: float = DEFAULT_MIN_SHARE
) -> DataFrame:
    """The top subfunction of each function in the reference year and its share."""
    ref = _reference_year_value(ledger, year, None, min_share)
    rows = rows_of_level(ledger, LEVEL_SUBFUNCTION).where(
        (F.col("stage") == STAGE_PAID) & (F.col("year") == ref)
    )
    per_account = rows.groupBy(function_code("account").alias("function_code"), "account").agg(
        F.sum("amount").alias("paid")
    )
    paid, acc = F.col("paid"), F.col("account")
    top = F.min_by(acc, F.when(paid.isNotNull(), F.struct(F.negative(paid), acc)))
    by_function = per_account.groupBy("function_code").agg(
        top.alias("top_account"),
        F.max(paid).alias("top_paid"),
        F.sum(paid).alias("total_paid"),
        F.count_distinct(acc).alias("subfunction_count"),
    )
    return by_function.where(F.col("top_paid").isNotNull()).select(
        "function_code", "top_account",
        safe_pct(F.col("top_paid"), F.col("total_paid")).alias("top_share_pct"),
        "subfunction_count",
    )


def approx_coverage(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct entities per year from a HyperLogLog++ sketch (relative error ~rsd)."""
    return ledger.groupBy("year").agg(
        F.approx_count_distinct("entity", rsd).alias("entity_count_approx")
    )


def approx_rate_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of execution rates per function over all entities and years."""
    rates = execution_rate(ledger, ordered=False).where(F.col("execution_pct").isNotNull())
    q = F.percentile_approx("execution_pct", [0.25, 0.5, 0.75], accuracy)
    return rates.groupBy("account").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "account", "n",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def per_capita_by_state(
    ledger: DataFrame, year: int | None = None, min_share: float = DEFAULT_MIN_SHARE
) -> DataFrame:
    """Paid per inhabitant per state and function in the reference year, pooled
    over the state's entities.

    Each entity's inhabitants count once per state: the largest population on
    its paid function rows of that year. Paid totals and populations are
    aggregated separately and joined on the state (one row per state on the
    population side).
    """
    ref = _reference_year_value(ledger, year, None, min_share)
    rows = function_rows(ledger).where(
        (F.col("stage") == STAGE_PAID)
        & (F.col("year") == ref)
        & F.col("state").isNotNull()
        & F.col("entity").isNotNull()
    )
    paid = rows.groupBy("state", "account").agg(
        F.sum("amount").alias("paid"), F.count_distinct("entity").alias("entity_count")
    )
    people = (
        rows.groupBy("state", "entity")
        .agg(F.max("population").alias("population"))
        .groupBy("state")
        .agg(F.sum("population").alias("population"))
    )
    return paid.join(people, "state", "left").select(
        "state", "account", "paid", "population", "entity_count",
        round_half_away(safe_ratio(F.col("paid"), F.col("population")), 2).alias("paid_per_capita"),
    )

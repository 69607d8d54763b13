"""Screening of arriving amounts against what the ledger's entities report per inhabitant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.accounts import function_code
from erario.operators.common import function_rows

#: Size of the quantile sketches; ranks are then off by about 0.3% of the values.
SKETCH_SIZE = 1000
#: How far beyond the quartiles an amount must lie. A misplaced decimal separator goes further.
FACTOR = 10


def per_inhabitant_rows(ledger: DataFrame) -> DataFrame:
    """Function rows with a positive amount and population, and the amount per inhabitant."""
    rows = function_rows(ledger).where((F.col("amount") > 0) & (F.col("population") > 0))
    return rows.withColumns({
        "function_code": function_code("account"),
        "per_inhabitant": F.col("amount").cast("double") / F.col("population"),
    })


def amount_sketches(ledger: DataFrame) -> DataFrame:
    """A quantile sketch of the amounts per inhabitant for each function, stage and year.

    Sketches can be stored and merged. After a late filing only those of its year are made anew.
    """
    return per_inhabitant_rows(ledger).groupBy("function_code", "stage", "year").agg(
        F.kll_sketch_agg_double("per_inhabitant", SKETCH_SIZE).alias("sketch")
    )


def screen_amounts(arrivals: DataFrame, sketches: DataFrame) -> DataFrame:
    """Arriving rows whose amount per inhabitant lies far outside the usual range.

    `arrivals` are ledger rows with their `path`, `member` and `line_no`. The range runs from a tenth
    of the lower quartile to ten times the upper one, of the same function and stage over all
    years. Functions and stages that the sketches lack are not judged.
    """
    merged = sketches.groupBy("function_code", "stage").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    usual = merged.select(
        "function_code", "stage",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.25)).alias("p25"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.75)).alias("p75"),
    )
    value = F.col("per_inhabitant")
    return (
        per_inhabitant_rows(arrivals)
        .join(usual, ["function_code", "stage"])
        .where((value > FACTOR * F.col("p75")) | (value < F.col("p25") / FACTOR))
        .select(
            "path", "member", "line_no", "entity_code", "year", "stage", "account", "amount",
            "per_inhabitant", "p25", "p75",
        )
    )

"""Safe ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def safe_pct(num: Column, den: Column) -> Column:
    """num / den * 100 as a double; NULL when either is NULL or den is 0."""
    return safe_ratio(num, den) * F.lit(100.0)


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero to `places` decimals.

    Computed as round(x * 10^p) / 10^p, so the decision is taken on the scaled
    binary value and is repeatable across engines.
    """
    factor = float(10**places)
    return F.round(x.cast("double") * F.lit(factor), 0) / F.lit(factor)


def mean_of_money(total: Column, count: Column) -> Column:
    """total / count, rounded half away from zero to whole cents, as a double; NULL for no count.

    `total` is a decimal with two places. The division is one of whole numbers, so an exact
    half cent is never lost to binary or decimal rounding: the mean of 1.00 and 1.01 is 1.01.
    """
    doubled = (F.abs(total) * 200).cast("decimal(38,0)") + count
    cents = F.call_function("div", doubled, (count * 2).cast("decimal(38,0)"))
    return F.when(count > 0, F.sign(total) * cents / F.lit(100.0))

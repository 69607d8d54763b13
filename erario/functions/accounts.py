"""Account-level classification of budget labels.

A label is stripped of surrounding Unicode white space, then the first match
wins: a grand total, a function residual, a subfunction, a function, or other.
The stored label is never changed; only the level is derived from it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.text import UNICODE_WHITESPACE, strip_ws
from erario.schema import (
    LEVEL_FUNCTION,
    LEVEL_OTHER,
    LEVEL_RESIDUAL,
    LEVEL_SUBFUNCTION,
    LEVEL_TOTAL,
    RESIDUAL_MARK,
    RESIDUAL_PREFIX,
    TOTAL_LABELS,
)

# Anchored patterns: "NN.SSS -", "NN -" and "FU", each after optional leading
# Unicode white space, with optional white space before the dash. Matching the
# raw label with a leading "\s*" is the same as matching the stripped label,
# and saves stripping every row.
SUBFUNCTION_PATTERN = r"^(?U)\s*[0-9]{2}\.[0-9]{3}\s*-"
FUNCTION_PATTERN = r"^(?U)\s*[0-9]{2}\s*-"
RESIDUAL_PATTERN = r"^(?U)\s*" + RESIDUAL_PREFIX
# Both grand-total labels end with this word; only labels holding it are stripped.
TOTAL_MARK = "Intraorçamentárias"


def default_rules(account: Column) -> list[tuple[Column, str]]:
    """The ordered (predicate, level) rules, applied to the stored label.

    Equivalent to testing the label stripped of surrounding Unicode white
    space: equality with a grand-total label, 'FU' prefix plus the residual
    mark, then the subfunction and function code patterns.
    """
    is_total = account.contains(TOTAL_MARK) & strip_ws(account).isin(*TOTAL_LABELS)
    is_residual = account.contains(RESIDUAL_MARK) & account.rlike(RESIDUAL_PATTERN)
    return [
        (is_total, LEVEL_TOTAL),
        (is_residual, LEVEL_RESIDUAL),
        (account.rlike(SUBFUNCTION_PATTERN), LEVEL_SUBFUNCTION),
        (account.rlike(FUNCTION_PATTERN), LEVEL_FUNCTION),
    ]


def account_level(
    account: Column | str = "account",
    rules: Sequence[tuple[Column, str]] | None = None,
) -> Column:
    """Level of an account label as one native CASE expression."""
    account = F.col(account) if isinstance(account, str) else account
    rules = default_rules(account) if rules is None else rules
    expr = None
    for predicate, level in rules:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(LEVEL_OTHER)) if expr is not None else F.lit(LEVEL_OTHER)


def with_account_level(ledger: DataFrame) -> DataFrame:
    """Add `account_level` unless the ledger already carries it.

    The level comes out of a one-element generator, so the patterns run once
    per row: a filter on the level cannot be pushed below the generator, where
    it would repeat the pattern matching that the later projection needs too.
    Filters on other columns still reach the scan.
    """
    if "account_level" in ledger.columns:
        return ledger
    level = F.explode(F.array(account_level("account"))).alias("account_level")
    return ledger.select("*", level)


def is_level(level: str) -> Column:
    return F.col("account_level") == F.lit(level)


def _left_stripped(account: Column | str) -> Column:
    # Leading characters of the stripped label depend only on the left end.
    account = F.col(account) if isinstance(account, str) else account
    return F.ltrim(account, F.lit(UNICODE_WHITESPACE))


def function_code(account: Column | str = "account") -> Column:
    """Two-digit function code: the first two characters of the stripped label."""
    return F.substring(_left_stripped(account), 1, 2)


def subfunction_code(account: Column | str = "account") -> Column:
    """Three-digit subfunction code: characters 4 to 6 of the stripped label."""
    return F.substring(_left_stripped(account), 4, 3)


def residual_function_code(account: Column | str = "account") -> Column:
    """Function code of a residual label 'FUNN - ...': characters 3 to 4."""
    return F.substring(_left_stripped(account), 3, 2)


# Text of characters below U+0300 only, where the combining accents start, is composed already.
UNCOMPOSED_PATTERN = r"[^\x{0000}-\x{02FF}]"


@F.pandas_udf(T.StringType())
def _composed(labels: pd.Series) -> pd.Series:
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalised_label(account: Column | str = "account") -> Column:
    """One spelling per label: accents composed, outer white space removed, and the first
    dash between single spaces.

    Spark has no built-in to compose accents (NFC), so labels that may need it go through
    an Arrow-batched UDF; it gets NULL for all others.
    """
    account = F.col(account) if isinstance(account, str) else account
    uncomposed = account.rlike(UNCOMPOSED_PATTERN)
    text = F.coalesce(_composed(F.when(uncomposed, account)), account)
    return F.regexp_replace(strip_ws(text), r"(?U)^([^-]*?)\s*-\s*", "$1 - ")

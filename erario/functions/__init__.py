"""Column expressions: text cleaning, locale numbers, account levels, ratios."""

from erario.functions.accounts import (
    account_level,
    function_code,
    is_level,
    subfunction_code,
    with_account_level,
)
from erario.functions.ratios import round_half_away, safe_pct, safe_ratio
from erario.functions.text import short_entity_name, strip_ws

__all__ = [
    "account_level",
    "function_code",
    "is_level",
    "subfunction_code",
    "with_account_level",
    "round_half_away",
    "safe_pct",
    "safe_ratio",
    "short_entity_name",
    "strip_ws",
]

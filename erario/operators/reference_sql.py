"""DuckDB SQL that states what each ledger query returns, for testing the Spark plans.

Each query has its own `.sql` file in `sql/`, written against views named
after the stored tables (ledger, budget_functions, budget_subfunctions).
Files starting with '_' are shared CTEs, included with `{{name}}`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from erario.functions.text import UNICODE_WHITESPACE

SQL_DIR = Path(__file__).parent / "sql"

# SQL expression for the white-space set used by the classifier's strip.
_WS_EXPR = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"
# The same set as a regular-expression character class.
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in UNICODE_WHITESPACE) + "]"

_PARTIALS = {
    "classified": "_classified",
    "reference_year": "_reference_year_cte",
    "five_stage_sums": "_five_stage_sums",
    "per_capita": "_per_capita_cte",
}


def _expand(text: str) -> str:
    def partial(m: re.Match) -> str:
        key = m.group(1)
        if key == "ws":
            return _WS_EXPR
        if key == "wsc":
            return _WS_CLASS
        return _expand((SQL_DIR / f"{_PARTIALS[key]}.sql").read_text().strip())

    return re.sub(r"\{\{(\w+)\}\}", partial, text)


@cache
def reference_sql(name: str) -> str:
    """The expanded reference SQL of one query."""
    return _expand((SQL_DIR / f"{name}.sql").read_text()).strip()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))

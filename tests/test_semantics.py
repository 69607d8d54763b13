"""Indicator semantics on a small hand-built ledger with answers worked by hand.

The entities, amounts and populations are made up for the test.
"""

from decimal import Decimal

import pytest

from erario.operators import indicators
from erario.schema import LEDGER_SCHEMA

C, P = "Despesas Empenhadas", "Despesas Pagas"
H, E = "10 - Saúde", "12 - Educação"
POP = {"Alfa": 100, "Beta": 200, "Gama": 0}

ROWS = [
    (2023, "Alfa", C, H, 100), (2023, "Alfa", P, H, 50),
    (2024, "Alfa", C, H, 600), (2024, "Alfa", C, H, 200), (2024, "Alfa", P, H, 720),
    (2024, "Alfa", C, E, 200),
    (2024, "Beta", C, H, 100), (2024, "Beta", P, H, 102),
    (2024, "Beta", C, E, 0), (2024, "Beta", P, E, 30),
    (2024, "Gama", C, H, 50), (2024, "Gama", P, H, None), (2024, "Gama", P, E, 10),
    (2024, "Alfa", P, "10.301 - Atenção Básica", 400),
    (2024, "Alfa", P, "10.302 - Hospitalar", 300),
    (2024, "Alfa", P, "FU10 - Demais Subfunções", 20),
    (2024, "Beta", P, "10.301 - Atenção Básica", 102),
    (2024, "Alfa", P, "Despesas Exceto Intraorçamentárias", 720),
    (2025, "Beta", C, H, 100), (2025, "Beta", P, H, 60),
]


@pytest.fixture(scope="module")
def ledger(spark):
    data = [
        (e, 1, "XX", POP[e], st, acc, "acct", None if a is None else Decimal(a), y)
        for y, e, st, acc, a in ROWS
    ]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def test_coverage(ledger):
    assert [tuple(r) for r in indicators.coverage(ledger).collect()] == [(2023, 1), (2024, 3), (2025, 1)]


def test_complete_years(ledger):
    rows = indicators.complete_years(ledger, min_entities=3).collect()
    assert [tuple(r) for r in rows] == [(2024, 3, True)]
    assert indicators.reference_year(ledger, min_entities=4).count() == 0
    assert indicators.per_capita(ledger, min_entities=4).count() == 0
    assert indicators.subfunction_breakdown(ledger, min_entities=4).count() == 0
    # Without a threshold: 90% of the best year (3 entities) needs 3.
    assert [r.year for r in indicators.reference_year(ledger).collect()] == [2024]


def test_execution_rate(ledger):
    rows = [(r.year, r.account[:2], r.entity, r.execution_pct) for r in indicators.execution_rate(ledger).collect()]
    assert rows == [
        (2025, "10", "Beta", 60.0),
        (2024, "10", "Beta", 102.0),
        (2024, "10", "Alfa", 90.0),
        (2024, "10", "Gama", None),
        (2024, "12", "Beta", None),
        (2023, "10", "Alfa", 50.0),
    ]


def test_execution_ranking(ledger):
    rows = [tuple(r) for r in indicators.execution_ranking(ledger).collect()]
    assert rows == [("Beta", 96.0), ("Alfa", 61.0), ("Gama", 20.0)]


def test_per_capita(ledger):
    rows = [
        (r.account[:2], r.entity, r.paid_per_capita)
        for r in indicators.per_capita(ledger, min_entities=3).collect()
    ]
    assert rows == [
        ("10", "Alfa", 7.2), ("10", "Beta", 0.51), ("10", "Gama", None),
        ("12", "Beta", 0.15), ("12", "Gama", None),
    ]


def test_focus_vs_mean(ledger):
    rows = [
        (r.account[:2], r.year, r.focus_paid, r.mean_paid)
        for r in indicators.focus_vs_mean(ledger, focus="Alfa", years=(2020, 2024)).collect()
    ]
    assert rows == [
        ("10", 2023, Decimal("50.00"), 50.0),
        ("10", 2024, Decimal("720.00"), 411.0),
        ("12", 2024, Decimal("0.00"), 20.0),
    ]


def test_subfunction_breakdown(ledger):
    rows = [(r.account[:6], r.paid) for r in indicators.subfunction_breakdown(ledger, min_entities=3).collect()]
    assert rows == [("10.301", Decimal("502.00")), ("10.302", Decimal("300.00"))]


def test_subtotals_never_change_function_indicators(ledger, spark):
    extra = spark.createDataFrame(
        [("Alfa", 1, "XX", 100, P, "Despesas Intraorçamentárias", "acct", Decimal("999"), 2024),
         ("Beta", 1, "XX", 200, C, "FU12 - Demais Subfunções", "acct", Decimal("5"), 2024)],
        LEDGER_SCHEMA,
    )
    more = ledger.unionByName(extra)
    assert indicators.execution_ranking(more).collect() == indicators.execution_ranking(ledger).collect()
    assert indicators.execution_rate(more).collect() == indicators.execution_rate(ledger).collect()


def test_doubling_amounts_keeps_rates(ledger):
    from pyspark.sql import functions as F

    doubled = ledger.withColumn("amount", (F.col("amount") * 2).cast("decimal(18,2)"))
    assert indicators.execution_ranking(doubled).collect() == indicators.execution_ranking(ledger).collect()

"""Execution rates and rankings of the stored ledger, recomputed row by row with exact fractions."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from erario.operators import indicators
from erario.schema import STAGE_COMMITTED, STAGE_PAID
from erario.sources.tables import read_ledger


@pytest.fixture(scope="module")
def books(spark, data_dir):
    """The ledger and, per entity, account level, account and year, the amounts of each stage."""
    ledger = read_ledger(spark, f"{data_dir}/sf0.001")
    amounts = defaultdict(lambda: defaultdict(list))
    for r in ledger.where("entity is not null").collect():
        amounts[r.entity, r.account_level, r.account, r.year][r.stage].append(r.amount)
    return ledger, amounts


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def one_decimal(value):
    scaled = Decimal(value.numerator) / Decimal(value.denominator)
    return float(scaled.quantize(Decimal("0.1"), ROUND_HALF_UP))


def test_execution_rate(books):
    ledger, amounts = books
    want = {}
    for (entity, level, account, year), stages in amounts.items():
        if level == "funcao" and {STAGE_COMMITTED, STAGE_PAID} <= set(stages):
            committed, paid = total(stages[STAGE_COMMITTED]), total(stages[STAGE_PAID])
            known = committed and paid is not None
            want[entity, account, year] = one_decimal(Fraction(paid) / Fraction(committed) * 100) if known else None
    got = {(r.entity, r.account, r.year): r.execution_pct for r in indicators.execution_rate(ledger).collect()}
    assert got == want


def test_execution_ranking(books):
    ledger, amounts = books
    years = defaultdict(lambda: defaultdict(list))
    for (entity, level, _, year), stages in amounts.items():
        if level == "funcao":
            for stage in (STAGE_COMMITTED, STAGE_PAID):
                years[entity, year][stage] += stages.get(stage, [])
    rates = defaultdict(list)
    for (entity, _), stages in years.items():
        committed, paid = total(stages[STAGE_COMMITTED]), total(stages[STAGE_PAID])
        if committed and paid is not None:
            rates[entity].append(Fraction(paid) / Fraction(committed) * 100)
    want = {entity: one_decimal(sum(r) / len(r)) for entity, r in rates.items()}
    got = {r.entity: r.mean_execution_pct for r in indicators.execution_ranking(ledger).collect()}
    assert {e: v for e, v in got.items() if v is not None} == want

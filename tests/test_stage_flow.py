"""Carry-over, stage flow and filing delays of made-up returns, with answers worked by hand."""
from decimal import Decimal

from erario.operators import analysis
from erario.schema import (
    LEDGER_SCHEMA,
    STAGE_CARRY_PROCESSED,
    STAGE_CARRY_UNPROCESSED,
    STAGE_COMMITTED,
    STAGE_PAID,
    STAGE_SETTLED,
)


def ledger_of(spark, rows):
    full = [(e, 1, "XX", 10, stage, account, "x", amount and Decimal(amount), year) for e, stage, account, amount, year in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def test_carryover_and_stage_flow(spark):
    health, school = "10 - Saúde", "12 - Educação"
    ledger = ledger_of(spark, [
        ("Alfa", STAGE_COMMITTED, health, "80", 2024), ("Alfa", STAGE_SETTLED, health, "60", 2024),
        ("Alfa", STAGE_PAID, health, "45", 2024), ("Alfa", STAGE_CARRY_UNPROCESSED, health, "20", 2024),
        ("Alfa", STAGE_CARRY_PROCESSED, health, "15", 2024), ("Alfa", STAGE_COMMITTED, school, "20", 2024),
        ("Alfa", STAGE_COMMITTED, "10.301 - Atenção Básica", "70", 2024),
        ("Beta", STAGE_COMMITTED, health, "10", 2024), ("Gama", STAGE_COMMITTED, health, "10", 2024),
        ("Gama", STAGE_CARRY_PROCESSED, health, "4", 2024), (None, STAGE_COMMITTED, health, "10", 2024),
        ("Beta", STAGE_CARRY_PROCESSED, health, None, 2023),
    ])
    found = {(r.entity, r.year): (r.committed, r.carry_over, r.carry_pct, r.position)
             for r in analysis.carryover_by_entity(ledger).collect()}
    assert found == {
        ("Alfa", 2024): (100, 35, 35.0, 2), ("Gama", 2024): (10, 4, 40.0, 1),
        ("Beta", 2024): (10, None, None, 3), ("Beta", 2023): (None, None, None, 1),
    }
    flow = {(r.entity, r.account[:2], r.year): tuple(r)[3:] for r in analysis.execution_rate_by_stage_flow(ledger).collect()}
    assert flow["Alfa", "10", 2024] == (80, 60, 45, 20, 15, 75.0, 75.0, 56.3)
    assert flow["Alfa", "12", 2024] == (20, None, None, None, None, None, None, None)
    assert len(flow) == 5

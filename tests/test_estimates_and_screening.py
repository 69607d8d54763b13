"""Estimates for partly filed years, and screening of arriving amounts."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from erario.operators import estimates, screening
from erario.plans import batch
from erario.schema import LEDGER_SCHEMA, STAGE_COMMITTED, STAGE_PAID
from erario.sources.tables import read_landing_files, read_ledger


def ledger_of(spark, rows):
    """Rows of (entity_code, year, stage, account, amount)."""
    full = [("Alfa", code, "XX", 10, stage, account, "x", amount and Decimal(amount), year) for code, year, stage, account, amount in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def test_awaited_entities_grow_like_the_others(spark):
    health, school = "10 - Saúde", "12 - Educação"
    ledger = ledger_of(spark, [
        (1, 2023, STAGE_PAID, health, "100"), (1, 2024, STAGE_PAID, health, "150"),
        (2, 2023, STAGE_PAID, health, "40"), (2, 2023, STAGE_PAID, school, "8"),
        (3, 2024, STAGE_PAID, health, "7"), (3, 2024, STAGE_PAID, school, None),
        (4, 2023, STAGE_COMMITTED, health, "9"), (4, 2024, STAGE_COMMITTED, health, "9"),
        (1, 2025, STAGE_PAID, "04 - Administração", "5"), (None, 2024, STAGE_PAID, health, "1000"),
    ])
    found = {(r.function_code, r.year): tuple(r)[2:] for r in estimates.partial_year_estimate(ledger).collect()}
    assert found == {
        ("10", 2024): (Decimal(157), 2, 1.5, Decimal(40), 217.0),
        ("12", 2024): (Decimal(0), 2, None, Decimal(8), None),
        ("04", 2025): (Decimal(5), 1, None, Decimal(0), 5.0),
    }


def test_misplaced_separators_are_reported(spark):
    usual = [(i, 2023, STAGE_PAID, "10 - Saúde", str(100 + i)) for i in range(100)]
    sketches = screening.amount_sketches(ledger_of(spark, usual))
    arriving = ledger_of(spark, [
        (1, 2024, STAGE_PAID, "10 - Saúde", a) for a in ("120", "12000", "1.20", "0", "-5", None)
    ] + [(1, 2024, STAGE_PAID, "12 - Educação", "99999")]).selectExpr("'f' path", "'m' member", "1 line_no", "*")
    found = screening.screen_amounts(arriving, sketches).collect()
    assert sorted(r.amount for r in found) == [Decimal("1.20"), Decimal(12000)]
    assert abs(found[0].p25 - 12.4) <= 0.2 and abs(found[0].p75 - 17.4) <= 0.2


def test_screening_of_the_stored_filings(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    values = defaultdict(list)
    for r in screening.per_inhabitant_rows(read_ledger(spark, root)).select("function_code", "stage", "per_inhabitant").collect():
        values[r.function_code, r.stage].append(r.per_inhabitant)
    found = batch.screen_arriving_amounts(spark, root).collect()
    limits = {}
    for r in found:
        limits.setdefault((r.account.strip()[:2], r.stage), set()).add((r.p25, r.p75))
    for key, quartiles in limits.items():
        own = sorted(values[key])
        assert len(quartiles) == 1
        for q, value in zip((0.25, 0.75), *quartiles):
            low, high = bisect_left(own, value) + 1, bisect_right(own, value)
            assert low <= high and low - q * len(own) <= 0.01 * len(own) + 1 and q * len(own) - high <= 0.01 * len(own) + 1
    arriving = screening.per_inhabitant_rows(batch.arrivals_of(read_landing_files(spark, root))).collect()
    reported = {(r.path, r.member, r.line_no) for r in found}
    for r in arriving:
        for p25, p75 in limits.get((r.function_code, r.stage), ()):
            assert ((r.path, r.member, r.line_no) in reported) == (r.per_inhabitant > 10 * p75 or r.per_inhabitant < p25 / 10)

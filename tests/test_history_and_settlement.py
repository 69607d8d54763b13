"""Carry-over settlement, populations and ledger history, on made-up returns worked by hand and
against plain versions on the test tables."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.operators import analysis
from erario.plans import batch
from erario.schema import LEDGER_SCHEMA, STAGE_CARRY_PROCESSED, STAGE_CARRY_UNPROCESSED, STAGE_COMMITTED, STAGE_PAID
from erario.sources.tables import read_ledger


def ledger_of(spark, rows):
    """Rows of (entity_code, year, population, stage, amount) for the health function."""
    full = [("Alfa", code, "XX", people, stage, "10 - Saúde", "x", amount and Decimal(amount), year) for code, year, people, stage, amount in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def test_settlement_takes_the_oldest_money_first(spark):
    years = {  # committed, paid, carried over
        2019: ("100", "80", "30"), 2020: ("100", "110", "20"), 2021: ("50", "85", "5"), 2022: ("0", "40", None), 2023: ("9", "1", "7"), 2024: ("1", "4", "9"),
    }
    rows = []
    for year, (committed, paid, carried) in years.items():
        rows += [(1, year, 10, STAGE_COMMITTED, committed), (1, year, 10, STAGE_PAID, paid), (1, year, 10, STAGE_CARRY_PROCESSED, carried)]
    rows += [(None, 2021, 10, STAGE_PAID, "5"), (2, 2021, 10, STAGE_PAID, "5"), (3, 2021, 10, STAGE_COMMITTED, "0"), (3, 2021, 10, STAGE_PAID, "5")]
    found = [tuple(r) for r in analysis.carryover_settlement(ledger_of(spark, rows)).collect()]
    assert {f: f[4] for f in found} == {f: f[4] for f in [
        (1, "10", 2020, 2019, Decimal(10)),
        (1, "10", 2021, 2019, Decimal(20)), (1, "10", 2021, 2020, Decimal(15)),
        (1, "10", 2022, 2020, Decimal(5)), (1, "10", 2022, 2021, Decimal(5)), (1, "10", 2022, None, Decimal(30)),
        (1, "10", 2024, 2023, Decimal(3)),
        (3, "10", 2021, None, Decimal(5)),
    ]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settlement_matches_a_queue(spark, data_dir, folder):
    ledger = read_ledger(spark, f"{data_dir}/{folder}")
    series = defaultdict(list)
    for r in analysis.yearly_money_by_code(ledger).collect():
        series[r.entity_code, r.function_code].append((r.year, r.committed, r.paid, r.carry_over))
    want = set()
    for key, years in series.items():
        queue = []
        for year, committed, paid, carried in sorted(years):
            left = paid - committed if paid is not None and committed is not None else 0
            while left > 0 and queue:
                origin, rest = queue.pop(0)
                used = min(left, rest)
                want.add((*key, year, origin, used))
                left -= used
                if rest > used:
                    queue.insert(0, (origin, rest - used))
            if left > 0:
                want.add((*key, year, None, left))
            if carried and carried > 0:
                queue.append((year, carried))
    found = [tuple(r) for r in analysis.carryover_settlement(ledger).collect()]
    assert len(found) == len(set(found)) and set(found) == want and want


def test_merging_files_again_changes_nothing(spark, tmp_path):
    """One made-up filing with a row without entity code and a line that is too short."""
    head = "a\nb\nc\nInstituição;Cod.IBGE;UF;População;Coluna;Conta;Identificador da Conta;Valor\n"
    lines = "Alfa;1;AA;10;Despesas Pagas;10 - Saúde;x;5,00\nSem;;AA;10;Despesas Pagas;10 - Saúde;x;6,00\ntoo;short\n"
    paths = [f"file:/data/landing/2024/{name}.csv" for name in "ab"]
    content = bytearray((head + lines).encode("latin-1"))
    files = spark.createDataFrame(
        [(p, datetime(2025, 1, 1 + i), len(content), content) for i, p in enumerate(paths)],
        "path string, modificationTime timestamp, length long, content binary",
    )
    table = str(tmp_path / "ledger")
    batch.write_by_return(ledger_of(spark, [(1, 2024, 10, STAGE_PAID, "1"), (None, 2024, 10, STAGE_PAID, "2")]), table)
    for some in (files, files, files.where(F.col("path") == paths[0])):
        rows = batch.apply_refilings(spark, table, some).collect()
        assert sorted(int(r.amount) for r in rows) == [2, 5, 6, 6]
        assert spark.read.parquet(table + "_quarantine").count() == 2

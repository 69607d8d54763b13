"""Return scores, refreshed exports and CSV type inference, against plain counting."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from erario.plans import batch, jobs
from erario.schema import ALL_STAGES, LEDGER_COLUMNS
from erario.sources.tables import read_ledger, read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_return_quality_counts_the_faults_of_each_return(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [r for r in read_ledger(spark, root, classified=False).select(*LEDGER_COLUMNS).collect() if r.entity]
    by_return = defaultdict(list)
    for row in rows:
        by_return[row.entity, row.year].append(row)
    bad_labels = {r.account for r in jobs.account_code_validation(spark, root).collect()}
    faults = [
        Counter((r.entity, r.year) for r in job(spark, root).collect())
        for job in (
            jobs.conflicting_amounts, jobs.hierarchy_reconciliation,
            jobs.total_reconciliation, jobs.stage_consistency,
        )
    ]
    expected = {
        key: (
            len(filed),
            sum(r.amount is None for r in filed),
            len(filed) - len(set(filed)),
            *(fault[key] for fault in faults),
            len({r.account for r in filed} & bad_labels),
            sorted(set(ALL_STAGES) - {r.stage for r in filed}),
        )
        for key, filed in by_return.items()
    }
    got = {(r.entity, r.year): tuple(r)[2:] for r in jobs.return_quality(spark, root).collect()}
    assert got == expected


def test_refresh_reports_the_changes_of_each_export(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.indicator: tuple(r)[1:] for r in batch.refresh_with_late_filings(spark, root).collect()}
    before = batch.saved_indicators(read_ledger(spark, root, classified=False))
    after = batch.saved_indicators(batch.merge_refilings_job(spark, root))
    expected = {}
    for number, keys in batch.INDICATOR_KEYS.items():
        old, new = (
            {tuple(r[k] for k in keys): r for r in side[number].collect()} if number in side else {}
            for side in (before, after)
        )
        changed = sum(old[k] != new[k] for k in old.keys() & new.keys())
        expected[number] = (len(old), len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed)
    assert got == expected


def test_csv_types_follow_from_all_values(spark, tmp_path):
    # Made-up columns: each has a value that decides its type.
    path = tmp_path / "made_up.csv"
    path.write_text(
        "id,big,price,late,none,signed,a.b\n"
        "1,9223372036854775807,1.5,1,,-2,+1\n"
        "2,9223372036854775808,-10,2,\"\",0,1\n"
        ",1,0.125,x,,7,1\n"
    )
    report = batch.load_untyped_csv(spark, str(path), "erario_made_up_csv")
    assert [tuple(r) for r in report.orderBy("position").collect()] == [
        ("id", 1, "integer", 3, 2), ("big", 2, "decimal", 3, 3), ("price", 3, "decimal", 3, 3),
        ("late", 4, "text", 3, 3), ("none", 5, "text", 3, 0), ("signed", 6, "integer", 3, 3),
        ("a.b", 7, "text", 3, 3),
    ]
    stored = spark.table("erario_made_up_csv")
    assert sorted(r.price for r in stored.collect()) == [Decimal("-10"), Decimal("0.125"), Decimal("1.5")]
    assert {r.big for r in stored.collect()} == {1, 9223372036854775807, 9223372036854775808}


def test_csv_load_fails_clearly_without_a_file(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        batch.load_untyped_csv(spark, str(tmp_path / "missing.csv"), "erario_missing_csv")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_ledger_gets_its_types_back(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    report = {r.column_name: r for r in batch.load_csv_without_schema(spark, root).collect()}
    assert [report[c].position for c in LEDGER_COLUMNS] == list(range(1, 10))
    assert {c for c in report if report[c].type == "integer"} >= {"entity_code", "population", "year"}
    assert report["amount"].type == "decimal"
    ledger = read_ledger(spark, root, classified=False)
    assert all(r.row_count == ledger.count() for r in report.values())
    assert report["amount"].value_count == ledger.where("amount IS NOT NULL").count()


def test_cleaned_ledger_accounts_for_every_row(spark, data_dir):
    root = f"{data_dir}/odd"
    copies = sum(r.copies for r in batch.cleaned_ledger(spark, root).collect())
    assert copies + spark.table("erario_unidentified_rows").count() == read_table(spark, root, "ledger").count()

"""What keeps the jobs' shuffles, files and tasks small on large ledgers."""

import glob
from urllib.parse import urlparse

import pytest

from erario.operators import alike_names, quality, returns
from erario.plans import batch
from erario.schema import LEDGER_SCHEMA
from erario.sinks.writers import read_csv, write_csv
from erario.sources.tables import read_landing_files, read_ledger


def plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def deals(frame) -> list[str]:
    """How the plan deals rows over tasks, once for each shuffle."""
    return [line.split("hashpartitioning")[1] for line in plan(frame).splitlines() if "hashpartitioning" in line]


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return read_ledger(spark, f"{data_dir}/sf0.001", classified=False)


def test_account_sums_deals_rows_once_by_return(ledger):
    (only,) = deals(returns.account_sums(ledger))
    assert only.startswith("(entity#") and "stage" not in only


def test_a_filter_on_a_field_does_not_split_lines_again(spark, data_dir):
    arrivals = batch.arrivals_of(read_landing_files(spark, f"{data_dir}/sf0.001"))
    found = plan(arrivals.where("entity_code is not null").select("entity_code", "year"))
    assert found.count("split(line#") == 2  # one of them for lines with quotes


def test_merge_stores_merged_rows_as_compressed_files(spark, data_dir):
    """A checkpoint would compute the rows twice and store them uncompressed."""
    found = f"{urlparse(spark.sparkContext.getCheckpointDir() or '/none').path}/rdd-*"
    before = set(glob.glob(found))
    assert not batch.merge_refilings_job(spark, f"{data_dir}/sf0.001").isEmpty()
    assert set(glob.glob(found)) == before


def test_conflicting_amounts_deals_rows_once_by_return(ledger):
    (only,) = deals(quality.conflicting_amounts(ledger))
    assert only.startswith("(entity#") and "stage" not in only


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    rows = spark.range(25).selectExpr(
        "concat('Town\\n', id) entity", "id entity_code", "'RS' state", "id population", "'' stage", "'a' account",
        "string(null) account_id", "cast(id as decimal(18,2)) amount", "2020 year",
    ).coalesce(1)
    write_csv(rows, f"{tmp_path}/csv", file_rows=10)
    assert len(glob.glob(f"{tmp_path}/csv/part-*")) == 3
    back = read_csv(spark, f"{tmp_path}/csv", LEDGER_SCHEMA)
    assert back.count() == 25 and back.exceptAll(rows).isEmpty()


def test_duplicate_rows_deals_rows_once_by_return(ledger):
    (only,) = deals(quality.duplicate_rows(ledger))
    assert only.startswith("(entity#") and "stage" not in only


def test_alike_names_holds_no_ledger_rows_and_no_pieces_of_all_names_in_a_task(ledger, monkeypatch):
    """Sets fall back to sorting all their rows, and pieces are broadcast by the size of the names."""
    stored = []
    materialise = alike_names.materialise
    monkeypatch.setattr(alike_names, "materialise", lambda df, name: stored.append(df) or materialise(df, name))
    pairs = plan(alike_names.alike_names(ledger))
    (names,) = stored
    assert "HashAggregate(keys=[entity#" in plan(names) and "collect_set" not in plan(names)
    joins = [line for line in pairs.splitlines() if "Join" in line and "piece#" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)

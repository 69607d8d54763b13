"""Jobs that store named tables, on a cluster whose warehouse is the default folder."""

import os
from urllib.parse import urlparse

import pytest

from erario.plans import batch

JOBS = [
    "cleaned_ledger",
    "consolidate_ledger",
    "end_to_end_refresh",
    "indicator_cube",
    "indicator_exports",
    "ledger_history",
    "load_ledger_table",
    "load_csv_without_schema",
    "quarantine_next_to_ledger",
    "population_by_return",
    "decide_conflicting_amounts",
    "replace_table_twice",
    "report_datasets",
    "screen_arriving_amounts",
    "restore_missing_amounts",
]


@pytest.mark.parametrize("job", JOBS)
def test_named_tables_need_no_warehouse_setting(spark, data_dir, monkeypatch, job):
    warehouse = urlparse(spark.conf.get("spark.sql.warehouse.dir")).path
    os.makedirs(warehouse, exist_ok=True)
    monkeypatch.chdir(os.path.dirname(warehouse))
    # Made up: the session is local, only its address is that of a cluster.
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up:7077")
    found = getattr(batch, job)(spark, f"{data_dir}/sf0.001")
    assert found.columns
    found.write.format("noop").mode("overwrite").save()

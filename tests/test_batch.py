"""Writing workflows: round trips, named tables, exports, refiling merge and the resumable load."""

import io
import tempfile
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from erario.operators import indicators
from erario.plans import batch
from erario.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from erario.sinks.writers import export_single_csv, read_csv, read_lines, replace_table, write_csv
from erario.sources import landing
from erario.sources.tables import read_landing_files, read_ledger
from tests.helpers import assert_same_rows

# Text made up for the test, with the characters a CSV export must keep.
ODD_TEXT = [
    None, "", " padded ", " nbsp ", "Saúde", "a;b", "a,b", 'say "hi"', "x" * 199,
    "line\nbreak",
]


@pytest.fixture(scope="module")
def odd_ledger(spark):
    rows = [
        (t, 1000 + i, "AA", None if i % 3 else 10, "Despesas Pagas", t, "id", Decimal(f"-{i}.05"), 2020 + i % 3)
        for i, t in enumerate(ODD_TEXT)
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_csv_round_trip_keeps_everything(spark, odd_ledger):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(odd_ledger, path)
    assert_same_rows(read_csv(spark, path).collect(), odd_ledger.collect())


def test_csv_round_trip_of_a_real_ledger(spark, data_dir):
    got = batch.csv_round_trip(spark, f"{data_dir}/odd")
    want = read_ledger(spark, f"{data_dir}/odd", classified=False).select(*LEDGER_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_parquet_round_trip_and_partition_pruning(spark, data_dir):
    got = batch.parquet_round_trip(spark, f"{data_dir}/sf0.001")
    want = read_ledger(spark, f"{data_dir}/sf0.001", classified=False)
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    one_year = got.where(F.col("year") == 2021)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2021)" in plan
    assert one_year.count() == want.where(F.col("year") == 2021).count()


def test_replace_table_never_accumulates(spark, odd_ledger, data_dir):
    got = batch.replace_table_twice(spark, f"{data_dir}/sf0.001")
    assert got.count() == read_ledger(spark, f"{data_dir}/sf0.001", classified=False).count()
    location = tempfile.mkdtemp(prefix="tbl-")
    replace_table(odd_ledger, "erario_test_replace", ("year",), location)
    replace_table(odd_ledger.limit(2), "erario_test_replace", ("year",), location)
    assert spark.table("erario_test_replace").count() == 2


def test_export_format(spark):
    df = spark.createDataFrame(
        [("a,b", 91.4), ('q"x', None), ("plain", 12345678901.0), ("neg", -0.05)],
        "entity string, mean_execution_pct double",
    )
    path = tempfile.mkdtemp(prefix="exp-") + "/out"
    export_single_csv(df, path, [F.col("entity")], {"mean_execution_pct": 1})
    lines = [r.line for r in read_lines(spark, path).orderBy("line_no").collect()]
    assert lines == ["entity,mean_execution_pct", '"a,b",91.4', "neg,-0.1", "plain,12345678901.0", '"q""x",']


def test_export_indicator_reads_back_in_order(spark, data_dir):
    lines = batch.export_indicator(spark, f"{data_dir}/sf0.001").orderBy("line_no").collect()
    ranking = indicators.execution_ranking(read_ledger(spark, f"{data_dir}/sf0.001")).collect()
    assert lines[0].line == "entity,mean_execution_pct"
    assert [ln.line.rsplit(",", 1)[0] for ln in lines[1:]] == [r.entity for r in ranking]
    assert [ln.line_no for ln in lines] == list(range(1, len(lines) + 1))


def test_exports_skip_reference_year_ones_without_a_complete_year(spark):
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    got = batch.write_indicator_exports(empty, tempfile.mkdtemp(prefix="exports-"))
    assert sorted(r.indicator for r in got.collect()) == ["01", "02", "03", "05"]


def test_indicator_exports_count_rows(spark, data_dir):
    got = {r.indicator: r.row_count for r in batch.indicator_exports(spark, f"{data_dir}/sf0.001").collect()}
    ledger = read_ledger(spark, f"{data_dir}/sf0.001")
    assert got["01"] == indicators.coverage(ledger).count()
    assert got["02"] == indicators.execution_rate(ledger).count()
    assert got["04"] == indicators.per_capita(ledger).count()


def _merge_inputs(spark):
    ledger = spark.createDataFrame(
        [("Alfa", 1, "AA", 10, "Despesas Pagas", "10 - Saúde", "x", Decimal("1"), 2024),
         ("Alfa", 1, "AA", 10, "Despesas Pagas", "12 - Ensino", "x", Decimal("2"), 2024),
         ("Alfa", 1, "AA", 10, "Despesas Pagas", "10 - Saúde", "x", Decimal("3"), 2023),
         ("Beta", 2, "BB", 20, "Despesas Pagas", "10 - Saúde", "x", Decimal("4"), 2024),
         ("Nulo", None, "CC", 30, "Despesas Pagas", "10 - Saúde", "x", Decimal("5"), 2024)],
        LEDGER_SCHEMA,
    )
    t1, t2 = datetime(2025, 1, 1), datetime(2025, 6, 1)
    arrivals = spark.createDataFrame(
        [("Alfa", 1, "AA", 10, "Despesas Pagas", "10 - Saúde", "x", Decimal("7"), 2024, "p/a", t1),
         ("Alfa", 1, "AA", 10, "Despesas Pagas", "10 - Saúde", "x", Decimal("8"), 2024, "p/b", t2),
         ("Alfa", 1, "AA", 10, "Despesas Pagas", "10 - Saúde", "x", Decimal("8"), 2024, "p/b", t2),
         ("Gama", 3, "CC", 30, "Despesas Pagas", "10 - Saúde", "x", Decimal("9"), 2025, "p/a", t1),
         ("Sem", None, "DD", 40, "Despesas Pagas", "10 - Saúde", "x", Decimal("6"), 2024, "p/a", t1)],
        StructType(
            LEDGER_SCHEMA.fields
            + [StructField("path", StringType()), StructField("modificationTime", TimestampType())]
        ),
    )
    return ledger, arrivals


def test_merge_leaves_other_partitions_untouched(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    path = tmp_path / "ledger"
    batch.write_by_return(read_ledger(spark, root, classified=False), str(path))

    def files():
        return {
            d.relative_to(path).as_posix(): sorted((f.name, f.stat().st_mtime_ns) for f in d.glob("*.parquet"))
            for d in path.glob("year=*/entity_bucket=*")
        }

    before = files()
    # A single file arrives, so few returns do.
    arriving = read_landing_files(spark, root).where("path like '%.csv'").orderBy("path").limit(1)
    batch.apply_refilings(spark, str(path), arriving)
    touched = {
        f"year={r.year}/entity_bucket={r.entity_bucket}"
        for r in batch.arrivals_of(arriving).select("year", batch.entity_bucket()).distinct().collect()
    }
    after = files()
    assert touched and before.keys() - touched
    assert {d for d in after if before.get(d) != after[d]} == touched


def test_resumed_load_equals_one_run(spark, data_dir):
    files = read_landing_files(spark, f"{data_dir}/sf0.01")
    location = tempfile.mkdtemp(prefix="year-load-")
    partial = batch.load_by_year(spark, files, location, stop_after=2)
    assert partial.select("year").distinct().count() == 2
    final = batch.load_by_year(spark, files, location)
    want = landing.consolidate_ledger(files)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    again = batch.load_by_year(spark, files, location)
    assert again.count() == want.count()


def test_unzip_with_report_and_quarantine_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    files = read_landing_files(spark, root)
    lines = batch.unzip_archives_reported(spark, root)
    want = landing.unzip_archives(files)
    assert lines.exceptAll(want).count() == 0 and want.exceptAll(lines).count() == 0
    bad = batch.quarantine_next_to_ledger(spark, root)
    want_bad = landing.quarantine_bad_lines(files)
    assert bad.exceptAll(want_bad).count() == 0 and want_bad.exceptAll(bad).count() == 0


def test_late_filing_enters_a_loaded_year(spark, data_dir):
    """A file that arrives for a year already loaded brings exactly its rows."""
    files = read_landing_files(spark, f"{data_dir}/sf0.01")
    late = files.orderBy("path").where("path rlike '/[0-9]{4}/'").first()["path"]
    location = tempfile.mkdtemp(prefix="late-filing-")
    batch.load_by_year(spark, files.where(files["path"] != late), location)
    final = batch.load_by_year(spark, files, location)
    want = landing.consolidate_ledger(files)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    assert batch.load_by_year(spark, files.where("false"), location).count() == 0


def test_failed_replacement_keeps_the_table(spark):
    from pyspark.sql import functions as F

    from erario.sinks.writers import replace_table

    old = spark.createDataFrame([(1, 2020), (2, 2021)], "x int, year int")
    assert replace_table(old, "erario_replaced").count() == 2
    broken = old.withColumn("x", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken, "erario_replaced")
    assert sorted(tuple(r) for r in spark.table("erario_replaced").collect()) == [(1, 2020), (2, 2021)]


def test_name_exists_when_a_replacement_stops_halfway(spark, monkeypatch):
    """The job stops after the new rows are written and before the name points to them."""
    from erario.sinks import writers

    old = spark.createDataFrame([(1, 2020)], "x int, year int")
    writers.replace_table(old, "erario_halfway")

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(writers, "point_name", stop)
    with pytest.raises(KeyboardInterrupt):
        writers.replace_table(old.withColumn("more", F.lit("column")), "erario_halfway")
    assert [tuple(r) for r in spark.table("erario_halfway").collect()] == [(1, 2020)]


def test_superseded_versions_can_be_dropped(spark):
    from erario.sinks.writers import superseded_versions

    first = spark.createDataFrame([(1, 2020)], "x int, year int")
    replace_table(first, "erario_versions_test")
    assert superseded_versions(spark, "erario_versions_test") == []
    replace_table(first.withColumn("x", F.lit("two")), "erario_versions_test")
    (old,) = superseded_versions(spark, "erario_versions_test")
    spark.sql(f"DROP TABLE {old}")
    assert superseded_versions(spark, "erario_versions_test") == []
    assert [tuple(r) for r in spark.table("erario_versions_test").collect()] == [("two", 2020)]


def test_year_filter_on_a_named_table_reads_one_partition(spark):
    rows = spark.range(10).select("id", (F.col("id") % 3 + 2020).cast("int").alias("year"))
    found = replace_table(rows, "erario_pruned").where("year = 2021")
    assert "PartitionFilters: [isnotnull(year" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 3


def test_empty_ledger_has_a_total(spark):
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    assert [tuple(r) for r in indicators.load_audit(empty).collect()] == [(None, 0, 0)]

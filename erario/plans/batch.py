"""Batch workflows that write: the typed ledger table, exports, round trips,
refiling merges and a year-by-year load that resumes after a stop.

Named tables lie in the warehouse; exports and intermediate files go to a new
folder under the shared checkpoint folder (`spark.checkpoint.dir`). So nothing
lands on a machine-local path on a cluster. Every job returns what it wrote, read back.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from erario.functions.accounts import with_account_level
from erario.operators import (
    cleaning,
    cube,
    indicators,
    neighbours,
    populations,
    refilings,
    reports,
    return_sums,
    screening,
)
from erario.operators.refilings import SOURCE, merge_refilings, row_changes
from erario.schema import CLASSIFIED_COLUMNS, CLASSIFIED_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA
from erario.session import materialise, reliable_checkpoint, work_dir
from erario.sinks.writers import (
    export_single_csv,
    point_name,
    read_csv,
    read_lines,
    replace_table,
    store_version,
    write_csv,
    write_parquet_by_year,
)
from erario.sources import inferred_csv, landing
from erario.sources.filing_reader import read_filings
from erario.sources.tables import read_landing_files, read_ledger

LEDGER_TABLE = "erario_ledger"
# A merge rewrites this share of a year for a single late return.
ENTITY_BUCKETS = 16

def indicator_export_specs() -> tuple:
    """The six saved indicators: number, computation, export order and decimals."""
    return (
        ("01", "coverage", [F.col("year")], {}),
        (
            "02",
            "execution_rate",
            [F.col("year").desc(), F.col("account").asc_nulls_last(),
             F.col("execution_pct").desc_nulls_last(), F.col("entity").asc_nulls_last()],
            {"execution_pct": 1},
        ),
        (
            "03",
            "execution_ranking",
            [F.col("mean_execution_pct").desc_nulls_last(), F.col("entity").asc_nulls_last()],
            {"mean_execution_pct": 1},
        ),
        (
            "04",
            "per_capita",
            [F.col("account").asc_nulls_last(), F.col("paid_per_capita").desc_nulls_last(),
             F.col("entity").asc_nulls_last(), F.col("population").asc_nulls_last()],
            {"paid_per_capita": 2},
        ),
        ("05", "focus_vs_mean", [F.col("account").asc_nulls_last(), F.col("year")], {"mean_paid": 2}),
        ("06", "subfunction_breakdown", [F.col("paid").desc_nulls_last(), F.col("account").asc_nulls_last()], {}),
    )


REFERENCE_YEAR_EXPORTS = ("04", "06")
# The columns that identify a row of each saved indicator.
INDICATOR_KEYS = {
    "01": ("year",),
    "02": ("entity", "account", "year"),
    "03": ("entity",),
    "04": ("entity", "account", "population"),
    "05": ("year", "account"),
    "06": ("account",),
}


# ---------------------------------------------------------------- ledger table


def store_ledger(ledger: DataFrame, table: str = LEDGER_TABLE) -> DataFrame:
    """Write the classified ledger as a named Parquet table partitioned by year,
    replacing whatever the table held, plus its load audit next to it."""
    classified = with_account_level(ledger).select(*CLASSIFIED_COLUMNS)
    stored = replace_table(classified, table).select(
        *CLASSIFIED_COLUMNS
    )
    replace_table(indicators.load_audit(stored), f"{table}_audit", ())
    return stored


def consolidate_to_table(
    files: DataFrame,
    table: str = LEDGER_TABLE,
    landing_root: str = landing.DEFAULT_LANDING_ROOT,
) -> DataFrame:
    """Raw landing files to the typed ledger table, with quarantine and audit."""
    return store_filings(landing.filings(files, landing_root), table)


def consolidate_folder(spark: SparkSession, landing_root: str, table: str = LEDGER_TABLE) -> DataFrame:
    """`consolidate_to_table` for the files in a landing folder, which are read as streams.

    Archives may have any size. A folder without filings is an error.
    """
    return store_filings(landing.with_positions(read_filings(spark, landing_root)), table)


def store_filings(filed: DataFrame, table: str) -> DataFrame:
    """Parse filings once, and store ledger rows and bad lines together.

    The ledger and the quarantine table are two names for parts of one stored version, so
    they always belong to the same load.
    """
    spark = filed.sparkSession
    rows = landing.ledger_and_quarantine(landing.data_lines(landing.lines_of_filings(filed)))
    version = store_version(rows, table, ("kind", "year"))
    stored = point_name(spark, table, version, CLASSIFIED_COLUMNS, f"kind = '{landing.LEDGER_KIND}'")
    point_name(
        spark, f"{table}_quarantine", version, landing.QUARANTINE_COLUMNS, f"kind = '{landing.QUARANTINE_KIND}'"
    )
    replace_table(indicators.load_audit(stored), f"{table}_audit", ())
    return stored


def consolidate_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Landing files to the stored, typed ledger table (read back by name)."""
    return consolidate_to_table(read_landing_files(spark, root))


def load_ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger as a named table partitioned by year, read back by name."""
    return store_ledger(read_ledger(spark, root, classified=False))


# ---------------------------------------------------------------- round trips


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The ledger written as UTF-8 CSV with a header and read back with its types."""
    path = work_dir(spark, "ledger-csv")
    write_csv(read_ledger(spark, root, classified=False).select(*LEDGER_COLUMNS), path)
    return read_csv(spark, path, LEDGER_SCHEMA)


def parquet_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The ledger written as Parquet partitioned by year and read back unchanged."""
    path = work_dir(spark, "ledger-parquet")
    write_parquet_by_year(read_ledger(spark, root, classified=False).select(*LEDGER_COLUMNS), path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)


def load_untyped_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load a CSV without declared types as a named table; returns a row per column.

    The types come from all values of the file. When the table has years and entities,
    its load audit is kept next to it.
    """
    text = inferred_csv.read_text_csv(spark, path)
    types = inferred_csv.column_types(text)
    stored = replace_table(inferred_csv.with_types(text, types), table, ())
    if {"year", "entity"} <= set(stored.columns):
        replace_table(indicators.load_audit(stored), f"{table}_audit", ())
    return inferred_csv.column_report(stored, types)


def load_csv_without_schema(spark: SparkSession, root: str) -> DataFrame:
    """The ledger exported as CSV, then loaded as a typed table without declaring its types."""
    path = work_dir(spark, "untyped-csv")
    write_csv(read_ledger(spark, root, classified=False).select(*LEDGER_COLUMNS), path)
    return load_untyped_csv(spark, path, "erario_loaded_csv")


def replace_table_twice(spark: SparkSession, root: str) -> DataFrame:
    """Save the ledger under a name twice in replace mode and read it by name."""
    ledger = read_ledger(spark, root, classified=False).select(*LEDGER_COLUMNS)
    name = "erario_ledger_replaced"
    replace_table(ledger, name)
    return replace_table(ledger, name).select(*LEDGER_COLUMNS)


# ---------------------------------------------------------------- exports


def export_indicator(spark: SparkSession, root: str) -> DataFrame:
    """The execution ranking as one ordered CSV file, read back line by line."""
    path = work_dir(spark, "export-ranking")
    ranking = indicators.execution_ranking(read_ledger(spark, root, classified=False))
    _, _, order, decimals = indicator_export_specs()[2]
    export_single_csv(ranking, path, order, decimals)
    return read_lines(spark, path)


def saved_indicators(ledger: DataFrame) -> dict[str, DataFrame]:
    """The six saved indicators by number, each computed once and kept as Parquet.

    Those that need a reference year are left out when no year is complete.
    """
    has_reference = indicators.reference_year(ledger).limit(1).count() > 0
    return {
        number: materialise(getattr(indicators, name)(ledger), name)
        for number, name, _, _ in indicator_export_specs()
        if has_reference or number not in REFERENCE_YEAR_EXPORTS
    }


def export_indicators(results: dict[str, DataFrame], location: str) -> None:
    """Write computed indicators as one ordered CSV file each."""
    for number, name, order, decimals in indicator_export_specs():
        if number in results:
            export_single_csv(results[number], f"{location}/{number}_{name}", order, decimals)


def write_indicator_exports(ledger: DataFrame, location: str) -> DataFrame:
    """Write the six saved indicators as ordered CSV files; one count row per file."""
    results = saved_indicators(ledger)
    export_indicators(results, location)
    counts = [
        result.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(number).alias("indicator"), "row_count")
        for number, result in results.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def indicator_exports(spark: SparkSession, root: str) -> DataFrame:
    """The six indicators computed on the stored ledger table and exported."""
    location = work_dir(spark, "indicator-exports")
    stored = store_ledger(read_ledger(spark, root, classified=False))
    return write_indicator_exports(stored, f"{location}/exports")


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Landing files to the ledger table, then the six indicator exports."""
    location = work_dir(spark, "refresh")
    stored = consolidate_to_table(read_landing_files(spark, root))
    return write_indicator_exports(stored, f"{location}/exports")


REPORTS = (
    ("coverage", reports.coverage_report),
    ("ranking", reports.ranking_report),
    ("per_capita", reports.per_capita_report),
    ("trend", reports.trend_report),
    ("subfunction", reports.subfunction_report),
)


def report_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The five chart datasets, each kept as its own table; one count row per report."""
    ledger = read_ledger(spark, root, classified=False)
    counts = []
    for name, build in REPORTS:
        table = replace_table(build(ledger), f"erario_report_{name}", ())
        counts.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- refilings


def arrivals_of(files: DataFrame, landing_root: str = landing.DEFAULT_LANDING_ROOT) -> DataFrame:
    """Ledger rows of the landing files, each tagged with its file and arrival time."""
    scanned = landing.scan_locale_csv(files, landing_root, with_arrival=True)
    return landing.to_ledger(scanned, keep_source=True)


def entity_bucket(buckets: int = ENTITY_BUCKETS) -> Column:
    """The bucket of a row's entity code; rows without a code share one."""
    return F.pmod(F.hash("entity_code"), F.lit(buckets)).cast("int").alias("entity_bucket")


def write_by_return(ledger: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Ledger rows as Parquet, partitioned by year and bucket of entities.

    Rebalancing gathers the rows of a partition in few files and splits large partitions.
    With mode "overwrite" only the partitions that get rows are replaced.
    """
    partitions = ["year", "entity_bucket"]
    source = F.col(SOURCE) if SOURCE in ledger.columns else F.lit(None).cast("string").alias(SOURCE)
    rows = ledger.select(*LEDGER_COLUMNS, source, entity_bucket()).hint("rebalance", *partitions)
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(path)


def apply_refilings(
    spark: SparkSession,
    table_path: str,
    files: DataFrame,
    landing_root: str = landing.DEFAULT_LANDING_ROOT,
) -> DataFrame:
    """Merge arriving returns into a ledger stored by `write_by_return`.

    Only the buckets of entities and years that receive arriving rows are rewritten
    (dynamic partition overwrite); all others keep their files untouched.
    The merged rows are stored elsewhere first, so the write never reads the
    partitions it replaces. Bad lines are written next to the table.
    """
    arrivals = arrivals_of(files, landing_root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = spark.read.schema(StructType([*LEDGER_SCHEMA.fields, StructField(SOURCE, StringType())])).parquet(table_path)
        partition = F.struct("year", "entity_bucket")
        arriving = arrivals.select("year", entity_bucket()).agg(F.collect_set(partition)).scalar()
        affected = current.where(F.array_contains(arriving, partition))
        merged = merge_refilings(affected, arrivals)
        write_by_return(materialise(merged, "merged-returns"), table_path, "overwrite")
        # Each file has its own folder beside the table, so merging a file again replaces its lines.
        bad = landing.quarantine_bad_lines(files, landing_root).withColumn("file", F.hex(F.xxhash64("path")))
        writer = bad.hint("rebalance", "file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("file").parquet(f"{table_path.rstrip('/')}_quarantine")
    finally:
        arrivals.unpersist()
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_path).select(*LEDGER_COLUMNS)


def merge_refilings_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the ledger, then upsert the landing files' returns into it."""
    location = work_dir(spark, "merge")
    table_path = f"{location}/ledger"
    write_by_return(read_ledger(spark, root, classified=False), table_path)
    return apply_refilings(spark, table_path, read_landing_files(spark, root))


def refresh_with_late_filings(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landing files' returns into the stored ledger, export the indicators anew,
    and count each export's rows that were added, removed or changed."""
    location = work_dir(spark, "late-filings")
    table_path = f"{location}/ledger"
    ledger = read_ledger(spark, root, classified=False).select(*LEDGER_COLUMNS)
    write_by_return(ledger, table_path)
    before = saved_indicators(ledger)
    after = saved_indicators(apply_refilings(spark, table_path, read_landing_files(spark, root)))
    export_indicators(after, f"{location}/exports")
    changes = []
    for number, keys in INDICATOR_KEYS.items():
        known = before.get(number, after.get(number))
        if known is None:  # skipped on both sides
            known = before["01"].limit(0)
            keys = ("year",)
        old, new = before.get(number, known.limit(0)), after.get(number, known.limit(0))
        changes.append(row_changes(old, new, keys).select(F.lit(number).alias("indicator"), "*"))
    return reduce(DataFrame.unionByName, changes)


def ledger_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of every return in the ledger and the landing files, kept as a named table."""
    files = read_landing_files(spark, root)
    arrivals = materialise(arrivals_of(files), "arrivals")
    history = refilings.ledger_history(read_ledger(spark, root, classified=False), arrivals)
    replace_table(landing.quarantine_bad_lines(files), "erario_ledger_history_quarantine", ())
    return replace_table(history, "erario_ledger_history").select(*history.columns)


# ---------------------------------------------------------------- derived tables


def population_by_return(spark: SparkSession, root: str) -> DataFrame:
    """The population of every return; the ledger filled in with them is kept as a named table."""
    ledger = read_ledger(spark, root, classified=False)
    found = materialise(populations.population_by_return(ledger), "populations")
    replace_table(populations.with_known_population(ledger, found), "erario_ledger_with_populations")
    return found


def cleaned_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned ledger as a named table; rows that identify no entity are kept in another."""
    coded = materialise(cleaning.with_known_code(read_ledger(spark, root, classified=False)), "coded-ledger")
    replace_table(coded.where(F.col("entity_code").isNull()), "erario_unidentified_rows")
    cleaned = cleaning.cleaned_ledger(coded)
    return replace_table(cleaned, "erario_cleaned_ledger").select(*cleaned.columns)


def indicator_cube(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard cube over entity, function and year, kept as a named table."""
    return replace_table(cube.indicator_cube(read_ledger(spark, root, classified=False)), "erario_indicator_cube", ())


def _coded_cells(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The ledger with the code of every account, and the cells of its returns."""
    coded = return_sums.with_cell_code(read_ledger(spark, root, classified=False))
    return coded, materialise(return_sums.return_cells(coded), "cells")


def restore_missing_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable amounts recovered from the sums of their returns; the ledger with them is
    kept as a named table."""
    coded, cells = _coded_cells(spark, root)
    restored = materialise(return_sums.restore_missing_amounts(cells), "restored-amounts")
    replace_table(return_sums.with_restored_amounts(coded, restored), "erario_restored_ledger")
    return restored


def decide_conflicting_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Which of several amounts filed for one account fits the sums of the return; the ledger
    without the rejected ones is kept as a named table."""
    coded, cells = _coded_cells(spark, root)
    decisions = materialise(return_sums.decide_conflicting_amounts(coded, cells), "decided-amounts")
    replace_table(return_sums.without_rejected_amounts(coded, decisions), "erario_decided_ledger")
    return decisions


def screen_arriving_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Arriving amounts far outside what the ledger's entities report per inhabitant.

    The quantile sketches of the ledger are kept as a named table for later filings.
    """
    sketches = screening.amount_sketches(read_ledger(spark, root, classified=False))
    stored = replace_table(sketches, "erario_amount_sketches")
    return screening.screen_amounts(arrivals_of(read_landing_files(spark, root)), stored)


def similar_entities(spark: SparkSession, root: str) -> DataFrame:
    """For each entity the ten of similar size that divide their money most alike."""
    profiles = neighbours.spending_profiles(read_ledger(spark, root, classified=False))
    return neighbours.similar_entities(materialise(profiles, "profiles"))


# ---------------------------------------------------------------- resumable load


def load_by_year(
    spark: SparkSession,
    files: DataFrame,
    location: str,
    landing_root: str = landing.DEFAULT_LANDING_ROOT,
    stop_after: int | None = None,
) -> DataFrame:
    """Consolidate the landing files one year folder at a time into `location`.

    Each year's rows replace that year's folder, and the list of the files they came
    from is written after them. A rerun loads a year again if its files are not the
    listed ones: because it was never finished, or because a filing arrived, changed or
    was withdrawn since. So the table always ends as one uninterrupted load would leave it.
    `stop_after` stops after that many loaded years (to test resuming).
    """
    data_path = f"{location}/data"
    listing = (
        landing.landing_inputs(files, landing_root)
        .withColumn("file", F.xxhash64("path", "modificationTime", "content"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_files"), F.bit_xor("file").alias("files"))
    )
    present = {r["year"]: (r["n_files"], r["files"]) for r in listing.collect()}
    loaded = 0
    for year in sorted(present):
        state_path = f"{location}/loaded_files/{year}"
        if present[year] == _loaded_files(spark, state_path):
            continue
        if stop_after is not None and loaded >= stop_after:
            break
        year_files = files.where(F.col("path").startswith(f"{landing_root.rstrip('/')}/{year}/"))
        rows = landing.consolidate_ledger(year_files, landing_root).where(F.col("year") == year)
        rows.drop("year").write.mode("overwrite").parquet(f"{data_path}/year={year}")
        state = spark.createDataFrame([present[year]], "n_files long, files long")
        state.write.mode("overwrite").parquet(state_path)
        loaded += 1
    if not present:
        return spark.createDataFrame([], CLASSIFIED_SCHEMA).select(*CLASSIFIED_COLUMNS)
    stored = spark.read.schema(CLASSIFIED_SCHEMA).parquet(data_path)
    return stored.where(F.col("year").isin(*present)).select(*CLASSIFIED_COLUMNS)


def _loaded_files(spark: SparkSession, state_path: str) -> tuple | None:
    """Number and combined hash of the files a year was loaded from; None if it never was."""
    try:
        state = spark.read.parquet(state_path).collect()
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return tuple(state[0]) if state else None


def resume_interrupted_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landing files year by year; returns the final table.

    The location depends on the data folder only, so a run that was stopped is
    continued by the next one.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    name = hashlib.sha256(root.encode()).hexdigest()[:16]
    return load_by_year(spark, read_landing_files(spark, root), f"{base}/erario-year-load/{name}")


# ---------------------------------------------------------------- ingest side outputs


def unzip_archives_reported(spark: SparkSession, root: str) -> DataFrame:
    """Numbered member lines of every archive; unreadable archives are written as a report.

    The expanded members are checkpointed once, so the report and the lines
    come from a single pass over the archives.
    """
    location = work_dir(spark, "unzip")
    inputs = landing.landing_inputs(read_landing_files(spark, root))
    members = reliable_checkpoint(landing.zip_filings(inputs))
    (
        members.where(F.col("status") == "unreadable")
        .select("path", "year")
        .distinct()
        .write.parquet(f"{location}/unreadable_archives")
    )
    return landing.member_lines(members)


def quarantine_next_to_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Consolidate the landing files into the ledger table and return the
    quarantine table written next to it (bad lines with their reasons)."""
    consolidate_to_table(read_landing_files(spark, root))
    return spark.table(f"{LEDGER_TABLE}_quarantine")

"""Streaming ingest and running coverage over a folder of arriving files.

The arriving files are landing rows written by the test itself: the real
landing table split into groups, each group written as it "arrives".
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from erario.operators import indicators
from erario.sources import landing
from erario.sources.tables import read_landing_files
from erario.streaming import ingest

FILES_DDL = "path string, modificationTime timestamp, length bigint, content binary"


@pytest.fixture(scope="module")
def landing_rows(spark, data_dir):
    return read_landing_files(spark, f"{data_dir}/sf0.01")


def _arrive(files, folder, paths):
    files.where(F.col("path").isin(paths)).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(FILES_DDL).option("maxFilesPerTrigger", 1).parquet(folder)


def test_ingest_survives_restart(spark, landing_rows):
    paths = sorted(r.path for r in landing_rows.select("path").collect())
    half = len(paths) // 2
    folder, out = tempfile.mkdtemp(prefix="arrive-"), tempfile.mkdtemp(prefix="ingest-")
    _arrive(landing_rows, folder, paths[:half])
    ingest.ingest_landing_stream(_stream(spark, folder), out, f"{out}/_checkpoint").awaitTermination()
    # The same paths arrive again next to new ones; they must not load twice.
    _arrive(landing_rows, folder, paths[half:])
    _arrive(landing_rows, folder, paths[:2])
    ingest.ingest_landing_stream(_stream(spark, folder), out, f"{out}/_checkpoint").awaitTermination()
    got = ingest.read_ingested_ledger(spark, out)
    want = landing.consolidate_ledger(landing_rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_runs_no_task_for_each_shuffle_partition(spark, landing_rows, tmp_path):
    landing_rows.coalesce(1).write.parquet(f"{tmp_path}/arrived")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = ingest.ingest_landing_stream(_stream(spark, f"{tmp_path}/arrived"), str(tmp_path), f"{tmp_path}/_checkpoint")
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]
    assert tasks and max(tasks) < 40


def test_coverage_runs_a_task_for_each_state_partition_only(spark, landing_rows, tmp_path):
    landing_rows.coalesce(1).write.parquet(f"{tmp_path}/arrived")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stream = _stream(spark, f"{tmp_path}/arrived")
        query = ingest.coverage_stream(stream, str(tmp_path), f"{tmp_path}/_checkpoint", state_partitions=4)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len([p for p in (tmp_path / "_checkpoint/state/0").iterdir() if p.name.isdigit()]) == 4


def test_running_coverage_matches_batch(spark, landing_rows):
    paths = sorted(r.path for r in landing_rows.select("path").collect())
    folder, out = tempfile.mkdtemp(prefix="arrive-"), tempfile.mkdtemp(prefix="cov-")
    _arrive(landing_rows, folder, paths[:3])
    ingest.coverage_stream(_stream(spark, folder), out, f"{out}/_checkpoint").awaitTermination()
    _arrive(landing_rows, folder, paths[3:])
    ingest.coverage_stream(_stream(spark, folder), out, f"{out}/_checkpoint").awaitTermination()
    got = [tuple(r) for r in ingest.read_stream_coverage(spark, out).collect()]
    want = [tuple(r) for r in indicators.coverage(landing.consolidate_ledger(landing_rows)).collect()]
    assert got == want

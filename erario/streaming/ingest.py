"""Continuous ingest of landing files into the ledger, and running coverage.

Both jobs take a streaming DataFrame of binary-file rows (path,
modificationTime, length, content), such as
`spark.readStream.format("binaryFile").load(root)` gives, and write through
`foreachBatch`. Each micro-batch writes into folders named after its batch
id in overwrite mode, so a batch replayed after a restart replaces its own
output instead of appending it twice; the stream checkpoint records which
batches are committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from erario.schema import CLASSIFIED_COLUMNS, CLASSIFIED_SCHEMA
from erario.session import materialise
from erario.sources import landing

FILE_COLUMNS = ("path", "modificationTime", "length", "content")
# In every micro-batch each partition of the state costs a task and a stored file, even if no pair arrives for it.
STATE_PARTITIONS = 32
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    try:
        done = spark.read.parquet(path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return done.where(F.col("batch_id") != F.lit(batch_id))


def ingest_batch(
    batch: DataFrame, batch_id: int, location: str, landing_root: str = landing.DEFAULT_LANDING_ROOT
) -> None:
    """Load one micro-batch of landing files: ledger rows, quarantine, processed paths."""
    spark = batch.sparkSession
    base = location.rstrip("/")
    files = batch.select(*FILE_COLUMNS).dropDuplicates(["path"])
    seen = _earlier_batches(spark, f"{base}/processed_paths", batch_id)
    if seen is not None:
        files = files.join(seen.select("path"), "path", "left_anti")
    # Cached frames would keep all their shuffle partitions, so every step would run as many tasks for a few files.
    files = materialise(files, "arrived-files")
    folder = f"batch_id={batch_id}"
    filed = landing.filings(files, landing_root).persist()
    try:
        lines = landing.data_lines(landing.lines_of_filings(filed))
        rows = materialise(landing.ledger_and_quarantine(lines), "arrived-rows")
        rows.where(F.col("kind") == landing.LEDGER_KIND).select(*CLASSIFIED_COLUMNS).write.mode("overwrite").partitionBy(
            "year"
        ).parquet(f"{base}/ledger/{folder}")
        rows.where(F.col("kind") == landing.QUARANTINE_KIND).select(*landing.QUARANTINE_COLUMNS).write.mode(
            "overwrite"
        ).parquet(f"{base}/quarantine/{folder}")
        filed.where(F.col("status") == "unreadable").select("path", "year").distinct().write.mode(
            "overwrite"
        ).parquet(f"{base}/unreadable/{folder}")
        # Paths are recorded last: a batch is complete once its paths exist.
        files.select("path", "modificationTime").write.mode("overwrite").parquet(
            f"{base}/processed_paths/{folder}"
        )
    finally:
        filed.unpersist()


def ingest_landing_stream(
    files_stream: DataFrame,
    location: str,
    checkpoint: str,
    landing_root: str = landing.DEFAULT_LANDING_ROOT,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with `available_now`, it stops once all files are in."""
    writer = files_stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, location, landing_root)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The ledger table the ingest stream has built so far."""
    schema = T.StructType(CLASSIFIED_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return (
        spark.read.schema(schema)
        .parquet(f"{location.rstrip('/')}/ledger")
        .select(*CLASSIFIED_COLUMNS)
    )


def coverage_batch(new_pairs: DataFrame, batch_id: int, location: str) -> None:
    """Add one micro-batch of first-seen (year, entity) pairs to the running counts."""
    spark = new_pairs.sparkSession
    base = location.rstrip("/")
    added = new_pairs.groupBy("year").agg(F.count("entity").alias("added"))
    earlier = _earlier_batches(spark, f"{base}/counts", batch_id)
    if earlier is not None:
        earlier = earlier.where(F.col("batch_id") < F.lit(batch_id))
        latest = earlier.agg(F.max("batch_id")).scalar()
        previous = earlier.where(F.col("batch_id") == latest).select("year", "entity_count")
        counts = previous.join(added, "year", "full_outer").select(
            "year",
            (F.coalesce("entity_count", F.lit(0)) + F.coalesce("added", F.lit(0)))
            .cast("bigint")
            .alias("entity_count"),
        )
    else:
        counts = added.select("year", F.col("added").cast("bigint").alias("entity_count"))
    counts.write.mode("overwrite").parquet(f"{base}/counts/batch_id={batch_id}")


def coverage_stream(
    files_stream: DataFrame,
    location: str,
    checkpoint: str,
    landing_root: str = landing.DEFAULT_LANDING_ROOT,
    available_now: bool = True,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Running distinct entities per folder year as landing files stream in.

    The distinct (year, entity) pairs seen so far live in the checkpointed
    state of a streaming `dropDuplicates`, spread over the state partitions;
    each micro-batch only emits first-seen pairs, which are added to the
    previous counts. A checkpoint keeps the number of state partitions it was started with.
    """
    rows = landing.consolidate_ledger(files_stream, landing_root)
    # Pairs without an entity add nothing, but they make their year appear.
    pairs = rows.select("year", "entity").dropDuplicates(["year", "entity"])
    writer = pairs.writeStream.foreachBatch(
        lambda df, batch_id: coverage_batch(df, batch_id, location)
    ).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = files_stream.sparkSession.conf
    session_partitions = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, state_partitions)
    try:
        return writer.start()  # the query takes a copy of the settings
    finally:
        conf.set(SHUFFLE_PARTITIONS, session_partitions)


def read_stream_coverage(spark: SparkSession, location: str) -> DataFrame:
    """The latest running counts written by `coverage_stream`."""
    counts = spark.read.parquet(f"{location.rstrip('/')}/counts")
    latest = counts.agg(F.max("batch_id")).scalar()
    return counts.where(F.col("batch_id") == latest).select(
        F.col("year").cast("int").alias("year"), "entity_count"
    ).orderBy("year")

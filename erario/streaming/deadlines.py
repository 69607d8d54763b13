"""Alerts for returns that miss their deadline, kept while filings stream in.

Time is that of the arriving files: a deadline has passed once a file of that time or later is
seen. Every micro-batch writes what it learned into folders named after its batch id, in
overwrite mode, so a batch replayed after a restart replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.operators.quality import missing_filers
from erario.session import materialise
from erario.sources import landing

RETURN = ["entity_code", "year"]
ARRIVAL_SCHEMA = "entity_code long, year int, arrived_at timestamp, batch_id long"
CLOCK_SCHEMA = "seen_until timestamp, batch_id long"
ALERT_SCHEMA = "entity_code long, year int, name string, deadline timestamp, batch_id long"


def first_of_may(year: Column) -> Column:
    """The usual deadline: 1 May of the year after the fiscal year, UTC."""
    day = F.unix_date(F.make_date(year + 1, F.lit(5), F.lit(1)))
    return F.timestamp_seconds(day.cast("long") * 86_400)


def expected_returns(ledger: DataFrame, deadline: Callable[[Column], Column] = first_of_may) -> DataFrame:
    """The returns that entities of the ledger still owe, each with its deadline.

    They are stored, since every micro-batch reads them again.
    """
    return materialise(missing_filers(ledger).withColumn("deadline", deadline(F.col("year"))), "expected-returns")


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the batches so far have written; an empty frame before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def alert_batch(files: DataFrame, batch_id: int, expected: DataFrame, location: str, landing_root: str) -> None:
    """Record the returns that a micro-batch of files brings, then raise the alerts now due.

    `expected` has a row for each awaited return: `entity_code, year, name, deadline`.
    """
    spark, folder = files.sparkSession, f"batch_id={batch_id}"
    rows = landing.to_ledger(landing.scan_locale_csv(files, landing_root, with_arrival=True), keep_source=True)
    arrived = rows.where(F.col("entity_code").isNotNull()).groupBy(*RETURN).agg(F.min("modificationTime").alias("arrived_at"))
    arrived.join(expected.select(*RETURN), RETURN).write.mode("overwrite").parquet(f"{location}/arrivals/{folder}")
    clock = files.agg(F.max("modificationTime").alias("seen_until"))
    clock.write.mode("overwrite").parquet(f"{location}/clock/{folder}")

    now = _written(spark, f"{location}/clock", CLOCK_SCHEMA).agg(F.max("seen_until")).first()[0]
    raised = _written(spark, f"{location}/alerts", ALERT_SCHEMA).where(F.col("batch_id") < batch_id)
    in_time = first_arrivals(spark, location).join(expected, RETURN).where(F.col("arrived_at") < F.col("deadline"))
    due = expected.where(F.col("deadline") <= F.lit(now).cast("timestamp"))
    new = due.join(in_time, RETURN, "left_anti").join(raised, RETURN, "left_anti")
    new.write.mode("overwrite").parquet(f"{location}/alerts/{folder}")


def first_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """When each expected return arrived first, as far as the stream has come."""
    arrivals = _written(spark, f"{location}/arrivals", ARRIVAL_SCHEMA)
    return arrivals.groupBy(*RETURN).agg(F.min("arrived_at").alias("arrived_at"))


def watch_deadlines(
    files_stream: DataFrame,
    expected: DataFrame,
    location: str,
    checkpoint: str,
    landing_root: str = landing.DEFAULT_LANDING_ROOT,
) -> StreamingQuery:
    """Follow arriving files, in the order of their time, and raise an alert for every overdue return.

    Stops once all present files are read; started again with the same checkpoint, it goes on
    from there. `read_alerts` gives the alerts.
    """
    base = location.rstrip("/")
    return (
        files_stream.writeStream.foreachBatch(
            lambda files, batch_id: alert_batch(files, batch_id, expected, base, landing_root)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    """All alerts: `entity_code, year, name, arrived_at`. An alert is open until the return has arrived."""
    base = location.rstrip("/")
    alerts = _written(spark, f"{base}/alerts", ALERT_SCHEMA)
    return alerts.join(first_arrivals(spark, base), RETURN, "left").select(*RETURN, "name", "arrived_at")

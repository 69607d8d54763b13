"""Stored tables: one Parquet dataset per table name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.functions.accounts import with_account_level


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_ledger(spark: SparkSession, root: str, classified: bool = True) -> DataFrame:
    """The stored ledger; with `classified`, `account_level` is derived if absent."""
    ledger = read_table(spark, root, "ledger")
    return with_account_level(ledger) if classified else ledger


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The binary landing-file listing (path, modificationTime, length, content)."""
    return read_table(spark, root, "landing_files")

"""Session helpers: the shared checkpoint folder, and work folders and tables under it."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    When the setting is absent on a local master (tests, a laptop), a new
    local folder is created and registered. On a cluster the setting is
    required, since a machine-local folder would not be shared by executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_value = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf_value:
        sc.setCheckpointDir(conf_value)
        return sc.getCheckpointDir() or conf_value
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="erario-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def tables_dir(spark: SparkSession) -> str | None:
    """The folder for the files of named tables; None stands for the warehouse.

    The default warehouse lies in the working directory. On a cluster that may be the disk of one
    machine, so a folder under the shared checkpoint folder takes its place.
    """
    folder = urlparse(spark.conf.get("spark.sql.warehouse.dir")).path.rstrip("/")
    is_default = folder == os.path.join(os.getcwd(), "spark-warehouse")
    if is_default and not spark.sparkContext.master.startswith("local"):
        return f"{checkpoint_dir(spark).rstrip('/')}/erario-tables"
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/erario-work/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet in the shared checkpoint folder and read it back.

    The rows are computed a single time, survive lost executors, and later
    plans start from the stored files, whose size Spark then knows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Distributed positions (1, 2, 3, ...) in a sort order, without one-task windows.

A window with an ORDER BY but no (or a coarse) PARTITION BY sorts a whole
group inside one task. Here the rows are range-partitioned and sorted across
all tasks instead; each task numbers its own rows, and a small table of
per-task row counts (at most partitions + groups rows) turns the local numbers
into group-wide positions. The sorted rows are checkpointed first, so the
numbering is fixed even if executors are lost and tasks re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.session import reliable_checkpoint


def with_position(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `name` = 1-based position of each row within its `partition_by` group.

    `order_by` must make the order total (add key columns as tie-breakers), so
    ties get distinct positions.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_sort = [F.col(c).asc_nulls_last() for c in partition_by]
    sort_exprs = group_sort + list(order_by)
    ranged = df.repartitionByRange(num_partitions, *sort_exprs).sortWithinPartitions(*sort_exprs)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_pos_part"),
        F.monotonically_increasing_id().alias("_pos_row"),
    )
    tagged = reliable_checkpoint(tagged)

    span_keys = [f"_span_{i}" for i in range(len(partition_by))]
    spans = tagged.groupBy(
        F.col("_pos_part").alias("_span_part"),
        *[F.col(c).alias(k) for c, k in zip(partition_by, span_keys)],
    ).agg(F.min("_pos_row").alias("_span_first"), F.count(F.lit(1)).alias("_span_n"))
    earlier = Window.partitionBy(*span_keys).orderBy("_span_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = spans.select(
        "_span_part",
        *span_keys,
        "_span_first",
        F.coalesce(F.sum("_span_n").over(earlier), F.lit(0)).alias("_span_before"),
    )
    cond = F.col("_pos_part") == F.col("_span_part")
    for c, k in zip(partition_by, span_keys):
        cond = cond & F.col(c).eqNullSafe(F.col(k))
    joined = tagged.join(spans, cond, "inner")
    position = (
        F.col("_span_before") + F.col("_pos_row") - F.col("_span_first") + F.lit(1)
    ).cast("int")
    return joined.select(*df.columns, position.alias(name))

"""SHA-256 digests of many rows joined to one text, without ever holding that text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The digest of no rows at all.
EMPTY = hashlib.sha256().hexdigest()


def joined_sha256(
    rows: DataFrame, keys: list[str], order: str, value: str, separator: str
) -> DataFrame:
    """For each group of `keys`, the hex digest `sha256` of its `value` texts in the order of
    `order`, with `separator` between them.

    The rows of a group stream through one task, since a digest must be computed in order;
    the task holds only the state of the digest. NULL values count as empty.
    """
    dealt = rows.select(*keys, F.col(order).alias("_order"), F.coalesce(value, F.lit("")).alias("_value"))
    dealt = dealt.repartition(*keys).sortWithinPartitions(*keys, "_order").drop("_order")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current:
                    if state:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(text.encode())
            yield table(done, batch.schema)
        if state:
            yield table([(*current, state.hexdigest())], batch.schema)

    def table(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * (len(keys) + 1)
        types = [*(schema.field(k).type for k in keys), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*keys, "sha256"])

    result = T.StructType([dealt.schema[k] for k in keys]).add("sha256", "string")
    return dealt.mapInArrow(digest, result)

"""Exact duplicates by sorting the texts.

Texts are equal when they agree after white space is deleted. Rows are dealt
out over sampled splitters of the normalised text and sorted, so equal texts
lie next to each other, and each text is compared in full with its neighbour.
Of equal texts the longest original stays, then the one with the smallest id.

The splitters hold the first `SPLITTER_CHARS` characters, a digest of the whole text, and
the order of the copies. They stay small for texts of any length, and a text with very
many copies is spread over several tasks. Only the first and the last text of a task can
go on in another one, so two rows for each task are enough to put such groups together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.session import materialise

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SPLITTER_CHARS = 32


def sorted_runs(
    documents: DataFrame, payload: list[str], id_col: str, text_col: str, heads_only: bool
) -> DataFrame:
    """The rows in text order with the run of equal texts that they stand in.

    `carried` has the payload columns. `head` marks the first row of a run, which is the
    one that stays, and `keep_id` is its id. `n_run` is the length of the run and `edge`
    tells that it may go on in another task. `part` numbers the tasks. With `heads_only`,
    only the first row of each run is returned.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in payload)).alias("carried"),
        F.col(id_col).alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("plain"),
    )
    # The row number splits even rows that are the same in everything.
    keyed = keyed.withColumns({"digest": F.sha2("plain", 256), "row": F.monotonically_increasing_id()})
    order = [
        F.substring("plain", 1, SPLITTER_CHARS), "digest", F.desc("n_chars"), F.asc_nulls_last("doc_id"), "row",
    ]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    names = ["carried", "doc_id", "n_chars", "digest", "part"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The run that is still open: its rows so far, its length, and whether it began the task.
        held, length, begins, last = [], 0, True, None

        def closed(edge: bool) -> Iterator[pa.RecordBatch]:
            for i, rows in enumerate(held):
                head = np.arange(rows.num_rows) + i == 0
                keep = pa.repeat(held[0].column(1)[0], rows.num_rows)
                yield marked(rows, head, keep, np.full(rows.num_rows, length), edge)

        def marked(rows, head, keep, lengths, edge) -> pa.RecordBatch:
            added = [pa.array(head), keep, pa.array(lengths, pa.int64()), pa.array(np.full(rows.num_rows, edge))]
            return pa.RecordBatch.from_arrays([*rows.columns, *added], [*names, "head", "keep_id", "n_run", "edge"])

        for batch in batches:
            texts = batch.column("plain").to_pylist()
            if not texts:
                continue
            starts = [i for i, (a, b) in enumerate(zip([last, *texts], texts)) if a != b]
            last, rows = texts[-1], batch.select(names)
            before = starts[0] if starts else len(texts)
            if before:
                length += before
                if not heads_only:
                    held.append(rows.slice(0, before))
            if not starts:
                continue
            if held:
                yield from closed(begins)
                begins = False
            if len(starts) > 1:
                # Runs that begin and end within the batch. The first one of a task is an edge.
                if begins:
                    held, length = [rows.slice(starts[0], 1 if heads_only else starts[1] - starts[0])], starts[1] - starts[0]
                    yield from closed(True)
                    begins, starts = False, starts[1:]
                lengths = np.diff(starts)
                first = np.array(starts[:-1], np.int64)
                if len(first):
                    at = first if heads_only else np.arange(first[0], starts[-1])
                    heads = first if heads_only else np.repeat(first, lengths)
                    per_row = lengths if heads_only else np.repeat(lengths, lengths)
                    keep = rows.column(1).take(pa.array(heads))
                    yield marked(rows.take(pa.array(at)), at == heads, keep, per_row, False)
            held = [rows.slice(starts[-1], 1 if heads_only else None)]
            length = len(texts) - starts[-1]
        if held:
            yield from closed(True)

    schema = T.StructType([keyed.schema["carried"], keyed.schema["doc_id"], keyed.schema["n_chars"]])
    schema = schema.add("digest", "string").add("part", "integer").add("head", "boolean")
    schema = schema.add("keep_id", keyed.schema["doc_id"].dataType).add("n_run", "long").add("edge", "boolean")
    return materialise(ordered.mapInArrow(mark, schema), "sorted-texts")


def _joined_edges(runs: DataFrame) -> DataFrame:
    """Runs at the border of a task put together: `digest, best, n_all`; at most two rows for each task."""
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "part")
    return runs.where("head and edge").groupBy("digest").agg(F.min(best).alias("best"), F.sum("n_run").alias("n_all"))


def exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document, dropped ones too: `doc_id`, `keep_id` (the doc_id of the
    row that stays), `group_size`, `kept`, `text_sha256` (of the normalised text).

    NULL counts as empty text. Of rows that agree in everything exactly one is
    kept. Rows without a doc_id come last among equals. Other columns are ignored.
    """
    runs = sorted_runs(documents, [id_col], id_col, text_col, heads_only=False)
    rows = runs.join(F.broadcast(_joined_edges(runs)), "digest", "left")
    cut = F.col("n_all").isNotNull()
    return rows.select(
        "doc_id",
        F.when(cut, F.col("best.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n_all", "n_run").alias("group_size"),
        (F.col("head") & (~cut | (F.col("part") == F.col("best.part")))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of `documents`, all columns, with exactly one row for each distinct text.

    Which row stays, and what NULLs mean, is as in `exact_duplicates`.
    """
    heads = sorted_runs(documents, documents.columns, id_col, text_col, heads_only=True)
    cut = _joined_edges(heads).select("digest", F.col("best.part").alias("first_part"))
    rows = heads.join(F.broadcast(cut), "digest", "left")
    return rows.where(F.col("first_part").isNull() | (F.col("part") == F.col("first_part"))).select("carried.*")

"""Near-duplicate detection by SimHash.

Every document gets a 64-bit fingerprint of its word shingles. Documents whose
fingerprints differ in at most three bits are linked, and linked documents form
groups.

Links are found with an inverted index over byte positions. A fingerprint has
eight bytes, and up to three differing bits touch up to three of them, so a
linked pair shares at least five bytes in place. The index has one posting for
every choice of four byte positions whose indices XOR to zero. There are 14
such choices, and any five positions contain at least one of them, so no link
is missed. Pairs within a posting list are tallied: those that share fewer than
five bytes are dropped, and the bit distance of the others is verified.

A posting list with more than `LIST_SIZE` fingerprints is not compared as a
whole. Its fingerprints are indexed again by the same rule over the bits that
the list leaves open, first by half bytes, then by bit pairs. The third level
leaves eight open bits, hence at most 256 different fingerprints in a list, so
this ends after three rounds whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.components import connected_components
from erario.session import materialise

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
LIST_SIZE = 256
SHINGLES_AT_ONCE = 1 << 16

#: The 14 choices of four out of eight positions whose indices XOR to zero.
CHOICES = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    joined = b" ".join(words)
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array(
            [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], stops[part])], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(set_bits * 2 > len(starts), bitorder="little")
    return int(majority.view("<u8")[0])


def with_fingerprint(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """`doc_id, text_hash, fingerprint` for every row; the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return documents.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        simhash(F.col(text_col)).alias("fingerprint"),
    )


def finer_masks(mask: int) -> list[int]:
    """The masks that extend `mask` by four of the eight equal parts of its open bits."""
    open_bits = [b for b in range(64) if not mask >> b & 1]
    size = len(open_bits) // 8
    parts = [sum(1 << b for b in open_bits[i * size : (i + 1) * size]) for i in range(8)]
    return [mask | sum(parts[i] for i in choice) for choice in CHOICES]


def group_members(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a posting list, the first one it is linked to over any steps."""
    differ = values[:, None] ^ values[None, :]
    shared_bytes = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2)
    near = (shared_bytes >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)
    label = np.arange(len(values))
    while True:
        lower = np.where(near, label[None, :], len(values)).min(axis=1)
        if (lower == label).all():
            return values[label]
        label = lower


def similar_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """`a, b` links that connect the same fingerprints as all pairs within `max_bits` would.

    `fingerprints` has one distinct long column, `fingerprint`. A posting list
    of n linked fingerprints gives at most n - 1 links, never all its pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees complete results for distances of 0 to 3 bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, split = None, [], None

        def links() -> Iterator[pa.RecordBatch]:
            values = np.concatenate(held) if held else np.empty(0, np.uint64)
            if split is None and len(values) > 1:
                first = group_members(values, max_bits)
                linked = first != values
                if linked.any():
                    yield rows(np.zeros(linked.sum(), np.uint64), values[linked], first[linked])

        def rows(mask, a, b) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x.view(np.int64)) for x in (mask, a, b)], ["mask", "a", "b"]
            )

        for batch in batches:
            mask, shared, own = (c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns)
            new = np.flatnonzero((mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])) + 1
            edges = [0, *new.tolist(), len(own)] if len(own) else []
            for start, stop in zip(edges, edges[1:]):
                if key != (here := (mask[start], shared[start])):
                    yield from links()
                    key, held, split = here, [], None
                held.append(own[start:stop])
                if split is None and sum(map(len, held)) > LIST_SIZE:
                    split = finer_masks(int(key[0]))
                if split is not None:
                    values = np.concatenate(held)
                    held = []
                    for finer in split:
                        full = np.full(len(values), finer, np.uint64)
                        yield rows(full, values & full, values)
        yield from links()

    masks = F.array(*(F.lit(_signed(m)) for m in finer_masks(0)))
    postings = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("shared"), "fingerprint"
    )
    found = None
    while True:
        lists = postings.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
        made = materialise(lists.mapInArrow(compare, "mask long, a long, b long"), "postings")
        links = made.where("mask = 0").select("a", "b")
        found = links if found is None else found.union(links)
        postings = made.where("mask != 0").toDF("mask", "shared", "fingerprint")
        if postings.isEmpty():
            return found


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: `doc_id, text_hash, fingerprint` (16 hex digits), `component_id`.

    `component_id` is the smallest doc_id that can be reached over links. Texts
    without words, NULL ones included, have fingerprint zero and are linked like
    any other. Repeated rows stay repeated. Rows without a doc_id take part; a
    group that has no doc_id at all gets a NULL component_id. Other columns of
    `documents` are ignored.
    """
    return _grouped(documents, id_col, text_col, shingle_words, max_bits).drop("group")


def _grouped(
    documents: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int
) -> DataFrame:
    """`near_duplicate_groups` with `group`, which differs between groups even if ids repeat."""
    prints = materialise(with_fingerprint(documents, id_col, text_col, shingle_words), "fingerprints")
    distinct = materialise(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints"
    )
    links = similar_fingerprints(distinct.select("fingerprint"), max_bits)
    linked = connected_components(links, "a", "b").join(
        distinct, F.col("node") == F.col("fingerprint")
    )
    reached = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_linked = linked.join(reached, "component").select("node", "component", "component_id")
    groups = distinct.join(of_linked, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of_print"),
        F.when(F.col("node").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("component", "fingerprint").alias("group"),
    )
    # Written out, so that Spark knows the size and can split the copies of one fingerprint over tasks.
    groups = materialise(groups, "fingerprint-groups")
    return prints.join(groups, F.col("fingerprint") == F.col("of_print")).select(
        "doc_id",
        "text_hash",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group",
    )


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """The rows of `documents` without near duplicates: the smallest doc_id of each group stays.

    All columns are kept. Where texts of a group share that doc_id, or none has a
    doc_id, the text with the smallest hash stays. Rows are told apart by doc_id and
    text, so a row that is repeated exactly stays or goes as a whole.
    """
    groups = _grouped(documents, id_col, text_col, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = groups.groupBy("group").agg(F.min(order).alias("kept")).select(
        F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_text")
    )
    return documents.join(
        first,
        documents[id_col].eqNullSafe(F.col("_kept_id"))
        & (F.xxhash64(documents[text_col]) == F.col("_kept_text")),
        "left_semi",
    )

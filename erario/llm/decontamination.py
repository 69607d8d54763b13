"""Finds documents that contain passages of benchmark items.

A benchmark item is cut into windows of `WINDOW_WORDS` consecutive words; a
shorter item is one window. A document is contaminated if it contains a window,
word for word.

The search is a prefix-filtered join on shingles of `SHINGLE_WORDS` words. For a
window to occur, each of its shingles must occur, so it is enough to join on one
of them, and the rarest is chosen: rarity is counted over all documents. What the
join finds is bounded by position (the window must begin and end inside the
document) and then compared word for word.

While the documents are read, shingles that no benchmark item has are dropped
by a bit set, which grows with the benchmark up to `MOST_FILTER_BITS` (32 MB). It never drops a
shingle that some item has, and it is the only thing sent to all tasks; windows and matches
meet in ordinary Spark joins, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import materialise

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Bits of the shingle filter for each shingle of a window, and the range of its size.
BITS_PER_SHINGLE = 16
LEAST_FILTER_BITS, MOST_FILTER_BITS = 1 << 23, 1 << 28

#: ASCII letters in lower case and digits stay, other ASCII bytes separate words,
#: and the bytes of all other characters stay.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)
#: Odd multipliers that mix the hashes of the words of a shingle by their place.
PLACES = np.array([(2 * i + 1) * 0x9E3779B97F4A7C15 % (1 << 64) for i in range(SHINGLE_WORDS)], np.uint64)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of `size` words, from the hashes of the words."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i : i + count]) * PLACES[i]
        total ^= total >> np.uint64(29)
    return total


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for w in words), np.uint64, len(words))


def benchmark_windows(
    benchmark: DataFrame, id_col: str, text_col: str, window_words: int
) -> DataFrame:
    """`item_id, words, shingles` for every window; `shingles` in order of their place."""

    kinds = pa.schema(
        [("item_id", pa.string()), ("words", pa.string()), ("shingles", pa.list_(pa.int64()))]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                size = min(window_words, len(words))
                shingles = shingle_hashes(word_hashes(words), min(SHINGLE_WORDS, size))
                per_window = size - min(SHINGLE_WORDS, size) + 1
                windows = range(len(words) - size + 1) if words else ()
                for part in (windows[i : i + 1000] for i in range(0, len(windows), 1000)):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "item_id": [item] * len(part),
                            "words": [b" ".join(words[i : i + size]).decode() for i in part],
                            "shingles": [shingles[i : i + per_window].view(np.int64) for i in part],
                        },
                        schema=kinds,
                    )

    texts = benchmark.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, "item_id string, words string, shingles array<long>")


def filter_size(shingles: int) -> int:
    """Bits of the filter for a number of shingles, a power of two."""
    wanted = 1 << (BITS_PER_SHINGLE * shingles).bit_length()
    return min(MOST_FILTER_BITS, max(LEAST_FILTER_BITS, wanted))


def shingle_filter(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """The bit set of all window shingles, eight to a byte, and the shingle lengths in use."""
    size = filter_size(windows.agg(F.sum(F.size("shingles"))).first()[0] or 0)
    bits = (
        windows.select(F.explode("shingles").alias("shingle"))
        .select(F.pmod("shingle", F.lit(size)).alias("slot"))
        .groupBy(F.shiftright("slot", 6).cast("int").alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(size // 64, np.int64)
    table[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    length = F.least(F.size(F.split("words", " ")), F.lit(SHINGLE_WORDS))
    sizes = [r[0] for r in windows.select(length).distinct().collect()]
    return table.view(np.uint8), sorted(sizes)


def in_filter(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Whether the bit of each shingle is set."""
    slots = shingles % np.uint64(len(table) * 8)
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1


def matching_shingles(
    documents: DataFrame, windows: DataFrame, id_col: str, text_col: str, window_words: int
) -> DataFrame:
    """One row per document: `doc_id, text_hash, n_words, found`.

    `found` lists the places where a shingle of some window may stand, with the
    words around it: `before` words come first, and as many words follow as the
    longest window can take.
    """
    table, sizes = shingle_filter(windows)
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        match = pa.struct([("at", pa.int32()), ("shingle", pa.int64()), ("before", pa.int32()), ("around", pa.string())])
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                hashes = word_hashes(words)
                matches = []
                for size in sizes:
                    shingles = shingle_hashes(hashes, size)
                    for at in np.flatnonzero(in_filter(known, shingles)).tolist():
                        start = max(0, at - window_words + size)
                        around = b" ".join(words[start : at + window_words]).decode()
                        matches.append((at, shingles[at].view(np.int64).item(), at - start, around))
                counts.append(len(words))
                found.append([dict(zip(("at", "shingle", "before", "around"), m)) for m in matches])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.array(found, pa.list_(match))],
                ["doc_id", "text_hash", "n_words", "found"],
            )

    texts = documents.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        scan,
        f"doc_id {kind}, text_hash long, n_words long, "
        "found array<struct<at: int, shingle: long, before: int, around: string>>",
    )


def contamination(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: how much of it stands in benchmark items.

    Returns `doc_id, text_hash, n_words, n_hit` (words inside an occurrence of a
    window), `n_items` and `item_ids` (the items with such windows, as strings in
    order), `contaminated`. NULL and empty texts have no words, and an item
    without words matches nothing. Repeated rows are judged alike, and rows that
    share a doc_id are told apart by their text. Items without an id are counted in
    `n_hit` but not listed. Other columns are ignored.
    """
    windows = materialise(
        benchmark_windows(benchmark, item_col, item_text_col, window_words), "benchmark-windows"
    )
    scanned = materialise(
        matching_shingles(documents, windows, id_col, text_col, window_words), "matching-shingles"
    )
    found = scanned.where(F.size("found") > 0).select("doc_id", "text_hash", "n_words", F.inline("found"))

    texts = windows.groupBy("words").agg(F.first("shingles").alias("shingles"))
    count = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_places"))
    rarest = (
        texts.select("words", F.posexplode("shingles").alias("offset", "shingle"))
        .join(count, "shingle", "left")
        .groupBy("words")
        .agg(F.min(F.struct(F.coalesce("n_places", F.lit(0)).alias("n"), "offset", "shingle")).alias("key"))
        .where("key.n > 0")
        .select("words", F.size(F.split("words", " ")).alias("length"), "key.offset", "key.shingle")
    )
    first = F.col("before") - F.col("offset")
    begin = F.col("at") - F.col("offset")
    hits = (
        found.join(rarest, "shingle")
        .where((first >= 0) & (begin + F.col("length") <= F.col("n_words")))
        .where(
            F.array_join(F.slice(F.split("around", " "), first + 1, F.col("length")), " ") == F.col("words")
        )
        .select("doc_id", "text_hash", "words", begin.alias("begin"), "length")
        .distinct()
    )
    hits = materialise(hits, "benchmark-hits")

    row = ["doc_id", "text_hash"]
    places = hits.select(*row, F.explode(F.sequence("begin", F.expr("begin + length - 1"))).alias("at"))
    covered = places.distinct().groupBy(*row).agg(F.count(F.lit(1)).alias("n_hit"))
    items = (
        hits.select(*row, "words").distinct()
        .join(windows.where("item_id is not null").select("words", "item_id"), "words")
        .groupBy(*row)
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    totals = covered.join(items, _same_row(covered, items), "left").select(
        covered["doc_id"].alias("hit_id"), covered["text_hash"].alias("hit_text"), "n_hit", "item_ids"
    )
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return scanned.join(
        totals,
        F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_text")),
        "left",
    ).select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _same_row(a: DataFrame, b: DataFrame):
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """The rows of `documents`, all columns, that contain no window of a benchmark item."""
    bad = (
        contamination(documents, benchmark, id_col, text_col, item_col, item_text_col, window_words)
        .where("contaminated")
        .select(F.col("doc_id").alias("_bad_id"), F.col("text_hash").alias("_bad_text"))
    )
    return documents.join(
        bad,
        documents[id_col].eqNullSafe(F.col("_bad_id"))
        & (F.xxhash64(documents[text_col]) == F.col("_bad_text")),
        "left_anti",
    )

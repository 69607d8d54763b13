"""Text quality by logistic regression on hashed word n-grams.

Words and runs of symbols, single and in pairs, are hashed into a weight vector of
fixed size. The weights are learned with follow-the-regularised-leader updates on
a sample of labelled documents; a score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 3_000
WEIGHTS = 1 << 20
PASSES = 1
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 1.0
THRESHOLD = 0.7

TOKENS = re.compile(r"[^\W_]+|[^\w\s]+|_+").findall
#: Stands for a word that is the same as the one before it.
REPEATED = np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: A task remembers the hashes of this many words of ordinary length, then starts anew.
REMEMBERED, ORDINARY_CHARS = 200_000, 64


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= ORDINARY_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Places in the weight vector of the text's words and word pairs, repeats included."""
    words = TOKENS(text or "")
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    own[1:][own[1:] == own[:-1]] = REPEATED
    pairs = (own[:-1] * MIX) ^ own[1:]
    return ((np.concatenate((own, pairs)) * MIX) >> np.uint64(44)).astype(np.int64)


def probability(places: np.ndarray, weights: np.ndarray, bias: float) -> float:
    total = bias + (weights[places].sum() / np.sqrt(len(places)) if len(places) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def learn(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Weights, with the bias at the end, after FTRL-proximal updates in the given order."""
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights_at(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(passes):
        for places, label in examples:
            at, count = np.unique(places, return_counts=True)
            value = np.append(count / np.sqrt(max(1, len(places))), 1.0)
            at = np.append(at, WEIGHTS)
            own = weights_at(at)
            score = 1 / (1 + np.exp(-np.clip(own @ value, -30, 30)))
            gradient = (score - label) * value
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * own
            n[at] += gradient**2
    return weights_at(np.arange(WEIGHTS + 1)).astype(np.float32)


def train(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
    text_col: str = "text", rows: int = TRAINING_ROWS,
) -> bytes:
    """Learn the weights from at most `rows` labelled documents, chosen by a hash of their id.

    Only the weights return from the training task. Labels that are NULL, or
    whose document is missing, are ignored. Without any label the model knows
    nothing and scores every text 0.5.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(rows)
    )
    # At most `rows` pairs of an id and a label, so this side is always small.
    sample = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("labelled_id")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, examples = WordHashes(), []
        for batch in batches:
            labels_of = batch.column("label").to_pylist()
            examples += [(features(t.as_py(), hashes).astype(np.int32), y) for t, y in zip(batch.column("text"), labels_of)]
        yield pa.RecordBatch.from_pydict({"weights": [learn(examples).tobytes()]})

    one_task = sample.select("id", "text", "label").repartition(1).sortWithinPartitions(F.xxhash64("id"))
    found = one_task.mapInArrow(fit, "weights binary").collect()
    return bytes(found[0]["weights"]) if found else bytes(4 * (WEIGHTS + 1))


def with_quality(
    documents: DataFrame, model: bytes, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """Adds `score_col`: the probability, 0 to 1, that the text's label is 1.

    NULL and empty texts get the score of a text without words. All columns and
    rows are kept; a column already named `score_col` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, hashes = np.frombuffer(shared.value, np.float32), WordHashes()
        for texts in columns:
            yield pa.array(
                [probability(features(t.as_py(), hashes), weights, weights[-1]) for t in texts],
                pa.float64(),
            )

    return documents.withColumn(score_col, score(documents[text_col]))

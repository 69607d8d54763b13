"""Toxicity by gradient-boosted trees over a few dense features.

The labelled documents are dealt into three parts by a hash of their id. From the first
comes a lexicon: the words that toxic documents have much more often than others. From
the second, trees learn what the features say: densities of lexicon words, how close they
stand to a word that addresses the reader, capitals, punctuation, and words written with
symbols or digits in them. The third part calibrates the scores by isotonic regression,
so a score of 0.5 means that half of such documents are toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.session import materialise

#: At most so many labelled documents are learned from, chosen by a hash of their id.
TRAINING_ROWS = 12_000
#: The parts of the sample, in tenths: lexicon, trees, and the rest for calibration.
LEXICON_TENTHS, TREE_TENTHS = 5, 3
#: The log odds ratio of a lexicon word is at least `LEXICON_ODDS` and so many standard errors
#: above zero. The lexicon has the clearest `LEXICON_WORDS` of them.
LEXICON_ODDS, LEXICON_CLEARNESS, LEXICON_WORDS = 3.0, 3.0, 2_000
TREES, DEPTH, STEP = 20, 3, 0.3
THRESHOLD = 0.5

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split()
)
NEAR_WORDS = 4
WORDS = re.compile(r"[^\W_]+").findall
#: Symbols or digits between letters, as in made-up spellings that hide a word.
DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$*!|]+[^\W\d_]+)+").findall
PLAIN = str.maketrans("013457@$!|", "oieastasil", "*")
CAPITALS = bytes(range(65, 91))
STRESS = b"!?"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "!?.,'-")
FEATURES = 10


@dataclass
class Model:
    """Word weights, trees and calibration; without trees every text scores `share`."""

    lexicon: dict[str, float]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The dense features of a text, all zero without words."""
    text = text or ""
    lowered, data = text.lower(), text.encode()
    words = WORDS(lowered)
    if not words:
        return [0.0] * FEATURES
    count, size = len(words), len(data)
    known = lexicon.keys() & set(words)
    hits = [i for i, word in enumerate(words) if word in known] if known else []
    addressed = [i for i, word in enumerate(words) if word in SECOND_PERSON] if hits else []
    near = sum(any(abs(i - j) <= NEAR_WORDS for j in addressed) for i in hits) if len(addressed) < 50 else _near(hits, addressed)
    disguised = DISGUISED(lowered)
    revealed = sum(word.translate(PLAIN) in lexicon for word in disguised)
    return [
        len(hits) / count,
        sum(lexicon[words[i]] for i in hits) / count,
        math.log1p(len(hits)),
        float(len(known)),
        near / count,
        (size - len(data.translate(None, CAPITALS))) / size,
        (size - len(data.translate(None, STRESS))) / size,
        (size - len(data.translate(None, SYMBOLS))) / size,
        len(disguised) / count,
        math.log1p(revealed),
    ]


def _near(hits: list[int], addressed: list[int]) -> int:
    close = {i + d for i in addressed for d in range(-NEAR_WORDS, NEAR_WORDS + 1)}
    return sum(i in close for i in hits)


def with_features(documents: DataFrame, lexicon: dict[str, float], text_col: str, out_col: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([features(t.as_py(), shared.value) for t in texts], pa.list_(pa.float64()))

    return documents.withColumn(out_col, array_to_vector(measure(documents[text_col])))


@F.arrow_udf(T.ArrayType(T.StringType()))
def distinct_words(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        yield pa.array([sorted(set(WORDS((t.as_py() or "").lower()))) for t in texts], pa.list_(pa.string()))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """The words that stand out in toxic documents, with their log odds ratios."""
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = labelled.select("label", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    with_word, without = F.col("toxic") + 0.5, toxic - F.col("toxic") + 0.5
    clean_with, clean_without = F.col("clean") + 0.5, clean - F.col("clean") + 0.5
    odds = F.log(with_word / without) - F.log(clean_with / clean_without)
    error = F.sqrt(1 / with_word + 1 / without + 1 / clean_with + 1 / clean_without)
    clear = counts.where("toxic > 0").select("word", odds.alias("odds"), (odds / error).alias("clear"))
    clear = clear.where((F.col("odds") >= LEXICON_ODDS) & (F.col("clear") >= LEXICON_CLEARNESS))
    best = clear.orderBy(F.desc("clear"), "word").limit(LEXICON_WORDS)
    return {r["word"]: r["odds"] for r in best.collect()}


def train(
    documents: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
    text_col: str = "text", rows: int = TRAINING_ROWS,
) -> Model:
    """Learn from at most `rows` labelled documents.

    Labels that are NULL, or whose document is missing, are ignored. When the documents
    for the trees do not have both labels, every text gets the share of toxic ones among
    the sample, or 0.5 without any label.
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
    part = F.pmod(F.hash("id"), F.lit(10))
    sample = materialise(sample.select("text", "label", part.alias("part")), "labelled-texts")
    share = sample.agg(F.avg("label")).first()[0]
    for_trees = (F.col("part") >= LEXICON_TENTHS) & (F.col("part") < LEXICON_TENTHS + TREE_TENTHS)
    if sample.where(for_trees).select("label").distinct().count() < 2:
        return Model({}, 0.5 if share is None else share)
    lexicon = learn_lexicon(sample.where(F.col("part") < LEXICON_TENTHS))
    measured = with_features(sample.where(F.col("part") >= LEXICON_TENTHS), lexicon, "text", "features")
    measured = materialise(measured.select("features", "label", "part"), "labelled-features")
    trees = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=1,
    ).fit(measured.where(for_trees))
    rest = measured.where(F.col("part") >= LEXICON_TENTHS + TREE_TENTHS)
    if rest.isEmpty():
        return Model(lexicon, share, trees)
    raw = trees.transform(rest).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw)
    return Model(lexicon, share, trees, calibration)


def with_toxicity(
    documents: DataFrame, model: Model, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """Adds `score_col`: the probability, 0 to 1, that the text is toxic.

    NULL and empty texts get the score of a text without words. All rows and columns are
    kept; a column already named `score_col` is replaced.
    """
    if model.trees is None:
        return documents.withColumn(score_col, F.lit(float(model.share)))
    kept = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")
    rows = with_features(documents.select(kept, F.col(text_col).alias("text")), model.lexicon, "text", "features")
    scored = model.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
    score = F.col("raw")
    if model.calibration is not None:
        scored, score = model.calibration.setPredictionCol("calibrated").transform(scored), F.col("calibrated")
    return scored.select("document.*", score.alias("_toxicity")).withColumn(score_col, F.col("_toxicity")).drop("_toxicity")

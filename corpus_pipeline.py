"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_folder) and works on all documents that the stage
before it kept. Results are written as Parquet between stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import byte_bpe, decontamination, exact_duplicates, near_duplicates, quality
from erario.llm.jobs import RANK_FILE, quality_model
from erario.session import materialise
from erario.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.with_quality(docs, model, score_col="_quality")
    return scored.where(F.col("_quality") >= quality.THRESHOLD).drop("_quality")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain passages of benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text, and fail if they do not decode to it."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = byte_bpe.with_round_trip(docs, tokens, out_col="_decoded")
    same = F.col("_decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col("token_ids")).otherwise(
        F.raise_error(F.lit("token ids do not decode to the text"))
    )
    return decoded.withColumn("token_ids", checked).drop("_decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_dissimilar_texts),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

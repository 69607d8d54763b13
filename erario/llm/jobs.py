"""One job per operator: the stored tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import (
    byte_bpe, decontamination, digests, exact_duplicates, language_id, near_duplicates, personal_data,
    prefix_trie, quality, secret_scan, spans, toxicity, turn_repair,
    url_rules,
)
from erario.session import materialise
from erario.sources.tables import read_table

#: Rules for crawled pages; the longest one that covers a URL decides.
URL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Documents whose id falls into the held-out share are never learned from.
LANGUAGE_SHARES, LANGUAGE_HELD_OUT = 5, 0
QUALITY_SHARES, QUALITY_HELD_OUT = 4, 2
TOXICITY_SHARES, TOXICITY_HELD_OUT = 5, 0


def share_of(id_col: str, shares: int) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % shares


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages the URL rules allow or block."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(read_table(spark, root, "pages"), rules)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which ones."""
    found = decontamination.contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    tokens = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    return byte_bpe.with_round_trip(texts, tokens).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, root, "documents")
    held_out = share_of("doc_id", LANGUAGE_SHARES) == LANGUAGE_HELD_OUT
    dictionaries = language_id.train(documents.where(~held_out))
    found = language_id.with_language(documents.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_reliable").alias("reliable"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(texts, out_col="found").drop("text")
    base = F.filter("found", lambda s: s["kind"] != "iban")
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone", "iban")),
        F.sha2(spans.listed(base).cast("binary"), 256).alias("base_sha256"),
        spans.listed(F.col("found")).alias("spans"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys or strings that look random."""
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(texts, out_col="found").drop("text")
    base = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(spans.listed(base).cast("binary"), 256).alias("base_sha256"),
        spans.listed(F.col("found")).alias("spans"),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which row stays of every group of documents with the same text."""
    return exact_duplicates.exact_duplicates(read_table(spark, root, "documents"))


def quality_model(documents: DataFrame, labels: DataFrame) -> bytes:
    """The quality model, learned from the labels that are not held out."""
    held_out = share_of("doc_id", QUALITY_SHARES) == QUALITY_HELD_OUT
    return quality.train(documents, labels.where(~held_out))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    documents = read_table(spark, root, "documents")
    model = quality_model(documents, read_table(spark, root, "labels"))
    held_out = share_of("doc_id", QUALITY_SHARES) == QUALITY_HELD_OUT
    return quality.with_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def conversation_repairs(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of each conversation named in `conversations`.

    The repaired turns themselves are given as a digest. `gaps` counts the numbers that are
    missing between the first and the last turn. A conversation without turns has no faults.
    """
    turns = materialise(turn_repair.checked_turns(messages), "checked-turns")
    plans = materialise(turn_repair.plan_repairs(turns), "repair-plans")
    lines = turn_repair.repaired_turns(turns, plans).select(
        "conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line")
    )
    repaired = digests.joined_sha256(lines, ["conv_id"], "place", "line", "\n")
    number = F.col("turn").cast("long")
    gaps = turns.groupBy("conv_id").agg(
        (F.max(number) - F.min(number) + 1 - F.count_distinct(number)).alias("gaps")
    )
    known = conversations.select("conv_id").where("conv_id is not null").distinct()
    found = known.join(gaps, "conv_id", "left").join(plans, "conv_id", "left").join(repaired, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(digests.EMPTY)).alias("repaired_sha256"),
    )


def conversation_prefixes(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations have, how many share it, and the words this saves.

    The conversations that end at a node are given as a digest of their ids in ascending order.
    """
    nodes, ends = prefix_trie.conversation_trie(messages, conversations)
    node = ["conv_id", "depth"]
    members = ends.withColumn("name", F.col("member").cast("string"))
    digest = digests.joined_sha256(members, node, "member", "name", ",")
    numbers = [c for c in prefix_trie.NODE_COLUMNS if c not in ("conv_id", "parent_conv_id")]
    return nodes.join(digest, node, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *numbers[1:],
        F.coalesce("sha256", F.lit(digests.EMPTY)).alias("ends_sha256"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels that are not held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = share_of("doc_id", TOXICITY_SHARES) == TOXICITY_HELD_OUT
    model = toxicity.train(documents, labels.where(~held_out))
    return toxicity.with_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )

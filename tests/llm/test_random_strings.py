"""Strings that look random, in every character class. All keys here are made up for the test."""

import random
import string

import pytest
from pyspark.sql import functions as F

from erario.llm import secret_scan

RANDOM = [
    "k3v9x7q2m8z4w1t6p5r0y9n3", "JBSWY3DPEHPK3PXPKR4W6YTB", "sid=4f3c2b1a0d9e8f7c6b5a", "SID=4F3C2B1A0D9E8F7C6B5A",
    "sid=4f4c4b4a0d0e8f8c6b6a", "qZkRtPbWmXcLdTgVnYfKhJsQ", "q7Rz0PkW3mXc9TbV5nYd", "sid=q7Rz0PkW3mXc9TbV",
    "k3v9x7q2m8z4w1t6p5r0y9n3=plain_words_behind_it", "k3v9x-7q2m8-z4w1t-6p5r0",
]
HARMLESS = [
    "id=123e4567-e89b-12d3-a456-426614174000", "api/v2/users/123e4567-e89b-12d3-a456-426614174000",
    "numberOfDocumentsInTheWholeCorpus", "XMLHttpRequestEventTarget", "usr/lib/python3/dist-packages/numpy",
    "MAX_DECIMAL16_PRECISION_OF_TYPE", "2024-01-15-2024-02-15+1", "x1x1x1x1x1x1x1x1x1x1x1x1", "+------+---------+------+",
]


def test_known_strings(spark):
    texts = spark.createDataFrame([(f"see {v}, or not",) for v in RANDOM + HARMLESS], "text string")
    found = [[s["value"] for s in r["secrets"]] for r in secret_scan.with_secrets(texts).collect()]
    assert found == [[v] for v in RANDOM] + [[] for _ in HARMLESS]


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567", string.ascii_letters,
     string.ascii_letters + string.digits, "0123456789abcdef"],
)
def test_most_random_strings_are_found(spark, alphabet):
    rng = random.Random(8)
    values = [("".join(rng.choices(alphabet, k=24)),) for _ in range(300)]
    found = spark.createDataFrame(values, "text string").where(F.size(secret_scan.secrets(F.col("text"))) > 0)
    assert found.count() >= 0.95 * len(values)

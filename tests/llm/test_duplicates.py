"""Exact and near duplicates against brute-force versions."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from erario.llm import exact_duplicates, near_duplicates


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=3):
    """The smallest member of each fingerprint's group, by comparing all pairs."""
    values = np.array(sorted(set(prints)), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
    label = np.arange(len(values))
    while not (lower := np.where(near, label[None, :], len(values)).min(axis=1)).tolist() == label.tolist():
        label = lower
    return dict(zip(values.tolist(), values[label].tolist()))


def test_fingerprints_and_groups(spark, odd_documents):
    found = near_duplicates.near_duplicate_groups(odd_documents).collect()
    rows = odd_documents.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r["text"]) for r in rows]
    assert sorted((str(r["doc_id"]), r["fingerprint"]) for r in found) == sorted(
        (str(r["doc_id"]), f"{p:016x}") for r, p in zip(rows, prints)
    )
    groups, smallest = plain_groups(prints), {}
    for row, p in zip(rows, prints):
        ids = [i for i in (row["doc_id"], smallest.get(groups[p])) if i is not None]
        smallest[groups[p]] = min(ids, default=None)
    assert all(r["component_id"] == smallest[groups[int(r["fingerprint"], 16)]] for r in found)


def test_crowded_posting_lists_lose_no_link(spark):
    """Thousands of fingerprints around a few centres overflow the lists at several levels."""
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {centres[0] ^ rng.getrandbits(11) for _ in range(1500)} | set(centres)
    for centre in centres[:4]:
        for _ in range(300):
            flipped = rng.sample(range(64), rng.randrange(6))
            prints.add(centre ^ sum(1 << b for b in flipped))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = near_duplicates.similar_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        a, b = root(a % (1 << 64)), root(b % (1 << 64))
        parent[max(a, b)] = min(a, b)
    assert {p: root(p) for p in prints} == plain_groups(prints)


def test_exact_duplicates(spark, odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    plain = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest()
    groups = {}
    for r in rows:
        order = (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0)
        groups.setdefault(plain(r["text"]), []).append((order, r["doc_id"]))
    found = exact_duplicates.exact_duplicates(odd_documents).collect()
    assert len(found) == len(rows)
    for r in found:
        members = groups[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (min(members, key=lambda m: m[0])[1], len(members))
    assert sorted(r["text_sha256"] for r in found if r["kept"]) == sorted(groups)


@pytest.fixture
def many_tasks(spark):
    """Keeps Spark from putting the small partitions of a test into one task."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("ids", ["own", "none"])
def test_many_copies_over_many_tasks(spark, many_tasks, ids):
    """One text makes up most rows, and its copies are dealt out to several tasks."""
    copies = [(i if ids == "own" else None, "same text" + " " * (i % 7 if ids == "own" else 0)) for i in range(3000)]
    documents = spark.createDataFrame(copies + [(i, f"text {i}") for i in range(3000, 3100)], "doc_id long, text string")
    runs = exact_duplicates.sorted_runs(documents, ["doc_id"], "doc_id", "text", heads_only=False)
    assert runs.where("head").groupBy("digest").count().agg({"count": "max"}).first()[0] > 3
    first = 6 if ids == "own" else None
    kept = exact_duplicates.drop_exact_duplicates(documents)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [first, *range(3000, 3100)]))
    found = exact_duplicates.exact_duplicates(documents).where("group_size > 1").collect()
    assert len(found) == 3000 and sum(r["kept"] for r in found) == 1
    assert {(r["keep_id"], r["group_size"]) for r in found} == {(first, 3000)}


def test_runs_of_any_length_in_small_batches(spark, many_tasks):
    """Runs end within a batch, at its border, or go on over several batches."""
    rng = random.Random(2)
    rows = [(i, "t" * rng.choice([1, 1, 2, 3, rng.randrange(60)])) for i in range(900)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spark.conf.set(size, before)
    groups = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == {
        i: (min(groups[text]), len(groups[text]), i == min(groups[text])) for i, text in rows
    }


def test_dropping_keeps_columns_and_first_rows(spark, odd_documents, no_documents):
    for drop in (exact_duplicates.drop_exact_duplicates, near_duplicates.drop_near_duplicates):
        assert drop(no_documents).schema == odd_documents.schema
        assert drop(no_documents).count() == 0
        kept = drop(odd_documents)
        assert kept.columns == odd_documents.columns
        assert {"a", "x" * 30_000} <= {r["text"] for r in kept.collect()}
    assert exact_duplicates.exact_duplicates(no_documents).count() == 0
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def test_one_text_of_a_group_stays_when_ids_repeat_or_lack(spark):
    """Case and spaces do not change a fingerprint, so these texts are near duplicates."""
    rows = [(1, "the cat sat on the mat"), (1, "The cat sat on the mat"), (2, "THE cat sat on the mat"),
            (None, "a long way to the sea"), (None, "A long way to the sea"),
            (None, "quite other words stand here"), (1, "seven more ships came home late")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["text"].lower()) for r in kept) == [
        ("1", "seven more ships came home late"), ("1", "the cat sat on the mat"),
        ("None", "a long way to the sea"), ("None", "quite other words stand here"),
    ]

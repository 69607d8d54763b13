"""The registered jobs and the whole corpus pipeline on stored tables, against plain-Python versions."""

import os
import re
from collections import defaultdict
from hashlib import sha256

import pytest
import tiktoken

import corpus_pipeline
from erario.llm import byte_bpe, jobs
from tests.llm.test_search import PERSONAL, SECRET, words


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    return [(r["doc_id"], r["text"] or "") for r in rows]


@pytest.fixture(scope="module")
def encoding():
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    ranks = {t: i for i, t in enumerate(tokens)}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def digest(text):
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def passages(items):
    """The ids of the items with each passage, by the number of its words."""
    found = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            found[size][tuple(own[i : i + size])].add(str(item))
    return found


def contamination_of(text, known):
    own, hit, ids = words(text), set(), set()
    for size, windows in known.items():
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                ids |= windows[tuple(own[i : i + size])]
    return len(own), len(hit), len(ids), digest(",".join(sorted(ids))), bool(hit)


def rows_of(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def test_contamination(spark, root, texts):
    known = passages([tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()])
    want = [(doc, *contamination_of(text, known)) for doc, text in texts]
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows_of(jobs.benchmark_contamination(spark, root), *columns) == sorted(want, key=str)


def test_token_round_trip(spark, root, texts, encoding):
    want = []
    for doc, text in texts:
        ids = encoding.encode_ordinary(text)
        want.append((doc, len(ids), digest(b"".join(i.to_bytes(4, "little") for i in ids)), digest(text)))
    columns = ("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert rows_of(jobs.token_round_trip(spark, root), *columns) == sorted(want, key=str)


@pytest.mark.parametrize(
    "job, patterns, order",
    [
        (jobs.personal_data_spans, PERSONAL, lambda kinds: lambda s: (kinds.index(s[0]), s[1])),
        (jobs.secret_spans, SECRET, lambda kinds: lambda s: (s[1], kinds.index(s[0]))),
    ],
)
def test_spans(spark, root, texts, job, patterns, order):
    kinds, want = list(patterns), []
    for doc, text in texts:
        spans = [(k, m.start(), m.end()) for k, (p, ok) in patterns.items() for m in re.finditer(p, text) if ok(m)]
        listed = ",".join(":".join(map(str, s)) for s in sorted(spans, key=order(kinds)))
        want.append((doc, *(sum(s[0] == k for s in spans) for k in kinds), digest(listed)))
    found = rows_of(job(spark, root), "doc_id", *(f"n_{k}" for k in kinds), "base_sha256")
    assert found == sorted(want, key=str)


def test_pipeline_keeps_clean_documents_once(spark, root, texts, encoding):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    kept = corpus_pipeline.run(spark, root)
    assert kept.columns == [*documents.columns, "token_ids"]
    rows = kept.collect()
    assert 0 < len(rows) < len(texts)
    assert {(r["doc_id"], r["text"] or "") for r in rows} <= set(texts)
    bare = [re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in rows]
    assert len(set(bare)) == len(bare)
    known = passages([tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()])
    for r in rows:
        assert not contamination_of(r["text"], known)[-1]
        ids = encoding.encode_ordinary(r["text"] or "")
        assert bytes(r["token_ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)


@pytest.mark.parametrize("empty", [("documents",), ("labels", "benchmark"), ("documents", "labels", "benchmark")])
def test_pipeline_takes_empty_tables(spark, root, texts, tmp_path, empty):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        (table.where("false") if name in empty else table).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).count()
    assert kept == 0 if "documents" in empty else kept <= len(texts)

"""Benchmark passages, URL rules, personal data and secrets against plain-Python versions."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario.llm import decontamination, personal_data, secret_scan, url_rules

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_contamination(text, items):
    own, hit, ids = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else ()
        for i in range(len(own) - size + 1 if windows else 0):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                ids.add(item)
    return len(own), len(hit), sorted(str(i) for i in ids if i is not None)


def test_contamination(spark, odd_documents, no_documents):
    rng = random.Random(4)
    draw = lambda n: " ".join(rng.choice(["the", "Cat", "sat", "mat", "é", "on", "7"]) for _ in range(n))
    items = [(i, draw(rng.choice([1, 2, 4, 9, 10, 11, 30]))) for i in range(2, 12)]
    items += [(0, None), (1, "..."), (12, items[3][1]), (None, draw(12)), (13, "the mat")]
    texts = [f"{draw(6)}, {rng.choice(items)[1]} {draw(5)}!" for _ in range(60)]
    documents = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    )
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(documents, benchmark).collect()
    want = [(str(r["doc_id"]), *plain_contamination(r["text"], items)) for r in documents.collect()]
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["item_ids"]) for r in found) == sorted(want)
    assert all(r["contaminated"] == (r["n_hit"] > 0) and r["n_items"] == len(r["item_ids"]) for r in found)

    clean = decontamination.drop_contaminated(odd_documents, benchmark)
    assert clean.columns == odd_documents.columns
    assert clean.count() == sum(plain_contamination(r["text"], items)[1] == 0 for r in odd_documents.collect())
    assert decontamination.contamination(no_documents, benchmark).count() == 0
    nothing = decontamination.contamination(odd_documents, benchmark.where("false"))
    assert nothing.count() == odd_documents.count() and nothing.where("contaminated").count() == 0


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("a.example.net/en/x", "block"), ("org/fr/", "allow"),
         ("b-c.org/", "block"), ("org/", "allow"), ("org/", "block"), (None, "allow")]


def plain_verdict(url):
    start = (url or "").find("://")
    rest = url[start + 3 :] if start >= 0 else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule, verdict in RULES:
        if rule:
            own, _, tail = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith("/" + tail):
                fitting.append((len(rule), verdict, rule))
    _, verdict, rule = max(fitting, default=(0, "allow", None))
    return host, path, rule, verdict


def test_url_rules(spark):
    hosts = ["net", "x.net", "Example.NET", "a.example.net", "z.a.example.net", "example.network", "org", "b-c.org",
             "d.b-c.org", "b.org", "c.org", "", "..net", "é.org", "example.com"]
    tails = ["", "/", "/en/", "/en/xy?z#a", "?q=://net/", "#/", "/fr/1", "/FR/"]
    urls = [None, "", "example.net/en/", "://", *(f"https://{h}{t}" for h in hosts for t in tails)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = url_rules.judge_urls(pages.repartition(7), rules).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert tuple(r)[1:] == plain_verdict(urls[r["page_id"]]), urls[r["page_id"]]
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0
    unruled = url_rules.judge_urls(pages, rules.where("false"))
    assert unruled.where("verdict = 'allow' and rule is null").count() == 2 * len(urls)


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}
SECRET = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
#: Made-up pieces; no number or key below belongs to anyone.
PIECES = ["a", "b", "@", ".", "-", "+", "1", "25", "256", "0", " ", "(", ")", "4111 1111 1111 1111", "1.2.3.4", "a@b.co",
          "_", "é", "😀", "\n", "+49 (30) 123-4567", "AKIA", "token", "=", ":", '"', "Secret", "API_KEY", "x" * 9,
          "abcdef0123456789", "deadbeef" * 4, "0" * 17]


@pytest.mark.parametrize(
    "find, patterns", [(personal_data.with_personal_data, PERSONAL), (secret_scan.with_secrets, SECRET)]
)
def test_spans(spark, find, patterns):
    rng = random.Random(6)
    texts = [None, "", "1 " * 3000, "9" * 5000, "a@" + "b." * 3000 + "c", 'token="' * 900, "a@b.co " * 1500]
    texts += ["".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 40))) for _ in range(800)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find(documents, out_col="found").collect():
        text = row["text"] or ""
        found = [(s["kind"], s["start"], s["end"]) for s in row["found"] if s["kind"] in patterns]
        want = [(k, m.start(), m.end()) for k, (p, ok) in patterns.items() for m in re.finditer(p, text) if ok(m)]
        assert sorted(found) == sorted(want), text[:200]
        assert all(text[s["start"] : s["end"]] == s["value"] for s in row["found"])


def test_added_kinds(spark):
    """The IBAN is a published specimen; the random string is made up."""
    text = "iban GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32, key q7Rz0PkW3mXc9TbV5nYd"
    text += " but 123e4567-e89b-12d3-a456-426614174000 and Some-Long-Name-Of-Words-2024"
    row = spark.createDataFrame([(text,)], "text string").select(
        F.filter(personal_data.personal_data(F.col("text")), lambda s: s["kind"] == "iban").alias("ibans"),
        secret_scan.secrets(F.col("text")).alias("secrets"),
    ).first()
    assert [s["value"] for s in row["ibans"]] == ["GB82 WEST 1234 5698 7654 32"]
    assert row["ibans"][0]["score"] > personal_data.KINDS["iban"][0]
    assert [(s["kind"], s["value"]) for s in row["secrets"]] == [("entropy", "q7Rz0PkW3mXc9TbV5nYd")]


def test_ibans_end_where_their_country_says(spark):
    """Published specimens, with words and numbers behind them."""
    ibans = ["ES9121000418450200051332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00",
             "PL61 1090 1014 0000 0712 1981 2874", "SE45 5000 0000 0583 9825 7466", "CZ65 0800 0000 1920 0014 5399"]
    text = "".join(f"{iban} EUR 500, {iban} BIC X; {iban} 2024. " for iban in ibans) + " ".join(ibans)
    found = spark.createDataFrame([(text,)], "text string").select(personal_data.personal_data(F.col("text"))).first()[0]
    assert [s["value"] for s in found if s["kind"] == "iban"] == [i for i in ibans for _ in range(3)] + ibans


def test_shingle_filter_grows_with_the_benchmark():
    sizes = [decontamination.filter_size(n) for n in (0, 1000, 10**6, 10**9)]
    assert sizes == [1 << 23, 1 << 23, 1 << 24, 1 << 28]
    table = np.zeros(8, np.uint8)
    table[5] = 0b100
    assert decontamination.in_filter(table, np.array([42, 42 + 64, 41, 2], np.uint64)).tolist() == [1, 1, 0, 0]

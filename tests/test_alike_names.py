"""Alike names against a comparison of all pairs, on made-up names and the test tables."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from erario.operators.alike_names import alike_names
from erario.schema import LEDGER_SCHEMA
from erario.sources.tables import read_ledger


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(ledger):
    names = {}
    for entity, code, state in ledger.where("entity IS NOT NULL").select("entity", "entity_code", "state").distinct().collect():
        codes, states = names.setdefault(entity, (set(), set()))
        codes |= {code} - {None}
        states |= {state} - {None}

    def cleaned(s):
        bare = "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c)[0] != "M")
        return " ".join(bare.lower().split())

    plain = {n: cleaned(n) for n in names}
    out = set()
    for a, (codes_a, states_a) in names.items():
        for b, (codes_b, states_b) in names.items():
            if a < b and states_a & states_b and not codes_a & codes_b and abs(len(plain[a]) - len(plain[b])) <= 4:
                d = distance(plain[a], plain[b])
                if d <= 4:
                    out.add((a, b, d))
    return out


def made_up_names(rng):
    """Towns with a common beginning, some misspelled, and names of a few letters or none."""
    towns = ["".join(rng.choice("abçdeéo") for _ in range(rng.randint(2, 14))) for _ in range(60)]
    names = [f"Prefeitura Municipal de {t} - AA" for t in towns] + towns[:25] + ["", " ", "a", "É", "É", "𝒳y"]
    for name in names[:60]:
        letters = list(name)
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "Ã", " "])
        names.append("".join(letters))
    return names


def test_no_pair_is_lost(spark):
    rng = random.Random(5)
    rows = [
        (name, rng.choice([None, i, i // 2]), rng.choice(["AA", "AA", "BB", None]), 1, "s", "a", "x", None, 2024)
        for i, name in enumerate(made_up_names(rng)) for _ in range(2)
    ]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    found = [tuple(r) for r in alike_names(ledger).collect()]
    want = all_pairs(ledger)
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 100


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_stored_ledger(spark, data_dir, folder):
    ledger = read_ledger(spark, f"{data_dir}/{folder}", classified=False)
    assert {tuple(r) for r in alike_names(ledger).collect()} == all_pairs(ledger)
    assert alike_names(ledger.where(F.lit(False))).isEmpty()

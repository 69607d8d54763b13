from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.functions import account_level, short_entity_name, strip_ws

AMOUNT_CASES = [
    ("1.234,56", Decimal("1234.56")),
    ("-7,5", Decimal("-7.50")),
    (" 3,10 ", Decimal("3.10")),
    (" 3,10\t", Decimal("3.10")),
    ("1.5", Decimal("15.00")),
    ("0,005", Decimal("0.01")),
    ("-0,005", Decimal("-0.01")),
    ("+2", Decimal("2.00")),
    (",5", Decimal("0.50")),
    ("5,", Decimal("5.00")),
    ("1.234.567,891", Decimal("1234567.89")),
    ("9999999999999999,99", Decimal("9999999999999999.99")),
    ("12345678901234567", None),
    ("n/d", None),
    ("-", None),
    ("12abc", None),
    ("1,2,3", None),
    ("", None),
    (",", None),
    ("--1", None),
    (None, None),
]


LEVEL_CASES = [
    ("10 - Saúde", "funcao"),
    ("  10 - Saúde  ", "funcao"),
    (" 10 - Saúde ", "funcao"),
    ("10-Saúde", "funcao"),
    ("10 - Saúde", "funcao"),
    ("10.301 - X", "subfuncao"),
    ("10.301-X", "subfuncao"),
    ("FU10 - Demais Subfunções", "agregado_subfuncao"),
    ("Despesas Exceto Intraorçamentárias", "agregado"),
    ("  Despesas Intraorçamentárias ", "agregado"),
    ("FU10 - Outras", "outro"),
    ("Demais Subfunções", "outro"),
    ("despesas intraorçamentárias", "outro"),
    ("1 - X", "outro"),
    ("100 - X", "outro"),
    ("10.30 - X", "outro"),
    ("", "outro"),
    (None, "outro"),
    # decomposed accents (c + combining cedilla, a + combining acute) do not match
    ("Despesas Intraorc\u0327amenta\u0301rias", "outro"),
    # padded with no-break spaces
    ("\u00a010 - Saúde\u00a0", "funcao"),
    ("10\u00a0- Saúde", "funcao"),
]


def test_account_level(spark):
    df = spark.createDataFrame([(t,) for t, _ in LEVEL_CASES], "account string")
    got = [r[0] for r in df.select(account_level("account")).collect()]
    assert got == [v for _, v in LEVEL_CASES]


def test_strip_and_short_names(spark):
    df = spark.createDataFrame(
        [
            ("  x  ", "Prefeitura Municipal de Alfa - AA"),
            ("y", "Prefeitura Municipal do Beta - BB"),
            ("z", "PREFEITURA MUNICIPAL DE GAMA - CC"),
            ("w", "Prefeitura Municipal da Delta - DD"),
            ("v", "Prefeitura  Municipal de Eta - EE"),
        ],
        "s string, e string",
    )
    rows = df.select(strip_ws("s"), short_entity_name("e")).collect()
    assert [r[0] for r in rows] == ["x", "y", "z", "w", "v"]
    assert [r[1] for r in rows] == [
        "Alfa - AA",
        "Beta - BB",
        "PREFEITURA MUNICIPAL DE GAMA - CC",
        "Prefeitura Municipal da Delta - DD",
        "Prefeitura  Municipal de Eta - EE",
    ]


@pytest.mark.parametrize(
    "value, expected", [(2.5, 2.5), (0.25, 0.3), (-0.25, -0.3), (94.45, 94.5), (1.04999, 1.0)]
)
def test_round_half_away(spark, value, expected):
    from erario.functions.ratios import round_half_away

    assert spark.range(1).select(round_half_away(F.lit(value), 1)).first()[0] == expected


def _level_by_stripping(label):
    """The rules read literally: strip Unicode white space, then test in order."""
    import re

    from erario.functions.text import UNICODE_WHITESPACE

    if label is None:
        return "outro"
    t = label.strip(UNICODE_WHITESPACE)
    ws = "[" + re.escape(UNICODE_WHITESPACE) + "]*"
    if t in ("Despesas Exceto Intraorçamentárias", "Despesas Intraorçamentárias"):
        return "agregado"
    if t.startswith("FU") and "Demais Subfunções" in t:
        return "agregado_subfuncao"
    if re.match(r"[0-9]{2}\.[0-9]{3}" + ws + "-", t):
        return "subfuncao"
    if re.match(r"[0-9]{2}" + ws + "-", t):
        return "funcao"
    return "outro"


def test_level_on_raw_labels_equals_stripping_first(spark):
    import random

    from erario.functions.text import UNICODE_WHITESPACE

    rng = random.Random(11)
    cores = ["10 - Saúde", "10-Saúde", "10.301 - X", "10.301-X", "FU10 - Demais Subfunções",
             "Despesas Intraorçamentárias", "Despesas Exceto Intraorçamentárias", "1 - X",
             "10.30 - X", "xFU10 Demais Subfunções", "10", "-", "", "FU", "10  - a", "10.123 -b"]
    def pad():
        return "".join(rng.choice(UNICODE_WHITESPACE + "x") for _ in range(rng.randint(0, 2)))

    labels = set()
    for _ in range(600):
        labels.add(pad() + rng.choice(cores) + pad())
    labels = sorted(labels) + [None]
    df = spark.createDataFrame([(x,) for x in labels], "account string")
    got = [r[0] for r in df.select(account_level("account")).collect()]
    assert got == [_level_by_stripping(x) for x in labels]


def test_mean_of_money_rounds_exact_halves_away_from_zero(spark):
    from erario.functions.ratios import mean_of_money

    cases = [
        (["1.00", "1.01"], 1.01), (["-1.00", "-1.01"], -1.01), (["0.01", "0.02"], 0.02), (["1.00", "1.00", "1.01"], 1.0),
        (["9007199254740.93", "9007199254740.92"], 9007199254740.93), ([None], None), (["0.00", None], 0.0),
        (["1.00"] * 99_999 + ["501.00"], 1.01), (["1.00"] * 99_999 + ["500.99"], 1.0),
    ]
    rows = [(i, a and Decimal(a)) for i, (amounts, _) in enumerate(cases) for a in amounts]
    found = spark.createDataFrame(rows, "i int, amount decimal(18,2)").groupBy("i").agg(
        mean_of_money(F.sum("amount"), F.count("amount")).alias("mean")
    )
    assert {r["i"]: r["mean"] for r in found.collect()} == {i: want for i, (_, want) in enumerate(cases)}

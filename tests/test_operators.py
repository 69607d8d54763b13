"""Distributed positions, entity components and the approximate sketches, against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from erario.operators import analysis, indicators
from erario.operators.identity import entity_identity_resolution
from erario.operators.positions import with_position
from erario.sources.tables import read_ledger


def test_positions_match_a_full_sort(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice(["a", "b", "c", None]), rng.choice([None, 1.0, 2.0, 3.0, 2.5]), f"e{i:03d}")
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "grp string, v double, key string").repartition(5)
    got = with_position(
        df, ["grp"], [F.col("v").desc_nulls_last(), F.col("key").asc()], num_partitions=6
    ).collect()
    expected = {}
    for grp in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == grp]
        members.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        for i, r in enumerate(members, start=1):
            expected[r[2]] = i
    assert {r.key: r.position for r in got} == expected


def test_global_positions(spark):
    df = spark.createDataFrame([(i % 7, f"k{i:02d}") for i in range(50)], "v int, key string")
    got = with_position(df, [], [F.col("v").desc(), F.col("key").asc()], num_partitions=4)
    ordered = sorted([(i % 7, f"k{i:02d}") for i in range(50)], key=lambda r: (-r[0], r[1]))
    assert [(r.key, r.position) for r in got.orderBy("position").collect()] == [
        (k, i) for i, (_, k) in enumerate(ordered, start=1)
    ]


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name, code in edges:
        a, b = find(("n", name)), find(("c", code))
        if a != b:
            parent[a] = b
    groups = {}
    for name, code in edges:
        groups.setdefault(find(("n", name)), set()).update({("n", name), ("c", code)})
    out = {}
    for members in groups.values():
        names = {m[1] for m in members if m[0] == "n"}
        codes = {m[1] for m in members if m[0] == "c"}
        for n in names:
            out[n] = (min(codes), len(names), len(codes))
    return out


def test_entity_components_match_union_find(spark):
    # A chain A-1-B-2-C-3 (diameter 5), a star, singletons, and rows with NULLs.
    edges = [("A", 5), ("B", 5), ("B", 2), ("C", 2), ("C", 3), ("D", 9), ("E", 9), ("F", 9),
             ("G", 4), ("G", 4), ("H", 8), ("H", 1)]
    rows = [(n, c) for n, c in edges] + [(None, 7), ("I", None)]
    ledger = spark.createDataFrame(rows, "entity string, entity_code bigint")
    got = {r.entity: (r.entity_id, r.component_names, r.component_codes)
           for r in entity_identity_resolution(ledger).collect()}
    assert got == _components(edges)


def test_approx_coverage_within_tolerance(spark, data_dir):
    ledger = read_ledger(spark, f"{data_dir}/sf0.01", classified=False)
    exact = {r.year: r.entity_count for r in indicators.coverage(ledger).collect()}
    approx = {r.year: r.entity_count_approx for r in analysis.approx_coverage(ledger).collect()}
    assert exact.keys() == approx.keys()
    for y, n in exact.items():
        assert abs(approx[y] - n) <= 0.05 * n


def test_approx_quantiles_rank_condition(spark, data_dir):
    ledger = read_ledger(spark, f"{data_dir}/odd")
    rates = indicators.execution_rate(ledger, ordered=False).where(F.col("execution_pct").isNotNull())
    values = {}
    for r in rates.collect():
        values.setdefault(r.account, []).append(r.execution_pct)
    got = analysis.approx_rate_quantiles(ledger).collect()
    assert {r.account for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.account])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i for i, x in enumerate(vs, start=1) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_partitioning_changes_nothing(spark, data_dir, folder):
    ledger = read_ledger(spark, f"{data_dir}/{folder}")
    a = indicators.execution_ranking(ledger).collect()
    b = indicators.execution_ranking(ledger.repartition(13, "account")).collect()
    assert a == b


def test_every_ledger_job_runs_on_an_empty_ledger(spark, data_dir):
    import inspect
    import tempfile

    from erario.plans import jobs
    from erario.schema import LEDGER_SCHEMA

    root = tempfile.mkdtemp(prefix="empty-tables-")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{root}/ledger.parquet")
    for name in ("budget_functions", "budget_subfunctions", "landing_files"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(
            f"{root}/{name}.parquet"
        )
    ran = 0
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        rows = job(spark, root).collect()
        if name not in ("ledger_profile", "load_audit", "median_execution_rate"):
            assert rows == [], name
        ran += 1
    assert ran > 50

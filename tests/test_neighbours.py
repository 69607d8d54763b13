"""Similar entities against a comparison of all pairs."""

import math

import numpy as np
import pytest

from erario.operators import neighbours
from erario.sources.tables import read_ledger


def all_neighbours(rows, k=10):
    out = {}
    for a in rows:
        near = sorted(
            (math.fsum(abs(x - y) for x, y in zip(a.shares, b.shares)) / 2, b.entity_code)
            for b in rows
            if b.entity_code != a.entity_code and a.population <= 2 * b.population and b.population <= 2 * a.population
        )
        out[a.entity_code] = near[:k]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_small_tables_are_searched_exactly(spark, data_dir, folder):
    profiles = neighbours.spending_profiles(read_ledger(spark, f"{data_dir}/{folder}", classified=False)).cache()
    want = all_neighbours(profiles.collect())
    found = neighbours.similar_entities(profiles).collect()
    assert found and len(found) == sum(map(len, want.values()))
    got = {}
    for r in found:
        got.setdefault(r.entity_code, []).append((r.difference, r.neighbour_code))
    for code, near in got.items():
        assert np.allclose([d for d, _ in sorted(near)], [d for d, _ in want[code]])


def test_cells_and_blocks_miss_few_neighbours(spark):
    """Made-up profiles around thirty kinds of entities, a third of them in one band and alike."""
    rng = np.random.default_rng(3)
    kinds = rng.dirichlet(np.ones(12), 30)
    rows = []
    for code in range(1500):
        hot = code % 3 == 0
        shares = rng.dirichlet(80 * kinds[0 if hot else rng.integers(30)] + 0.01)
        rows.append((code, int(5000 if hot else np.exp(rng.uniform(5, 12))), [float(s) for s in shares]))
    profiles = spark.createDataFrame(rows, "entity_code long, population long, shares array<double>")
    want = {(code, b) for code, near in all_neighbours(profiles.collect()).items() for _, b in near}
    found = neighbours.similar_entities(profiles, cell_size=25, block_size=60).collect()
    got = {(r.entity_code, r.neighbour_code) for r in found}
    assert len(got) == len(found) == len(want)
    assert len(got & want) >= 0.95 * len(want)


def test_no_complete_year_gives_no_rows(spark, data_dir):
    ledger = read_ledger(spark, f"{data_dir}/sf0.001", classified=False).where("false")
    assert neighbours.similar_entities(neighbours.spending_profiles(ledger)).isEmpty()

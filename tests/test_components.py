"""Connected components: chains, stars, repeated and reversed edges, NULL ends, odd types."""

import random

import pytest

from erario.operators import identity
from erario.operators.components import connected_components
from erario.schema import LEDGER_SCHEMA


#: Rounds to the end, rounds until few edges are left, and one task for all.
ONE_TASK_EDGES = [0, 40, 1000]


def components(spark, edges, one_task_edges, ddl="x long, y long"):
    found = connected_components(spark.createDataFrame(edges, ddl), "x", "y", one_task_edges)
    assert found.columns == ["node", "component"]
    return {r["node"]: r["component"] for r in found.collect()}


@pytest.mark.parametrize("limit", ONE_TASK_EDGES)
def test_small_graphs(spark, limit):
    edges = [(5, 3), (3, 5), (3, 9), (9, 9), (7, 8), (7, 8), (None, 4), (4, None), (6, 6)]
    assert components(spark, edges, limit) == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7}
    assert components(spark, [], limit) == {}
    assert components(spark, [("b", "a"), ("c", "b")], limit, "x string, y string") == dict.fromkeys("abc", "a")


@pytest.mark.parametrize("limit", ONE_TASK_EDGES)
def test_random_graph_matches_a_plain_search(spark, limit):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(near):
        todo = [start] if start not in want and near[start] != {start} else []
        while todo:
            node = todo.pop()
            if node not in want:
                want[node] = start
                todo += near[node]
    assert components(spark, edges, limit) == want


@pytest.mark.parametrize("links", [0, 100_000])
def test_long_chain_of_names_resolves(spark, monkeypatch, links):
    """5,000 names, each sharing a code with the next, are one entity."""
    monkeypatch.setattr(identity, "ONE_TASK_LINKS", links)
    row = dict.fromkeys(f.name for f in LEDGER_SCHEMA.fields)
    rows = []
    for i in range(5000):
        for code in (i, i + 1):
            rows.append(tuple((row | {"entity": f"town {i}", "entity_code": code, "year": 2020}).values()))
    found = identity.entity_identity_resolution(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    assert len(found) == 5000
    assert {(r["entity_id"], r["component_names"], r["component_codes"]) for r in found} == {(0, 5000, 5001)}

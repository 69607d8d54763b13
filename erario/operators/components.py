"""Connected components of a graph given as a table of edges.

Each round draws a fresh random order of the nodes (a hash salted with the
round's number). Every node is represented by the first node in that order
among itself and its neighbours, and the edges between representatives form
the next, smaller graph. A constant share of the nodes disappears per round
whatever the shape of the graph, so the number of rounds grows with the
logarithm of its size: a chain of a million names takes a few dozen rounds.
Once no edge is left, the representatives are followed back to the first round.

All steps are joins and grouped minima. A node with very many neighbours is
reduced by partial aggregation, and adaptive execution splits its join.

A graph that has become small need not go through further rounds: on request, one task
links the edges that are left, if they are no more than a given number.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.session import materialise


def connected_components(edges: DataFrame, left: str, right: str, one_task_edges: int = 0) -> DataFrame:
    """`node, component` for every node of an edge between two different nodes.

    `component` is the smallest node that can be reached. Edges with a NULL end
    are ignored; repeated edges and edges given in both directions are fine.
    Both columns must have the same, orderable type. Once at most `one_task_edges` edges are
    left, one task finishes them; the result is the same.
    """
    graph = materialise(
        _undirected(edges.select(F.col(left).alias("a"), F.col(right).alias("b"))), "edges"
    )
    chosen: list[DataFrame] = []
    while not graph.isEmpty():
        if one_task_edges and graph.count() <= one_task_edges:
            chosen.append(_linked_in_one_task(graph))
            break
        salt = F.lit(len(chosen))

        def drawn(node: str):
            return F.struct(F.xxhash64(salt, F.col(node)).alias("draw"), F.col(node).alias("node"))

        both = graph.union(graph.select("b", "a"))
        first = both.groupBy("a").agg(F.min(drawn("b")).alias("first"))
        step = materialise(
            first.select(
                F.col("a").alias("node"), F.least(drawn("a"), "first")["node"].alias("target")
            ),
            "representatives",
        )
        chosen.append(step)
        graph = materialise(
            _undirected(
                graph.join(step.toDF("a", "a_target"), "a")
                .join(step.toDF("b", "b_target"), "b")
                .select(F.col("a_target").alias("a"), F.col("b_target").alias("b"))
            ),
            "edges",
        )
    if not chosen:
        return graph.toDF("node", "component")

    labels = chosen.pop()
    while chosen:
        labels = (
            chosen.pop()
            .join(labels.toDF("target", "label"), "target", "left")
            .select("node", F.coalesce("label", "target").alias("target"))
        )
    labels = materialise(labels, "components")
    smallest = labels.groupBy("target").agg(F.min("node").alias("component"))
    return labels.join(smallest, "target").select("node", "component")


def _linked_in_one_task(edges: DataFrame) -> DataFrame:
    """`node, target` for every node of a small graph; the nodes of a component share their target."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        nodes = pa.concat_arrays([batch.column(side) for side in (0, 1) for batch in found])
        values = [tuple(v.values()) if isinstance(v, dict) else v for v in nodes.to_pylist()]
        first = {}  # the place where each node occurs first stands for it
        places = [first.setdefault(value, place) for place, value in enumerate(values)]
        above = list(range(len(places)))

        def top(place: int) -> int:
            while above[place] != place:
                above[place] = above[above[place]]
                place = above[place]
            return place

        half = len(places) // 2
        for a, b in zip(places[:half], places[half:]):
            above[top(a)] = top(b)
        own = list(first.values())
        columns = [nodes.take(pa.array(own)), nodes.take(pa.array([top(place) for place in own]))]
        yield pa.RecordBatch.from_arrays(columns, names=["node", "target"])

    node_type = edges.schema["a"].dataType
    schema = T.StructType([T.StructField("node", node_type), T.StructField("target", node_type)])
    return edges.select("a", "b").coalesce(1).mapInArrow(link, schema)


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge once, its smaller end first; loops and NULL ends are dropped."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )

"""Conversations with tool calls as canonical JSON messages.

Calls and results are matched by a hash join on conversation and call identifier.
A call may need the result of another one; messages are ordered so that every
call stands behind the result it needs, and otherwise by turn. Arguments are
validated against the schema of their tool. The output has one row per message, so
a conversation of any length is never gathered in one task.
"""

from __future__ import annotations

import json
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.positions import with_position
from erario.session import materialise

#: JSON schema types and the Python values that have them.
TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool,
    "object": dict, "array": list, "null": type(None),
}


def has_type(value: Any, kind: str) -> bool:
    """Whether a value has a JSON schema type; numbers are not booleans, though Python thinks so."""
    return isinstance(value, TYPES.get(kind, object)) and (kind == "boolean" or not isinstance(value, bool))


def parsed(arguments: str | None) -> Any:
    """Arguments as a value, or as the text they are if they cannot be written as JSON again:
    for example `NaN`, half a surrogate pair, or brackets too deep to follow.
    """
    try:
        value = json.loads(arguments or "")
        canonical_json(value).encode()
        return value
    except (ValueError, RecursionError):
        return arguments


def problem_of(arguments: Any, schema: dict | None) -> str | None:
    """The first fault of a call's arguments under a schema with `properties` and `required`."""
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    for name in schema.get("required", ()):
        if name not in arguments:
            return f"missing argument {name}"
    for name, value in sorted(arguments.items()):
        expected = schema.get("properties", {}).get(name)
        if expected is None:
            return f"unknown argument {name}"
        kinds = expected.get("type") or []
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if kinds and not any(has_type(value, kind) for kind in kinds):
            return f"argument {name} is not of type {' or '.join(kinds)}"
        if "enum" in expected and value not in expected["enum"]:
            return f"argument {name} has an unknown value"
    return None


def canonical_json(value: Any) -> str:
    """Keys in order, no spaces, characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def call_order(calls: DataFrame) -> DataFrame:
    """`conv_id, call_id, call_turn, repeat, place_turn, depth, in_cycle` for each call.

    `depth` is the length of the chain of calls that a call builds on, and `place_turn`
    the latest turn among them. A call builds on one of its own turn, or else on the first
    one with that identifier. Chains are followed by doubling: each round takes
    twice as many steps, so a chain of n calls needs log2(n) rounds. What is
    unresolved after that can only lead into a cycle.
    """
    key = ["conv_id", "call_id", "call_turn", "repeat"]
    needs = ["conv_id", "after_id", "after_turn"]
    known = calls.where("repeat = 1").select("conv_id", F.col("call_id").alias("after_id"), F.col("call_turn").alias("after_turn"))
    same_turn = known.select("conv_id", "after_id", F.col("after_turn").alias("call_turn"), F.lit(True).alias("same_turn"))
    first = known.groupBy("conv_id", "after_id").agg(F.min("after_turn").alias("first_turn"))
    linked = calls.join(same_turn, ["conv_id", "after_id", "call_turn"], "left").join(first, ["conv_id", "after_id"], "left")
    after_turn = F.when(F.col("same_turn"), F.col("call_turn")).otherwise(F.col("first_turn"))
    steps = materialise(
        linked.select(
            *key, F.when(after_turn.isNotNull(), F.col("after_id")).alias("after_id"), after_turn.alias("after_turn"),
            after_turn.isNotNull().cast("long").alias("depth"), F.col("turn").alias("place_turn"),
        ),
        "call-order",
    )
    rounds = steps.count().bit_length()
    while rounds and not steps.where("after_id is not null").isEmpty():
        needed = steps.where("repeat = 1").select(
            "conv_id", F.col("call_id").alias("after_id"), F.col("call_turn").alias("after_turn"),
            F.col("after_id").alias("next_id"), F.col("after_turn").alias("next_turn"),
            F.col("depth").alias("further"), F.col("place_turn").alias("their_turn"),
        )
        steps = materialise(
            steps.join(needed, needs, "left").select(
                *key, F.col("next_id").alias("after_id"), F.col("next_turn").alias("after_turn"),
                (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
                F.greatest("place_turn", "their_turn").alias("place_turn"),
            ),
            "call-order",
        )
        rounds -= 1
    return steps.select(*key, "place_turn", "depth", F.col("after_id").isNotNull().alias("in_cycle"))


def format_conversations(
    messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]
) -> DataFrame:
    """One row per message: `conv_id, position, kind, call_id, message, problem`.

    `messages` has `conv_id, turn, role, text`; `calls` has `conv_id, turn, call_id, name,
    arguments` (JSON) and `after_id`, the call whose result it needs or NULL; `results` has
    `conv_id, turn, call_id, content`, with the turn of the call that it answers. `schemas` maps a tool's name to its JSON schema.

    `message` is canonical JSON and `position` counts from 1 in each conversation. Nothing is
    left out: `problem` tells of invalid arguments, calls without result, results without
    call, calls that wait for each other, and calls and results without identifier. Calls and
    results are linked within their turn, so identifiers may start anew in each turn. If one
    repeats within a turn, the first call and the first result belong together, the second ones,
    and so on; this is told as a problem. NULL texts are written as null; other columns are ignored.
    """
    linked = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    own = ["conv_id", "call_id", "call_turn"]
    key = [*own, "repeat"]
    # Joins need a value: calls and results without a turn are linked to each other.
    call_turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("call_turn")

    def numbered(rows: DataFrame, *columns: str) -> DataFrame:
        order = [F.asc_nulls_first(c) for c in columns]
        return with_position(rows.where(linked).select("conv_id", "call_id", call_turn, *columns), own, order, "repeat")

    unnamed_calls, unnamed_results = calls.where(~linked), results.where(~linked)
    calls = materialise(numbered(calls, "turn", "name", "arguments", "after_id"), "calls")
    results = numbered(results, "turn", "content").withColumnRenamed("turn", "result_turn").withColumn("has_result", F.lit(True))
    pairs = calls.withColumn("has_call", F.lit(True)).join(results.hint("shuffle_hash"), key, "full_outer")
    pairs = pairs.join(call_order(calls), key, "left")
    pairs = pairs.withColumn("place_turn", F.coalesce("place_turn", "result_turn"))
    repeated = F.when(F.col("repeat") > 1, "repeated identifier")
    place = [F.col("place_turn"), F.coalesce("depth", F.lit(0)).alias("depth")]
    empty = F.lit(None).cast("string")

    said = messages.select(
        "conv_id", F.col("turn").alias("place_turn"), F.lit(-1).cast("long").alias("depth"), F.lit("text").alias("kind"),
        empty.alias("call_id"), F.col("role").alias("name"), F.col("text").alias("body"), empty.alias("problem"),
    )
    called = pairs.where("has_call").select(
        "conv_id", *place, F.lit("call").alias("kind"), "call_id", "name", F.col("arguments").alias("body"),
        repeated.when(F.col("in_cycle"), "calls wait for each other")
        .when(F.col("has_result").isNull(), "no result").alias("problem"),
    )
    answered = pairs.where("has_result").select(
        "conv_id", *place, F.lit("result").alias("kind"), "call_id", "name", F.col("content").alias("body"),
        repeated.when(F.col("has_call").isNull(), "no call").alias("problem"),
    )
    nameless = [F.col("turn").alias("place_turn"), F.lit(0).cast("long").alias("depth")]
    no_name = F.lit("no identifier").alias("problem")
    lost_calls = unnamed_calls.select(
        "conv_id", *nameless, F.lit("call").alias("kind"), "call_id", "name", F.col("arguments").alias("body"), no_name
    )
    lost_results = unnamed_results.select(
        "conv_id", *nameless, F.lit("result").alias("kind"), "call_id", empty.alias("name"), F.col("content").alias("body"), no_name
    )
    rows = reduce(DataFrame.unionByName, [said, called, answered, lost_calls, lost_results])

    @F.arrow_udf("message string, problem string")
    def write(kinds: pa.Array, call_ids: pa.Array, names: pa.Array, bodies: pa.Array) -> pa.Array:
        written = []
        for kind, call_id, name, body in zip(*(c.to_pylist() for c in (kinds, call_ids, names, bodies))):
            fault = None
            if kind == "text":
                message = {"role": name, "content": body}
            elif kind == "result":
                message = {"role": "tool", "tool_call_id": call_id, "content": body}
            else:
                arguments = parsed(body)
                fault = problem_of(arguments, schemas.get(name))
                call = {"id": call_id, "name": name, "arguments": arguments}
                message = {"role": "assistant", "tool_calls": [call]}
            written.append({"message": canonical_json(message), "problem": fault})
        return pa.array(written, pa.struct([("message", pa.string()), ("problem", pa.string())]))

    order = [
        F.asc_nulls_last("place_turn"), F.asc("depth"), F.asc_nulls_first("call_id"), F.asc("kind"),
        F.asc_nulls_first("name"), F.asc_nulls_first("body"),
    ]
    placed = with_position(rows, ["conv_id"], order)
    done = placed.withColumn("written", write("kind", "call_id", "name", "body"))
    return done.select(
        "conv_id", "position", "kind", "call_id", F.col("written.message").alias("message"),
        F.coalesce("problem", "written.problem").alias("problem"),
    )

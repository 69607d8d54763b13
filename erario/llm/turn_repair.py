"""Repair of conversations whose turns do not alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user turn and an assistant turn. The cheapest edits that lead there are found by
aligning the turns, as Wagner and Fischer do for strings, with every target of a
feasible length. The cost of the best alignment so far bounds the next ones: only cells
that can still match it are computed (Ukkonen's bands), and lengths that cannot are
skipped. Among equally cheap alignments the audit that comes first in ASCII order wins.

Conversations have any length, so they are aligned in blocks of `BLOCK_TURNS` turns. A
block is aligned from each role that may stand before it to each role that it may end
with, and the blocks of a conversation are then joined where these roles agree. The
result is the same as for the conversation as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from erario.operators.positions import with_position
from erario.session import materialise

#: Edits, in ASCII order: delete, insert, keep and change the role of a turn.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST = 4, 3, 3
#: What a truncated turn costs unless it is deleted.
TRUNCATED_COST = 3
ROLE_OF = {"u": "user", "a": "assistant"}
BLOCK_TURNS = 16
WHITE_SPACE = "\t\n\x0b\x0c\r "

BEST = T.StructType().add("cost", "long").add("audit", "string")
ALIGNED = T.ArrayType(T.StructType().add("before", "string").add("last", "string").add("cost", "long").add("audit", "string"))
OUTLINE = T.ArrayType(T.StructType().add("edit", "string").add("position", "integer").add("new_role", "string"))


def gap_cost(surplus: int) -> int:
    """The least cost of `surplus` more target turns than rows (fewer, if negative)."""
    return INSERT_COST * surplus if surplus >= 0 else -DELETE_COST * surplus


def align(turns: str, target: str, bound: int) -> tuple[int, str] | None:
    """The least cost of turning `turns` into `target` and its first audit in ASCII order.

    A turn is the initial of its role (x for any but s, u and a), upper-case if it is
    truncated, or D if it must go. None means that the cost exceeds `bound`.
    """
    must_go = [turn == DELETE for turn in turns]
    stay = len(turns) - sum(must_go)
    slack, surplus = bound - DELETE_COST * (len(turns) - stay), len(target) - stay
    # The band: by how much the target may be ahead of the rows that can stay.
    low = high = None
    for ahead in range(-stay, len(target) + 1):
        if gap_cost(ahead) + gap_cost(surplus - ahead) <= slack:
            low, high = ahead if low is None else low, ahead
    if low is None:
        return None
    infinite = bound + 1
    rest = [{len(target): 0}]
    for place in range(len(target) - 1, max(0, stay + low) - 1, -1):
        insertable = target[place] in ROLE_OF
        rest[0][place] = rest[0][place + 1] + INSERT_COST if insertable else infinite
    left = stay
    for i in range(len(turns) - 1, -1, -1):
        turn, below, here = turns[i], rest[-1], {}
        left -= not must_go[i]
        for place in range(min(len(target), left + high), max(0, left + low) - 1, -1):
            best = below.get(place, infinite) + DELETE_COST
            if place < len(target):
                role = target[place]
                if role in ROLE_OF:
                    best = min(best, here.get(place + 1, infinite) + INSERT_COST)
                best = min(best, below.get(place + 1, infinite) + stay_cost(turn, role, infinite))
            here[place] = best
        rest.append(here)
    rest.reverse()
    if (cost := rest[0].get(0, infinite)) > bound:
        return None
    audit, i, place = [], 0, 0
    while i < len(turns) or place < len(target):
        now = rest[i][place]
        below = rest[i + 1] if i < len(turns) else {}
        role = target[place] if place < len(target) else ""
        if below.get(place, infinite) + DELETE_COST == now:
            edit = DELETE
        elif role in ROLE_OF and rest[i].get(place + 1, infinite) + INSERT_COST == now:
            edit = INSERT
        else:
            edit = KEEP if turns[i].lower() == role else REROLE
        audit.append(edit)
        i += edit != INSERT
        place += edit != DELETE
    return cost, "".join(audit)


def stay_cost(turn: str, role: str, infinite: int) -> int:
    """The cost of letting a turn stay with the role that the target asks for."""
    if turn == DELETE:
        return infinite
    truncated = TRUNCATED_COST if turn.isupper() else 0
    if turn.lower() == role:
        return truncated
    return truncated + REROLE_COST if role in ROLE_OF else infinite


def targets(before: str, length: int) -> list[str]:
    """The role initials of the given length that may follow the initial `before` ("" at the start)."""
    alternating = "ua" * length if before != "u" else "au" * length
    found = [alternating[:length]]
    if not before and length:
        found.append("s" + alternating[: length - 1])
    return found


@lru_cache(maxsize=50_000)
def align_block(turns: str) -> list[dict]:
    """The best audit of a block for each initial before it and each last initial it can end with."""
    stay = sum(turn != DELETE for turn in turns)
    forced = DELETE_COST * (len(turns) - stay)
    # Enough for changing every role and one insertion.
    enough = forced + (REROLE_COST + TRUNCATED_COST) * stay + INSERT_COST
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for before in ("", "s", "u", "a"):
        for length in sorted(range(3 * stay + 2), key=lambda n: gap_cost(n - stay)):
            for target in targets(before, length):
                ends = before, target[-1:] or before
                bound = best[ends][0] if ends in best else enough
                if forced + gap_cost(length - stay) > bound:
                    continue
                found = align(turns, target, bound)
                if found and (ends not in best or found < best[ends]):
                    best[ends] = found
    return [{"before": b, "last": e, "cost": c, "audit": a} for (b, e), (c, a) in best.items()]


def join_blocks(first: list[dict], second: list[dict]) -> list[dict]:
    """The best audits of two neighbouring blocks together."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for x in first:
        for y in second:
            if x["last"] == y["before"]:
                ends, found = (x["before"], y["last"]), (x["cost"] + y["cost"], x["audit"] + y["audit"])
                if ends not in best or found < best[ends]:
                    best[ends] = found
    return [{"before": b, "last": e, "cost": c, "audit": a} for (b, e), (c, a) in best.items()]


def best_audit(blocks: list[list[dict]]) -> tuple[int, str]:
    """Cost and audit of a conversation: it starts with nothing and ends empty or with an assistant."""
    while len(blocks) > 1:
        blocks = [join_blocks(*pair) if len(pair) > 1 else pair[0] for pair in zip_pairs(blocks)]
    return min((b["cost"], b["audit"]) for b in blocks[0] if not b["before"] and b["last"] in ("", "a"))


def zip_pairs(items: list) -> list[list]:
    return [items[i : i + 2] for i in range(0, len(items), 2)]


@F.arrow_udf(ALIGNED)
def aligned(patterns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in patterns:
        yield pa.array([align_block(p) for p in column.to_pylist()], to_arrow_type(ALIGNED))


@F.arrow_udf(BEST)
def joined(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        found = (best_audit(blocks.as_py()) for blocks in column)
        yield pa.array([{"cost": cost, "audit": audit} for cost, audit in found], to_arrow_type(BEST))


def outline(audit: str) -> list[dict]:
    """What a repaired conversation consists of: the edit, the turn it is about, and the new role."""
    length = len(audit) - audit.count(DELETE)
    roles = ("s" if length % 2 else "") + "ua" * (length // 2)
    turn, turns = 0, []
    for edit in audit:
        turn += edit != INSERT
        if edit != DELETE:
            changed = ROLE_OF[roles[len(turns)]] if edit in (INSERT, REROLE) else None
            turns.append({"edit": edit, "position": None if edit == INSERT else turn, "new_role": changed})
    return turns


@F.arrow_udf(OUTLINE)
def outlined(audits: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in audits:
        yield pa.array([outline(a) for a in column.to_pylist()], to_arrow_type(OUTLINE))


def checked_turns(messages: DataFrame) -> DataFrame:
    """`conv_id, position, turn, role, text, fault`: the turns in order, each with its first fault.

    A turn is `blank` without anything but white space, a `duplicate` when its role and text
    stood earlier in the conversation, and `truncated` when it does not end with a full
    stop, an exclamation or a question mark. Turns are ordered by `turn`, NULL first, then
    by role and text. NULL roles and texts are empty. Turns without a conversation id
    belong to no conversation and are left out; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = messages.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.sha2(text, 256).alias("text_hash"),
    )
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text_hash")]
    turns = materialise(with_position(keyed, ["conv_id"], order), "turns")
    said = ["conv_id", "role", "text_hash"]
    # Written out, so that Spark knows the size and can split the copies of one turn over tasks.
    repeated = materialise(
        turns.groupBy(*said).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").drop("copies"),
        "repeated-turns",
    )
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("position") > F.col("first"), "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    return turns.join(repeated, said, "left").select(
        "conv_id", "position", "turn", "role", "text", fault.alias("fault")
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of `checked_turns`: `conv_id, blank, duplicate, truncated,
    illegal, cost, audit`.

    The first three count faulty turns; `illegal` counts neighbours whose roles may not
    follow each other. `audit` has a letter for each edit of the cheapest repair: D(elete),
    I(nsert), K(eep) and R(erole). Blank turns and duplicates are always deleted.
    """
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), DELETE)
        .when(F.col("fault") == "truncated", F.upper(initial))
        .otherwise(initial)
    )
    in_order = F.array_sort(F.collect_list(F.struct("position", initial.alias("initial"), code.alias("code"))))
    faults = ["blank", "duplicate", "truncated"]
    block = F.floor((F.col("position") - 1) / BLOCK_TURNS).alias("block")
    blocks = turns.groupBy("conv_id", block).agg(
        in_order.alias("turns"), *(F.count_if(F.col("fault") == f).alias(f) for f in faults)
    )
    blocks = blocks.select(
        "conv_id", "block", *faults, F.array_join("turns.initial", "").alias("initials"),
        aligned(F.array_join("turns.code", "")).alias("aligned"),
    )
    whole = blocks.groupBy("conv_id").agg(
        *(F.sum(f).alias(f) for f in faults),
        F.array_sort(F.collect_list(F.struct("block", "initials", "aligned"))).alias("blocks"),
    )
    whole = whole.select(
        "conv_id", *faults, F.array_join("blocks.initials", "").alias("initials"),
        joined("blocks.aligned").alias("best"),
    )
    legal = sum(F.length("initials") - F.length(F.replace("initials", F.lit(p), F.lit(""))) for p in ("su", "ua", "au"))
    return whole.select(
        "conv_id", *faults, (F.length("initials") - 1 - legal / 2).cast("long").alias("illegal"),
        "best.cost", "best.audit",
    )


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after repair: `conv_id, place, edit, role, text`, one row per turn.

    `turns` are those of `checked_turns` and `plans` those of `plan_repairs`. `place` counts
    from 1. Inserted turns have an empty text.
    """
    steps = plans.select("conv_id", F.posexplode(outlined("audit")).alias("at", "step"))
    steps = steps.select("conv_id", (F.col("at") + 1).alias("place"), "step.*")
    return steps.join(turns.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left").select(
        "conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

"""Conversation repair against a search through all edits. All turns here are made up."""

import hashlib
import random
import re
from functools import lru_cache

from erario.llm import jobs, turn_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """(cost, audit) by trying every edit at every place; `turns` are (initial, fault)."""

    @lru_cache(maxsize=None)
    def best(at, last, inserted):
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def edit(letter, cost, *then):
            further, audit = best(*then)
            options.append((cost + further, letter + audit))

        if inserted < 2:
            for role in set(NEXT[last]) - {"s"}:
                edit("I", 3, at, role, inserted + 1)
        if at < len(turns):
            initial, fault = turns[at]
            edit("D", 4, at + 1, last, 0)
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                for role in NEXT[last]:
                    if role == initial:
                        edit("K", more, at + 1, role, 0)
                    elif role != "s":
                        edit("R", more + 3, at + 1, role, 0)
        return min(options, default=(10**6, ""))

    return best(0, "", 0)


def plain_conversation(rows):
    """The counts, cost, audit and repaired text of (turn, role, text) rows."""
    rows = sorted(
        ((t, r or "", x or "") for t, r, x in rows),
        key=lambda v: (v[0] is not None, v[0] or 0, v[1], hashlib.sha256(v[2].encode()).hexdigest()),
    )
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.rstrip("\t\n\x0b\x0c\r ")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None
        seen.add((role, text))
        turns.append((role[:1], fault or ("truncated" if body[-1] not in ".!?" else None)))
    cost, audit = plain_repair(tuple(turns))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    length = len(audit) - audit.count("D")
    roles = ["system"] * (length % 2) + ["user", "assistant"] * (length // 2)
    lines, left = [], iter(rows)
    for edit in audit:
        row = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            lines.append((row[1] if edit == "K" else roles[len(lines)]) + ":" + row[2])
    count = [sum(f == k for _, f in turns) for k in ("blank", "duplicate", "truncated")]
    return gaps, *count, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def some_conversations(rng):
    texts = ["Hello.", "And you?", "cut off", "", None, "  \n", "Fine!", "Ünsure. ", "x" * 50_000]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    lengths = [0, 1, 2, 3, 5, 8, 8, 9, 17, 40] * 12
    return {
        conv: [
            (rng.choice([None, n // 2, n, n, n]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"Turn {n}.")
            for n in range(length)
        ]
        for conv, length in enumerate(lengths)
    }


def test_repairs_match_a_search_through_all_edits(spark):
    conversations = some_conversations(random.Random(3))
    rows = [(c, *row, 1) for c, turns in conversations.items() for row in turns] + [(None, 1, "user", "lost", 1)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in jobs.conversation_repairs(messages, ids).collect()}
    assert len(found) == len(conversations)
    for conv, turns in conversations.items():
        assert found[conv] == plain_conversation(turns), (conv, turns)


def test_repaired_turns_follow_the_pattern(spark):
    conversations = some_conversations(random.Random(4))
    rows = [(f"c{c}", *row) for c, turns in conversations.items() for row in turns]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    turns = turn_repair.checked_turns(messages)
    repaired = turn_repair.repaired_turns(turns, turn_repair.plan_repairs(turns)).orderBy("conv_id", "place").collect()
    initials = {}
    for row in repaired:
        initials[row["conv_id"]] = initials.get(row["conv_id"], "") + row["role"][0]
    assert initials and all(re.fullmatch("s?(ua)+", i) for i in initials.values())


def test_no_conversations(spark):
    messages = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert jobs.conversation_repairs(messages, messages.select("conv_id")).count() == 0


def test_alignment_of_long_conversations_is_the_same_in_blocks():
    rng = random.Random(5)
    for _ in range(60):
        turns = "".join(rng.choice("suaxuauaUAD") for _ in range(rng.randrange(1, 14)))
        whole = turn_repair.best_audit([turn_repair.align_block(turns)])
        size = rng.randrange(1, 5)
        blocks = [turn_repair.align_block(turns[i : i + size]) for i in range(0, len(turns), size)]
        assert turn_repair.best_audit(blocks) == whole

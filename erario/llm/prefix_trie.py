"""A trie of conversation prefixes: which conversations start alike, and how much that saves.

The trie is built as a burst trie. All conversations start in one container under the
root. A container that holds more than `CONTAINER_TURNS` turns is burst: its
conversations are dealt out to one container for each next turn. Turns that all
conversations of a container share are passed in one step, so a long common beginning
takes one round and not one for each turn. The containers that remain are small; they
are dealt out over tasks, sorted, and swept into nodes.

A node is named by its depth and its smallest conversation, which is unique. Turns are
compared by a hash of role and text, so texts never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.session import materialise

CONTAINER_TURNS = 5_000
WORD = r"[^\x20\x09-\x0D]+"
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def turn_paths(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """`conv_id, path`: the turns of each conversation in order, as hashes and word counts.

    Turns are ordered by `turn`, NULL first, then by hash. The path of a conversation has 20
    bytes for each turn and must fit in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct(
        F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("id"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", turn.alias("content"))
    known = conversations.select("conv_id").where("conv_id is not null").distinct()
    paths = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(place))["content"].alias("path"))
    nothing = F.array().cast(paths.schema["path"].dataType)
    return known.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", nothing).alias("path"))


def shared_turns(low: Column, high: Column) -> Column:
    """How many turns the first and the last path of a sorted container share, and so all of them."""
    same = F.zip_with(low, high, lambda a, b: a.eqNullSafe(b))
    differ = F.array_position(same, F.lit(False))
    return F.when(differ > 0, differ - 1).otherwise(F.size(same)).cast("int")


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted paths to nodes and the conversations that end at them, container by container."""
    held, name = [], None
    for batch in batches:
        schema, rows = batch.schema, []
        for head, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if head != name:
                rows += swept(held)
                held, name = [], head
            held.append(row)
        yield as_batch(rows, schema)
    if held:
        yield as_batch(swept(held), schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    conv_id, number = schema.field("conv_id").type, pa.int64()
    types = [conv_id, pa.int32(), conv_id, number, number, number, number, pa.int32(), conv_id]
    columns = zip(*rows) if rows else [[]] * len(types)
    arrays = [pa.array(c, t) for c, t in zip(columns, types)]
    return pa.RecordBatch.from_arrays(arrays, [*NODE_COLUMNS, "level", "member"])


def swept(rows: list[list]) -> list[tuple]:
    """Nodes of one container, and a row with `member` for each conversation that ends at one."""
    if not rows:
        return []
    level, above, top, words_above = rows[0][:4]
    parent, depth, words, first, convs, children = [-1], [top], [words_above], [None], [0], [0]
    trail, last, ends = [0], [], []
    for *_, conv_id, path in rows:
        ids = [turn["id"] for turn in path]
        same = 0
        while same < min(len(ids), len(last)) and ids[same] == last[same]:
            same += 1
        del trail[same + 1 :]
        for turn in path[same:]:
            parent.append(trail[-1])
            depth.append(depth[trail[-1]] + 1)
            words.append(turn["words"])
            first.append(None)
            convs.append(0)
            children.append(0)
            trail.append(len(parent) - 1)
        last, end = ids, trail[-1]
        ends.append((conv_id, end))
        convs[end] += 1
        first[end] = conv_id if first[end] is None else min(first[end], conv_id)
    leaves, saved = [0] * len(parent), [0] * len(parent)
    for node in range(len(parent) - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (convs[node] - 1) * words[node]
        if node:
            up = parent[node]
            convs[up] += convs[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
    nodes = [
        (first[n], depth[n], first[parent[n]] if n else above, convs[n], children[n], leaves[n], saved[n],
         None if n else level, None)
        for n in range(len(parent))
    ]
    return nodes + [(first[end], depth[end], *[None] * 6, conv_id) for conv_id, end in ends]


def conversation_trie(
    messages: DataFrame, conversations: DataFrame, container_turns: int = CONTAINER_TURNS
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    `messages` has `conv_id, turn, role, text`; `conversations` names all conversations,
    also those without turns. NULL roles and texts are empty, repeated turns stay repeated,
    turns without a conversation id are left out, and other columns are ignored.

    Nodes have `conv_id` (the smallest conversation that starts that way), `depth`,
    `parent_conv_id` (NULL at the root), `n_convs`, `n_children`, `n_leaves` (nodes without
    children in the subtree) and `saved_tokens`: the words of the subtree that need not be
    processed again, since another conversation has them in the same place. Ends have
    `member`, and `conv_id` and `depth` of its last node. Without conversations both are empty.
    """
    paths = turn_paths(messages, conversations)
    nobody = F.lit(None).cast(paths.schema["conv_id"].dataType)
    waiting = materialise(
        paths.select(
            F.lit("").alias("head"), F.lit(0).alias("level"), nobody.alias("above"), F.lit(0).alias("top"),
            F.lit(0).alias("words"), "conv_id", "path",
        ),
        "trie-paths",
    )
    container = ["head", "level", "above", "top", "words"]
    small, bursts, ends = [], [], []
    while True:
        sizes = waiting.groupBy(*container).agg(
            F.count(F.lit(1)).alias("n_convs"), F.sum(F.size("path") + 1).alias("turns"),
            F.min("conv_id").alias("first"), F.min("path").alias("low"), F.max("path").alias("high"),
        )
        large = sizes.where((F.col("turns") > container_turns) & (F.col("n_convs") > 1))
        large = large.withColumn("shared", shared_turns(F.col("low"), F.col("high")))
        large = materialise(
            large.select(*container, "n_convs", "first", "shared", F.slice("low", F.lit(1), "shared").alias("trunk")),
            "burst-containers",
        )
        if large.isEmpty():
            small.append(waiting)
            break
        bursts.append(large)
        step = waiting.join(large.select("head", "first", "shared"), "head", "left")
        small.append(step.where("shared is null").select(*waiting.columns))
        moved = step.where("shared is not null").select(
            "level", F.col("first").alias("above"), (F.col("top") + F.col("shared")).alias("branch"), "conv_id",
            F.slice("path", F.col("shared") + 1, F.greatest(F.size("path"), F.lit(1))).alias("path"),
        )
        ended = F.size("path") == 0
        ends.append(moved.where(ended).select(F.col("above").alias("conv_id"), F.col("branch").alias("depth"), F.col("conv_id").alias("member")))
        entered = F.get("path", F.lit(0))
        waiting = materialise(
            moved.where(~ended).select(
                F.concat_ws(":", "above", "branch", F.hex(entered["id"])).alias("head"),
                (F.col("level") + 1).alias("level"), "above", (F.col("branch") + 1).alias("top"),
                entered["words"].alias("words"), "conv_id", F.slice("path", F.lit(2), F.size("path")).alias("path"),
            ),
            "trie-paths",
        )

    rows = small[0]
    for part in small[1:]:
        rows = rows.union(part)
    dealt = rows.repartition("head").sortWithinPartitions("head", "path", "conv_id")
    conv_type = paths.schema["conv_id"].dataType
    schema = T.StructType().add("conv_id", conv_type).add("depth", "integer").add("parent_conv_id", conv_type)
    for name in NODE_COLUMNS[3:]:
        schema = schema.add(name, "long")
    schema = schema.add("level", "integer").add("member", conv_type)
    found = materialise(dealt.mapInArrow(sweep, schema), "trie-nodes")
    nodes = found.where("member is null")
    ended = found.where("member is not null").select("conv_id", "depth", "member")
    for part in ends:
        ended = ended.union(part.select("conv_id", "depth", "member"))

    # The nodes of burst containers get their sums from the containers below, deepest first.
    tops = nodes.where("level is not null")
    nodes = nodes.select(*NODE_COLUMNS)
    for level in range(len(bursts) - 1, -1, -1):
        trunks = trunk_nodes(bursts[level], tops.where(F.col("level") == level + 1))
        nodes = nodes.union(trunks.select(*NODE_COLUMNS))
        tops = tops.select(*NODE_COLUMNS, "level").union(trunks.where("level is not null"))
    return nodes, ended


def trunk_nodes(burst: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes between the top of each burst container and the place where it branches."""
    children = below.groupBy(F.col("parent_conv_id").alias("first"), (F.col("depth") - 1).alias("branch")).agg(
        F.count(F.lit(1)).alias("branches"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    joined = burst.withColumn("branch", F.col("top") + F.col("shared")).join(children, ["first", "branch"], "left")
    words = F.concat(F.array("words"), F.col("trunk.words"))
    lower = F.aggregate(
        F.slice("all_words", F.col("at") + 1, F.size("all_words")), F.lit(0).cast("long"), lambda total, w: total + w
    )
    placed = joined.withColumn("all_words", words).select("*", F.explode(F.sequence(F.lit(0), "shared")).alias("at"))
    is_top, is_branch = F.col("at") == 0, F.col("at") == F.col("shared")
    return materialise(
        placed.select(
            F.col("first").alias("conv_id"), (F.col("top") + F.col("at")).alias("depth"),
            F.when(is_top, F.col("above")).otherwise(F.col("first")).alias("parent_conv_id"), "n_convs",
            F.when(is_branch, F.coalesce("branches", F.lit(0))).otherwise(1).cast("long").alias("n_children"),
            F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
            (F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * lower).cast("long").alias("saved_tokens"),
            F.when(is_top, F.col("level")).alias("level"),
        ),
        "trunk-nodes",
    )

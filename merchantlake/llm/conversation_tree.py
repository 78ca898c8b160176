"""Tree of all beginnings that conversations share, for reusing what was computed for them.

Conversations are compared by digests of their turns.  Equal ones are counted
first; the rest are put in order, so that those with a common beginning are
neighbours, and dealt to tasks by ranges.  A task peels its range: it starts
with the longest conversations, strips their last turn, merges what becomes
equal with the conversations that end there, and goes on until no turn is left.
Beginnings that reach over several ranges are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlake.llm.staging import in_small_batches, staged

DIGEST = 16  # bytes kept of a turn's digest
# Ids of equal conversations that are gathered in one row, and conversations that are peeled together.
IDS_TOGETHER = 1 << 16
PEELED_TOGETHER = 5_000

DISTINCT_SCHEMA = "turns binary, chars array<long>, n_convs long, conv_id long, ends_sha256 string, range int"
NODE_SCHEMA = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string")
NOBODY = hashlib.sha256(b"").hexdigest()


@dataclass
class Totals:
    """What is known of a beginning: sums over the conversations that have it."""

    row: int  # the first conversation that has it
    conv_id: int
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None

    def add(self, other: Totals) -> None:
        self.row, self.conv_id = min(self.row, other.row), min(self.conv_id, other.conv_id)
        self.convs += other.convs
        self.leaves += other.leaves
        self.saved += other.saved


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two conversations have in common at their beginning."""
    limit = min(len(a), len(b))
    if a[:limit] == b[:limit]:
        return limit // DIGEST
    low, high = 0, limit // DIGEST  # the first ``low`` turns are equal, the first ``high`` are not
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle * DIGEST] == b[:middle * DIGEST] else (low, middle)
    return low


def beginnings(turns: bytes) -> list[bytes]:
    """A key for each beginning of a conversation, from none to all of its turns."""
    state, keys = hashlib.sha256(), []
    for at in range(0, len(turns) + 1, DIGEST):
        keys.append(state.digest()[:DIGEST])
        state.update(turns[at:at + DIGEST])
    return keys


def peel(rows: list[tuple], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """The nodes over neighbouring distinct conversations ``(turns, chars, n_convs, conv_id, ends_sha256)``.

    ``before`` and ``after`` are the turns of the neighbours outside.  A node
    is new with the first conversation in the order that has it, so sums over
    new nodes add up to the same wherever the order is cut.
    """
    known = [-1 if before is None else shared_turns(before, rows[0][0])]
    known += [shared_turns(a[0], b[0]) for a, b in zip(rows, rows[1:])]
    followed = known[1:] + [-1 if after is None else shared_turns(rows[-1][0], after)]
    keys = [beginnings(row[0]) for row in rows]
    ended = defaultdict(list)
    for at, (turns, _, convs, conv_id, ends) in enumerate(rows):
        leaf = int(followed[at] < len(turns) // DIGEST)
        ended[len(turns) // DIGEST].append(Totals(at, conv_id, convs, leaves=leaf, ends=ends))
    level: dict[bytes, Totals] = {}
    for depth in range(max(ended), -1, -1):
        for one in ended[depth]:
            key = keys[one.row][depth]
            if key in level:
                level[key].add(one)
                level[key].ends = one.ends
            else:
                level[key] = one
        stripped: dict[bytes, Totals] = {}
        for key, node in level.items():
            new = known[node.row] < depth
            chars = rows[node.row][1][depth - 1] if depth else 0
            node.saved += chars * (node.convs - new)
            parent = keys[node.row][depth - 1] if depth else None
            yield (key, parent, depth, node.conv_id, node.convs, node.children, node.leaves, node.saved, node.ends)
            if depth:
                shorter = stripped.setdefault(parent, Totals(node.row, node.conv_id))
                shorter.add(node)
                shorter.children += new
        level = stripped


def _distinct_conversations(conversations: DataFrame) -> DataFrame:
    """One row per different conversation, dealt by ranges, with the digest of its ascending ids."""

    def one_row_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        at, current, chars, count, least, state = TaskContext.get().partitionId(), None, None, 0, None, None
        for batch in chain(batches, [None]):
            done = []
            for turns, lengths, ids in [(None, None, ())] if batch is None else zip(batch["turns"], batch["chars"], batch["ids"]):
                if turns != current or batch is None:
                    if current is not None:
                        done.append((current, chars, count, least, state.hexdigest(), at))
                    current, chars, count, least, state = turns, lengths, 0, None if batch is None else ids[0], hashlib.sha256()
                state.update(("," * (count > 0) + ",".join(map(str, ids))).encode())
                count += len(ids)
            if done:
                yield pd.DataFrame(done, columns=["turns", "chars", "n_convs", "conv_id", "ends_sha256", "range"])

    digests = F.transform("turns", lambda t: F.substring(F.unhex(F.sha2(F.concat(
        F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256)), 1, DIGEST))
    paths = conversations.select(
        "conv_id", F.aggregate(digests, F.lit(b""), lambda a, b: F.concat(a, b)).alias("turns"),
        F.transform("turns", lambda t: F.char_length(t["text"]).cast("long")).alias("chars"))
    some = paths.groupBy("turns", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("ids_from")).agg(
        F.first("chars").alias("chars"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
    ordered = in_small_batches(some).repartitionByRange("turns").sortWithinPartitions("turns", "ids_from")
    return staged(ordered.select("turns", "chars", "ids").mapInPandas(one_row_each, DISTINCT_SCHEMA), "conversations")


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """Every different beginning of ``conversations(conv_id, turns)`` with what it would save to compute it once.

    ``turns`` is an array of ``role`` and ``text``, in order; null ones count
    as empty, also a null array.  Rows without conv_id are left out, and a
    conv_id that occurs twice counts twice.  Returns one row per node, down
    from the one without turns: ``conv_id`` is its smallest conversation,
    ``n_convs`` how many have it, ``n_leaves`` the nodes below that nothing
    continues, ``saved_tokens`` the characters that all but one conversation
    of each node below repeat, and ``ends_sha256`` the digest of the
    comma-joined ids of conversations that end there.  No conversations give
    no nodes.
    """
    turn = "struct<role: string, text: string>"
    filled = F.transform(F.coalesce("turns", F.array().cast(f"array<{turn}>")), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    distinct = _distinct_conversations(conversations.where("conv_id IS NOT NULL").select(
        "conv_id", filled.alias("turns")))
    in_order = Window.orderBy("range")  # one row for each task of the previous step
    outside = distinct.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).select(
        "range", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    # The neighbours go in as rows without conversations, before and after those of the range.
    ends = outside.select("range", F.explode(F.array("before", "after")).alias("turns")).where("turns IS NOT NULL")
    dealt = distinct.unionByName(ends, allowMissingColumns=True).repartition("range").sortWithinPartitions(
        "range", "turns")

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, rows, current = None, [], None

        def peeled(after: bytes | None) -> Iterator[pd.DataFrame]:
            if rows:
                yield pd.DataFrame(peel(rows, before, after), columns=[c.split()[0] for c in NODE_SCHEMA.split(", ")])

        for batch in batches:
            for turns, chars, convs, conv_id, ends, at in zip(*(batch[c] for c in (
                    "turns", "chars", "n_convs", "conv_id", "ends_sha256", "range"))):
                if at != current or ends is None or len(rows) >= PEELED_TOGETHER:
                    yield from peeled(turns if at == current else None)
                    before = (rows[-1][0] if rows else before) if at == current else None
                    rows, current = [], at
                if ends is None:
                    before = turns
                else:
                    rows.append((turns, chars, int(convs), int(conv_id), ends))
        yield from peeled(None)

    parts = dealt.mapInPandas(nodes, NODE_SCHEMA)
    merged = staged(parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max("ends_sha256"), F.lit(NOBODY)).alias("ends_sha256")), "conversation-nodes")
    above = merged.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return merged.join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

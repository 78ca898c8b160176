"""The tree of conversations against one built turn by turn. All conversations are made up for the tests."""

import hashlib
import random

import pytest

from merchantlake.llm import conversation_tree
from merchantlake.llm.conversation_tree import DIGEST, peel

CONVERSATIONS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def expected(conversations):
    """Nodes from a nested dictionary."""
    root = {}, [], []
    for conv_id, turns in sorted((c, t) for c, t, _ in conversations if c is not None):
        node = root
        node[1].append(conv_id)
        for role, text in turns or []:
            node = node[0].setdefault((role or "", text or ""), ({}, [], []))
            node[1].append(conv_id)
        node[2].append(conv_id)
    found = []

    def visit(node, depth, parent, last):
        children, members, ends = node
        below = [visit(child, depth + 1, members[0], turn[1]) for turn, child in children.items()]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members) - 1) * len(last)
        found.append((depth, members[0], parent, len(members), len(children), leaves, saved,
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
        return leaves, saved

    if root[1]:
        visit(root, 0, None, "")
    return sorted(found, key=lambda r: r[:2])


def result(spark, conversations):
    rows = conversation_tree.conversation_tree(spark.createDataFrame(conversations, CONVERSATIONS).repartition(4))
    return sorted((tuple(r) for r in rows.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                 "saved_tokens", "ends_sha256").collect()), key=lambda r: r[:2])


def test_nodes_equal_those_of_a_plain_tree(spark):
    chance = random.Random(3)
    turns = [("user", "hé"), ("user", "what"), ("assistant", "yes"), (None, None), ("", "x" * 900)]
    made = [(k, [chance.choice(turns) for _ in range(chance.randrange(6))], "") for k in range(400)]
    made += [(k, [turns[0]] * 120 + [turns[k % 3]], "") for k in range(400, 420)]  # long ones that part at their end
    made += [(k, made[7][1], "") for k in range(500, 900)]  # many equal ones
    assert result(spark, made) == expected(made)


def test_missing_parts_and_no_conversations(spark):
    odd = [(1, None, ""), (2, [], ""), (3, [(None, "a")], ""), (4, [("", "a")], ""), (None, [("user", "a")], ""), (4, [("", "a")], "")]
    assert result(spark, odd) == expected(odd)
    assert result(spark, []) == []


@pytest.mark.parametrize("cut", [1, 2, 5])
def test_parts_of_the_order_add_up(cut):
    """However the ordered conversations are cut, the sums of each node stay the same."""
    paths = sorted({bytes(random.Random(k).choices(range(2), k=k % 5)) for k in range(60)})
    rows = [(b"".join(bytes([t]) * DIGEST for t in p), [t + 1 for t in p], 1 + k % 2, k, "e") for k, p in enumerate(paths)]

    def sums(pieces):
        total = {}
        for node in pieces:
            old = total.get(node[0], (0, 0, 0, 0))
            total[node[0]] = tuple(a + b for a, b in zip(old, node[4:8]))
        return total

    whole = sums(peel(rows, None, None))
    parts = [rows[at:at + cut] for at in range(0, len(rows), cut)]
    pieces = [node for k, part in enumerate(parts) for node in peel(
        part, parts[k - 1][-1][0] if k else None, parts[k + 1][0][0] if k + 1 < len(parts) else None)]
    assert sums(pieces) == whole

"""The hash tree against one built in plain Python. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from merchantlake.llm import hash_tree

LEAVES = "part string, key long, digest string, offered string, total string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(digests):
    """All levels of a tree with eight children to a parent."""
    found = [digests]
    while len(found[-1]) > 1:
        low = found[-1]
        found.append([sha("".join(low[at:at + 8])) for at in range(0, len(low), 8)])
    return found


def way_up(tree, place):
    for level in tree[:-1]:
        first = place // 8 * 8
        yield "".join(level[first:place]), "".join(level[place + 1:first + 8])
        place //= 8


def expected(leaves):
    parts = sorted({part for part, *_ in leaves}, key=lambda p: (p is not None, (p or "").encode()))
    rows = {p: sorted((r[1:4] for r in leaves if r[0] == p), key=lambda r: (r[0] is not None, r)) for p in parts}
    trees = {p: levels([digest for _, digest, _ in rows[p]]) for p in parts}
    top = levels([trees[p][-1][0] for p in parts])
    found = []
    for number, part in enumerate(parts):
        for place, (key, digest, offered) in enumerate(rows[part]):
            siblings = [*way_up(trees[part], place), *way_up(top, number)]
            for left, right in siblings:
                offered = sha(left + offered + right)
            found.append((key, digest, trees[part][-1][0], top[-1][0], sha("".join(a + b for a, b in siblings)),
                          offered, offered == top[-1][0]))
    return found


def leaf(part, key, changed=False):
    digest = sha(f"{part} {key}")
    return part, key, digest, sha("changed") if changed else digest, "extra"


@pytest.mark.parametrize("leaves", [
    [leaf("a", 1)],
    [leaf("a", 1, True), leaf(None, 5)],
    # One part over two floors of runs, parts of one leaf, and more parts than one parent holds.
    [leaf("large", k, k % 3 == 0) for k in range(514)] + [leaf(f"ä{k}", k) for k in range(9)] + [leaf("", 3), leaf(None, 3)],
])
def test_proofs_and_roots_equal_those_of_a_plain_tree(spark, leaves):
    manifest = hash_tree.build_manifest(spark.createDataFrame(leaves, LEAVES))
    got = hash_tree.check_leaves(manifest).collect()
    assert sorted(map(tuple, got)) == sorted(expected(leaves))


def test_repeated_and_null_keys_stay_and_no_leaves_give_no_rows(spark):
    leaves = [leaf("a", 1), leaf("a", 1), leaf("a", 2)]
    checked = hash_tree.check_leaves(hash_tree.build_manifest(spark.createDataFrame(leaves, LEAVES))).collect()
    assert sorted(r["key"] for r in checked) == [1, 1, 2] and all(r["verified"] for r in checked)
    nameless = spark.createDataFrame([leaf("a", None), leaf("a", 2)], LEAVES)
    checked = hash_tree.check_leaves(hash_tree.build_manifest(nameless)).collect()
    assert {r["key"] for r in checked} == {None, 2} and all(r["verified"] for r in checked)
    assert hash_tree.check_leaves(hash_tree.build_manifest(spark.createDataFrame([], LEAVES))).count() == 0


def test_a_leaf_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(7, None, "", "Ünder")], "a long, b string, c string, d string")
    assert row.select(hash_tree.leaf_digest(*map(F.col, "abcd"))).first()[0] == sha("1:7-0:6:Ünder")

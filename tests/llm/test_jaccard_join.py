import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchantlake.llm import jaccard_join
from merchantlake.llm.components import connected_components
from merchantlake.llm.count_tree import linked_sets
from merchantlake.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string"


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def brute_groups(rows):
    """Component of every (doc_id, text) by comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    label = [doc_id for doc_id, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return {row[0]: (len(s), x) for row, s, x in zip(rows, sets, label)}


def made_up_texts(count=160, seed=3):
    """Texts made up for the test: copies with a few changed words, a shared passage, and short ones."""
    chance = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    passage = chance.choices(words, k=40)
    texts = []
    for k in range(count):
        if texts and k % 2:
            text = chance.choice(texts).split(" ")
            for _ in range(chance.randrange(4)):
                text[chance.randrange(len(text))] = chance.choice(words)
        else:
            text = chance.choices(words, k=chance.choice([1, 3, 5, 6, 20, 90, 200]))
            text += passage if k % 4 == 0 else []
        texts.append(" ".join(text))
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    rows = list(enumerate(made_up_texts()))
    rows += [(900, "ONE two"), (901, "one\ttwo"), (902, " "), (903, ""), (904, "x" * 5000), (905, "X" * 5000)]
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(rows)


def test_large_groups_meet_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TREE_SETS", 5)
    rows = list(enumerate(made_up_texts(60, seed=5)))
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(rows)


def test_odd_rows(spark):
    rows = [(7, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, None), (5, None)]
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"] or -1) for r in found) == [
        (-1, 0, -1), (-1, 2, 3), (3, 2, 3), (3, 2, 3), (5, 0, 5), (7, 2, 3)]
    assert jaccard_join.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_stays_whole(spark):
    docs = spark.createDataFrame([(7, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (5, None), (6, "")],
                                 SCHEMA).withColumn("component_id", F.lit("own"))
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["component_id"]) for r in kept.collect()) == [(3, "own"), (5, "own"), (6, "own")]


def test_tree_finds_every_link_between_components():
    sets = list(shingle_sets(made_up_texts(300, seed=9)))
    sets = [s for s in sets if len(s)]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 175 * both >= 75 * (len(sets[a]) + len(sets[b])):
                label = [label[a] if x == label[b] else x for x in label]
    expected = {frozenset(k for k, x in enumerate(label) if x == y) for y in label}
    found = [set(group) for group in linked_sets(sets, list(range(len(sets))), 75)]
    assert {frozenset(g) for g in found} == {g for g in expected if len(g) > 1}


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(k, k + 1) for k in range(40)],
                                   [(9, 4), (4, 9), (2, 9), (20, 30), (30, 21), (None, 3)]])
def test_components_are_named_by_their_smallest_node(spark, edges):
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {}
    if len(edges) == 40:
        expected = dict.fromkeys(range(41), 0)
    elif len(edges) == 6:
        expected = {2: 2, 4: 2, 9: 2, 20: 20, 21: 20, 30: 20}
    assert found == expected

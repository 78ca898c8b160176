"""Join documents whose word shingles overlap, with an R-tree over group counts.

One tree over a whole corpus would not fit a task, and would compare texts that
have nothing in common.  Sets are therefore dealt to many small trees by keys
made of minimum hashes: two sets of the wanted similarity meet under at least
one of the keys but for a chance of about one in a billion, and nearly always
under many.  Each tree bounds the overlap of its boxes and points, and pairs
that pass are compared exactly.  Sets that are already connected need no
further comparison, so large groups of copies cost no more than their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlake.llm.components import connected_components
from merchantlake.llm.count_tree import linked_sets
from merchantlake.llm.shingles import SHINGLE_WORDS, mixed, shingle_sets
from merchantlake.llm.staging import Keep, in_small_batches, scratch, staged

SIMILARITY_PERCENT = 75
# Each key joins this many minimum hashes; 40 keys of 3 miss a pair at 75 % with a chance of (1 - 0.75^3)^40.
HASHES_PER_KEY, KEYS = 3, 40
# Keys that are worked off first; the others only concern what these leave apart.
FIRST_KEYS = 4
# A tree holds at most about this many shingles or sets; larger groups are joined block by block.
TREE_SHINGLES, TREE_SETS = 4_000_000, 20_000

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_digest binary, keys array<long>"


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    seeds = mixed(np.arange(1, 2 * KEYS * HASHES_PER_KEY + 1, dtype=np.uint64)).astype(np.uint32)
    return seeds[::2] | np.uint32(1), seeds[1::2]


def group_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys under which a set is compared; none for an empty set."""
    if not len(shingles):
        return np.empty(0, dtype=np.int64)
    factors, shifts = _permutations()
    low = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(16)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        low = np.minimum(low, (short[at:at + 2048, None] * factors + shifts).min(axis=0))
    keys = np.arange(KEYS, dtype=np.uint64)
    for k in range(HASHES_PER_KEY):
        keys = mixed(keys * np.uint64(0x100000001B3) + low[k::HASHES_PER_KEY])
    return keys.astype(np.int64)


def signatures(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, number of distinct shingles, digest of the set and its keys, for every row."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], words))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "set_digest": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                                "keys": [group_keys(s) for s in sets]})

    return in_small_batches(docs).select("doc_id", "text").mapInPandas(sign, SIGNATURE_SCHEMA)


def _sets_of(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and its shingles as 64-bit numbers, for the documents named in ``nodes``."""
    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"],
                                "shingles": [s.tobytes() for s in shingle_sets(batch["text"], words)]})

    wanted = docs.select("doc_id", "text").join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
    return wanted.mapInPandas(shingled, "node long, shingles binary")


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list, list]]:
    """Nodes, components and shingle sets of each run of rows with the same key and blocks."""
    current, nodes, components, sets = None, [], [], []
    for batch in batches:
        for key, one, two, node, component, shingles in batch.itertuples(index=False, name=None):
            if (key, one, two) != current:
                if len(nodes) > 1:
                    yield nodes, components, sets
                current, nodes, components, sets = (key, one, two), [], [], []
            if shingles:
                nodes.append(node)
                components.append(component)
                sets.append(np.frombuffer(shingles, dtype=np.uint64))
    if len(nodes) > 1:
        yield nodes, components, sets


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect what is similar among the ``members(key, node, component)`` of each key."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for nodes, components, shingles in _groups(batches):
            for group in linked_sets(shingles, components, percent):
                linked = {nodes[k] for k in group}
                yield pd.DataFrame({"a": sorted(linked), "b": min(linked)})

    apart = members.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.greatest(F.sum("n_shingles") / TREE_SHINGLES, F.count("*") / TREE_SETS)).cast("int").alias("blocks"))
    rows = members.join(apart.where("low < high").select("key", "blocks"), "key")
    # Every two blocks of a large group meet in one tree.
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    rows = rows.withColumn("block", block).withColumn(
        "other", F.explode(F.expr("filter(sequence(0, blocks - 1), b -> b <> block OR blocks = 1)")))
    rows = rows.join(sets, "node").select("key", F.least("block", other).alias("one"),
                                          F.greatest("block", other).alias("two"), "node", "component", "shingles")
    return rows.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two").mapInPandas(
        join, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Documents are linked when the Jaccard similarity of their distinct word
    shingles is ``percent`` or more; ``component_id`` is the smallest doc_id
    that links reach, the document's own included.  Texts without words have
    no shingles and link with nothing.  Rows without a doc_id get the component
    of equal texts, or null.  Repeated rows appear as often as they came.
    """
    with scratch(docs.sparkSession) as keep:
        return staged(_grouped(docs, percent, words, keep), "near-duplicate-groups")


def _grouped(docs: DataFrame, percent: int, words: int, keep: Keep) -> DataFrame:
    signed = keep(signatures(docs, words), "signatures")
    distinct = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    distinct = keep(distinct, "distinct")
    keyed = distinct.select("node", "n_shingles", F.posexplode("keys").alias("number", "key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("count")).where("count > 1").select("key")
    members = keep(keyed.join(shared, "key"), "members")
    sets = keep(_sets_of(docs, members.select("node").distinct(), words), "sets")

    first = members.where(F.col("number") < FIRST_KEYS).withColumn("component", F.col("node"))
    edges = keep(_links(first, sets, percent), "links")
    found = connected_components(edges, keep)
    rest = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = _links(rest, sets, percent)
    components = connected_components(edges.unionByName(more), keep)

    named = distinct.join(components, "node", "left").select(
        "set_digest", F.coalesce("component", "node").alias("component_id"))
    return signed.drop("keys").join(named, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Rows of ``docs`` that are the first of their group by doc_id; repeated rows stay once.

    Rows that share a doc_id but not a text stay if the doc_id is the first of
    any of their groups.  Texts without words, and null texts, all stay.
    """
    groups = near_duplicate_groups(docs, percent)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_first")).distinct()
    kept = docs.select(F.struct("*").alias("_doc"), "doc_id", F.xxhash64("text").alias("_text")).join(
        first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    again = F.row_number().over(Window.partitionBy("doc_id", "_text").orderBy("doc_id"))
    return kept.withColumn("_again", again).where("_again = 1").select("_doc.*")

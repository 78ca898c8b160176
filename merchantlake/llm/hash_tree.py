"""Hash tree over the rows of a dataset, with which a single row can be checked.

Rows are the leaves.  Within a part of the dataset every eight neighbours get
a parent, their parents again, until one hash is left; the parts' hashes form
the top of the tree in the same way.  A parent keeps a copy of its hash state
from before each child, so replacing a child only hashes that child and the
ones to its right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchantlake.llm.ordering import numbered
from merchantlake.llm.staging import Keep, in_small_batches, scratch, staged

CHILDREN = 8
# Levels that one task builds at once, over up to 512 nodes.
LEVELS = 3
CHUNK = CHILDREN ** LEVELS

NODE = "struct<position: long, digest: string, key: long, offered: string>"
SIBLINGS = "array<struct<left: string, right: string>>"
MANIFEST_SCHEMA = f"part string, subroot string, root string, total long, nodes array<{NODE}>, above {SIBLINGS}"
PROOF_SCHEMA = ("key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                "verified boolean")


class Parent:
    """A parent's digest and the hash states from before each of its children."""

    def __init__(self, children: list[bytes]):
        self.children = children
        self.states = []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        """The other children, left and right of ``slot``."""
        return b"".join(self.children[:slot]), b"".join(self.children[slot + 1:])


def resume(state, replacement: bytes, right: bytes) -> bytes:
    """The parent's digest with ``replacement`` in the child slot that ``state`` comes before."""
    state = state.copy()
    state.update(replacement)
    state.update(right)
    return state.hexdigest().encode()


def build_levels(digests: list[bytes], total: int) -> tuple[list[list[Parent]], bytes]:
    """Parents over a run of neighbouring nodes, lowest level first, and the topmost digest.

    ``total`` is the number of such nodes in the whole part: the last run of a
    large part goes up as many levels as the others.
    """
    levels = []
    while total > 1 and len(levels) < LEVELS:
        parents = [Parent(digests[at:at + CHILDREN]) for at in range(0, len(digests), CHILDREN)]
        digests, total = [p.digest for p in parents], -(-total // CHILDREN)
        levels.append(parents)
    return levels, digests[0]


def _ways_up(levels: list[list[Parent]], place: int) -> Iterator[tuple[Parent, int]]:
    for parents in levels:
        place, slot = divmod(place, CHILDREN)
        yield parents[place], slot


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: each is ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _floor(nodes: DataFrame, keep: Keep) -> DataFrame:
    """``nodes`` gathered in runs of neighbours, with the topmost digest of each run."""

    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["digest"] = [
                build_levels([n["digest"].encode() for n in sorted(nodes, key=lambda n: n["position"])], total)[1].decode()
                for nodes, total in zip(batch["nodes"], batch["total"])]
            yield batch

    gathered = nodes.groupBy("part", F.floor(F.col("position") / CHUNK).alias("chunk")).agg(
        F.first("total").alias("total"),
        F.collect_list(F.struct("position", "digest", "key", "offered")).alias("nodes"))
    return keep(in_small_batches(gathered).mapInPandas(
        top, f"part string, chunk long, total long, nodes array<{NODE}>, digest string"), "floor")


def _grow(nodes: DataFrame, keep: Keep) -> tuple[list[DataFrame], DataFrame]:
    """All floors over ``nodes``, lowest first, and the last digest of each part."""
    floors = [_floor(nodes, keep)]
    while (floors[-1].agg(F.max("total")).first()[0] or 0) > CHUNK:
        # A part that is down to one node keeps it, while larger ones go on.
        floors.append(_floor(floors[-1].select(
            "part", F.col("chunk").alias("position"), F.ceil(F.col("total") / CHUNK).alias("total"), "digest",
            F.lit(None).cast("long").alias("key"), F.lit(None).cast("string").alias("offered")), keep))
    return floors, floors[-1].select("part", "digest")


def _descend(floor: DataFrame, above: DataFrame) -> DataFrame:
    """``part, position, above``: the siblings on the way from every node of ``floor`` to the root."""

    def siblings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, total, nodes, higher in zip(batch["part"], batch["total"], batch["nodes"], batch["above"]):
                nodes = sorted(nodes, key=lambda n: n["position"])
                levels, _ = build_levels([n["digest"].encode() for n in nodes], total)
                ways = []
                for place in range(len(nodes)):
                    sides = [parent.siblings(slot) for parent, slot in _ways_up(levels, place)]
                    ways.append([{"left": a.decode(), "right": b.decode()} for a, b in sides] + list(higher))
                yield pd.DataFrame({"part": part, "position": [n["position"] for n in nodes], "above": ways})

    return floor.join(above.withColumnRenamed("position", "chunk"), ["part", "chunk"]).select(
        "part", "total", "nodes", "above").mapInPandas(siblings, f"part string, position long, above {SIBLINGS}")


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The tree over ``leaves(part, key, digest)``, a stored table of runs of up to 512 leaves.

    Leaves are ordered by ``key`` within their ``part``, parts by their bytes;
    a null part comes first, null keys too.  Leaves with equal keys are all
    kept, ordered by digest.  Each row holds its leaves and the siblings on
    their way to the root, so a leaf is checked with this row alone.  A column
    ``offered`` is stored beside the leaves: another digest of the same row,
    for :func:`check_leaves`.  No leaves give no rows.
    """
    if "offered" not in leaves.columns:
        leaves = leaves.withColumn("offered", F.col("digest"))
    with scratch(leaves.sparkSession) as keep:
        # Parts are marked so that the null one can be joined and still comes first.
        marked = F.coalesce(F.concat(F.lit("="), "part"), F.lit("-"))
        leaves = keep(leaves.select(marked.alias("part"), "key", "digest", "offered"), "leaves")
        floors, subroots = _grow(numbered(leaves, "part", ["key", "digest"], keep), keep)
        parts = keep(numbered(subroots.select(F.lit("").alias("part"), F.col("part").alias("name"), "digest"), "part",
                              ["name"], keep), "parts")
        tops, root = _grow(parts.select("part", "position", "total", "digest", F.lit(None).cast("long").alias("key"),
                                        F.lit(None).cast("string").alias("offered")), keep)
        above = root.select("part", F.lit(0).cast("long").alias("position"), F.array().cast(SIBLINGS).alias("above"))
        for floor in reversed(tops):
            above = _descend(floor, above)
        above = keep(above.join(parts.select("position", "name"), "position").select(
            F.col("name").alias("part"), F.lit(0).cast("long").alias("position"), "above"), "above")
        for floor in reversed(floors[1:]):
            above = keep(_descend(floor, above), "above")
        ends = subroots.select("part", F.col("digest").alias("subroot"), F.lit("").alias("_top")).join(
            root.select(F.col("part").alias("_top"), F.col("digest").alias("root")), "_top").drop("_top")
        return staged(floors[0].join(above.withColumnRenamed("position", "chunk"), ["part", "chunk"]).join(
            ends, "part").select(F.when(F.col("part") != "-", F.substring("part", 2, 1 << 30)).alias("part"),
                                 "subroot", "root", "total", "nodes", "above"), "hash-tree")


def check_leaves(manifest: DataFrame) -> DataFrame:
    """Recompute the root from every leaf's ``offered`` digest and the stored siblings.

    Returns ``key, leaf, subroot, root, proof_sha256, folded_root, verified``;
    ``proof_sha256`` is the hash of all siblings from the leaf up to the root.
    """

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for subroot, root, total, nodes, above in zip(*(batch[c] for c in ("subroot", "root", "total", "nodes",
                                                                               "above"))):
                nodes = sorted(nodes, key=lambda n: n["position"])
                levels, _ = build_levels([n["digest"].encode() for n in nodes], total)
                higher = [(hashlib.sha256(s["left"].encode()), s["right"].encode()) for s in above]
                siblings = "".join(s["left"] + s["right"] for s in above).encode()
                rows = []
                for place, node in enumerate(nodes):
                    digest, proof = node["offered"].encode(), hashlib.sha256()
                    for parent, slot in _ways_up(levels, place):
                        left, right = parent.siblings(slot)
                        proof.update(left + right)
                        digest = resume(parent.states[slot], digest, right)
                    for state, right in higher:
                        digest = resume(state, digest, right)
                    proof.update(siblings)
                    rows.append((node["key"], node["digest"], subroot, root, proof.hexdigest(), digest.decode(),
                                 digest.decode() == root))
                out = pd.DataFrame(rows, columns=["key", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                                                  "verified"])
                yield out.astype({"key": "Int64"})

    return manifest.drop("part").mapInPandas(check, PROOF_SCHEMA)

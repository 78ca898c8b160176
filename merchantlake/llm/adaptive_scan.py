"""Approximate nearest neighbours by an adaptive scan of the dimensions.

Vectors belong to the list of their nearest centre, and a query looks into its
nearest lists.  There, distances are summed over blocks of randomly rotated
columns; after each block a test on the partial distance drops the candidates
that almost surely lie beyond the k-th distance so far.  Inner products become
distances by one more column that gives all rows the same length.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlake.llm.blocked_search import search_blocks, whole_vectors
from merchantlake.llm.staging import staged

# Rotation, centres and the number of lists to look into are fitted on at most this many rows.
SAMPLE_ROWS = 10_000
LISTS = 64
# Share of the true neighbours, on the sample, that lie in the lists looked into.
TARGET_RECALL = 0.98
COLUMN_BLOCK = 16
# Larger keeps more candidates: allowed standard deviations of a partial distance.
CAUTION = 2.5
ROWS_AT_ONCE = 1_024
PAIRS_AT_ONCE = 65_536


@dataclass
class Index:
    rotation: np.ndarray
    centres: np.ndarray
    longest: float
    probes: int

    def turned(self, vectors: np.ndarray, as_rows: bool) -> np.ndarray:
        """Rotated vectors of length 1: rows get the extra column, queries a zero there."""
        if as_rows:
            vectors = vectors / self.longest
            extra = np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1)))
        else:
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            extra = np.zeros(len(vectors))
        return np.column_stack([vectors, extra]) @ self.rotation


def fit_index(sample: np.ndarray, longest: float, k: int, seed: int = 7) -> Index:
    """Random rotation, k-means centres, and the fewest lists that reach the target recall on the sample."""
    chance = np.random.default_rng(seed)
    width = sample.shape[1] + 1
    index = Index(np.linalg.qr(chance.normal(size=(width, width)))[0], np.empty((0, width)), longest, 1)
    rows = index.turned(sample, as_rows=True)
    centres = rows[chance.choice(len(rows), min(LISTS, len(rows)), replace=False)]
    for _ in range(8):
        near = (centres @ rows.T - (centres ** 2).sum(axis=1)[:, None] / 2).argmax(axis=0)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        sizes = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    index.centres = centres
    near = list_scores(centres, rows).argmax(axis=1)
    asked = index.turned(sample[:500], as_rows=False)
    places = (-list_scores(centres, asked)).argsort(axis=1).argsort(axis=1)
    scores = asked @ rows.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :min(k, max(1, len(rows) - 1))]
    needed = np.sort(places[np.arange(len(asked))[:, None], near[best]].ravel())
    index.probes = int(needed[int(np.ceil(TARGET_RECALL * len(needed))) - 1]) + 1
    return index


def list_scores(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Higher for nearer centres."""
    return vectors @ centres.T - (centres ** 2).sum(axis=1) / 2


def inner_products(queries: np.ndarray, q: np.ndarray, vectors: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Products of pairs of vectors, added up in one order, so that equal vectors get equal scores."""
    parts = [slice(start, start + PAIRS_AT_ONCE) for start in range(0, len(q), PAIRS_AT_ONCE)]
    return np.concatenate([np.einsum("ij,ij->i", queries[q[p]], vectors[r[p]]) for p in parts] or [np.empty(0)])


def scan(index: Index, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
         least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and rows, and inner products, of up to ``k`` rows near each query."""
    rows, asked = index.turned(vectors, as_rows=True), index.turned(queries, as_rows=False)
    own_list = list_scores(index.centres, rows).argmax(axis=1)
    places = (-list_scores(index.centres, asked)).argsort(axis=1).argsort(axis=1)
    looked = places < index.probes
    lengths = np.linalg.norm(queries, axis=1)
    width = rows.shape[1]
    # Squared distance of unit vectors from an inner product.
    reach = 2 - 2 * least / (lengths * index.longest)
    best_score = np.full((len(queries), k), -np.inf)
    best_row = np.full((len(queries), k), -1)
    for start in range(0, len(rows), ROWS_AT_ONCE):
        some = slice(start, start + ROWS_AT_ONCE)
        alive = looked[:, own_list[some]] & (ids[some] != query_ids[:, None])
        partial = np.zeros(alive.shape)
        for column in range(0, width, COLUMN_BLOCK):
            block = slice(column, column + COLUMN_BLOCK)
            a, b = asked[:, block], rows[some, block]
            if alive.mean() > 0.1:
                partial += (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
            else:
                q, r = np.nonzero(alive)
                partial[q, r] += ((a[q] - b[r]) ** 2).sum(axis=1)
            seen = min(column + COLUMN_BLOCK, width)
            # A partial distance estimates the whole one the better the more columns it has.
            slack = (1 + CAUTION / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-9
            alive &= partial * (width / seen) <= (reach * slack + 1e-9)[:, None]
        q, r = np.nonzero(alive)
        if len(q) > 0.02 * alive.size and k < alive.shape[1]:
            # A product of whole blocks is quick but differs in the last digits: it only picks the pairs to score.
            rough = np.where(alive, queries @ vectors[some].T, -np.inf)
            reached = np.partition(rough, -k, axis=1)[:, -k] - 1e-9 * lengths * index.longest
            q, r = np.nonzero(alive & (rough >= reached[:, None]))
        exact = inner_products(queries, q, vectors, start + r)
        for number in np.unique(q):
            own = slice(*np.searchsorted(q, [number, number + 1]))
            score = np.concatenate([best_score[number], exact[own]])
            row = np.concatenate([best_row[number], start + r[own]])
            kept = np.lexsort((np.where(row >= 0, ids[row], 0), -score))[:k]
            best_score[number], best_row[number] = score[kept], row[kept]
            if best_row[number, -1] >= 0:
                reach[number] = min(reach[number], 2 - 2 * score[kept][-1] / (lengths[number] * index.longest))
    which, place = np.nonzero(best_row >= 0)
    return which, best_row[which, place], best_score[which, place]


def approximate_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: ``k`` rows of high inner product with each query, highest first.

    Scores are inner products of the original vectors in double precision.  A
    query's own vec_id is no result; equal scores rank by vec_id.  Rows without
    a vec_id, and vectors that are null, empty, zero or hold a null or
    non-finite component, take no part, nor do those of another width than
    most.  A vec_id takes one place at most: repeated rows count once, and
    several vectors under one vec_id, of a query or a row, count with their best
    score.  With no rows left the result is empty.
    """
    rows = whole_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    widths = rows.groupBy(F.size("embedding").alias("width")).agg(
        F.count("*").alias("count"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast(
            "double") * x.cast("double"))).alias("longest"))
    common = widths.orderBy(F.col("count").desc(), "width").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["width"])
    asked = whole_vectors(queries).where(F.exists("embedding", lambda x: x != 0)).where(
        F.size("embedding") == common["width"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").collect()
    index = fit_index(np.array([r["embedding"] for r in sample], dtype=np.float64), float(np.sqrt(common["longest"])), k)

    def searched(some: DataFrame, index: Index) -> DataFrame:
        def search(ids, own, query_ids, queries, least, count):
            return scan(index, ids, own, query_ids, queries, least, count)

        return search_blocks(rows, some, search, k, "double")

    found = staged(searched(asked, index), "near-rows")
    # The nearest lists of a query may hold fewer than k rows: then it looks into all.
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = asked.join(full, "vec_id", "left_anti")
    if short.isEmpty():
        return found
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(
        searched(short, replace(index, probes=len(index.centres))))

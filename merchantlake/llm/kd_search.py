"""Exact top-k search with a KD-tree in every shard.

Trees split at medians and keep the tight box of each node.  A query visits
the node with the highest possible score first and stops when no node can
beat the k-th score, which starts from what other shards have found.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlake.llm.blocked_search import search_blocks, whole_vectors

LEAF_ROWS = 256
SCALE = 1024
_EXACT = 2.0 ** 53


class KdTree:
    """Median splits of the widest side; nodes are in heap order, rows in the order of the leaves."""

    def __init__(self, vectors: np.ndarray):
        self.depth = max(0, int(np.ceil(np.log2(len(vectors) / LEAF_ROWS)))) if len(vectors) > LEAF_ROWS else 0
        self.order = np.arange(len(vectors))
        self.spans = [(0, len(vectors))]
        low, high = [vectors.min(axis=0)], [vectors.max(axis=0)]
        for node in range(2 ** self.depth - 1):
            start, end = self.spans[node]
            middle = (start + end) // 2
            side = int((high[node] - low[node]).argmax())
            own = self.order[start:end]
            self.order[start:end] = own[np.argpartition(vectors[own, side], middle - start)]
            for a, b in ((start, middle), (middle, end)):
                self.spans.append((a, b))
                low.append(vectors[self.order[a:b]].min(axis=0))
                high.append(vectors[self.order[a:b]].max(axis=0))
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product that each query can have in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def best_rows(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` rows of the highest inner product for each query, itself excluded."""
    if np.abs(vectors).max() * np.abs(queries).max() * vectors.shape[1] >= _EXACT:
        vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
    tree = KdTree(vectors)
    vectors, ids = vectors[tree.order], ids[tree.order]
    bounds = tree.bounds(queries)
    first_leaf = 2 ** tree.depth - 1
    which, rows, scores = [], [], []
    for number, query in enumerate(queries):
        bound = bounds[number].tolist()
        best: list[tuple] = []  # (score, -vec_id, position), worst first
        floor = least[number]
        ahead = [(-bound[0], 0)]
        while ahead and -ahead[0][0] >= floor:
            node = heapq.heappop(ahead)[1]
            if node < first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(ahead, (-bound[child], child))
                continue
            start, end = tree.spans[node]
            found = vectors[start:end] @ query
            for position in np.flatnonzero(found >= floor).tolist():
                row = start + position
                if ids[row] == query_ids[number]:
                    continue
                entry = (found[position], -ids[row], row)
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            if len(best) == k:
                floor = max(floor, best[0][0])
        which += [number] * len(best)
        rows += [tree.order[row] for _, _, row in best]
        scores += [int(score) for score, _, _ in best]
    return np.array(which, dtype=int), np.array(rows, dtype=int), np.array(scores, dtype=np.int64)


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest integer inner product.

    Components count as ``floor(1024 * x)``.  A query's own vec_id is no
    result; equal scores rank by vec_id.  Rows without a vec_id, and vectors
    that are null, empty or hold a null or non-finite component, take no part.
    A vec_id takes one place at most: repeated rows count once, and several
    vectors under one vec_id, of a query or a row, count with their best score.
    Scores are exact as long as they fit 64 bits.  Fewer rows than ``k`` give
    fewer results, none give none.
    """
    def scaled(df: DataFrame) -> DataFrame:
        return whole_vectors(df).withColumn(
            "embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")))

    return search_blocks(scaled(vectors), scaled(queries), best_rows, k, "long")

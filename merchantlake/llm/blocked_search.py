"""Search a stated set of query vectors against all rows, block by block.

Rows are dealt evenly to shards and queries to blocks; one task searches one
block in one shard, whatever the data look like.  A first pass over one shard
gives every query a score that its k-th result reaches at least; the other
shards only return what reaches it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
BLOCK_QUERIES = 2_048

# (row ids, row vectors, query ids, query vectors, least scores, k) -> positions of queries and rows, and scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int],
                  tuple[np.ndarray, np.ndarray, np.ndarray]]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that have both, with finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)


def search_blocks(vectors: DataFrame, queries: DataFrame, search: Search, k: int, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows of each query, ties to the smaller vec_id.

    Only vectors with as many components as the query are compared.  Each
    vec_id takes one place at most: repeated rows count once, and of several
    vectors under one vec_id, on either side, the best pair gives the score.
    """
    queries = queries.select("vec_id", "embedding").distinct()
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")).withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    # Blocks begin in different shards.
    begin = F.pmod(F.col("block"), F.lit(shards))
    schema = f"query_id long, vec_id long, score {score_type}"

    def task(rows: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size in {len(q) for q in some["query"]} if len(rows) else ():
            own, asking = rows[rows["embedding"].map(len) == size], some[some["query"].map(len) == size]
            if not len(own):
                continue
            ids, query_ids = own["vec_id"].to_numpy(), asking["query_id"].to_numpy()
            # So many rows have k different ids among them, whichever they are.
            enough = 1 + int(np.sort(np.unique(ids, return_counts=True)[1])[::-1][:k - 1].sum())
            which, row, score = search(ids, np.stack(own["embedding"]).astype(np.float64), query_ids,
                                       np.stack(asking["query"]).astype(np.float64), asking["least"].to_numpy(float), enough)
            found.append(pd.DataFrame({"query_id": query_ids[which], "vec_id": ids[row], "score": score}))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        # All vectors of a query and of a row's vec_id meet in one task.
        best = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return best.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)

    def searched(some: DataFrame) -> DataFrame:
        return sharded.groupBy("block", "shard").cogroup(some.groupBy("block", "shard")).applyInPandas(task, schema)

    first = searched(asked.withColumn("shard", begin.cast("int")).withColumn("least", F.lit(float("-inf"))))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    if shards > 1:
        first = first.persist()
        reached = first.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("least")).where(
            F.col("found") >= k).select("query_id", F.col("least").cast("double"))
        others = asked.join(reached, "query_id", "left").fillna(float("-inf"), ["least"]).withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != begin)
        first = first.unionByName(searched(others))
    return first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

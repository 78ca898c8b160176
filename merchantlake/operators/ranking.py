"""Top-n per group and keyset paging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank_col``.

    ``order`` must be a total order within the group for stable results.  The
    filter on ``row_number`` lets Spark cut each group to ``n`` rows per map
    task before the shuffle, so a hot group is never moved whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def keyset_page(df: DataFrame, sort_cols: Sequence[str], after: Sequence, size: int,
                position_col: str = "position", more_col: str = "has_more",
                tie_cols: Sequence[str] = ()) -> DataFrame:
    """One page of rows strictly after ``after`` in descending ``sort_cols`` order.

    Rows qualify when ``struct(sort_cols) < struct(after)``.  ``tie_cols`` only
    order rows whose sort key is equal, so positions are stable.  The page is a
    top-k (``size + 1`` rows, planned as TakeOrderedAndProject without a global
    sort); the extra row only sets ``has_more``.
    """
    key = F.struct(*[F.col(c) for c in sort_cols])
    types = dict(df.dtypes)
    bound = F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(sort_cols, after)])
    ordering = [F.col(c).desc() for c in list(sort_cols) + list(tie_cols)]
    candidates = df.filter(key < bound).orderBy(*ordering).limit(size + 1)
    ranked = candidates.withColumn(position_col, F.row_number().over(Window.orderBy(*ordering)))
    return (ranked.withColumn(more_col, F.max(F.col(position_col)).over(Window.partitionBy()) > size)
            .filter(F.col(position_col) <= size))

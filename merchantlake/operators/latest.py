"""Latest state per natural key.

Replaces the row-at-a-time "select, then insert or update" merge with one set
operation: rank the versions of each key and keep the first.  Spark plans
``row_number() == 1`` with a partial group limit before the shuffle, so each
map task forwards at most one version per key; a key with a huge number of
versions (a hot order, a group of copies) is reduced map-side and never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
_FILLED = "__filled"
_TIE = "__tie"
_HEAVY = "__heavy"


def filled_count(columns) -> Column:
    """Number of non-null values among ``columns`` (one expression, cheap to build)."""
    terms = [f"CAST(`{c}` IS NOT NULL AS INT)" for c in columns]
    return F.expr(" + ".join(terms) if terms else "0")


def row_hash(columns: Sequence[str]) -> Column:
    """Hash of the values that also tells which of them are null (Spark's own hash skips nulls)."""
    flags = F.expr("concat(" + ", ".join(f"if(`{c}` IS NULL, '0', '1')" for c in columns) + ")")
    return F.xxhash64(flags, *[F.col(c) for c in columns])


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  tie_break: bool = True, heavy: Sequence[str] = (), dealt_by: Sequence[str] = ()) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (descending columns first).

    With ``tie_break`` two different rows that tie on ``order`` resolve the
    same way in every run and every input order: the row with more non-null
    light values wins, then the greater hash of the light values, then the
    greater hash of the ``heavy`` columns present.  Identical rows count once.

    Light columns are all columns of ``df`` except ``heavy``.  A caller that
    always keeps the full light set but only the heavy columns it needs gets
    the same choice as every other caller on the columns they share: rows
    equal on the light set produce equal light output, whichever wins.

    ``dealt_by`` names columns derived from the keys by which the rows already
    lie together, so that they are not shuffled again; they take no part in ties.
    """
    ordering = list(order)
    extra = []
    if tie_break:
        light = [c for c in df.columns if c not in {*heavy, *dealt_by}]
        weighty = [c for c in df.columns if c in set(heavy)]
        extra += [filled_count(light).alias(_FILLED), row_hash(light).alias(_TIE)]
        ordering += [F.col(_FILLED).desc(), F.col(_TIE).desc()]
        if weighty:
            extra.append(row_hash(weighty).alias(_HEAVY))
            ordering.append(F.col(_HEAVY).desc())
    w = Window.partitionBy(*dealt_by, *keys).orderBy(*ordering)
    ranked = df.select("*", *extra).select("*", F.row_number().over(w).alias(_RANK))
    return ranked.filter(F.col(_RANK) == 1).select(*df.columns)

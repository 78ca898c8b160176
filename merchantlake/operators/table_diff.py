"""Find the rows in which two large tables with the same key differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlake.operators.latest import row_hash

# Keys whose rows share a digest.
KEYS_PER_RANGE = 2_000


def differing_rows(stored: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``fresh`` that ``stored`` lacks (``missing``) or holds with other values (``outdated``).

    Both have the same columns and one row per key.  Keys are dealt to ranges
    by a hash, each range gets a digest on either side, and only the rows of
    ranges whose digests differ are shuffled and compared.  Returns the keys,
    ``issue`` and the sorted names of ``changed_columns``.
    """
    keys, values = list(keys), sorted(set(fresh.columns) - set(keys))
    ranges = max(1, stored.count() // KEYS_PER_RANGE)  # ``fresh`` is often costly to derive
    place = F.pmod(F.xxhash64(*keys), F.lit(ranges)).alias("_range")

    def digests(rows: DataFrame, name: str) -> DataFrame:
        digest = row_hash(fresh.columns)
        return rows.groupBy(place).agg(F.struct(
            F.count("*"), F.bit_xor(digest), F.sum(F.pmod(digest, F.lit(1 << 31)))).alias(name))

    changed = digests(fresh, "_fresh").join(digests(stored, "_stored"), "_range", "left").where(
        ~F.col("_fresh").eqNullSafe(F.col("_stored"))).select("_range")

    def suspects(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn("_range", place).join(changed, "_range", "left_semi").select(
            *keys, F.struct(*values).alias(name))

    old, new = F.col("_old"), F.col("_new")
    names = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in values]))
    issue = F.when(old.isNull(), F.lit("missing")).otherwise(F.lit("outdated"))
    return suspects(fresh, "_new").join(suspects(stored, "_old"), keys, "left").select(
        *keys, issue.alias("issue"), F.when(old.isNull(), F.array().cast("array<string>")).otherwise(names)
        .alias("changed_columns")).where("issue = 'missing' OR size(changed_columns) > 0")

"""Locations, inventory levels and the stock reports built on them.

Locations and stock pulls are small per store (they grow with stores and
products, not with order volume), so the known-location filter is a left-semi
join against a size-checked broadcast of the location keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.time import in_window, instant, ts_lit, whole_seconds_between
from merchantlake.operators.latest import latest_by_key
from merchantlake.operators.ranking import top_n_per_group
from merchantlake.operators.sizing import sized_broadcast
from merchantlake.plans.events import event_fulfillments_batch
from merchantlake.plans.oracle_sql import EVENTS_CTE, FULFILLMENTS_CTE, LOCATIONS_CTE
from merchantlake.sources.tables import read_feed

LOCATION_COLUMNS = ["store_id", "gid", "legacy_id", "name", "is_active", "fulfills_online_orders", "ships_inventory",
                    "address1", "city", "province", "country_code", "zip", "last_seen_at"]
LEVEL_COLUMNS = ["store_id", "item_gid", "location_gid", "sku", "variant_gid", "tracked", "available", "on_hand",
                 "committed", "incoming", "last_seen_at"]
BUCKETS = ["available", "on_hand", "committed", "incoming"]


def current_locations(nodes: DataFrame) -> DataFrame:
    """One row per (store_id, gid) from the latest pull; flags default false, address flattened."""
    latest = latest_by_key(nodes, ["store_id", "gid"], [F.col("pulled_at").desc()])
    a = F.col("address")
    return latest.select(
        "store_id", "gid", "legacy_id", "name",
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in ["is_active", "fulfills_online_orders",
                                                              "ships_inventory"]],
        *[a[f].alias(f) for f in ["address1", "city", "province", "country_code", "zip"]],
        F.col("pulled_at").alias("last_seen_at"))


def sync_locations(spark: SparkSession, base: str) -> DataFrame:
    return current_locations(read_feed(spark, base, "location_nodes"))


def bucket(quantities: Column, name: str) -> Column:
    """Quantity of the last list element named ``name``; null when absent or null."""
    return F.try_element_at(F.filter(quantities, lambda q: q["name"] == name), F.lit(-1))["quantity"]


def _known_location_keys(nodes: DataFrame) -> DataFrame:
    return sized_broadcast(nodes.select("store_id", F.col("gid").alias("location_gid")).distinct())


def unknown_location_pulls(pulls: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pull rows naming a location the location pages do not know (dropped from levels)."""
    return pulls.join(_known_location_keys(nodes), ["store_id", "location_gid"], "left_anti")


def current_levels(pulls: DataFrame, nodes: DataFrame) -> DataFrame:
    """One level per (store_id, item_gid, location_gid) from the latest pull at a known location."""
    known = pulls.join(_known_location_keys(nodes), ["store_id", "location_gid"], "left_semi")
    typed = known.select("store_id", "item_gid", "location_gid", "sku", "variant_gid", "tracked", "pulled_at",
                         *[bucket(F.col("quantities"), b).alias(b) for b in BUCKETS])
    filled = sum(F.col(b).isNotNull().cast("int") for b in BUCKETS)
    latest = latest_by_key(typed.withColumn("filled", filled), ["store_id", "item_gid", "location_gid"],
                           [F.col("pulled_at").desc(), F.col("filled").desc(), F.col("available").desc_nulls_last()])
    return latest.withColumnRenamed("pulled_at", "last_seen_at").select(*LEVEL_COLUMNS)


def sync_inventory_levels(spark: SparkSession, base: str) -> DataFrame:
    return current_levels(read_feed(spark, base, "stock_pulls"), read_feed(spark, base, "location_nodes"))


def inventory_items(levels: DataFrame) -> DataFrame:
    """Current inventory items (one per store and item) from the current levels."""
    return latest_by_key(levels.select("store_id", "item_gid", "sku", "variant_gid", "tracked", "last_seen_at"),
                         ["store_id", "item_gid"], [F.col("last_seen_at").desc()])


def low_stock_ranked(spark: SparkSession, base: str, threshold: int = 10, per_store: int = 20) -> DataFrame:
    """Per store, the levels furthest below ``threshold`` (strictly below; null never qualifies)."""
    nodes = read_feed(spark, base, "location_nodes")
    levels = current_levels(read_feed(spark, base, "stock_pulls"), nodes)
    low = levels.filter(F.col("available") < threshold)
    ranked = top_n_per_group(low, ["store_id"], [F.col("available").asc(), F.col("item_gid").asc(),
                                                 F.col("location_gid").asc()], per_store)
    names = sized_broadcast(current_locations(nodes).select("store_id", F.col("gid").alias("location_gid"),
                                                            F.col("name").alias("location_name")))
    return (ranked.join(names, ["store_id", "location_gid"], "left")
            .select("store_id", F.col("rank").cast("int").alias("rank"), "item_gid", "location_gid",
                    "location_name", "sku", "available"))


def filter_levels(spark: SparkSession, base: str, store_ids=None, location_gid: str | None = None,
                  sku: str | None = None) -> DataFrame:
    """Current levels of some stores, a location or a sku; parts left as None are not applied."""
    levels = current_levels(read_feed(spark, base, "stock_pulls"), read_feed(spark, base, "location_nodes"))
    if store_ids is not None:
        levels = levels.filter(F.col("store_id").isin(list(store_ids)))
    for name, value in (("location_gid", location_gid), ("sku", sku)):
        if value is not None:
            levels = levels.filter(F.col(name) == value)
    return levels


def check_inventory(spark: SparkSession, base: str, sku: str | None = None) -> DataFrame:
    """All current levels of one sku across stores and locations.

    Without ``sku`` the report picks the sku with the most current levels
    (ties to the smallest) — computed by Spark as a one-row frame and joined,
    never brought to the driver.
    """
    levels = current_levels(read_feed(spark, base, "stock_pulls"), read_feed(spark, base, "location_nodes"))
    if sku is not None:
        picked = levels.filter(F.col("sku") == F.lit(sku))
    else:
        top = (levels.filter(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("sku").asc()).limit(1).select("sku"))
        picked = levels.join(F.broadcast(top), "sku", "left_semi")  # one row by construction
    return picked.select("store_id", "item_gid", "location_gid", "sku", *BUCKETS)


def location_freshness(spark: SparkSession, base: str, as_of="2027-01-01T00:00:00Z") -> DataFrame:
    """Seconds since each location was last seen, and since its newest current level was pulled."""
    nodes = read_feed(spark, base, "location_nodes")
    locations = current_locations(nodes)
    newest_level = (current_levels(read_feed(spark, base, "stock_pulls"), nodes)
                    .groupBy("store_id", F.col("location_gid").alias("gid"))
                    .agg(F.max("last_seen_at").alias("level_seen_at")))
    at = ts_lit(as_of)
    return (locations.join(newest_level, ["store_id", "gid"], "left")
            .select("store_id", "gid", whole_seconds_between(F.col("last_seen_at"), at).alias("location_age_s"),
                    whole_seconds_between(F.col("level_seen_at"), at).alias("level_age_s")))


def operational_locations(spark: SparkSession, base: str, as_of="2026-12-31T00:00:00Z", days: int = 90) -> DataFrame:
    """A location is operational when it holds stock or shipped fulfillments in the last ``days``."""
    nodes = read_feed(spark, base, "location_nodes")
    locations = current_locations(nodes)
    stock = (current_levels(read_feed(spark, base, "stock_pulls"), nodes)
             .groupBy("store_id", F.col("location_gid").alias("gid"))
             .agg(F.sum("available").cast("bigint").alias("inventory_total")))
    end = instant(as_of)
    shipped = (event_fulfillments_batch(spark, base)
               .filter(in_window(F.col("created_at"), end - dt.timedelta(days=days), end))
               .groupBy("store_id", F.col("location_id").alias("legacy_id"))
               .agg(F.count(F.lit(1)).alias("fulfillments_90d")))
    out = (locations.join(stock, ["store_id", "gid"], "left").join(shipped, ["store_id", "legacy_id"], "left")
           .select("store_id", "gid", "name", F.coalesce("inventory_total", F.lit(0)).cast("bigint")
                   .alias("inventory_total"),
                   F.coalesce("fulfillments_90d", F.lit(0)).cast("bigint").alias("fulfillments_90d")))
    return out.withColumn("operational", (F.col("inventory_total") > 0) | (F.col("fulfillments_90d") > 0))


# Current locations, restated in SQL.
SYNC_LOCATIONS_SQL = f"WITH {LOCATIONS_CTE} SELECT * FROM cur_locations"

# Current inventory levels, restated in SQL.
SYNC_INVENTORY_LEVELS_SQL = f"WITH {LOCATIONS_CTE} SELECT * FROM cur_levels"

# The twenty lowest levels under 10 per store, restated in SQL.
LOW_STOCK_RANKED_SQL = f"""
WITH {LOCATIONS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY available, item_gid, location_gid) AS rank
      FROM cur_levels WHERE available < 10)
SELECT r.store_id, r.rank::INTEGER AS rank, r.item_gid, r.location_gid, l.name AS location_name, r.sku, r.available
FROM r LEFT JOIN cur_locations l ON l.store_id = r.store_id AND l.gid = r.location_gid WHERE r.rank <= 20
"""

# Levels of the sku with the most current levels, restated in SQL.
CHECK_INVENTORY_SQL = f"""
WITH {LOCATIONS_CTE},
top AS (SELECT sku FROM cur_levels WHERE sku IS NOT NULL GROUP BY sku ORDER BY count(*) DESC, sku LIMIT 1)
SELECT store_id, item_gid, location_gid, sku, available, on_hand, committed, incoming
FROM cur_levels WHERE sku = (SELECT sku FROM top)
"""

# Location and level ages at 2027-01-01, restated in SQL.
LOCATION_FRESHNESS_SQL = f"""
WITH {LOCATIONS_CTE},
lv AS (SELECT store_id, location_gid AS gid, max(last_seen_at) AS seen FROM cur_levels GROUP BY 1, 2)
SELECT l.store_id, l.gid,
       trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(l.last_seen_at)) / 1000000)::BIGINT
         AS location_age_s,
       trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(lv.seen)) / 1000000)::BIGINT AS level_age_s
FROM cur_locations l LEFT JOIN lv USING (store_id, gid)
"""


def levels_for_variants(spark: SparkSession, base: str, variants: DataFrame) -> DataFrame:
    """All current levels of a set of variants (``store_id``, ``variant_gid``): a semi-join."""
    levels = current_levels(read_feed(spark, base, "stock_pulls"), read_feed(spark, base, "location_nodes"))
    return levels.join(variants.select("store_id", "variant_gid").distinct(), ["store_id", "variant_gid"],
                       "left_semi")


# Operational locations at 2026-12-31, restated in SQL.
OPERATIONAL_LOCATIONS_SQL = f"""
WITH {LOCATIONS_CTE}, {EVENTS_CTE}, {FULFILLMENTS_CTE},
stock AS (SELECT store_id, location_gid AS gid, sum(available)::BIGINT AS total FROM cur_levels GROUP BY 1, 2),
ship AS (SELECT store_id, location_id AS legacy_id, count(*) AS n FROM cur_fulfillments
         WHERE created_at >= TIMESTAMPTZ '2026-10-02 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-12-31 00:00:00+00'
         GROUP BY 1, 2),
r AS (SELECT l.store_id, l.gid, l.name, coalesce(stock.total, 0) AS inventory_total,
             coalesce(ship.n, 0) AS fulfillments_90d
      FROM cur_locations l LEFT JOIN stock USING (store_id, gid) LEFT JOIN ship USING (store_id, legacy_id))
SELECT *, inventory_total > 0 OR fulfillments_90d > 0 AS operational FROM r
"""

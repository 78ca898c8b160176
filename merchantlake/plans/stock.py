"""What the stock is worth and how long it lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.time import in_window
from merchantlake.plans.catalog import sync_variants
from merchantlake.plans.inventory import sync_inventory_levels, sync_locations
from merchantlake.plans.oracle_sql import CATALOG_CTE, CURRENT_LINES_CTE, CURRENT_ORDERS_CTE, LOCATIONS_CTE
from merchantlake.plans.orders import current_lines_at
from merchantlake.schemas import MONEY

# The sales pace is taken over these 30 days.
PACE_SINCE, PACE_UNTIL, PACE_DAYS = "2026-12-01T00:00:00Z", "2026-12-31T00:00:00Z", 30


def stock_valuation(spark: SparkSession, base: str) -> DataFrame:
    """Levels, units and stock value of every location at current variant prices.

    Should variants share an inventory item, the one with the smallest gid sets
    the price.  Locations without levels show zeros.
    """
    prices = sync_variants(spark, base).groupBy("store_id", F.col("inventory_item_gid").alias("item_gid")).agg(
        F.min_by("price", "gid").alias("price"), F.lit(True).alias("has_variant"))
    value = F.col("on_hand") * F.col("price")
    levels = sync_inventory_levels(spark, base).join(prices, ["store_id", "item_gid"], "left").groupBy(
        "store_id", "location_gid").agg(
        F.count("*").alias("levels"), F.count_if(F.col("available") <= 0).alias("out_of_stock"),
        F.sum("on_hand").alias("on_hand_units"), F.sum("available").alias("available_units"),
        F.sum(value).cast(MONEY).alias("stock_value"), F.count_if(F.col("has_variant").isNull()).alias("unpriced_levels"))
    locations = sync_locations(spark, base).select("store_id", F.col("gid").alias("location_gid"),
                                                   F.col("name").alias("location_name"))
    return locations.join(levels, ["store_id", "location_gid"], "left").select(
        "store_id", "location_gid", "location_name",
        *(F.coalesce(c, F.lit(0)).cast(levels.schema[c].dataType).alias(c) for c in levels.columns[2:]))


def stock_cover(spark: SparkSession, base: str, since=PACE_SINCE, until=PACE_UNTIL, days: int = PACE_DAYS) -> DataFrame:
    """Days that each variant's stock lasts at its sales pace in ``[since, until)``, ``days`` long.

    Stock and sales are summed per variant before they meet, so neither
    multiplies the other.
    """
    stock = sync_inventory_levels(spark, base).groupBy("store_id", F.col("item_gid").alias("inventory_item_gid")).agg(
        F.sum("available").alias("available"))
    lines = current_lines_at(spark, base, ["store_id", "variant_id", "quantity", "processed_at"])
    sold = lines.where(in_window(F.col("processed_at"), since, until)).groupBy(
        "store_id", F.col("variant_id").alias("legacy_id")).agg(F.sum("quantity").alias("units_30d"))
    joined = sync_variants(spark, base).join(stock, ["store_id", "inventory_item_gid"], "left").join(
        sold, ["store_id", "legacy_id"], "left")
    units = F.coalesce("units_30d", F.lit(0).cast("bigint"))
    cover = F.when(units != 0, F.greatest("available", F.lit(0)).cast("double") * days / units)
    return joined.select("store_id", F.col("gid").alias("variant_gid"), "sku", "available", units.alias("units_30d"),
                         F.when(F.col("available").isNotNull(), cover).alias("cover_days"))


# Stock position and value of every location, restated in SQL.
STOCK_VALUATION_SQL = f"""
WITH {LOCATIONS_CTE}, {CATALOG_CTE},
priced AS (SELECT store_id, inventory_item_gid, price FROM (
             SELECT *, row_number() OVER (PARTITION BY store_id, inventory_item_gid ORDER BY gid) AS rn FROM cur_variants)
           WHERE rn = 1 AND inventory_item_gid IS NOT NULL)
SELECT l.store_id, l.gid AS location_gid, l.name AS location_name, count(v.item_gid) AS levels,
       count(*) FILTER (v.available <= 0) AS out_of_stock, coalesce(sum(v.on_hand), 0)::BIGINT AS on_hand_units,
       coalesce(sum(v.available), 0)::BIGINT AS available_units,
       coalesce(sum(v.on_hand * p.price), 0)::DECIMAL(19,4) AS stock_value,
       count(*) FILTER (v.item_gid IS NOT NULL AND p.inventory_item_gid IS NULL) AS unpriced_levels
FROM cur_locations l LEFT JOIN cur_levels v ON v.store_id = l.store_id AND v.location_gid = l.gid
LEFT JOIN priced p ON p.store_id = v.store_id AND p.inventory_item_gid = v.item_gid
GROUP BY 1, 2, 3
"""

# Days of stock per variant, restated in SQL.
STOCK_COVER_SQL = f"""
WITH {LOCATIONS_CTE}, {CATALOG_CTE}, {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE},
stock AS (SELECT store_id, item_gid, sum(available)::BIGINT AS available FROM cur_levels GROUP BY 1, 2),
sold AS (SELECT store_id, variant_id, sum(quantity)::BIGINT AS units FROM cur_lines
         WHERE processed_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND processed_at < TIMESTAMPTZ '2026-12-31 00:00:00+00'
         GROUP BY 1, 2)
SELECT v.store_id, v.gid AS variant_gid, v.sku, s.available, coalesce(u.units, 0) AS units_30d,
       CASE WHEN s.available IS NULL OR coalesce(u.units, 0) = 0 THEN NULL
            ELSE greatest(s.available, 0) * 30.0::DOUBLE / u.units END AS cover_days
FROM cur_variants v LEFT JOIN stock s ON s.store_id = v.store_id AND s.item_gid = v.inventory_item_gid
LEFT JOIN sold u ON u.store_id = v.store_id AND u.variant_id = v.legacy_id
"""

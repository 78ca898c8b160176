"""Product sales: daily series, recent orders, per-order summaries, top products, detail mart.

Sales are computed for all products at once.  The hot-product case (one
product selling far more than any other) is handled by partial aggregation:
every grouping below is combined on the map side before its shuffle, and the
distinct-order count is planned as a two-level aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.money import sum_money
from merchantlake.functions.time import in_window
from merchantlake.operators.ranking import top_n_per_group
from merchantlake.plans import defaults as D
from merchantlake.plans.catalog import chosen_products, current_variants, parse_lines
from merchantlake.plans.inventory import current_levels
from merchantlake.plans.oracle_sql import CATALOG_CTE, CURRENT_LINES_CTE, CURRENT_ORDERS_CTE, LOCATIONS_CTE
from merchantlake.plans.orders import line_facts_at, line_revenue
from merchantlake.schemas import MONEY
from merchantlake.sources.tables import read_feed


def _product_lines(spark: SparkSession, base: str, order_columns=()) -> DataFrame:
    lines = line_facts_at(spark, base, order_columns)
    return lines.filter(F.col("product_id").isNotNull())


def _sales_aggs():
    return [F.sum("quantity").cast("bigint").alias("units"), sum_money(line_revenue()).alias("revenue"),
            F.countDistinct("order_gid").alias("orders")]


def daily_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy("store_id", "product_id", F.to_date("processed_at").alias("day")).agg(*_sales_aggs())


def product_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Per product and UTC day: units, revenue net of line discounts, distinct orders (all statuses)."""
    return daily_sales(_product_lines(spark, base))


def _day_bounds(first_day: str, last_day: str) -> tuple[str, str]:
    end = dt.date.fromisoformat(last_day) + dt.timedelta(days=1)
    return f"{first_day}T00:00:00Z", f"{end}T00:00:00Z"


def zero_fill_daily_sales(spark: SparkSession, base: str, first_day=D.SALES_MONTH_FIRST,
                          last_day=D.SALES_MONTH_LAST) -> DataFrame:
    """Every current product gets a row for every day of the range; days without sales are 0."""
    lo, hi = _day_bounds(first_day, last_day)
    products = chosen_products(parse_lines(read_feed(spark, base, "catalog_lines"))).select(
        "store_id", F.col("legacy_id").alias("product_id"))
    grid = products.select("store_id", "product_id", F.explode(
        F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    sales = daily_sales(_product_lines(spark, base).filter(in_window(F.col("processed_at"), lo, hi)))
    return grid.join(sales, ["store_id", "product_id", "day"], "left").select(
        "store_id", "product_id", "day", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def recent_orders_per_product(spark: SparkSession, base: str, per_product: int = 20) -> DataFrame:
    """For every product, its most recent distinct orders, newest first."""
    lines = _product_lines(spark, base, ["legacy_id"])
    distinct_orders = lines.select("store_id", "product_id", "order_gid", "processed_at", "legacy_id").distinct()
    ranked = top_n_per_group(distinct_orders, ["store_id", "product_id"],
                             [F.col("processed_at").desc(), F.col("legacy_id").desc(), F.col("order_gid").desc()],
                             per_product)
    return ranked.select("store_id", "product_id", F.col("rank").cast("int").alias("rank"), "order_gid",
                         "processed_at")


def recent_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per order and product: units and the sorted distinct non-empty skus."""
    lines = _product_lines(spark, base)
    return lines.groupBy("store_id", "order_gid", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sort_array(F.collect_set(F.when(F.col("sku") != "", F.col("sku")))).alias("skus"))


def top_products_by_revenue(spark: SparkSession, base: str, since=D.HALF_YEAR_SINCE, until=D.HALF_YEAR_UNTIL,
                            per_store: int = 10) -> DataFrame:
    """Per store, the products with the highest line revenue in ``[since, until)``."""
    lines = _product_lines(spark, base).filter(in_window(F.col("processed_at"), since, until))
    totals = lines.groupBy("store_id", "product_id").agg(*_sales_aggs())
    ranked = top_n_per_group(totals, ["store_id"], [F.col("revenue").desc(), F.col("product_id").asc()], per_store)
    return ranked.select("store_id", F.col("rank").cast("int").alias("rank"), "product_id", "revenue", "units",
                         "orders")


def catalog_detail(spark: SparkSession, base: str, first_day=D.SALES_MONTH_FIRST,
                   last_day=D.SALES_MONTH_LAST) -> DataFrame:
    """One row per current product: variants, stock across locations, the month's sales, last order time."""
    parsed = parse_lines(read_feed(spark, base, "catalog_lines"))
    products = chosen_products(parsed).select("store_id", "gid", "legacy_id", "title", "status")
    variants = current_variants(read_feed(spark, base, "catalog_lines"))
    variant_counts = variants.groupBy("store_id", F.col("product_gid").alias("gid")).agg(
        F.count(F.lit(1)).alias("variant_count"))
    items = variants.select("store_id", F.col("product_gid").alias("gid"),
                            F.col("inventory_item_gid").alias("item_gid")).distinct()
    levels = current_levels(read_feed(spark, base, "stock_pulls"), read_feed(spark, base, "location_nodes"))
    stock = (items.join(levels.select("store_id", "item_gid", "location_gid", "available"), ["store_id", "item_gid"])
             .groupBy("store_id", "gid").agg(F.sum("available").cast("bigint").alias("available_total")))
    lo, hi = _day_bounds(first_day, last_day)
    lines = _product_lines(spark, base)
    month = (lines.filter(in_window(F.col("processed_at"), lo, hi))
             .groupBy("store_id", F.col("product_id").alias("legacy_id")).agg(
                 F.sum("quantity").cast("bigint").alias("units_30d"), sum_money(line_revenue()).alias("revenue_30d"),
                 F.countDistinct("order_gid").alias("orders_30d")))
    last = lines.groupBy("store_id", F.col("product_id").alias("legacy_id")).agg(
        F.max("processed_at").alias("last_order_at"))
    out = (products.join(variant_counts, ["store_id", "gid"], "left").join(stock, ["store_id", "gid"], "left")
           .join(month, ["store_id", "legacy_id"], "left").join(last, ["store_id", "legacy_id"], "left"))
    return out.select(
        "store_id", "gid", "title", "status", F.coalesce("variant_count", F.lit(0)).alias("variant_count"),
        "available_total", F.coalesce("units_30d", F.lit(0)).cast("bigint").alias("units_30d"),
        F.coalesce("revenue_30d", F.lit(0)).cast(MONEY).alias("revenue_30d"),
        F.coalesce("orders_30d", F.lit(0)).cast("bigint").alias("orders_30d"), "last_order_at")


_PRODUCT_LINES = "pl AS (SELECT * FROM cur_lines WHERE product_id IS NOT NULL)"
_AGGS = """sum(quantity)::BIGINT AS units, sum(price * quantity - total_discount)::DECIMAL(19,4) AS revenue,
       count(DISTINCT order_gid) AS orders"""

# Daily product sales, restated in SQL.
PRODUCT_DAILY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, {_PRODUCT_LINES}
SELECT store_id, product_id, CAST(processed_at AS DATE) AS day, {_AGGS} FROM pl GROUP BY 1, 2, 3
"""

# The zero-filled June 2026 series per current product, restated in SQL.
ZERO_FILL_DAILY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, {_PRODUCT_LINES}, {CATALOG_CTE},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-06-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
s AS (SELECT store_id, product_id, CAST(processed_at AS DATE) AS day, {_AGGS} FROM pl GROUP BY 1, 2, 3)
SELECT p.store_id, p.legacy_id AS product_id, d.day, coalesce(s.units, 0)::BIGINT AS units,
       coalesce(s.revenue, 0)::DECIMAL(19,4) AS revenue, coalesce(s.orders, 0)::BIGINT AS orders
FROM cur_products p CROSS JOIN days d
LEFT JOIN s ON s.store_id = p.store_id AND s.product_id = p.legacy_id AND s.day = d.day
"""

# The 20 most recent orders per product, restated in SQL.
RECENT_ORDERS_PER_PRODUCT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, {_PRODUCT_LINES},
d AS (SELECT DISTINCT pl.store_id, pl.product_id, pl.order_gid, o.processed_at, o.legacy_id
      FROM pl JOIN cur_orders o ON o.store_id = pl.store_id AND o.gid = pl.order_gid)
SELECT store_id, product_id, rank::INTEGER AS rank, order_gid, processed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY processed_at DESC, legacy_id DESC) AS rank
  FROM d) WHERE rank <= 20
"""

# Units and sorted distinct skus per order and product, restated in SQL.
RECENT_ORDER_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, {_PRODUCT_LINES}
SELECT store_id, order_gid, product_id, sum(quantity)::BIGINT AS units,
       coalesce(list_sort(list_distinct(list(sku) FILTER (WHERE sku IS NOT NULL AND sku <> ''))), []) AS skus
FROM pl GROUP BY 1, 2, 3
"""

# Top ten products by line revenue per store in the default window, restated in SQL.
TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, {_PRODUCT_LINES},
t AS (SELECT store_id, product_id, {_AGGS} FROM pl
      WHERE processed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND processed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      GROUP BY 1, 2)
SELECT store_id, rank::INTEGER AS rank, product_id, revenue, units, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS rank FROM t)
WHERE rank <= 10
"""

# The product detail mart, restated in SQL.
CATALOG_DETAIL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, {_PRODUCT_LINES}, {CATALOG_CTE}, {LOCATIONS_CTE},
vc AS (SELECT store_id, product_gid AS gid, count(*) AS variant_count FROM cur_variants GROUP BY 1, 2),
items AS (SELECT DISTINCT store_id, product_gid AS gid, inventory_item_gid AS item_gid FROM cur_variants),
stock AS (SELECT i.store_id, i.gid, sum(l.available)::BIGINT AS available_total
          FROM items i JOIN cur_levels l ON l.store_id = i.store_id AND l.item_gid = i.item_gid GROUP BY 1, 2),
m AS (SELECT store_id, product_id, {_AGGS} FROM pl
      WHERE processed_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND processed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      GROUP BY 1, 2),
lo AS (SELECT store_id, product_id, max(processed_at) AS last_order_at FROM pl GROUP BY 1, 2)
SELECT p.store_id, p.gid, p.title, p.status, coalesce(vc.variant_count, 0) AS variant_count, stock.available_total,
       coalesce(m.units, 0)::BIGINT AS units_30d, coalesce(m.revenue, 0)::DECIMAL(19,4) AS revenue_30d,
       coalesce(m.orders, 0)::BIGINT AS orders_30d, lo.last_order_at
FROM cur_products p LEFT JOIN vc USING (store_id, gid) LEFT JOIN stock USING (store_id, gid)
LEFT JOIN m ON m.store_id = p.store_id AND m.product_id = p.legacy_id
LEFT JOIN lo ON lo.store_id = p.store_id AND lo.product_id = p.legacy_id
"""

"""Order and product lookups by spec: filters, sku / email / tag matches, keyset pages, histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlake.functions.money import sum_money
from merchantlake.functions.time import instant
from merchantlake.operators.ranking import keyset_page
from merchantlake.plans import defaults as D
from merchantlake.plans.catalog import current_products
from merchantlake.plans.customers import current_customers
from merchantlake.plans.oracle_sql import (CATALOG_CTE, CURRENT_CUSTOMERS_CTE, CURRENT_LINES_CTE, CURRENT_ORDERS_CTE,
                                          CURRENT_REFUNDS_CTE)
from merchantlake.plans.orders import current_orders_at, line_facts_at
from merchantlake.plans.refunds import current_refunds
from merchantlake.sources.tables import read_feed


def filter_orders(spark: SparkSession, base: str, store_ids=(1, 2, 3), since=D.HALF_YEAR_SINCE,
                  until=D.HALF_YEAR_UNTIL, financial_status="paid", fulfillment_statuses=("fulfilled", "unfulfilled"),
                  min_total=100, customer_gid=None, email=None, tag=None, sku=None) -> DataFrame:
    """Current orders matching every part of an order spec; a null value fails its part.

    Parts left as None are not applied.  ``email`` is the order's own, and
    ``sku`` that of any of its lines.
    """
    shown = ["store_id", "gid", "name", "financial_status", "fulfillment_status", "total_price", "processed_at"]
    exact = {name: value for name, value in (("customer_gid", customer_gid), ("email", email)) if value is not None}
    orders = current_orders_at(spark, base, [*shown, *exact, *(["tags"] if tag is not None else [])])
    cond = F.lit(True)
    if store_ids is not None:
        cond = cond & F.col("store_id").isin(list(store_ids))
    if since is not None:
        cond = cond & (F.col("processed_at") >= F.lit(instant(since)))
    if until is not None:
        cond = cond & (F.col("processed_at") < F.lit(instant(until)))
    if financial_status is not None:
        cond = cond & (F.col("financial_status") == financial_status)
    if fulfillment_statuses is not None:
        cond = cond & F.col("fulfillment_status").isin(list(fulfillment_statuses))
    if min_total is not None:
        cond = cond & (F.col("total_price") >= F.lit(min_total))
    for name, value in exact.items():
        cond = cond & (F.col(name) == value)
    if tag is not None:
        cond = cond & F.array_contains("tags", tag)
    found = orders.filter(F.coalesce(cond, F.lit(False))).select(*shown)
    if sku is None:
        return found
    lines = line_facts_at(spark, base).filter(F.col("sku") == sku).select("store_id", F.col("order_gid").alias("gid"))
    return found.join(lines, ["store_id", "gid"], "left_semi").select(*shown)


def orders_with_tag(spark: SparkSession, base: str, tag: str = "vip") -> DataFrame:
    """Current orders whose tags contain ``tag`` exactly."""
    orders = current_orders_at(spark, base,
                            ["store_id", "gid", "tags", "total_price", "processed_at"])
    return orders.filter(F.array_contains("tags", tag)).select(
        "store_id", "gid", F.size(F.filter("tags", lambda t: t != "")).cast("int").alias("tag_count"),
        "total_price", "processed_at")


def most_frequent_sku(lines: DataFrame, store_id: int) -> DataFrame:
    """One-row frame with the most frequent non-null line sku of a store (ties to the smallest)."""
    return (lines.filter((F.col("store_id") == store_id) & F.col("sku").isNotNull())
            .groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("sku").asc()).limit(1).select("sku"))


def orders_with_sku(spark: SparkSession, base: str, sku: str | None = None, sku_store: int = 1) -> DataFrame:
    """Current orders having a line with ``sku``, once each, with all their lines counted.

    A semi-join on the order key (never an inner join with lines), so an
    order with several matching lines appears once.  Without ``sku`` the most
    frequent sku of ``sku_store`` is used, found by Spark and joined as a
    one-row frame.
    """
    lines = line_facts_at(spark, base)
    wanted = (spark.createDataFrame([(sku,)], "sku string") if sku is not None
              else most_frequent_sku(lines, sku_store))
    matching = lines.join(F.broadcast(wanted), "sku")  # one row by construction
    per_order = matching.groupBy("store_id", "order_gid", "sku").agg(F.sum("quantity").cast("bigint")
                                                                    .alias("sku_units"))
    counts = (lines.join(per_order.select("store_id", "order_gid"), ["store_id", "order_gid"], "left_semi")
              .groupBy("store_id", "order_gid").agg(F.count(F.lit(1)).alias("line_count"),
                                                    F.first("processed_at").alias("processed_at")))
    return per_order.join(counts, ["store_id", "order_gid"]).select(
        "store_id", F.col("order_gid").alias("gid"), "sku", "line_count", "sku_units", "processed_at")


def orders_by_email(spark: SparkSession, base: str, email: str = "orders@relay.marketplace.invalid") -> DataFrame:
    """Current orders whose own email, or whose current customer's email, equals ``email`` exactly."""
    orders = current_orders_at(spark, base,
                            ["store_id", "gid", "email", "customer_gid", "total_price", "processed_at"])
    customers = current_customers(read_feed(spark, base, "customer_feed"), ["store_id", "gid", "email"])
    matching_customers = (customers.filter(F.col("email") == email)
                          .select("store_id", F.col("gid").alias("customer_gid"), F.lit(True).alias("by_customer")))
    joined = orders.join(matching_customers, ["store_id", "customer_gid"], "left")
    on_order = F.coalesce(F.col("email") == email, F.lit(False))
    return joined.filter(on_order | F.col("by_customer").isNotNull()).select(
        "store_id", "gid", "email", F.when(on_order, F.lit("order")).otherwise(F.lit("customer")).alias("matched_on"),
        "total_price", "processed_at")


def latest_orders_page(spark: SparkSession, base: str, after=("2026-06-30T00:00:00Z", 0), size: int = 50) -> DataFrame:
    """One keyset page of current orders, newest first by (processed_at, legacy_id), after a key."""
    orders = current_orders_at(spark, base,
                            ["store_id", "gid", "legacy_id", "processed_at", "total_price"])
    page = keyset_page(orders, ["processed_at", "legacy_id"], [instant(after[0]), after[1]], size,
                       tie_cols=["store_id", "gid"])
    return page.select(F.col("position").cast("int").alias("position"), "store_id", "gid", "legacy_id",
                       "processed_at", "total_price", "has_more")


def customer_order_history(spark: SparkSession, base: str) -> DataFrame:
    """Per customer with orders: order count, paid total, first and last order time.

    Orders are aggregated to customer grain before the join with customers.
    """
    orders = current_orders_at(spark, base,
                            ["store_id", "customer_gid", "financial_status", "total_price", "processed_at"])
    per_customer = orders.filter(F.col("customer_gid").isNotNull()).groupBy("store_id", "customer_gid").agg(
        F.count(F.lit(1)).alias("orders"),
        sum_money(F.when(F.col("financial_status") == "paid", F.col("total_price"))).alias("paid_total"),
        F.min("processed_at").alias("first_order_at"), F.max("processed_at").alias("last_order_at"))
    customers = current_customers(read_feed(spark, base, "customer_feed"), ["store_id", "gid"]).withColumnRenamed(
        "gid", "customer_gid")
    return per_customer.join(customers, ["store_id", "customer_gid"], "left_semi")


def order_refunds(spark: SparkSession, base: str) -> DataFrame:
    """Refunds of each current order in refund-time order, with a running refunded total."""
    refunds = current_refunds(read_feed(spark, base, "refund_feed"))
    orders = current_orders_at(spark, base,
                            ["store_id", "gid", "financial_status", "total_price"]).select(
        "store_id", F.col("gid").alias("order_gid"), F.col("financial_status").alias("order_status"),
        F.col("total_price").alias("order_total"))
    joined = refunds.join(orders, ["store_id", "order_gid"])
    w = Window.partitionBy("store_id", "order_gid").orderBy("created_at", "gid")
    return joined.select(
        "store_id", "order_gid", F.row_number().over(w).cast("int").alias("seq"), "gid", "created_at", "amount",
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(19,4)")
        .alias("refunded_to_date"), "order_status", "order_total")


def filter_products(spark: SparkSession, base: str, status: str | None = "active", title_contains: str | None = "linen",
                    tag: str | None = "gift", store_ids=None, handle: str | None = None, vendor: str | None = None,
                    product_type: str | None = None) -> DataFrame:
    """Current products by status, case-insensitive literal title substring, exact tag and exact other parts."""
    products = current_products(read_feed(spark, base, "catalog_lines"))
    cond = F.lit(True)
    if status is not None:
        cond = cond & (F.col("status") == status)
    if title_contains is not None:
        cond = cond & F.lower(F.col("title")).contains(title_contains.lower())
    if tag is not None:
        cond = cond & F.array_contains("tags", tag)
    if store_ids is not None:
        cond = cond & F.col("store_id").isin(list(store_ids))
    for name, value in (("handle", handle), ("vendor", vendor), ("product_type", product_type)):
        if value is not None:
            cond = cond & (F.col(name) == value)
    return products.filter(F.coalesce(cond, F.lit(False))).select("store_id", "gid", "title", "vendor", "tags")


# The default order spec, restated in SQL.
FILTER_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT store_id, gid, name, financial_status, fulfillment_status, total_price, processed_at FROM cur_orders
WHERE store_id IN (1, 2, 3) AND processed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND processed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND financial_status = 'paid'
  AND fulfillment_status IN ('fulfilled', 'unfulfilled') AND total_price >= 100
"""

# Orders tagged 'vip', restated in SQL.
ORDERS_WITH_TAG_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT store_id, gid, len(list_filter(tags, lambda t: t <> ''))::INTEGER AS tag_count, total_price, processed_at
FROM cur_orders WHERE list_contains(tags, 'vip')
"""

# Orders with store 1's most frequent sku, restated in SQL.
ORDERS_WITH_SKU_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE},
top AS (SELECT sku FROM cur_lines WHERE store_id = 1 AND sku IS NOT NULL GROUP BY sku ORDER BY count(*) DESC, sku LIMIT 1)
SELECT store_id, order_gid AS gid, (SELECT sku FROM top) AS sku, count(*) AS line_count,
       sum(quantity) FILTER (WHERE sku = (SELECT sku FROM top))::BIGINT AS sku_units, max(processed_at) AS processed_at
FROM cur_lines GROUP BY store_id, order_gid
HAVING bool_or(sku = (SELECT sku FROM top))
"""

# Orders matching the relay email on the order or its customer, restated in SQL.
ORDERS_BY_EMAIL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_CUSTOMERS_CTE}
SELECT o.store_id, o.gid, o.email,
       CASE WHEN o.email = 'orders@relay.marketplace.invalid' THEN 'order' ELSE 'customer' END AS matched_on,
       o.total_price, o.processed_at
FROM cur_orders o LEFT JOIN cur_customers c ON c.store_id = o.store_id AND c.gid = o.customer_gid
WHERE o.email = 'orders@relay.marketplace.invalid' OR c.email = 'orders@relay.marketplace.invalid'
"""

# One keyset page after (2026-06-30, 0), restated in SQL.
LATEST_ORDERS_PAGE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
q AS (SELECT store_id, gid, legacy_id, processed_at, total_price FROM cur_orders
      WHERE processed_at < TIMESTAMPTZ '2026-06-30 00:00:00+00'
         OR (processed_at = TIMESTAMPTZ '2026-06-30 00:00:00+00' AND legacy_id < 0)),
r AS (SELECT *, row_number() OVER (ORDER BY processed_at DESC, legacy_id DESC, store_id DESC, gid DESC) AS position
      FROM q)
SELECT position::INTEGER AS position, store_id, gid, legacy_id, processed_at, total_price,
       (SELECT count(*) FROM q) > 50 AS has_more
FROM r WHERE position <= 50
"""

# Order history per customer, restated in SQL.
CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_CUSTOMERS_CTE}
SELECT o.store_id, o.customer_gid, count(*) AS orders,
       coalesce(sum(o.total_price) FILTER (WHERE o.financial_status = 'paid'), 0)::DECIMAL(19,4) AS paid_total,
       min(o.processed_at) AS first_order_at, max(o.processed_at) AS last_order_at
FROM cur_orders o JOIN cur_customers c ON c.store_id = o.store_id AND c.gid = o.customer_gid
GROUP BY 1, 2
"""

# Refunds per current order with running totals, restated in SQL.
ORDER_REFUNDS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_REFUNDS_CTE}
SELECT r.store_id, r.order_gid,
       row_number() OVER (PARTITION BY r.store_id, r.order_gid ORDER BY r.created_at, r.gid)::INTEGER AS seq,
       r.gid, r.created_at, r.amount,
       sum(r.amount) OVER (PARTITION BY r.store_id, r.order_gid ORDER BY r.created_at, r.gid
                           ROWS UNBOUNDED PRECEDING)::DECIMAL(19,4) AS refunded_to_date,
       o.financial_status AS order_status, o.total_price AS order_total
FROM cur_refunds r JOIN cur_orders o ON o.store_id = r.store_id AND o.gid = r.order_gid
"""

# Active products with 'linen' in the title and the 'gift' tag, restated in SQL.
FILTER_PRODUCTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT store_id, gid, title, vendor, tags FROM cur_products
WHERE status = 'active' AND contains(lower(title), 'linen') AND list_contains(tags, 'gift')
"""


def orders_by_keys(spark: SparkSession, base: str, keys: DataFrame) -> DataFrame:
    """Current orders for a set of keys (``store_id``, ``gid``): a semi-join, not one lookup per key."""
    return current_orders_at(spark, base).join(keys.select("store_id", "gid").distinct(),
                                                                     ["store_id", "gid"], "left_semi")


def customer_orders(spark: SparkSession, base: str, customer_gid: str | None = None, email: str | None = None,
                    limit: int | None = None) -> DataFrame:
    """Current orders of one customer across stores, newest first, by customer gid or by email.

    By email, an order matches on its own email or on its customer's email.
    ``limit`` keeps only so many; without it all are returned.
    """
    if (customer_gid is None) == (email is None):
        raise ValueError("give exactly one of customer_gid or email")
    if email is not None:
        found = orders_by_email(spark, base, email).select("store_id", "gid")
        picked = orders_by_keys(spark, base, found)
    else:
        picked = current_orders_at(spark, base).filter(F.col("customer_gid") == customer_gid)
    newest_first = picked.orderBy(F.col("processed_at").desc(), F.col("legacy_id").desc())
    return newest_first if limit is None else newest_first.limit(limit)


def merge_top_k(frames: list[DataFrame], sort_cols: list[str], k: int) -> DataFrame:
    """Merge per-source top-k lists into one top-k, newest (greatest) first."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return merged.orderBy(*[F.col(c).desc() for c in sort_cols]).limit(k)

"""Data quality and reconciliation reports over the raw feeds and the merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlake.functions.status import financial_status, order_fulfillment_status
from merchantlake.functions.time import in_window, instant
from merchantlake.operators.sizing import sized_broadcast
from merchantlake.operators.latest import row_hash
from merchantlake.plans.catalog import catalog_rejects, current_products, current_variants, parse_lines
from merchantlake.plans.customers import current_customers
from merchantlake.plans.events import classify, first_deliveries, outcomes, parse_payload
from merchantlake.plans.inventory import unknown_location_pulls
from merchantlake.plans.oracle_sql import (CATALOG_CTE, CURRENT_CUSTOMERS_CTE, CURRENT_LINES_CTE, CURRENT_ORDERS_CTE,
                                          CURRENT_REFUNDS_CTE, EVENTS_CTE, FINANCIAL_DOMAIN)
from merchantlake.plans.orders import current_lines_at, current_orders
from merchantlake.plans.refunds import current_refunds, refund_rejects
from merchantlake.plans.subscriptions import subscription_rejects
from merchantlake.sources.tables import read_feed


def drift_report(spark: SparkSession, base: str, as_of="2026-12-01T00:00:00Z", event_hours: int = 24,
                 bulk_hours: int = 48) -> DataFrame:
    """Per store: order events of the last day against bulk-synced orders of the last two days.

    quiet when both are 0; flagged when events exist and bulk > 4 x events;
    churn when events > 2 x bulk; else healthy.
    """
    end = instant(as_of)
    events = (read_feed(spark, base, "hook_events")
              .filter(F.col("topic").startswith("orders/")
                      & in_window(F.col("received_at"), end - dt.timedelta(hours=event_hours), end))
              .groupBy("store_id").agg(F.count(F.lit(1)).alias("webhook_count")))
    bulk = (read_feed(spark, base, "order_feed")
            .filter(in_window(F.col("ingested_at"), end - dt.timedelta(hours=bulk_hours), end))
            .groupBy("store_id").agg(F.countDistinct("gid").alias("bulk_count")))
    shops = read_feed(spark, base, "shops").select("store_id", "store_key")
    rows = shops.join(events, "store_id", "left").join(bulk, "store_id", "left").select(
        "store_id", "store_key", F.coalesce("webhook_count", F.lit(0)).cast("bigint").alias("webhook_count"),
        F.coalesce("bulk_count", F.lit(0)).cast("bigint").alias("bulk_count"))
    w, b = F.col("webhook_count"), F.col("bulk_count")
    status = (F.when((w == 0) & (b == 0), F.lit("quiet")).when((w > 0) & (b > 4 * w), F.lit("flagged"))
              .when(w > 2 * b, F.lit("churn")).otherwise(F.lit("healthy")))
    return rows.withColumn("status", status)


def domain_check(spark: SparkSession, base: str) -> DataFrame:
    """Raw status values outside the canonical domains, with their feed-row frequency per store."""
    feed = read_feed(spark, base, "order_feed")
    pairs = feed.select("store_id", F.explode(F.array(
        F.struct(F.lit("financial_status").alias("column_name"), F.col("financial_status").alias("raw_value"),
                 financial_status(F.col("financial_status")).alias("mapped")),
        F.struct(F.lit("fulfillment_status").alias("column_name"), F.col("fulfillment_status").alias("raw_value"),
                 order_fulfillment_status(F.col("fulfillment_status")).alias("mapped")))).alias("s"))
    s = F.col("s")
    bad = pairs.filter(s["raw_value"].isNotNull() & (s["raw_value"] != "") & s["mapped"].isNull())
    return bad.groupBy("store_id", s["column_name"].alias("column_name"), s["raw_value"].alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows"))


def stale_versions(spark: SparkSession, base: str) -> DataFrame:
    """Per store: feed rows that arrived after a newer version of the same order.

    A row is stale when some row of its order has a greater updated_at and a
    smaller ingested_at.  Rows are first reduced to distinct rows by a 96-bit
    fingerprint of all columns.  The check is a prefix maximum of updated_at
    in ingest order: computed inside (order, ingest day) buckets, and only one
    summary row per bucket crosses buckets, so an order with a huge number of
    versions is still spread over tasks.
    """
    feed = read_feed(spark, base, "order_feed")
    fp = F.struct(row_hash(feed.columns).alias("a"), F.hash(*feed.columns).alias("b"))
    rows = feed.select("store_id", "gid", F.unix_micros("updated_at").alias("upd"),
                       F.unix_micros("ingested_at").alias("ing"), fp.alias("fp")).distinct()
    rows = rows.withColumn("bucket", F.floor(F.col("ing") / F.lit(86_400_000_000)))
    key = ["store_id", "gid"]
    # Within a bucket: greatest updated_at among rows ingested strictly earlier.
    inside = Window.partitionBy(*key, "bucket").orderBy("ing").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("prev_in_bucket", F.max("upd").over(inside))
    summary = rows.groupBy(*key, "bucket").agg(F.max("upd").alias("bucket_max"))
    earlier = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("prev_buckets", F.max("bucket_max").over(earlier))
    rows = rows.join(summary.select(*key, "bucket", "prev_buckets"), key + ["bucket"])
    newer_before = F.greatest(F.col("prev_in_bucket"), F.col("prev_buckets"))
    rows = rows.withColumn("stale", F.coalesce(newer_before > F.col("upd"), F.lit(False)))
    return rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("stale"), F.lit(1))).alias("stale_rows"),
        F.countDistinct(F.when(F.col("stale"), F.col("gid"))).alias("orders_affected"))


def link_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per store: current order lines resolving to a known variant and to a known product."""
    lines = current_lines_at(spark, base, ["store_id", "variant_id", "product_id"])
    catalog = read_feed(spark, base, "catalog_lines")
    variants = sized_broadcast(current_variants(catalog).select(
        "store_id", F.col("legacy_id").alias("variant_id"), F.lit(True).alias("known_variant")).distinct())
    products = sized_broadcast(current_products(catalog).select(
        "store_id", F.col("legacy_id").alias("product_id"), F.lit(True).alias("known_product")).distinct())
    joined = lines.join(variants, ["store_id", "variant_id"], "left").join(products, ["store_id", "product_id"],
                                                                           "left")
    out = joined.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines_total"), F.count("known_variant").alias("with_variant"),
        F.count("known_product").alias("with_product"))
    return out.withColumn("variant_pct", (F.lit(100.0) * F.col("with_variant") / F.col("lines_total"))
                          .cast("double"))


def _resource_counts(resource: str, source: DataFrame, merged: DataFrame) -> DataFrame:
    src = source.groupBy("store_id").agg(F.count(F.lit(1)).alias("source_rows"),
                                         F.countDistinct("gid").alias("distinct_keys"))
    out = merged.groupBy("store_id").agg(F.count(F.lit(1)).alias("merged_rows"))
    return src.join(out, "store_id", "left").select(
        "store_id", F.lit(resource).alias("resource"), "source_rows", "distinct_keys",
        F.coalesce("merged_rows", F.lit(0)).cast("bigint").alias("merged_rows"))


def reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per store and resource: feed rows and distinct keys against rows the merges produced."""
    orders = read_feed(spark, base, "order_feed")
    customers = read_feed(spark, base, "customer_feed")
    refunds = read_feed(spark, base, "refund_feed")
    catalog = read_feed(spark, base, "catalog_lines")
    parsed = parse_lines(catalog)
    roots = parsed.filter(F.col("is_object") & F.col("j.id").isNotNull() & F.col("j.__parentId").isNull()).select(
        "store_id", F.col("j.id").alias("gid"))
    parts = [
        _resource_counts("orders", orders, current_orders(orders, ["store_id", "gid"])),
        _resource_counts("customers", customers, current_customers(customers, ["store_id", "gid"])),
        _resource_counts("refunds", refunds, current_refunds(refunds)),
        _resource_counts("products", roots, current_products(catalog)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("rejected_keys", F.col("distinct_keys") - F.col("merged_rows"))


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected raw rows per source table and reason (nothing vanishes silently)."""
    catalog = catalog_rejects(read_feed(spark, base, "catalog_lines")).select(
        F.lit("catalog_lines").alias("source_table"), "reason")
    refunds = refund_rejects(read_feed(spark, base, "refund_feed")).select(
        F.lit("refund_feed").alias("source_table"), "reason")
    subs = subscription_rejects(read_feed(spark, base, "subscription_records")).select(
        F.lit("subscription_records").alias("source_table"), "reason")
    stock = unknown_location_pulls(read_feed(spark, base, "stock_pulls"),
                                   read_feed(spark, base, "location_nodes")).select(
        F.lit("stock_pulls").alias("source_table"), F.lit("unknown_location").alias("reason"))
    classified = parse_payload(classify(read_feed(spark, base, "hook_events"), read_feed(spark, base, "shops")))
    refused = classified.filter(~F.col("accepted")).select(F.lit("hook_events").alias("source_table"), "reason")
    failed = (outcomes(classified, first_deliveries(classified.filter(F.col("accepted"))))
              .filter(F.col("outcome") == "failed")
              .select(F.lit("hook_events").alias("source_table"), F.lit("bad_payload").alias("reason")))
    everything = catalog.unionByName(refunds).unionByName(subs).unionByName(stock).unionByName(refused) \
        .unionByName(failed)
    return everything.groupBy("source_table", "reason").agg(F.count(F.lit(1)).alias("rows"))


# Event channel health at 2026-12-01, restated in SQL.
DRIFT_REPORT_SQL = """
WITH w AS (SELECT store_id, count(*) AS n FROM hook_events WHERE topic LIKE 'orders/%'
             AND received_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00' AND received_at < TIMESTAMPTZ '2026-12-01 00:00:00+00'
           GROUP BY 1),
b AS (SELECT store_id, count(DISTINCT gid) AS n FROM order_feed
      WHERE ingested_at >= TIMESTAMPTZ '2026-11-29 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2026-12-01 00:00:00+00'
      GROUP BY 1),
r AS (SELECT s.store_id, s.store_key, coalesce(w.n, 0) AS webhook_count, coalesce(b.n, 0) AS bulk_count
      FROM shops s LEFT JOIN w USING (store_id) LEFT JOIN b USING (store_id))
SELECT *, CASE WHEN webhook_count = 0 AND bulk_count = 0 THEN 'quiet'
               WHEN webhook_count > 0 AND bulk_count > 4 * webhook_count THEN 'flagged'
               WHEN webhook_count > 2 * bulk_count THEN 'churn' ELSE 'healthy' END AS status
FROM r
"""

# Raw statuses outside the domains, restated in SQL.
DOMAIN_CHECK_SQL = f"""
WITH v AS (
  SELECT store_id, 'financial_status' AS column_name, financial_status AS raw_value,
         lower(financial_status) IN {FINANCIAL_DOMAIN} AS known FROM order_feed
  UNION ALL
  SELECT store_id, 'fulfillment_status', fulfillment_status,
         fulfillment_status IN ('FULFILLED','PARTIALLY_FULFILLED','IN_PROGRESS','RESTOCKED','UNFULFILLED','ON_HOLD',
                                'OPEN','PENDING_FULFILLMENT','SCHEDULED') FROM order_feed)
SELECT store_id, column_name, raw_value, count(*) AS rows FROM v
WHERE raw_value IS NOT NULL AND raw_value <> '' AND NOT known GROUP BY 1, 2, 3
"""

# Rows a last-arrival merge would apply wrongly, restated in SQL.
STALE_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_feed),
s AS (SELECT a.store_id, a.gid, a.updated_at, a.ingested_at,
             EXISTS (SELECT 1 FROM d b WHERE b.store_id = a.store_id AND b.gid = a.gid
                     AND b.updated_at > a.updated_at AND b.ingested_at < a.ingested_at) AS stale
      FROM d a)
SELECT store_id, count(*) AS rows, count(*) FILTER (WHERE stale) AS stale_rows,
       count(DISTINCT gid) FILTER (WHERE stale) AS orders_affected
FROM s GROUP BY 1
"""

# Line link coverage per store, restated in SQL.
LINK_COVERAGE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, {CATALOG_CTE},
v AS (SELECT DISTINCT store_id, legacy_id FROM cur_variants),
p AS (SELECT DISTINCT store_id, legacy_id FROM cur_products),
x AS (SELECT l.store_id, v.legacy_id IS NOT NULL AS hv, p.legacy_id IS NOT NULL AS hp FROM cur_lines l
      LEFT JOIN v ON v.store_id = l.store_id AND v.legacy_id = l.variant_id
      LEFT JOIN p ON p.store_id = l.store_id AND p.legacy_id = l.product_id)
SELECT store_id, count(*) AS lines_total, count(*) FILTER (WHERE hv) AS with_variant,
       count(*) FILTER (WHERE hp) AS with_product, 100.0 * count(*) FILTER (WHERE hv) / count(*) AS variant_pct
FROM x GROUP BY 1
"""

# Feed rows against merged rows per store and resource, restated in SQL.
RECONCILE_COUNTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_CUSTOMERS_CTE}, {CURRENT_REFUNDS_CTE}, {CATALOG_CTE},
src AS (
  SELECT store_id, 'orders' AS resource, count(*) AS source_rows, count(DISTINCT gid) AS distinct_keys FROM order_feed GROUP BY 1
  UNION ALL SELECT store_id, 'customers', count(*), count(DISTINCT gid) FROM customer_feed GROUP BY 1
  UNION ALL SELECT store_id, 'refunds', count(*), count(DISTINCT gid) FROM refund_feed GROUP BY 1
  UNION ALL SELECT store_id, 'products', count(*), count(DISTINCT gid) FROM cat_roots GROUP BY 1),
mrg AS (
  SELECT store_id, 'orders' AS resource, count(*) AS merged_rows FROM cur_orders GROUP BY 1
  UNION ALL SELECT store_id, 'customers', count(*) FROM cur_customers GROUP BY 1
  UNION ALL SELECT store_id, 'refunds', count(*) FROM cur_refunds GROUP BY 1
  UNION ALL SELECT store_id, 'products', count(*) FROM cur_products GROUP BY 1)
SELECT s.store_id, s.resource, s.source_rows, s.distinct_keys, coalesce(m.merged_rows, 0) AS merged_rows,
       s.distinct_keys - coalesce(m.merged_rows, 0) AS rejected_keys
FROM src s LEFT JOIN mrg m USING (store_id, resource)
"""


# Rejected raw rows per source table and reason, restated in SQL.
FEED_REJECTS_SQL = f"""
WITH {CATALOG_CTE}, {EVENTS_CTE},
cat AS (
  SELECT 'catalog_lines' AS source_table, CASE WHEN NOT is_object THEN 'not_json' ELSE 'no_id' END AS reason
  FROM cat_parsed WHERE NOT is_object OR TRY_CAST(line AS JSON)->>'id' IS NULL
  UNION ALL
  SELECT 'catalog_lines', CASE WHEN parent_known IS NULL THEN 'orphan_child' ELSE 'unknown_child_type' END
  FROM cat_children WHERE parent_known IS NULL OR coalesce(split_part(id, '/', 4), '') <> 'ProductVariant'
),
other AS (
  SELECT 'refund_feed' AS source_table, 'no_legacy_id' AS reason FROM refund_feed WHERE legacy_id IS NULL
  UNION ALL
  SELECT 'subscription_records', 'bad_time' FROM subscription_records
  WHERE NOT coalesce(regexp_full_match(created, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                     AND TRY_CAST(created || '+00' AS TIMESTAMPTZ) IS NOT NULL, false)
     OR NOT coalesce(regexp_full_match(updated, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                     AND TRY_CAST(updated || '+00' AS TIMESTAMPTZ) IS NOT NULL, false)
  UNION ALL
  SELECT 'stock_pulls', 'unknown_location' FROM stock_pulls p
  WHERE NOT EXISTS (SELECT 1 FROM location_nodes l WHERE l.store_id = p.store_id AND l.gid = p.location_gid)
  UNION ALL
  SELECT 'hook_events', reason FROM ev_class WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'hook_events', 'bad_payload' FROM ev_out WHERE outcome = 'failed'
)
SELECT source_table, reason, count(*) AS rows FROM (SELECT * FROM cat UNION ALL SELECT * FROM other) GROUP BY 1, 2
"""

"""Round trips and counting identities over the sample feeds."""

import datetime as dt

from pyspark.sql import functions as F

from merchantlake.plans import catalog, revenue, sales
from merchantlake.sources.tables import read_feed


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_catalog_lines_round_trip(spark, sf):
    products = catalog.sync_products(spark, sf)
    variants = catalog.sync_variants(spark, sf)
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
    roots = products.select("store_id", "gid", F.to_json(F.struct(
        F.col("gid").alias("id"), F.col("legacy_id").cast("string").alias("legacyResourceId"), "title", "handle",
        F.upper("status").alias("status"), "vendor", F.col("product_type").alias("productType"), "tags",
        F.date_format("created_at", iso).alias("createdAt"), F.date_format("updated_at", iso).alias("updatedAt")))
        .alias("line"))
    children = variants.select("store_id", F.col("product_gid").alias("gid"), F.to_json(F.struct(
        F.col("gid").alias("id"), F.col("product_gid").alias("__parentId"), "sku", "barcode", "position", "title",
        F.col("price").cast("string").alias("price"), F.col("compare_at_price").cast("string").alias("compareAtPrice"),
        F.struct(F.col("inventory_item_gid").alias("id")).alias("inventoryItem"))).alias("line"))
    lines = roots.unionByName(children).select(
        F.lit("round-trip").alias("export_id"), "store_id",
        F.monotonically_increasing_id().alias("line_no"), "line")
    assert _rows(catalog.current_products(lines)) == _rows(products)
    assert _rows(catalog.current_variants(lines)) == _rows(variants)
    assert catalog.catalog_rejects(lines).count() == 0


def test_comparison_counts_every_order_in_the_window_once(spark, sf):
    compared = revenue.compare_stores(spark, sf).agg(F.sum("order_count")).first()[0]
    by_status = revenue.count_by_status(spark, sf).agg(F.sum("order_count")).first()[0]
    orders = read_feed(spark, sf, "order_feed")
    latest = orders.groupBy("store_id", "gid").agg(
        F.max(F.struct("updated_at", "ingested_at", "processed_at", "created_at", "financial_status")).alias("v"))
    active = read_feed(spark, sf, "shops").filter("active").select("store_id")
    in_window = latest.join(active, "store_id").select(
        F.coalesce("v.processed_at", "v.created_at").alias("t"), F.lower("v.financial_status").alias("s")).filter(
        (F.col("t") >= F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)))
        & (F.col("t") < F.lit(dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))))
    assert compared == in_window.count()
    assert by_status <= in_window.count() + latest.count()


def test_zero_fill_has_a_row_per_product_and_day(spark, sf):
    filled = sales.zero_fill_daily_sales(spark, sf)
    assert filled.count() == catalog.sync_products(spark, sf).count() * 30
    sold = sales.product_daily_sales(spark, sf).filter(F.col("day").between("2026-06-01", "2026-06-30"))
    known = catalog.sync_products(spark, sf).select("store_id", F.col("legacy_id").alias("product_id"))
    assert filled.filter("orders > 0").count() == sold.join(known, ["store_id", "product_id"], "left_semi").count()


def test_subscription_filter_parts_combine(spark, sf):
    from merchantlake.plans import subscriptions

    everything = subscriptions.sync_subscriptions(spark, sf)
    some = everything.filter(F.col("customer_gid").isNotNull()).first()
    got = subscriptions.filter_subscriptions(spark, sf, store_ids=[some["store_id"]], customer_gid=some["customer_gid"],
                                             status=some["status"])
    want = everything.filter((F.col("store_id") == some["store_id"]) & (F.col("customer_gid") == some["customer_gid"])
                             & (F.col("status") == some["status"]))
    assert _rows(got) == _rows(want) and len(_rows(got)) >= 1
    assert subscriptions.filter_subscriptions(spark, sf).count() == everything.count()

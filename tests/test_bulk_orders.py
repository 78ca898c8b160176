"""Bulk order export lines: an exact round trip from the flat order feed, and rejects."""

from pyspark.sql import functions as F

from merchantlake.plans.bulk_orders import export_rejects, orders_from_export
from merchantlake.plans.orders import current_lines, current_orders
from merchantlake.sources.tables import read_feed

ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _bag(col):
    return F.struct(F.struct(col.cast("string").alias("amount")).alias("shopMoney"))


def _to_export_lines(feed):
    """The flat feed written out as bulk export lines (one export per feed row)."""
    rows = feed.withColumn("export_id", F.monotonically_increasing_id().cast("string"))

    def ts(c):
        return F.date_format(c, ISO)

    a = F.col("shipping_address")
    root = rows.select("export_id", "store_id", F.lit(0).cast("bigint").alias("line_no"), "ingested_at", F.to_json(
        F.struct(F.col("gid").alias("id"), F.col("legacy_id").cast("string").alias("legacyResourceId"), "name",
                 "email", ts("processed_at").alias("processedAt"), ts("created_at").alias("createdAt"),
                 ts("updated_at").alias("updatedAt"), ts("cancelled_at").alias("cancelledAt"),
                 ts("closed_at").alias("closedAt"), F.col("currency_code").alias("currencyCode"),
                 F.col("presentment_currency_code").alias("presentmentCurrencyCode"),
                 F.col("source_name").alias("sourceName"), F.col("financial_status").alias("displayFinancialStatus"),
                 F.col("fulfillment_status").alias("displayFulfillmentStatus"),
                 _bag(F.col("subtotal_price")).alias("subtotalPriceSet"),
                 F.struct(F.struct(F.col("total_price").cast("string").alias("amount")).alias("shopMoney"),
                          F.struct(F.col("presentment_total_price").cast("string").alias("amount"))
                          .alias("presentmentMoney")).alias("totalPriceSet"),
                 _bag(F.col("total_tax")).alias("totalTaxSet"), _bag(F.col("total_discounts")).alias("totalDiscountsSet"),
                 _bag(F.col("total_shipping")).alias("totalShippingPriceSet"),
                 F.struct(F.col("customer_gid").alias("id")).alias("customer"), "tags", "note",
                 F.when(a.isNotNull(), F.struct(a["name"].alias("name"), a["first_name"].alias("firstName"),
                                                a["last_name"].alias("lastName"), a["address1"].alias("address1"),
                                                a["city"].alias("city"), a["province"].alias("province"),
                                                a["country_code"].alias("country"), a["zip"].alias("zip"),
                                                a["latitude"].cast("string").alias("latitude"),
                                                a["longitude"].cast("string").alias("longitude")))
                 .alias("shippingAddress"))).alias("line"))
    items = rows.select("export_id", "store_id", "ingested_at", "gid", F.posexplode("line_items").alias("pos", "li"))
    li = F.col("li")
    child = items.select("export_id", "store_id", (F.col("pos") + 1).cast("bigint").alias("line_no"), "ingested_at",
                         F.to_json(F.struct(
                             F.coalesce(li["gid"], F.concat(F.lit("gid://shop/LineItem/x"), F.col("pos")))
                             .alias("id"), F.col("gid").alias("__parentId"), li["title"].alias("title"),
                             li["sku"].alias("sku"), li["vendor"].alias("vendor"), li["quantity"].alias("quantity"),
                             F.struct(li["variant_gid"].alias("id")).alias("variant"),
                             F.struct(li["product_gid"].alias("id")).alias("product"),
                             _bag(li["price"]).alias("originalUnitPriceSet"),
                             _bag(li["total_discount"]).alias("totalDiscountSet"),
                             F.transform(li["discount_allocations"], lambda x: F.struct(_bag(x).alias(
                                 "allocatedAmountSet"))).alias("discountAllocations"),
                             li["fulfillment_status"].alias("fulfillmentStatus"),
                             li["requires_shipping"].alias("requiresShipping"), li["taxable"].alias("taxable")))
                         .alias("line"))
    return root.unionByName(child)


def test_export_lines_round_trip_to_the_same_current_orders(spark, odd):
    feed = read_feed(spark, odd, "order_feed").filter(F.forall("line_items", lambda li: li["gid"].isNotNull()))
    back = orders_from_export(_to_export_lines(feed))
    cols = ["store_id", "gid", "legacy_id", "name", "order_number", "email", "customer_gid", "financial_status",
            "fulfillment_status", "currency_code", "subtotal_price", "total_price", "total_tax", "total_discounts",
            "total_shipping", "source_name", "processed_at", "created_at", "updated_at", "cancelled_at", "closed_at"]
    want = sorted(map(tuple, current_orders(feed, cols).collect()), key=str)
    got = sorted(map(tuple, current_orders(back, cols).collect()), key=str)
    assert got == want
    lines_back = sorted(map(tuple, current_lines(back).collect()), key=str)
    assert lines_back == sorted(map(tuple, current_lines(feed).collect()), key=str)
    assert export_rejects(_to_export_lines(feed)).count() == 0


def test_export_rejects(spark):
    # Lines made up for the test.
    lines = spark.createDataFrame([
        ("e", 1, 1, '{"id": "gid://shop/Order/1", "name": "#1"}'),
        ("e", 1, 2, '{"id": "gid://shop/LineItem/5", "__parentId": "gid://shop/Order/1", "quantity": 2}'),
        ("e", 1, 3, '{"id": "gid://shop/LineItem/6", "__parentId": "gid://shop/Order/9"}'),
        ("e", 1, 4, '{"id": "gid://shop/Refund/7", "__parentId": "gid://shop/Order/1"}'),
        ("e", 1, 5, '{"id": "gid://shop/Order/2", '),
        ("e", 1, 6, '{"name": "#3"}'),
        ("e", 1, 7, '  '),
    ], "export_id string, store_id long, line_no long, line string")
    reasons = sorted((r["line_no"], r["reason"]) for r in export_rejects(lines).collect())
    assert reasons == [(3, "orphan_child"), (4, "unknown_child_type"), (5, "not_json"), (6, "no_id")]
    (order,) = orders_from_export(lines).collect()
    assert order["gid"] == "gid://shop/Order/1" and [li["quantity"] for li in order["line_items"]] == [2]

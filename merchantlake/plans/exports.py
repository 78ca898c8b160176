"""Denormalized and nested order exports, JSON documents and masked contact views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlake.functions.ids import gid_numeric_id
from merchantlake.functions.money import zero_if_null
from merchantlake.functions.privacy import mask_email, mask_phone
from merchantlake.functions.time import in_window, iso_instant_text
from merchantlake.plans import defaults as D
from merchantlake.plans.customers import current_customers
from merchantlake.plans.events import event_fulfillments_batch
from merchantlake.plans.oracle_sql import CURRENT_CUSTOMERS_CTE, CURRENT_LINES_CTE, CURRENT_ORDERS_CTE
from merchantlake.plans.orders import (allocations_total, current_orders_at, line_quantity, order_fields,
                                       order_versions_at)
from merchantlake.plans.refunds import current_refunds
from merchantlake.schemas import MONEY
from merchantlake.sources.tables import read_feed, write_table

# Orders on one page of the export.
PAGE_ORDERS = 200
EXPORT_COLUMNS = ["store_id", "order_gid", "order_name", "processed_at", "financial_status", "currency_code",
                  "total_price", "customer_email", "ship_city", "ship_country_code", "line_position", "sku",
                  "product_id", "quantity", "price", "total_discount", "line_extended"]


def order_line_export(spark: SparkSession, base: str, since=D.HALF_YEAR_SINCE, until=D.HALF_YEAR_UNTIL) -> DataFrame:
    """One row per line of each current order in ``[since, until)``; orders without lines kept once.

    Lines, address and header come from the same chosen order version, so the
    only join is the customer lookup for the email.
    """
    wanted = ["name", "financial_status", "currency_code", "total_price", "email", "customer_gid",
              "shipping_address", "line_items", "processed_at"]
    fields = order_fields()
    raw = {dep for name in wanted for dep in fields[name][1]}
    versions = order_versions_at(spark, base, raw)
    processed = fields["processed_at"][0]()
    headers = versions.filter(in_window(processed, since, until)).select(
        "store_id", F.col("gid").alias("order_gid"), F.col("name").alias("order_name"), processed.alias("processed_at"),
        fields["financial_status"][0]().alias("financial_status"),
        fields["currency_code"][0]().alias("currency_code"), "total_price", F.col("email").alias("order_email"),
        "customer_gid", F.col("shipping_address.city").alias("ship_city"),
        F.col("shipping_address.country_code").alias("ship_country_code"), "line_items")
    customers = current_customers(read_feed(spark, base, "customer_feed"), ["store_id", "gid", "email"]).select(
        "store_id", F.col("gid").alias("customer_gid"), F.col("email").alias("customer_feed_email"))
    # Join at order grain (one customer row per order), then flatten the lines.
    joined = headers.join(customers, ["store_id", "customer_gid"], "left").select(
        "*", F.posexplode_outer("line_items").alias("pos", "li")).drop("line_items")
    li = F.col("li")
    quantity = F.when(li.isNotNull(), line_quantity(li["quantity"]))
    discount = F.when(li.isNotNull(), (zero_if_null(li["total_discount"])
                                       + allocations_total("li.discount_allocations")).cast(MONEY))
    return joined.select(
        "store_id", "order_gid", "order_name", "processed_at", "financial_status", "currency_code", "total_price",
        F.coalesce(F.nullif(F.col("customer_feed_email"), F.lit("")), F.col("order_email")).alias("customer_email"),
        "ship_city", "ship_country_code", (F.col("pos") + 1).cast("int").alias("line_position"),
        li["sku"].alias("sku"), gid_numeric_id(li["product_gid"]).alias("product_id"), quantity.alias("quantity"),
        li["price"].alias("price"), discount.alias("total_discount"),
        (li["price"] * quantity - discount).cast(MONEY).alias("line_extended"))


def order_export_pages(spark: SparkSession, base: str, since=D.HALF_YEAR_SINCE, until=D.HALF_YEAR_UNTIL,
                       page_orders: int = PAGE_ORDERS) -> DataFrame:
    """Pages of whole orders of the line export, newest first, with the key that continues after each.

    Orders are numbered within their hour and hours by the orders after them,
    so only the short list of hours is ever ordered as a whole.
    """
    processed = order_fields()["processed_at"][0]()
    orders = order_versions_at(spark, base, ["legacy_id", "line_items", "processed_at", "created_at"]).select(
        F.struct(processed.alias("processed_at"), "legacy_id", "store_id", "gid").alias("key"),
        F.greatest(F.coalesce(F.size("line_items"), F.lit(0)), F.lit(1)).alias("rows"),
        F.date_trunc("hour", processed).alias("hour")).where(in_window(F.col("key.processed_at"), since, until))
    everything = Window.partitionBy()
    hours = orders.groupBy("hour").agg(F.count("*").alias("in_hour"))
    hours = hours.select("hour", F.sum("in_hour").over(everything).alias("all_orders"), (F.sum("in_hour").over(
        everything.orderBy(F.desc("hour"))) - F.col("in_hour")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("key")))
    pages = orders.join(hours, "hour").withColumn("page", F.ceil(place / page_orders)).groupBy("page").agg(
        F.count("*").alias("orders_in_page"), F.sum("rows").alias("rows_in_page"), F.min("key").alias("key"),
        F.max("all_orders").alias("all_orders"))
    more = F.col("page") * page_orders < F.col("all_orders")
    return pages.select("page", "orders_in_page", "rows_in_page", *(
        F.when(more, F.col(f"key.{c}")).alias(f"next_{c}") for c in ["processed_at", "legacy_id", "store_id", "gid"]))


def write_order_line_export(spark: SparkSession, base: str, out_dir: str, **window) -> None:
    """Write the export as Parquet files partitioned by store."""
    write_table(order_line_export(spark, base, **window), out_dir, partition_by=["store_id"],
                sort_within=["order_gid", "line_position"])


def order_document(spark: SparkSession, base: str) -> DataFrame:
    """Each current order with its lines, shipping address, fulfillments and refunds nested.

    Lines and the address are already nested in the chosen version; refunds
    and fulfillments are grouped per order (small groups) and joined on the
    order key.
    """
    cols = ["store_id", "gid", "legacy_id", "name", "order_number", "email", "customer_gid", "financial_status",
            "fulfillment_status", "currency_code", "subtotal_price", "total_price", "total_tax", "total_discounts",
            "total_shipping", "source_name", "processed_at", "created_at", "updated_at", "cancelled_at", "closed_at",
            "tags", "shipping_address", "line_items"]
    fields = order_fields()
    raw = {dep for name in cols for dep in fields[name][1]}
    versions = order_versions_at(spark, base, raw)
    typed = versions.select(*[fields[c][0]().alias(c) for c in cols])
    lines = F.transform("line_items", lambda li, i: F.struct(
        (i + 1).cast("int").alias("line_position"), li["gid"].alias("gid"),
        F.coalesce(li["title"], F.lit("")).alias("title"), li["sku"].alias("sku"),
        line_quantity(li["quantity"]).alias("quantity"), gid_numeric_id(li["variant_gid"]).alias("variant_id"),
        gid_numeric_id(li["product_gid"]).alias("product_id"), li["price"].alias("price"),
        (zero_if_null(li["total_discount"]) + allocations_total(li["discount_allocations"])).cast(MONEY)
        .alias("total_discount")))
    refunds = (current_refunds(read_feed(spark, base, "refund_feed"))
               .groupBy("store_id", F.col("order_gid").alias("gid"))
               .agg(F.sort_array(F.collect_list(F.struct("created_at", "gid", "amount", "currency_code", "note")))
                    .alias("refunds")))
    fulfillments = (event_fulfillments_batch(spark, base)
                    .groupBy("store_id", F.col("order_gid").alias("gid"))
                    .agg(F.sort_array(F.collect_list(F.struct("created_at", "gid", "status", "shipment_status",
                                                              "tracking_number", "location_id", "updated_at")))
                         .alias("fulfillments")))
    empty = F.array()
    return (typed.withColumn("lines", lines).drop("line_items")
            .join(refunds, ["store_id", "gid"], "left").join(fulfillments, ["store_id", "gid"], "left")
            .withColumn("refunds", F.coalesce("refunds", empty.cast("array<struct<created_at:timestamp,gid:string,"
                                                                    "amount:decimal(19,4),currency_code:string,"
                                                                    "note:string>>")))
            .withColumn("fulfillments", F.coalesce("fulfillments", empty.cast(
                "array<struct<created_at:timestamp,gid:string,status:string,shipment_status:string,"
                "tracking_number:string,location_id:bigint,updated_at:timestamp>>"))))


def _as_text(df: DataFrame) -> DataFrame:
    """Money as decimal strings and instants as ISO-8601 text with offset, recursively one level."""
    out = []
    for field in df.schema.fields:
        name, dtype = field.name, field.dataType.simpleString()
        col = F.col(name)
        if dtype.startswith("decimal"):
            out.append(col.cast("string").alias(name))
        elif dtype == "timestamp":
            out.append(iso_instant_text(col).alias(name))
        else:
            out.append(col.alias(name))
    return df.select(*out)


def order_export_json(spark: SparkSession, base: str) -> DataFrame:
    """One JSON document per current order (money as decimal strings, ISO instants, children nested)."""
    doc = order_document(spark, base)

    def text_children(col: str, fields: list[tuple[str, str]]) -> F.Column:
        return F.transform(col, lambda x: F.struct(*[
            (x[f].cast("string") if kind == "money" else iso_instant_text(x[f]) if kind == "ts" else x[f]).alias(f)
            for f, kind in fields]))

    doc = doc.withColumn("lines", text_children("lines", [
        ("line_position", ""), ("gid", ""), ("title", ""), ("sku", ""), ("quantity", ""), ("variant_id", ""),
        ("product_id", ""), ("price", "money"), ("total_discount", "money")]))
    doc = doc.withColumn("refunds", text_children("refunds", [
        ("created_at", "ts"), ("gid", ""), ("amount", "money"), ("currency_code", ""), ("note", "")]))
    doc = doc.withColumn("fulfillments", text_children("fulfillments", [
        ("created_at", "ts"), ("gid", ""), ("status", ""), ("shipment_status", ""), ("tracking_number", ""),
        ("location_id", ""), ("updated_at", "ts")]))
    flat = _as_text(doc)
    return flat.select("store_id", "gid", F.to_json(F.struct(*[F.col(c) for c in flat.columns])).alias("document"))


def write_order_json(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the order documents as JSON lines partitioned by store."""
    order_export_json(spark, base).select("store_id", "document").write.mode("overwrite") \
        .partitionBy("store_id").text(out_dir)


def masked_customers(spark: SparkSession, base: str) -> DataFrame:
    """Current customers with email and phone masked: the published customer view."""
    customers = current_customers(read_feed(spark, base, "customer_feed"))
    return customers.withColumn("email", mask_email(F.col("email"))).withColumn("phone", mask_phone(F.col("phone")))


def masked_orders(spark: SparkSession, base: str) -> DataFrame:
    """Current orders with the order email masked: the published order view."""
    orders = current_orders_at(spark, base)
    return orders.withColumn("email", mask_email(F.col("email")))


def contact_masking(spark: SparkSession, base: str) -> DataFrame:
    """Published contact view: one row per current customer and per current order, contacts masked."""
    customers = masked_customers(spark, base).select(
        F.lit("customer").alias("entity"), "store_id", "gid", "email", "phone")
    orders = masked_orders(spark, base).select(
        F.lit("order").alias("entity"), "store_id", "gid", "email", F.lit(None).cast("string").alias("phone"))
    return customers.unionByName(orders)


# The denormalized line export over the default window, restated in SQL.
ORDER_LINE_EXPORT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, {CURRENT_CUSTOMERS_CTE},
win AS (SELECT * FROM cur_orders
        WHERE processed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND processed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT o.store_id, o.gid AS order_gid, o.name AS order_name, o.processed_at, o.financial_status, o.currency_code,
       o.total_price, coalesce(nullif(c.email, ''), o.email) AS customer_email,
       o.shipping_address.city AS ship_city, o.shipping_address.country_code AS ship_country_code,
       l.line_position, l.sku, l.product_id, l.quantity, l.price, l.total_discount,
       (l.price * l.quantity - l.total_discount)::DECIMAL(19,4) AS line_extended
FROM win o
LEFT JOIN cur_lines l ON l.store_id = o.store_id AND l.order_gid = o.gid
LEFT JOIN cur_customers c ON c.store_id = o.store_id AND c.gid = o.customer_gid
"""

# Pages of the order line export, restated in SQL.
ORDER_EXPORT_PAGES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY processed_at DESC, legacy_id DESC, store_id DESC, gid DESC) AS n,
             count(*) OVER () AS total
      FROM cur_orders
      WHERE processed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND processed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
p AS (SELECT (n - 1) // 200 + 1 AS page, count(*) AS orders_in_page,
             sum(greatest(coalesce(len(line_items), 0), 1))::BIGINT AS rows_in_page, max(n) AS last, any_value(total) AS total
      FROM r GROUP BY 1)
SELECT page, orders_in_page, rows_in_page, r.processed_at AS next_processed_at, r.legacy_id AS next_legacy_id,
       r.store_id AS next_store_id, r.gid AS next_gid
FROM p LEFT JOIN r ON r.n = p.last AND p.last < p.total
"""

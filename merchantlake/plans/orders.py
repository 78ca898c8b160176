"""Current orders from the bulk order feed, and their child tables.

The feed holds one row per delivered order version; re-pulls repeat versions
and older versions can arrive after newer ones.  The current order is the
version with the greatest ``updated_at``, then ``ingested_at`` (never the
last arrival), so rerunning the job or reading the feed in any order gives
the same table.  Lines and the shipping address always come from that same
chosen version, so a newer version replaces an order's children wholesale.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.ids import gid_numeric_id
from merchantlake.functions.money import zero_if_null
from merchantlake.functions.status import (financial_status, line_fulfillment_status, order_fulfillment_status,
                                           order_number, source_name)
from merchantlake.operators.latest import latest_by_key
from merchantlake.plans.oracle_sql import CURRENT_LINES_CTE, CURRENT_ORDERS_CTE
from merchantlake.schemas import DEFAULT_CURRENCY, GEO, MONEY, ORDER_FEED
from merchantlake.sources.buckets import BucketedTables
from merchantlake.sources.tables import read_feed

ORDER_KEY = ["store_id", "gid"]
# Nested or long columns: read only by the reports that need them.
HEAVY_ORDER_COLUMNS = ["line_items", "shipping_address", "tags", "note"]
def version_order() -> list[Column]:
    """Newest version first: greatest updated_at, then greatest ingested_at."""
    return [F.col("updated_at").desc(), F.col("ingested_at").desc()]

# Columns of the current orders table.
ORDER_COLUMNS = ["store_id", "gid", "legacy_id", "name", "order_number", "email", "customer_gid",
                 "financial_status", "fulfillment_status", "currency_code", "subtotal_price", "total_price",
                 "total_tax", "total_discounts", "total_shipping", "source_name", "processed_at", "created_at",
                 "updated_at", "cancelled_at", "closed_at"]

LINE_COLUMNS = ["store_id", "order_gid", "line_position", "line_gid", "title", "sku", "vendor", "quantity",
                "variant_id", "product_id", "price", "total_discount", "fulfillment_status", "requires_shipping",
                "taxable", "processed_at"]

ADDRESS_COLUMNS = ["store_id", "order_gid", "name", "address1", "city", "province", "country_code", "zip",
                   "latitude", "longitude"]


def order_fields() -> dict[str, tuple]:
    """Output column -> (builder of its expression over a raw version, raw columns it reads).

    Expressions are built only for the columns a report asks for.
    """
    c = F.col
    fields: dict[str, tuple] = {
        "order_number": (lambda: order_number(c("name")), ["name"]),
        "financial_status": (lambda: financial_status(c("financial_status")), ["financial_status"]),
        "fulfillment_status": (lambda: order_fulfillment_status(c("fulfillment_status")), ["fulfillment_status"]),
        "currency_code": (lambda: F.coalesce(c("currency_code"), F.lit(DEFAULT_CURRENCY)), ["currency_code"]),
        "total_shipping": (lambda: zero_if_null(c("total_shipping")), ["total_shipping"]),
        "source_name": (lambda: source_name(c("source_name")), ["source_name"]),
        "processed_at": (lambda: F.coalesce(c("processed_at"), c("created_at")), ["processed_at", "created_at"]),
    }
    for plain in ["store_id", "gid", "legacy_id", "name", "email", "customer_gid", "subtotal_price", "total_price",
                  "total_tax", "total_discounts", "created_at", "updated_at", "cancelled_at", "closed_at",
                  "presentment_currency_code", "presentment_total_price", "tags", "note", "shipping_address",
                  "line_items", "ingested_at"]:
        fields[plain] = ((lambda name=plain: c(name)), [plain])
    return fields


def order_versions(feed: DataFrame, raw_columns: Iterable[str] | None = None) -> DataFrame:
    """The chosen (current) raw version of every order, limited to ``raw_columns`` afterwards.

    The choice always looks at every light column of the feed (scalars), and at
    all heavy ones as soon as the caller needs any, so a report needing five
    scalars never reads the line arrays, yet header, lines and address always
    come from the same version.  Heavy columns the caller doesn't need end in
    a hash before rows are shuffled.
    """
    wanted = set(raw_columns or feed.columns) | {"store_id", "gid", "updated_at", "ingested_at"}
    kept = [c for c in feed.columns if c not in HEAVY_ORDER_COLUMNS or wanted & set(HEAVY_ORDER_COLUMNS)]
    chosen = latest_by_key(feed.select(*kept), ORDER_KEY, version_order(), heavy=HEAVY_ORDER_COLUMNS)
    return chosen.select(*[c for c in kept if c in wanted])


# Session setting naming the folder of the stored order tables (written by the order sync).
ORDER_STATE_CONF = "merchantlake.orders.state"
# The stored table of chosen versions.
ORDER_STATE = "orders_state"


def order_versions_at(spark: SparkSession, base: str, raw_columns: Iterable[str] | None = None) -> DataFrame:
    """Current order versions for a report.

    When the session setting ``merchantlake.orders.state`` names the folder of
    the stored order tables (one chosen version per order), reports read them
    directly and need not rank the feed again.  Otherwise the versions are
    chosen from the raw feed under ``base``.
    """
    lake = spark.conf.get(ORDER_STATE_CONF, None)
    if not lake:
        return order_versions(read_feed(spark, base, "order_feed"), raw_columns)
    names = [f.name for f in ORDER_FEED.fields]
    wanted = set(raw_columns or names) | {"store_id", "gid", "updated_at", "ingested_at"}
    return BucketedTables(spark, lake, {ORDER_STATE: ORDER_FEED}).read(ORDER_STATE).select(
        *[c for c in names if c in wanted])


def current_orders_at(spark: SparkSession, base: str, columns: Sequence[str] = tuple(ORDER_COLUMNS)) -> DataFrame:
    """Typed current orders for a report (stored state or raw feed, see :func:`order_versions_at`)."""
    fields = order_fields()
    raw = {dep for name in columns for dep in fields[name][1]}
    return typed_orders(order_versions_at(spark, base, raw), columns)


def typed_orders(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project chosen raw versions to typed order columns."""
    fields = order_fields()
    return versions.select(*[fields[name][0]().alias(name) for name in columns])


def current_orders(feed: DataFrame, columns: Sequence[str] = tuple(ORDER_COLUMNS)) -> DataFrame:
    """Current orders with the requested typed columns (canonical statuses, defaults applied)."""
    fields = order_fields()
    raw = {dep for name in columns for dep in fields[name][1]}
    return typed_orders(order_versions(feed, raw), columns)


def sync_orders(spark: SparkSession, base: str) -> DataFrame:
    """The current orders table: one typed row per (store_id, gid)."""
    return current_orders(read_feed(spark, base, "order_feed"))


def allocations_total(allocations) -> Column:
    """Sum of the non-null discount allocations of a line (a missing list sums to 0).

    ``allocations`` is a SQL path such as ``li.discount_allocations`` (cheapest
    to build) or a Column, e.g. a field of a lambda variable inside ``transform``.
    """
    if isinstance(allocations, str):
        return F.expr(f"aggregate(coalesce({allocations}, cast(array() as array<decimal(19,4)>)), "
                      f"cast(0 as decimal(19,4)), (acc, x) -> cast(acc + coalesce(x, 0) as decimal(19,4)))")
    return F.aggregate(F.coalesce(allocations, F.array().cast("array<decimal(19,4)>")), F.lit(0).cast(MONEY),
                       lambda acc, x: (acc + F.coalesce(x, F.lit(0).cast(MONEY))).cast(MONEY))


def line_quantity(qty: Column) -> Column:
    """Line quantity: null reads as 1, 0 stays 0."""
    return F.coalesce(qty, F.lit(1))


def lines_of_versions(versions: DataFrame, columns: Sequence[str] = tuple(LINE_COLUMNS),
                      carried: Sequence[str] = ()) -> DataFrame:
    """Flatten ``line_items`` of chosen versions into typed line rows (1-based position).

    Columns named in ``carried`` come along from the version as they are.
    """
    exploded = versions.select(
        "store_id", F.col("gid").alias("order_gid"),
        F.coalesce(F.col("processed_at"), F.col("created_at")).alias("processed_at"), *carried,
        F.posexplode("line_items").alias("pos", "li"))
    li = F.col("li")
    exprs = {
        "store_id": F.col("store_id"),
        "order_gid": F.col("order_gid"),
        "line_position": (F.col("pos") + 1).cast("int"),
        "line_gid": li["gid"],
        "title": F.coalesce(li["title"], F.lit("")),
        "sku": li["sku"],
        "vendor": li["vendor"],
        "quantity": line_quantity(li["quantity"]),
        "variant_id": gid_numeric_id(li["variant_gid"]),
        "product_id": gid_numeric_id(li["product_gid"]),
        "price": li["price"],
        "total_discount": (zero_if_null(li["total_discount"]) + allocations_total("li.discount_allocations"))
        .cast(MONEY),
        "fulfillment_status": line_fulfillment_status(li["fulfillment_status"]),
        "requires_shipping": F.coalesce(li["requires_shipping"], F.lit(True)),
        "taxable": F.coalesce(li["taxable"], F.lit(True)),
        "processed_at": F.col("processed_at"),
    }
    return exploded.select(*[exprs[c].alias(c) for c in columns], *carried)


def current_lines(feed: DataFrame, columns: Sequence[str] = tuple(LINE_COLUMNS)) -> DataFrame:
    """Typed lines of the current order versions."""
    versions = order_versions(feed, ["line_items", "processed_at", "created_at"])
    return lines_of_versions(versions, columns)


def current_lines_at(spark: SparkSession, base: str, columns: Sequence[str] = tuple(LINE_COLUMNS)) -> DataFrame:
    """:func:`current_lines` for a report (stored state or raw feed)."""
    return lines_of_versions(order_versions_at(spark, base, ["line_items", "processed_at", "created_at"]), columns)


def sync_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return current_lines(read_feed(spark, base, "order_feed"))


def addresses_of_versions(versions: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Shipping addresses of chosen versions; columns named in ``carried`` come along as they are."""
    a = F.col("shipping_address")
    joined_name = F.nullif(F.trim(F.concat_ws(" ", a["first_name"], a["last_name"])), F.lit(""))
    return versions.filter(a.isNotNull()).select(
        "store_id", F.col("gid").alias("order_gid"),
        F.coalesce(F.nullif(a["name"], F.lit("")), joined_name).alias("name"),
        a["address1"].alias("address1"), a["city"].alias("city"), a["province"].alias("province"),
        a["country_code"].alias("country_code"), a["zip"].alias("zip"),
        a["latitude"].try_cast(GEO).alias("latitude"), a["longitude"].try_cast(GEO).alias("longitude"), *carried)


def current_addresses(feed: DataFrame) -> DataFrame:
    return addresses_of_versions(order_versions(feed, ["shipping_address"]))


def sync_shipping_addresses(spark: SparkSession, base: str) -> DataFrame:
    return current_addresses(read_feed(spark, base, "order_feed"))


def order_units(line_items: str = "line_items") -> Column:
    """Total line quantity of an order straight from its nested lines (no explode, no join).

    A missing quantity counts 1, as on the line table.
    """
    return F.expr(f"aggregate({line_items}, 0L, (acc, li) -> acc + cast(coalesce(li.quantity, 1) as bigint))")


def line_facts(feed: DataFrame, order_columns: Sequence[str] = ()) -> DataFrame:
    """Typed lines of current orders carrying extra typed order columns.

    The order columns come from the same chosen version row as the lines, so
    no join back to the order table is needed.
    """
    return line_facts_of_versions(lambda raw: order_versions(feed, raw), order_columns)


def line_facts_at(spark: SparkSession, base: str, order_columns: Sequence[str] = ()) -> DataFrame:
    """:func:`line_facts` for a report (stored state or raw feed)."""
    return line_facts_of_versions(lambda raw: order_versions_at(spark, base, raw), order_columns)


def line_facts_of_versions(versions_of, order_columns: Sequence[str] = ()) -> DataFrame:
    fields = order_fields()
    raw = {dep for name in order_columns for dep in fields[name][1]}
    versions = versions_of(raw | {"line_items", "processed_at", "created_at"})
    extra = [fields[name][0]().alias(name) for name in order_columns if name not in ("store_id", "processed_at")]
    li = F.col("li")
    exploded = versions.select(
        "store_id", F.col("gid").alias("order_gid"),
        F.coalesce(F.col("processed_at"), F.col("created_at")).alias("processed_at"), *extra,
        F.posexplode("line_items").alias("pos", "li"))
    return exploded.select(
        "*", (F.col("pos") + 1).cast("int").alias("line_position"), li["sku"].alias("sku"),
        line_quantity(li["quantity"]).alias("quantity"), li["price"].alias("price"),
        (zero_if_null(li["total_discount"]) + allocations_total("li.discount_allocations")).cast(MONEY)
        .alias("total_discount"),
        gid_numeric_id(li["variant_gid"]).alias("variant_id"), gid_numeric_id(li["product_gid"]).alias("product_id"),
    ).drop("pos", "li")


def line_revenue() -> Column:
    """Line revenue net of line discounts: price * quantity - total_discount."""
    return (F.col("price") * F.col("quantity") - F.col("total_discount")).cast(MONEY)


# The current orders table, restated in SQL.
SYNC_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT store_id, gid, legacy_id, name, order_number, email, customer_gid, financial_status, fulfillment_status,
       currency_code, subtotal_price, total_price, total_tax, total_discounts, total_shipping, source_name,
       processed_at, created_at, updated_at, cancelled_at, closed_at
FROM cur_orders
"""

# The current order lines, restated in SQL.
SYNC_ORDER_LINES_SQL = f"WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE} SELECT * FROM cur_lines"

# Shipping addresses of the current order versions, restated in SQL.
SYNC_SHIPPING_ADDRESSES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT store_id, gid AS order_gid,
       coalesce(nullif(shipping_address.name, ''),
                nullif(trim(concat_ws(' ', shipping_address.first_name, shipping_address.last_name)), '')) AS name,
       shipping_address.address1 AS address1, shipping_address.city AS city, shipping_address.province AS province,
       shipping_address.country_code AS country_code, shipping_address.zip AS zip,
       shipping_address.latitude::DECIMAL(10,7) AS latitude, shipping_address.longitude::DECIMAL(10,7) AS longitude
FROM cur_orders WHERE shipping_address IS NOT NULL
"""

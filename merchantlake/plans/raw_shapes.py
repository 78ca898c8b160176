"""Saved API responses turned into the flat feeds the sync jobs read.

Each input is a table of raw JSON text with the store and pull time it was
fetched for: ``(store_id, pulled_at, page)`` for paginated responses,
``(store_id, pulled_at, response)`` for per-order refund responses, and
``(store_id, line, ingested_at)`` for bulk customer export lines.  Parsing
uses explicit schemas (numbers read as text and cast), and the outputs have
exactly the columns of ``stock_pulls``, ``location_nodes``, ``refund_feed``
and ``customer_feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlake.functions.json_text import is_json_object
from merchantlake.functions.money import money_text
from merchantlake.schemas import CUSTOMER_FEED, LOCATION_NODES, REFUND_FEED, STOCK_PULLS

_S = T.StringType()


def _s(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _edges(node: T.StructType) -> T.StructType:
    return _s(("edges", T.ArrayType(_s(("node", node)))))


INVENTORY_NODE = _s(("id", _S), ("legacyResourceId", _S), ("sku", _S), ("tracked", _S), ("variant", _s(("id", _S))),
                    ("inventoryLevels", _edges(_s(("id", _S), ("location", _s(("id", _S))),
                                                  ("quantities", T.ArrayType(_s(("name", _S), ("quantity", _S))))))))
LOCATION_NODE = _s(("id", _S), ("legacyResourceId", _S), ("name", _S), ("isActive", _S), ("fulfillsOnlineOrders", _S),
                   ("shipsInventory", _S), ("address", _s(("address1", _S), ("city", _S), ("province", _S),
                                                          ("zip", _S), ("country", _S))))
REFUND = _s(("id", _S), ("legacyResourceId", _S), ("note", _S), ("createdAt", _S),
            ("totalRefundedSet", _s(("shopMoney", _s(("amount", _S), ("currencyCode", _S))))))
CUSTOMER = _s(("id", _S), ("legacyResourceId", _S), ("email", _S), ("phone", _S), ("firstName", _S),
              ("lastName", _S), ("createdAt", _S), ("updatedAt", _S), ("numberOfOrders", _S),
              ("amountSpent", _s(("amount", _S), ("currencyCode", _S))),
              ("emailMarketingConsent", _s(("marketingState", _S))))


def _nodes(pages: DataFrame, node: T.StructType) -> DataFrame:
    parsed = pages.select("store_id", "pulled_at", F.from_json("page", _edges(node)).alias("p"))
    return (parsed.select("store_id", "pulled_at", F.explode("p.edges").alias("e"))
            .filter(F.col("e.node").isNotNull()).select("store_id", "pulled_at", "e.node.*"))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stock_pulls_from_pages(pages: DataFrame) -> DataFrame:
    """Inventory item pages -> one stock pull row per (item, level)."""
    items = _nodes(pages, INVENTORY_NODE)
    levels = items.select("*", F.explode("inventoryLevels.edges").alias("l")).filter(F.col("l.node").isNotNull())
    return _conform(levels.select(
        "store_id", "pulled_at", F.col("id").alias("item_gid"),
        F.col("legacyResourceId").try_cast("bigint").alias("item_legacy_id"), "sku",
        F.col("tracked").try_cast("boolean").alias("tracked"), F.col("variant.id").alias("variant_gid"),
        F.col("l.node.location.id").alias("location_gid"),
        F.transform("l.node.quantities", lambda q: F.struct(q["name"].alias("name"),
                                                            q["quantity"].try_cast("bigint").alias("quantity")))
        .alias("quantities")), STOCK_PULLS)


def location_nodes_from_pages(pages: DataFrame) -> DataFrame:
    """Location pages -> one location node row per location and pull."""
    nodes = _nodes(pages, LOCATION_NODE)
    a = F.col("address")
    address = F.when(a.isNotNull(), F.struct(
        a["address1"].alias("address1"), a["city"].alias("city"), a["province"].alias("province"),
        a["country"].alias("country_code"), a["zip"].alias("zip"), F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude")))
    return _conform(nodes.select(
        "store_id", F.col("id").alias("gid"), F.col("legacyResourceId").try_cast("bigint").alias("legacy_id"), "name",
        F.col("isActive").try_cast("boolean").alias("is_active"),
        F.col("fulfillsOnlineOrders").try_cast("boolean").alias("fulfills_online_orders"),
        F.col("shipsInventory").try_cast("boolean").alias("ships_inventory"), address.alias("address"),
        "pulled_at"), LOCATION_NODES)


def refund_feed_from_responses(responses: DataFrame) -> DataFrame:
    """Per-order refund responses ``{"order": {"id", "refunds": [...]}}`` -> refund feed rows."""
    schema = _s(("order", _s(("id", _S), ("refunds", T.ArrayType(REFUND)))))
    parsed = responses.select("store_id", "pulled_at", F.from_json("response", schema).alias("r"))
    refunds = parsed.select("store_id", "pulled_at", F.col("r.order.id").alias("order_gid"),
                            F.explode("r.order.refunds").alias("x")).filter(F.col("x").isNotNull())
    money = F.col("x.totalRefundedSet.shopMoney")
    return _conform(refunds.select(
        "store_id", F.col("x.id").alias("gid"), F.col("x.legacyResourceId").try_cast("bigint").alias("legacy_id"),
        "order_gid", F.col("x.note").alias("note"), money_text(money["amount"], default_zero=False).alias("amount"),
        money["currencyCode"].alias("currency_code"), F.col("x.createdAt").try_cast("timestamp").alias("created_at"),
        "pulled_at"), REFUND_FEED)


def customer_feed_from_export(lines: DataFrame, source: str = "bulk") -> DataFrame:
    """Bulk customer export lines -> customer feed rows tagged with ``source``."""
    parsed = lines.filter(is_json_object(F.col("line"))).select(
        "store_id", "ingested_at", F.from_json("line", CUSTOMER).alias("c")).filter(F.col("c.id").isNotNull())
    c = F.col("c")
    return _conform(parsed.select(
        "store_id", c["id"].alias("gid"), c["legacyResourceId"].try_cast("bigint").alias("legacy_id"),
        c["email"].alias("email"), c["phone"].alias("phone"), c["firstName"].alias("first_name"),
        c["lastName"].alias("last_name"), c["numberOfOrders"].alias("number_of_orders"),
        money_text(c["amountSpent"]["amount"], default_zero=False).alias("amount_spent"),
        c["amountSpent"]["currencyCode"].alias("currency_code"),
        c["emailMarketingConsent"]["marketingState"].alias("marketing_state"), F.lit(source).alias("source"),
        c["createdAt"].try_cast("timestamp").alias("created_at"),
        c["updatedAt"].try_cast("timestamp").alias("updated_at"),
        "ingested_at"), CUSTOMER_FEED)

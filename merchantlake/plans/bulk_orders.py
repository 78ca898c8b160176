"""Orders from raw bulk export lines (order roots and their line-item children).

A bulk order export is JSON lines in the export API's camelCase shape: each
order root carries money as ``{shopMoney: {amount}, presentmentMoney:
{amount}}`` bags, and every line item is its own line naming its order in
``__parentId``.  Lines are parsed in parallel with an explicit schema, line
items are attached to their order with a join on ``(store_id, export_id,
parent id)`` and a per-order sorted ``collect_list`` (bounded by the lines of
one order), and the result has exactly the columns of the flat order feed, so
the order sync and every report apply unchanged.  Unusable lines go to the
rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlake.functions.ids import gid_kind
from merchantlake.functions.json_text import is_json_object
from merchantlake.functions.money import money_text
from merchantlake.schemas import LINE_ITEM, ORDER_FEED

_S = T.StringType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_MONEY_BAG = _struct(("shopMoney", _struct(("amount", _S))), ("presentmentMoney", _struct(("amount", _S))))
_REF = _struct(("id", _S))

# Fields read from a bulk order export line (roots and line items share one schema).
EXPORT_LINE_SCHEMA = _struct(
    ("id", _S), ("__parentId", _S), ("legacyResourceId", _S), ("name", _S), ("email", _S), ("processedAt", _S),
    ("createdAt", _S), ("updatedAt", _S), ("cancelledAt", _S), ("closedAt", _S), ("currencyCode", _S),
    ("presentmentCurrencyCode", _S), ("sourceName", _S), ("displayFinancialStatus", _S),
    ("displayFulfillmentStatus", _S), ("subtotalPriceSet", _MONEY_BAG), ("totalPriceSet", _MONEY_BAG),
    ("totalTaxSet", _MONEY_BAG), ("totalDiscountsSet", _MONEY_BAG), ("totalShippingPriceSet", _MONEY_BAG),
    ("customer", _REF), ("tags", T.ArrayType(_S)), ("note", _S),
    ("shippingAddress", _struct(("name", _S), ("firstName", _S), ("lastName", _S), ("address1", _S), ("city", _S),
                                ("province", _S), ("country", _S), ("zip", _S), ("latitude", _S),
                                ("longitude", _S))),
    ("title", _S), ("sku", _S), ("vendor", _S), ("quantity", _S), ("variant", _REF), ("product", _REF),
    ("originalUnitPriceSet", _MONEY_BAG), ("totalDiscountSet", _MONEY_BAG),
    ("discountAllocations", T.ArrayType(_struct(("allocatedAmountSet", _MONEY_BAG)))),
    ("fulfillmentStatus", _S), ("requiresShipping", _S), ("taxable", _S))

ORDER_KIND = "Order"
LINE_KIND = "LineItem"


def shop_amount(bag: Column, default_zero: bool = True) -> Column:
    """``shopMoney.amount`` of a money bag as decimal (0 when missing, or null when not defaulted)."""
    return money_text(bag["shopMoney"]["amount"], default_zero=default_zero)


def presentment_amount(bag: Column) -> Column:
    return money_text(bag["presentmentMoney"]["amount"], default_zero=False)


def _parse(lines: DataFrame) -> DataFrame:
    non_blank = lines.filter(~F.col("line").rlike(r"^\s*$"))
    return non_blank.select("*", is_json_object(F.col("line")).alias("is_object"),
                            F.from_json("line", EXPORT_LINE_SCHEMA).alias("j"))


def _line_item(j: Column) -> Column:
    return F.struct(
        j["id"].alias("gid"), j["title"].alias("title"), j["sku"].alias("sku"), j["vendor"].alias("vendor"),
        j["quantity"].try_cast("int").alias("quantity"), j["variant"]["id"].alias("variant_gid"),
        j["product"]["id"].alias("product_gid"), shop_amount(j["originalUnitPriceSet"]).alias("price"),
        shop_amount(j["totalDiscountSet"], default_zero=False).alias("total_discount"),
        F.transform(j["discountAllocations"], lambda a: shop_amount(a["allocatedAmountSet"], default_zero=False))
        .alias("discount_allocations"),
        j["fulfillmentStatus"].alias("fulfillment_status"),
        j["requiresShipping"].try_cast("boolean").alias("requires_shipping"),
        j["taxable"].try_cast("boolean").alias("taxable")).cast(LINE_ITEM)


def orders_from_export(lines: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Order feed rows from bulk export lines (``export_id``, ``store_id``, ``line_no``, ``line``).

    ``ingested_at`` defaults to the export's ``ingested_at`` column when the
    lines carry one, else the job's start time.
    """
    parsed = _parse(lines)
    j = F.col("j")
    objects = parsed.filter(F.col("is_object") & j["id"].isNotNull())
    roots = objects.filter(j["__parentId"].isNull())
    items = (objects.filter(j["__parentId"].isNotNull() & (gid_kind(j["id"]) == LINE_KIND))
             .select("store_id", "export_id", j["__parentId"].alias("gid"),
                     F.struct("line_no", _line_item(j).alias("item")).alias("entry"))
             .groupBy("store_id", "export_id", "gid")
             .agg(F.transform(F.sort_array(F.collect_list("entry")), lambda e: e["item"]).alias("items")))
    if ingested_at is None:
        ingested_at = F.col("ingested_at") if "ingested_at" in lines.columns else F.current_timestamp()
    r = j
    a = r["shippingAddress"]
    shipping = F.when(a.isNotNull(), F.struct(
        a["name"].alias("name"), a["firstName"].alias("first_name"), a["lastName"].alias("last_name"),
        a["address1"].alias("address1"), a["city"].alias("city"), a["province"].alias("province"),
        a["country"].alias("country_code"), a["zip"].alias("zip"), a["latitude"].try_cast("double").alias("latitude"),
        a["longitude"].try_cast("double").alias("longitude")))
    typed = roots.select(
        "store_id", "export_id", r["id"].alias("gid"), r["legacyResourceId"].try_cast("bigint").alias("legacy_id"),
        r["name"].alias("name"), r["email"].alias("email"), r["customer"]["id"].alias("customer_gid"),
        r["displayFinancialStatus"].alias("financial_status"),
        r["displayFulfillmentStatus"].alias("fulfillment_status"), r["currencyCode"].alias("currency_code"),
        r["presentmentCurrencyCode"].alias("presentment_currency_code"),
        shop_amount(r["subtotalPriceSet"]).alias("subtotal_price"),
        shop_amount(r["totalPriceSet"]).alias("total_price"),
        shop_amount(r["totalTaxSet"]).alias("total_tax"), shop_amount(r["totalDiscountsSet"]).alias("total_discounts"),
        shop_amount(r["totalShippingPriceSet"], default_zero=False).alias("total_shipping"),
        presentment_amount(r["totalPriceSet"]).alias("presentment_total_price"),
        r["sourceName"].alias("source_name"), F.coalesce(r["tags"], F.array().cast("array<string>")).alias("tags"),
        r["note"].alias("note"), r["processedAt"].try_cast("timestamp").alias("processed_at"),
        r["createdAt"].try_cast("timestamp").alias("created_at"),
        r["updatedAt"].try_cast("timestamp").alias("updated_at"),
        r["cancelledAt"].try_cast("timestamp").alias("cancelled_at"),
        r["closedAt"].try_cast("timestamp").alias("closed_at"), shipping.alias("shipping_address"),
        ingested_at.alias("ingested_at"))
    joined = typed.join(items, ["store_id", "export_id", "gid"], "left").withColumn(
        "line_items", F.coalesce(F.col("items"), F.array().cast(T.ArrayType(LINE_ITEM))))
    return joined.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_FEED.fields])


def export_rejects(lines: DataFrame) -> DataFrame:
    """Unusable export lines with a reason: not_json, no_id, orphan_child or unknown_child_type."""
    parsed = _parse(lines)
    j = F.col("j")
    bad = parsed.filter(~F.col("is_object") | j["id"].isNull()).select(
        "store_id", "export_id", "line_no", "line",
        F.when(~F.col("is_object"), F.lit("not_json")).otherwise(F.lit("no_id")).alias("reason"))
    roots = (parsed.filter(F.col("is_object") & j["id"].isNotNull() & j["__parentId"].isNull())
             .select("store_id", "export_id", j["id"].alias("parent"), F.lit(True).alias("known")).distinct())
    children = (parsed.filter(F.col("is_object") & j["id"].isNotNull() & j["__parentId"].isNotNull())
                .select("store_id", "export_id", "line_no", "line", j["__parentId"].alias("parent"),
                        gid_kind(j["id"]).alias("kind"))
                .join(roots, ["store_id", "export_id", "parent"], "left"))
    child_bad = children.filter(F.col("known").isNull() | (F.coalesce("kind", F.lit("")) != LINE_KIND)).select(
        "store_id", "export_id", "line_no", "line",
        F.when(F.col("known").isNull(), F.lit("orphan_child")).otherwise(F.lit("unknown_child_type")).alias("reason"))
    return bad.unionByName(child_bad)

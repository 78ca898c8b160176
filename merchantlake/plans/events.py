"""The webhook event log: acceptance, delivery dedupe, payload parsing and outcomes.

These are plain DataFrame functions over a set of events.  The batch reports
apply them to the whole log; the streaming pipeline applies the same
functions to each micro-batch, so both produce the same rows.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlake.functions.json_text import is_json_object
from merchantlake.functions.money import money_text
from merchantlake.functions.status import financial_status
from merchantlake.operators.latest import latest_by_key
from merchantlake.operators.sizing import sized_broadcast
from merchantlake.plans.customers import current_customers
from merchantlake.plans.oracle_sql import CURRENT_ORDERS_CTE, EVENTS_CTE
from merchantlake.plans.orders import HEAVY_ORDER_COLUMNS, current_orders_at, order_versions
from merchantlake.schemas import FINANCIAL_STATUSES, LINE_ITEM, MONEY, ORDER_FEED, ORDER_TOPICS, UNINSTALL_TOPIC
from merchantlake.sources.tables import read_feed

_S = T.StringType()

# Fields read from an event payload.  Scalars are read as text and cast here,
# so one odd value never nulls the whole payload.
_LINE = T.StructType([T.StructField(n, _S) for n in
                      ["id", "variant_id", "product_id", "title", "sku", "vendor", "quantity", "price",
                       "total_discount", "requires_shipping", "taxable", "fulfillment_status"]]
                     + [T.StructField("discount_allocations",
                                      T.ArrayType(T.StructType([T.StructField("amount", _S)])))])

PAYLOAD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("id", _S), ("admin_graphql_api_id", _S), ("name", _S), ("order_number", _S), ("email", _S),
    ("financial_status", _S), ("fulfillment_status", _S), ("currency", _S), ("subtotal_price", _S),
    ("total_price", _S), ("total_tax", _S), ("total_discounts", _S),
    ("total_shipping_price_set", T.StructType([T.StructField("shop_money", T.StructType(
        [T.StructField("amount", _S), T.StructField("currency_code", _S)]))])),
    ("source_name", _S), ("processed_at", _S), ("created_at", _S), ("updated_at", _S), ("cancelled_at", _S),
    ("closed_at", _S), ("note", _S), ("line_items", T.ArrayType(_LINE)),
    ("shipping_address", T.StructType([T.StructField(n, _S) for n in
                                       ["name", "first_name", "last_name", "address1", "city", "province",
                                        "country_code", "zip", "latitude", "longitude"]])),
    ("customer", T.StructType([T.StructField(n, _S) for n in
                               ["id", "email", "first_name", "last_name", "orders_count", "total_spent",
                                "accepts_marketing"]])),
    ("fulfillments", T.ArrayType(T.StructType([T.StructField(n, _S) for n in
                                               ["id", "admin_graphql_api_id", "status", "shipment_status",
                                                "tracking_company", "tracking_number", "location_id",
                                                "created_at", "updated_at"]]))),
]])

INGEST_COLUMNS = ["event_id", "store_id", "topic", "delivery_id", "received_at", "accepted", "reason"]
REJECT_COLUMNS = ["event_id", "store_id", "topic", "received_at", "reason"]
DEDUPE_COLUMNS = ["event_id", "store_id", "delivery_id", "topic", "received_at"]
ORDER_VERSION_COLUMNS = ["store_id", "gid", "financial_status", "total_price", "processed_at", "updated_at",
                         "received_at", "event_id"]
SUPPORTED_TOPICS = ORDER_TOPICS + [UNINSTALL_TOPIC]


def store_keys(shops: DataFrame) -> DataFrame:
    return sized_broadcast(shops.select("store_id").distinct().withColumn("known_store", F.lit(True)))


def classify(events: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason``: valid signature flag and a store that ``shops`` knows."""
    joined = events.join(store_keys(shops), "store_id", "left")
    reason = (F.when(~F.col("hmac_valid"), F.lit("bad_signature"))
              .when(F.col("known_store").isNull(), F.lit("unknown_store")))
    return joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("known_store")


def first_deliveries(accepted: DataFrame) -> DataFrame:
    """One event per (store_id, delivery_id): earliest received_at, then smallest event_id.

    Events without a delivery id are all kept.  Ranking with a row-number
    limit cuts each delivery group map-side, so a delivery redelivered very
    many times is never moved whole.
    """
    with_id = accepted.filter(F.col("delivery_id").isNotNull())
    ranked = latest_by_key(with_id, ["store_id", "delivery_id"],
                           [F.col("received_at").asc(), F.col("event_id").asc()], tie_break=False)
    return ranked.unionByName(accepted.filter(F.col("delivery_id").isNull()))


def superseded_deliveries(new: DataFrame, recent: DataFrame) -> DataFrame:
    """Event ids of both frames that are not the first delivery of their key over the two."""
    keys = ["store_id", "delivery_id"]
    both = new.filter(F.col("delivery_id").isNotNull()).unionByName(recent.join(new.select(*keys), keys, "left_semi"))
    return both.select("event_id").join(first_deliveries(both).select("event_id"), "event_id", "left_anti")


def parse_payload(events: DataFrame) -> DataFrame:
    """Add ``is_object`` (payload is a JSON object) and the parsed payload ``p``."""
    return events.withColumn("is_object", is_json_object(F.col("payload"))) \
        .withColumn("p", F.from_json("payload", PAYLOAD_SCHEMA))


def _failure() -> Column:
    """Why a supported, accepted, first delivery cannot be applied (null when it can)."""
    p = F.col("p")
    is_order = F.col("topic").isin(ORDER_TOPICS)
    bad_status = p["financial_status"].isNotNull() & ~F.lower(p["financial_status"]).isin(FINANCIAL_STATUSES)
    return (F.when(~F.col("is_object"), F.lit("payload is not a JSON object"))
            .when(is_order & p["id"].isNull(), F.lit("order payload without id"))
            .when(is_order & bad_status, F.concat(F.lit("unknown financial_status: "), p["financial_status"])))


def applicable_order() -> Column:
    """Whether a parsed event carries an order that can be applied."""
    return F.col("topic").isin(ORDER_TOPICS) & F.col("is_object") & _failure().isNull()


def outcomes(classified: DataFrame, kept: DataFrame) -> DataFrame:
    """One outcome per event: rejected, duplicate, unsupported, failed or processed.

    ``classified`` is the output of :func:`classify` with the parsed payload,
    ``kept`` the event ids that survived delivery dedupe.
    """
    flagged = classified.join(kept.select("event_id").withColumn("kept", F.lit(True)), "event_id", "left")
    failure = _failure()
    outcome = (F.when(~F.col("accepted"), F.lit("rejected"))
               .when(F.col("kept").isNull(), F.lit("duplicate"))
               .when(~F.col("topic").isin(SUPPORTED_TOPICS), F.lit("unsupported"))
               .when(failure.isNotNull(), F.lit("failed"))
               .otherwise(F.lit("processed")))
    error = (F.when(outcome == "unsupported", F.concat(F.lit("topic not supported: "), F.col("topic")))
             .when(outcome == "failed", failure))
    return flagged.select("event_id", "store_id", "topic", "received_at", outcome.alias("outcome"),
                          error.alias("error"))


def payload_rejects(kept: DataFrame) -> DataFrame:
    """Kept deliveries of supported topics whose payload cannot be applied, with the reason."""
    failed = kept.filter(F.col("topic").isin(SUPPORTED_TOPICS)).withColumn("reason", _failure())
    return failed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def order_gid(p: Column) -> Column:
    return F.coalesce(p["admin_graphql_api_id"], F.concat(F.lit("gid://shop/Order/"), p["id"]))


def order_versions_from_events(kept: DataFrame) -> DataFrame:
    """Order versions carried by kept order events that can be applied."""
    p = F.col("p")
    usable = kept.filter(applicable_order())
    return usable.select(
        "store_id", order_gid(p).alias("gid"), financial_status(p["financial_status"]).alias("financial_status"),
        money_text(p["total_price"], default_zero=False).alias("total_price"),
        F.coalesce(p["processed_at"].try_cast("timestamp"), p["created_at"].try_cast("timestamp"))
        .alias("processed_at"),
        p["updated_at"].try_cast("timestamp").alias("updated_at"), "received_at", "event_id")


def customer_versions_from_events(kept: DataFrame) -> DataFrame:
    """Customers embedded in kept order events (applied before their order)."""
    p = F.col("p")
    c = p["customer"]
    usable = kept.filter(F.col("topic").isin(ORDER_TOPICS) & F.col("is_object") & c["id"].isNotNull())
    return usable.select(
        "store_id", F.concat(F.lit("gid://shop/Customer/"), c["id"]).alias("gid"), c["email"].alias("email"),
        F.coalesce(c["accepts_marketing"].try_cast("boolean"), F.lit(False)).alias("accepts_marketing"),
        F.coalesce(c["orders_count"].try_cast("int"), F.lit(0)).alias("orders_count"),
        p["updated_at"].try_cast("timestamp").alias("updated_at"), "received_at", "event_id")


def fulfillment_candidates(kept: DataFrame) -> DataFrame:
    """One row per fulfillment element of kept order events (``status`` may be null = reject)."""
    p = F.col("p")
    usable = kept.filter(F.col("topic").isin(ORDER_TOPICS) & F.col("is_object"))
    f = F.col("f")
    exploded = usable.select("store_id", "received_at", "event_id", order_gid(p).alias("order_gid"),
                             F.explode(p["fulfillments"]).alias("f"))
    created = f["created_at"].try_cast("timestamp")
    return exploded.select(
        "store_id", F.coalesce(f["admin_graphql_api_id"], F.concat(F.lit("gid://shop/Fulfillment/"), f["id"]))
        .alias("gid"), "order_gid", f["location_id"].try_cast("bigint").alias("location_id"),
        f["status"].alias("status"), f["shipment_status"].alias("shipment_status"),
        f["tracking_number"].alias("tracking_number"), created.alias("created_at"),
        F.coalesce(f["updated_at"].try_cast("timestamp"), created).alias("updated_at"), "received_at", "event_id")


def fulfillment_rejects(kept: DataFrame) -> DataFrame:
    """One row per fulfillment element without a status."""
    usable = kept.filter(F.col("topic").isin(ORDER_TOPICS) & F.col("is_object"))
    elements = usable.withColumn("f", F.explode(F.col("p.fulfillments"))).filter(F.col("f.status").isNull())
    return elements.withColumn("reason", F.lit("fulfillment without status")).select(*REJECT_COLUMNS)


FULFILLMENT_COLUMNS = ["store_id", "gid", "order_gid", "location_id", "status", "shipment_status",
                       "tracking_number", "created_at", "updated_at"]


def current_fulfillments(candidates: DataFrame) -> DataFrame:
    valid = candidates.filter(F.col("status").isNotNull())
    latest = latest_by_key(valid, ["store_id", "gid"], [F.col("updated_at").desc_nulls_last(),
                                                        F.col("received_at").desc(), F.col("event_id").desc()])
    return latest.select(*FULFILLMENT_COLUMNS)


# --- whole-log batch forms -------------------------------------------------

def _log(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    events = read_feed(spark, base, "hook_events")
    shops = read_feed(spark, base, "shops")
    return events, shops


def classified_log(spark: SparkSession, base: str) -> DataFrame:
    events, shops = _log(spark, base)
    return classify(events, shops)


def kept_log(spark: SparkSession, base: str) -> DataFrame:
    """Accepted first deliveries over the whole log, payload parsed."""
    classified = classified_log(spark, base)
    return parse_payload(first_deliveries(classified.filter(F.col("accepted"))))


def outcome_log(spark: SparkSession, base: str) -> DataFrame:
    classified = parse_payload(classified_log(spark, base))
    kept = first_deliveries(classified.filter(F.col("accepted")))
    return outcomes(classified, kept)


def event_fulfillments_batch(spark: SparkSession, base: str) -> DataFrame:
    return current_fulfillments(fulfillment_candidates(kept_log(spark, base)))


def store_deactivation(spark: SparkSession, base: str) -> DataFrame:
    """Stores with the time of their first accepted uninstall event; such stores become inactive."""
    events, shops = _log(spark, base)
    uninstalls = (events.filter(F.col("hmac_valid") & (F.col("topic") == UNINSTALL_TOPIC))
                  .groupBy("store_id").agg(F.min("received_at").alias("deactivated_at")))
    return shops.join(uninstalls, "store_id", "left").select(
        "store_id", "store_key", F.when(F.col("deactivated_at").isNotNull(), F.lit(False))
        .otherwise(F.col("active")).alias("active"), "deactivated_at")


def store_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """When each store was first and last heard from, and whether data came after it uninstalled.

    A store is heard from through its orders, its customers and its accepted
    events other than the uninstall itself.
    """
    events = classified_log(spark, base).filter(F.col("accepted") & (F.col("topic") != UNINSTALL_TOPIC))
    signs = events.select("store_id", F.col("received_at").alias("at"))
    for feed in ("order_feed", "customer_feed"):
        signs = signs.unionByName(read_feed(spark, base, feed).select("store_id", F.col("ingested_at").alias("at")))
    seen = signs.groupBy("store_id").agg(F.min("at").alias("first_seen_at"), F.max("at").alias("last_seen_at"))
    late = F.coalesce(F.col("last_seen_at") > F.col("deactivated_at"), F.lit(False))
    return store_deactivation(spark, base).join(seen, "store_id", "left").select(
        "store_id", "store_key", "active", "first_seen_at", "last_seen_at", "deactivated_at",
        late.alias("seen_after_uninstall"))


APPLIED_ORDER_COLUMNS = ["store_id", "gid", "financial_status", "total_price", "processed_at", "updated_at", "source"]


def bulk_order_versions(order_feed: DataFrame) -> DataFrame:
    """The current bulk order of every key, in the shape of event order versions.

    The bulk side is reduced to the order sync's own choice first, so the
    combined state agrees with the current orders table on every key no
    event touched.
    """
    return order_versions(order_feed).select(
        "store_id", "gid", financial_status(F.col("financial_status")).alias("financial_status"), "total_price",
        F.coalesce(F.col("processed_at"), F.col("created_at")).alias("processed_at"), "updated_at",
        F.col("ingested_at").alias("arrived_at"), F.lit(None).cast("bigint").alias("event_id"),
        F.lit("bulk").alias("source"), F.lit(False).alias("from_event"))


def tag_event_versions(versions: DataFrame) -> DataFrame:
    return versions.select("store_id", "gid", "financial_status", "total_price", "processed_at", "updated_at",
                           F.col("received_at").alias("arrived_at"), "event_id", F.lit("event").alias("source"),
                           F.lit(True).alias("from_event"))


def version_precedence() -> list[Column]:
    """Greatest updated_at; ties prefer the event, then the later arrival, then the greater event id."""
    return [F.col("updated_at").desc_nulls_last(), F.col("from_event").desc(), F.col("arrived_at").desc(),
            F.col("event_id").desc_nulls_last()]


def newest_versions(versions: DataFrame) -> DataFrame:
    """Newest version per order over bulk and event versions: an older payload never wins."""
    return latest_by_key(versions, ["store_id", "gid"], version_precedence())


def apply_order_events(order_feed: DataFrame, event_versions: DataFrame) -> DataFrame:
    merged = newest_versions(bulk_order_versions(order_feed).unionByName(tag_event_versions(event_versions)))
    return merged.select(*APPLIED_ORDER_COLUMNS)


def event_order_apply_batch(spark: SparkSession, base: str) -> DataFrame:
    return apply_order_events(read_feed(spark, base, "order_feed"), order_versions_from_events(kept_log(spark, base)))


def order_channel_diff(spark: SparkSession, base: str) -> DataFrame:
    """Orders on which events and the bulk feed disagree in presence, status or total."""
    key = ["store_id", "gid"]
    events = newest_versions(tag_event_versions(order_versions_from_events(kept_log(spark, base)))).select(
        *key, F.struct("financial_status", "total_price", "updated_at").alias("e"))
    bulk = current_orders_at(spark, base, [*key, "financial_status", "total_price", "updated_at"]).select(
        *key, F.struct("financial_status", "total_price", "updated_at").alias("b"))
    e, b = F.col("e"), F.col("b")
    same = (e["financial_status"].eqNullSafe(b["financial_status"]) & e["total_price"].eqNullSafe(b["total_price"])
            & e.isNotNull() & b.isNotNull())
    issue = F.when(e.isNull(), F.lit("no_event")).when(b.isNull(), F.lit("no_bulk")).otherwise(F.lit("differs"))
    # A side without a time counts as the older one.
    newer = (F.when(e.isNull(), F.lit("bulk")).when(b.isNull(), F.lit("event"))
             .when(e["updated_at"].eqNullSafe(b["updated_at"]), F.lit("same"))
             .when(b["updated_at"].isNull() | (e["updated_at"] > b["updated_at"]), F.lit("event"))
             .otherwise(F.lit("bulk")))
    return events.join(bulk, key, "full").filter(~same).select(
        *key, issue.alias("issue"), newer.alias("newer"), b["financial_status"].alias("bulk_status"),
        e["financial_status"].alias("event_status"), b["total_price"].alias("bulk_total"),
        e["total_price"].alias("event_total"))


APPLIED_CUSTOMER_COLUMNS = ["store_id", "gid", "email", "accepts_marketing", "orders_count", "updated_at", "source"]


def apply_customer_events(customer_feed: DataFrame, event_customers: DataFrame) -> DataFrame:
    """Newest customer per key over the merged feed and event-embedded customers (event wins ties)."""
    feed = current_customers(customer_feed, ["store_id", "gid", "email", "accepts_marketing", "orders_count",
                                             "updated_at", "source", "ingested_at"])
    feed = feed.select(*APPLIED_CUSTOMER_COLUMNS, F.col("ingested_at").alias("arrived_at"),
                       F.lit(None).cast("bigint").alias("event_id"), F.lit(False).alias("from_event"))
    events = event_customers.select("store_id", "gid", "email", "accepts_marketing", "orders_count", "updated_at",
                                    F.lit("event").alias("source"), F.col("received_at").alias("arrived_at"),
                                    "event_id", F.lit(True).alias("from_event"))
    merged = latest_by_key(feed.unionByName(events), ["store_id", "gid"], version_precedence())
    return merged.select(*APPLIED_CUSTOMER_COLUMNS)


def event_customer_apply_batch(spark: SparkSession, base: str) -> DataFrame:
    return apply_customer_events(read_feed(spark, base, "customer_feed"),
                                 customer_versions_from_events(kept_log(spark, base)))


def order_day_totals(state: DataFrame) -> DataFrame:
    """Per (store_id, UTC day of processed_at): orders, paid orders and paid revenue."""
    paid = F.col("financial_status") == "paid"
    return state.groupBy("store_id", F.to_date("processed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(paid, F.lit(1))).alias("paid_orders"),
        F.coalesce(F.sum(F.when(paid, F.col("total_price"))), F.lit(0)).cast("decimal(19,4)").alias("paid_revenue"))


# Stores with their first accepted uninstall, restated in SQL.
STORE_DEACTIVATION_SQL = """
WITH u AS (SELECT store_id, min(received_at) AS deactivated_at FROM hook_events
           WHERE hmac_valid AND topic = 'app/uninstalled' GROUP BY 1)
SELECT s.store_id, s.store_key, CASE WHEN u.deactivated_at IS NOT NULL THEN false ELSE s.active END AS active,
       u.deactivated_at
FROM shops s LEFT JOIN u USING (store_id)
"""


# Signs of life of every store, restated in SQL.
STORE_LIFECYCLE_SQL = """
WITH u AS (SELECT store_id, min(received_at) AS deactivated_at FROM hook_events
           WHERE hmac_valid AND topic = 'app/uninstalled' GROUP BY 1),
signs AS (SELECT store_id, ingested_at AS seen_at FROM order_feed UNION ALL SELECT store_id, ingested_at FROM customer_feed
          UNION ALL SELECT store_id, received_at FROM hook_events WHERE hmac_valid AND topic <> 'app/uninstalled'),
seen AS (SELECT store_id, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at FROM signs GROUP BY 1)
SELECT s.store_id, s.store_key, CASE WHEN u.deactivated_at IS NOT NULL THEN false ELSE s.active END AS active,
       first_seen_at, last_seen_at, deactivated_at,
       coalesce(last_seen_at > deactivated_at, false) AS seen_after_uninstall
FROM shops s LEFT JOIN u USING (store_id) LEFT JOIN seen USING (store_id)
"""

# Orders on which events and the bulk feed disagree, restated in SQL.
ORDER_CHANNEL_DIFF_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {EVENTS_CTE},
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id, gid ORDER BY updated_at DESC NULLS LAST,
                                                 received_at DESC, event_id DESC) AS rn FROM ev_orders) WHERE rn = 1)
SELECT store_id, gid,
       CASE WHEN e.rn IS NULL THEN 'no_event' WHEN b.updated_at IS NULL THEN 'no_bulk' ELSE 'differs' END AS issue,
       CASE WHEN e.rn IS NULL THEN 'bulk' WHEN b.updated_at IS NULL THEN 'event' WHEN e.updated_at = b.updated_at THEN 'same'
            WHEN e.updated_at > b.updated_at THEN 'event' ELSE 'bulk' END AS newer,
       b.financial_status AS bulk_status, e.financial_status AS event_status, b.total_price AS bulk_total,
       e.total_price AS event_total
FROM e FULL JOIN cur_orders b USING (store_id, gid)
WHERE e.rn IS NULL OR b.updated_at IS NULL OR e.financial_status IS DISTINCT FROM b.financial_status
   OR e.total_price IS DISTINCT FROM b.total_price
"""

# Event fulfillment statuses (lower-case) in the raw text the bulk feed uses.
EVENT_FULFILLMENT_TO_RAW = {"fulfilled": "FULFILLED", "partial": "PARTIALLY_FULFILLED", "restocked": "RESTOCKED",
                            "unfulfilled": "UNFULFILLED"}


def order_rows_from_events(kept: DataFrame) -> DataFrame:
    """Order payloads of applicable kept events as rows shaped like the bulk order feed.

    The event shape is snake_case with money as text and numeric ids; it is
    mapped onto the bulk feed's columns (gids, decimals, instants, nested
    lines), with the receive time as ingest time, so both shapes go through
    the same merge and typing rules.
    """
    p = F.col("p")
    usable = kept.filter(applicable_order())
    raw_fulfillment = F.create_map(*[F.lit(x) for x in chain.from_iterable(EVENT_FULFILLMENT_TO_RAW.items())])

    def ts(col):
        return col.try_cast("timestamp")

    def line(li):
        return F.struct(
            F.concat(F.lit("gid://shop/LineItem/"), li["id"]).alias("gid"), li["title"].alias("title"),
            li["sku"].alias("sku"), li["vendor"].alias("vendor"), li["quantity"].try_cast("int").alias("quantity"),
            F.concat(F.lit("gid://shop/ProductVariant/"), li["variant_id"]).alias("variant_gid"),
            F.concat(F.lit("gid://shop/Product/"), li["product_id"]).alias("product_gid"),
            money_text(li["price"]).alias("price"),
            money_text(li["total_discount"], default_zero=False).alias("total_discount"),
            F.transform(li["discount_allocations"], lambda a: money_text(a["amount"], default_zero=False))
            .alias("discount_allocations"),
            li["fulfillment_status"].alias("fulfillment_status"),
            li["requires_shipping"].try_cast("boolean").alias("requires_shipping"),
            li["taxable"].try_cast("boolean").alias("taxable")).cast(LINE_ITEM)

    # The feed has coordinates as numbers; text that is none reads as missing.
    address = F.when(p["shipping_address"].isNotNull(), F.struct(*[
        p["shipping_address"][f.name].try_cast(f.dataType).alias(f.name) for f in ORDER_FEED["shipping_address"].dataType]))
    name = F.coalesce(F.nullif(p["name"], F.lit("")), F.concat(F.lit("#"), p["order_number"]),
                      F.concat(F.lit("#"), p["id"]))
    exprs = {
        "store_id": F.col("store_id"), "gid": order_gid(p), "legacy_id": p["id"].try_cast("bigint"), "name": name,
        "email": p["email"], "customer_gid": F.concat(F.lit("gid://shop/Customer/"), p["customer"]["id"]),
        "financial_status": p["financial_status"],
        "fulfillment_status": F.try_element_at(raw_fulfillment, F.lower(p["fulfillment_status"])),
        "currency_code": p["currency"], "presentment_currency_code": F.lit(None).cast("string"),
        "subtotal_price": money_text(p["subtotal_price"], default_zero=False),
        "total_price": money_text(p["total_price"], default_zero=False),
        "total_tax": money_text(p["total_tax"], default_zero=False),
        "total_discounts": money_text(p["total_discounts"], default_zero=False),
        "total_shipping": money_text(p["total_shipping_price_set"]["shop_money"]["amount"], default_zero=False),
        "presentment_total_price": F.lit(None).cast(MONEY), "source_name": p["source_name"],
        "tags": F.array().cast("array<string>"), "note": p["note"], "processed_at": ts(p["processed_at"]),
        "created_at": ts(p["created_at"]), "updated_at": ts(p["updated_at"]), "cancelled_at": ts(p["cancelled_at"]),
        "closed_at": ts(p["closed_at"]), "shipping_address": address,
        "line_items": F.transform(F.coalesce(p["line_items"], F.array().cast(T.ArrayType(_LINE))), line),
        "ingested_at": F.col("received_at"),
    }
    return usable.select(*[exprs[f.name].cast(f.dataType).alias(f.name) for f in ORDER_FEED.fields], "event_id")


def merged_order_versions(order_feed: DataFrame, event_rows: DataFrame) -> DataFrame:
    """Chosen full order versions over the bulk feed and event order rows.

    The same precedence as the event apply: greatest updated_at; ties prefer
    the event, then the later arrival, then the greater event id.  The result
    has the bulk feed's columns, so the order, line and address typing of the
    order sync applies unchanged, and ``source``: ``event`` or ``bulk``.
    """
    bulk = order_versions(order_feed).select("*", F.lit(None).cast("bigint").alias("event_id"),
                                             F.lit(False).alias("from_event"))
    events = event_rows.withColumn("from_event", F.lit(True))
    both = bulk.unionByName(events).withColumn("arrived_at", F.col("ingested_at"))
    chosen = latest_by_key(both, ["store_id", "gid"], version_precedence(), heavy=HEAVY_ORDER_COLUMNS)
    return chosen.select(*order_feed.columns,
                         F.when(F.col("from_event"), F.lit("event")).otherwise(F.lit("bulk")).alias("source"))

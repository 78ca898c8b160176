"""Explicit schemas of the raw feeds and the canonical value domains.

Readers never infer a schema: each feed is read with the StructType below so a
drifting file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
GEO = T.DecimalType(10, 7)
RATE = T.DecimalType(7, 4)

_S, _L, _I, _B, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOPS = _struct(("store_id", _L), ("store_key", _S), ("display_name", _S), ("active", _B),
                ("timezone", _S), ("currency_code", _S), ("installed_at", _TS))

LOCATION_ADDRESS = _struct(("address1", _S), ("city", _S), ("province", _S), ("country_code", _S),
                           ("zip", _S), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()))

LOCATION_NODES = _struct(("store_id", _L), ("gid", _S), ("legacy_id", _L), ("name", _S),
                         ("is_active", _B), ("fulfills_online_orders", _B), ("ships_inventory", _B),
                         ("address", LOCATION_ADDRESS), ("pulled_at", _TS))

CATALOG_LINES = _struct(("export_id", _S), ("store_id", _L), ("line_no", _L), ("line", _S))

QUANTITY = _struct(("name", _S), ("quantity", _L))

STOCK_PULLS = _struct(("store_id", _L), ("pulled_at", _TS), ("item_gid", _S), ("item_legacy_id", _L),
                      ("sku", _S), ("tracked", _B), ("variant_gid", _S), ("location_gid", _S),
                      ("quantities", T.ArrayType(QUANTITY)))

SESSION_REPORTS = _struct(("report_id", _S), ("store_id", _L), ("pulled_at", _TS),
                          ("columns", T.ArrayType(_S)), ("cells", T.ArrayType(T.ArrayType(_S))))

SYNC_RUNS = _struct(("run_id", _L), ("store_id", _L), ("resource", _S), ("started_at", _TS),
                    ("finished_at", _TS), ("outcome", _S), ("error", _S))

SHIPPING_ADDRESS = _struct(("name", _S), ("first_name", _S), ("last_name", _S), ("address1", _S),
                           ("city", _S), ("province", _S), ("country_code", _S), ("zip", _S),
                           ("latitude", T.DoubleType()), ("longitude", T.DoubleType()))

LINE_ITEM = _struct(("gid", _S), ("title", _S), ("sku", _S), ("vendor", _S), ("quantity", _I),
                    ("variant_gid", _S), ("product_gid", _S), ("price", MONEY), ("total_discount", MONEY),
                    ("discount_allocations", T.ArrayType(MONEY)), ("fulfillment_status", _S),
                    ("requires_shipping", _B), ("taxable", _B))

ORDER_FEED = _struct(("store_id", _L), ("gid", _S), ("legacy_id", _L), ("name", _S), ("email", _S),
                     ("customer_gid", _S), ("financial_status", _S), ("fulfillment_status", _S),
                     ("currency_code", _S), ("presentment_currency_code", _S), ("subtotal_price", MONEY),
                     ("total_price", MONEY), ("total_tax", MONEY), ("total_discounts", MONEY),
                     ("total_shipping", MONEY), ("presentment_total_price", MONEY), ("source_name", _S),
                     ("tags", T.ArrayType(_S)), ("note", _S), ("processed_at", _TS), ("created_at", _TS),
                     ("updated_at", _TS), ("cancelled_at", _TS), ("closed_at", _TS),
                     ("shipping_address", SHIPPING_ADDRESS), ("line_items", T.ArrayType(LINE_ITEM)),
                     ("ingested_at", _TS))

CUSTOMER_FEED = _struct(("store_id", _L), ("gid", _S), ("legacy_id", _L), ("email", _S), ("phone", _S),
                        ("first_name", _S), ("last_name", _S), ("number_of_orders", _S),
                        ("amount_spent", MONEY), ("currency_code", _S), ("marketing_state", _S),
                        ("source", _S), ("created_at", _TS), ("updated_at", _TS), ("ingested_at", _TS))

REFUND_FEED = _struct(("store_id", _L), ("gid", _S), ("legacy_id", _L), ("order_gid", _S), ("note", _S),
                      ("amount", MONEY), ("currency_code", _S), ("created_at", _TS), ("pulled_at", _TS))

REFUND_LINES = _struct(("store_id", _L), ("gid", _S), ("legacy_id", _L), ("refund_gid", _S), ("line_gid", _S),
                       ("variant_gid", _S), ("product_gid", _S), ("quantity", _I), ("subtotal", MONEY),
                       ("restock_type", _S), ("pulled_at", _TS))

HOOK_EVENTS = _struct(("event_id", _L), ("store_id", _L), ("topic", _S), ("delivery_id", _S),
                      ("received_at", _TS), ("hmac_valid", _B), ("payload", _S), ("payload_size", _I),
                      ("status", _S), ("processed_at", _TS), ("error", _S))

SUBSCRIPTION_RECORDS = _struct(("store_id", _L), ("public_id", _S), ("external_id", _S),
                               ("extra_data", _struct(("contract_gid", _S))), ("customer", _S),
                               ("every", _L), ("every_period", _L), ("live", _B), ("cancelled", _S),
                               ("created", _S), ("updated", _S), ("currency_code", _S), ("pulled_at", _TS))

AUDIT_CALLS = _struct(("call_id", _L), ("called_at", _TS), ("caller", _S), ("store_id", _L), ("surface", _S),
                      ("route_or_tool", _S), ("params", _S), ("status_code", _I), ("latency_ms", _I),
                      ("request_id", _S))

WEB_EVENTS = _struct(("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L), ("event_type", _S),
                     ("value", T.DoubleType()), ("props", _S))

FEEDS = {
    "shops": SHOPS,
    "location_nodes": LOCATION_NODES,
    "catalog_lines": CATALOG_LINES,
    "stock_pulls": STOCK_PULLS,
    "session_reports": SESSION_REPORTS,
    "sync_runs": SYNC_RUNS,
    "order_feed": ORDER_FEED,
    "customer_feed": CUSTOMER_FEED,
    "refund_feed": REFUND_FEED,
    "refund_lines": REFUND_LINES,
    "hook_events": HOOK_EVENTS,
    "subscription_records": SUBSCRIPTION_RECORDS,
    "audit_calls": AUDIT_CALLS,
    "events": WEB_EVENTS,
}

# Canonical value domains of the commerce model.
# Order financial statuses (lower-case).
FINANCIAL_STATUSES = ["pending", "authorized", "partially_paid", "paid", "partially_refunded",
                      "refunded", "voided", "expired"]
# Raw order fulfillment status (exact upper-case text) -> canonical order fulfillment status.
ORDER_FULFILLMENT_MAP = {
    "FULFILLED": "fulfilled",
    "PARTIALLY_FULFILLED": "partial",
    "IN_PROGRESS": "partial",
    "RESTOCKED": "restocked",
    "UNFULFILLED": "unfulfilled",
    "ON_HOLD": "unfulfilled",
    "OPEN": "unfulfilled",
    "PENDING_FULFILLMENT": "unfulfilled",
    "SCHEDULED": "unfulfilled",
}
# Line item fulfillment statuses (lower-case).
LINE_FULFILLMENT_STATUSES = ["unfulfilled", "partial", "fulfilled", "not_eligible"]
# Product statuses (lower-case); anything else reads as the default below.
PRODUCT_STATUSES = ["active", "archived", "draft"]
DEFAULT_PRODUCT_STATUS = "active"
# Subscription billing interval codes of the provider feed.
INTERVAL_CODES = {1: "day", 2: "week", 3: "month", 4: "year"}
# Order topics of the event log; app/uninstalled deactivates a store.
ORDER_TOPICS = ["orders/create", "orders/updated", "orders/paid", "orders/cancelled", "orders/fulfilled"]
UNINSTALL_TOPIC = "app/uninstalled"
# Keys whose values never leave the audit log unredacted (compared lower-cased).
SENSITIVE_PARAM_KEYS = ["password", "token", "secret", "authorization", "api_key"]
REDACTED = "[REDACTED]"
DEFAULT_CURRENCY = "USD"

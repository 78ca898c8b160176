"""Event outcome rules on made-up deliveries (payloads invented for the test)."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from merchantlake.plans import events as E
from merchantlake.plans.orders import addresses_of_versions
from merchantlake.sources.tables import read_feed
from tests.feeds import shop, ts, write_feeds


def _event(eid, topic, payload, store=1, hmac=True, delivery=None, minute=0):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {"event_id": eid, "store_id": store, "topic": topic, "delivery_id": delivery,
            "received_at": ts(f"2026-05-01T10:{minute:02d}:00"), "hmac_valid": hmac, "payload": text,
            "payload_size": len(text), "status": "received"}


ORDER = {"id": 10, "admin_graphql_api_id": "gid://shop/Order/10", "financial_status": "PAID", "total_price": "5.00",
         "processed_at": "2026-05-01T09:00:00+02:00", "updated_at": "2026-05-01T09:30:00+02:00",
         "customer": {"id": 7, "email": "someone@example.test", "accepts_marketing": None, "orders_count": 3},
         "fulfillments": [{"id": 1, "status": "success", "location_id": 3, "created_at": "2026-05-01T09:40:00Z"},
                          {"id": 2, "status": None}]}


def test_outcomes(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"shops": [shop(1)], "hook_events": [
        _event(1, "orders/create", ORDER, hmac=False),
        _event(2, "orders/create", ORDER, store=9),
        _event(3, "orders/create", ORDER, delivery="d1", minute=5),
        _event(4, "orders/create", ORDER, delivery="d1", minute=1),
        _event(5, "products/update", {"id": 1}),
        _event(6, "orders/updated", '{"id": 11, "financial_status": "paid"'),
        _event(7, "orders/updated", {"name": "#1"}),
        _event(8, "orders/updated", dict(ORDER, id=12, admin_graphql_api_id=None, financial_status="weird")),
        _event(9, "app/uninstalled", {"id": 1}),
        _event(10, "app/uninstalled", "[1]"),
    ]})
    got = {r["event_id"]: (r["outcome"], r["error"] is not None) for r in E.outcome_log(spark, base).collect()}
    assert got == {1: ("rejected", False), 2: ("rejected", False), 3: ("duplicate", False),
                   4: ("processed", False), 5: ("unsupported", True), 6: ("failed", True), 7: ("failed", True),
                   8: ("failed", True), 9: ("processed", False), 10: ("failed", True)}
    reasons = {r["event_id"]: r["reason"] for r in E.classified_log(spark, base).collect()}
    assert reasons[1] == "bad_signature" and reasons[2] == "unknown_store" and reasons[4] is None

    orders = E.event_order_apply_batch(spark, base).filter(F.col("source") == "event").collect()
    assert [(r["gid"], r["financial_status"], str(r["total_price"])) for r in orders] == [
        ("gid://shop/Order/10", "paid", "5.0000")]
    assert orders[0]["updated_at"] == ts("2026-05-01T07:30:00").replace(tzinfo=None)
    customers = E.event_customer_apply_batch(spark, base).collect()
    assert [(r["gid"], r["accepts_marketing"], r["orders_count"]) for r in customers] == [
        ("gid://shop/Customer/7", False, 3)]
    fulfillments = E.event_fulfillments_batch(spark, base).collect()
    assert [(r["gid"], r["order_gid"], r["location_id"]) for r in fulfillments] == [
        ("gid://shop/Fulfillment/1", "gid://shop/Order/10", 3)]
    stores = {r["store_id"]: (r["active"], r["deactivated_at"]) for r in E.store_deactivation(spark, base).collect()}
    assert stores == {1: (False, ts("2026-05-01T10:00:00").replace(tzinfo=None))}
    assert read_feed(spark, base, "hook_events").count() == 10


def test_gzip_bodies_go_through_the_same_rules(spark):
    import gzip

    from pyspark.sql import types as T

    from merchantlake.schemas import HOOK_EVENTS
    from merchantlake.sources.pages import decode_payloads

    # Bodies made up for the test: one gzip order, one plain order, one broken gzip.
    body = json.dumps(ORDER).encode()
    raw = [(1, bytearray(gzip.compress(body)), "d1"), (2, bytearray(body), "d2"), (3, bytearray(b"\x1f\x8b??"), "d3")]
    fields = [T.StructField("payload", T.BinaryType()) if f.name == "payload" else f for f in HOOK_EVENTS.fields]
    rows = [(eid, 1, "orders/create", d, ts(f"2026-05-01T10:0{eid}:00"), True, p, len(p), "received", None, None)
            for eid, p, d in raw]
    events = decode_payloads(spark.createDataFrame(rows, T.StructType(fields)))
    shops = spark.createDataFrame([(1, "s", "S", True, "UTC", "USD", ts("2024-01-01T00:00:00"))],
                                  "store_id long, store_key string, display_name string, active boolean, "
                                  "timezone string, currency_code string, installed_at timestamp")
    classified = E.parse_payload(E.classify(events, shops))
    kept = E.first_deliveries(classified.filter(F.col("accepted")))
    got = {r["event_id"]: r["outcome"] for r in E.outcomes(classified, kept).collect()}
    assert got == {1: "processed", 2: "processed", 3: "failed"}


def test_shipping_addresses_in_order_events(spark, tmp_path):
    """Coordinates come as numbers or text; anything but an object is no address."""
    def order_event(number, address):
        return _event(number, "orders/create", {"id": number, "updated_at": "2026-05-01T09:30:00Z",
                                                "shipping_address": address}, minute=number)

    base = write_feeds(spark, str(tmp_path), {"shops": [shop(1)], "hook_events": [
        order_event(1, {"first_name": "Ida", "last_name": "Lund", "name": "", "city": "Åre", "latitude": 63.39912345678,
                        "longitude": "13.08155555"}),
        order_event(2, {"name": "Bo", "latitude": "", "longitude": "north"}), order_event(3, {}), order_event(4, None),
        order_event(5, "Åre")]})
    versions = E.order_rows_from_events(E.kept_log(spark, base))
    found = {r["order_gid"][-1]: (r["name"], r["city"], r["latitude"], r["longitude"])
             for r in addresses_of_versions(versions).collect()}
    assert found == {"1": ("Ida Lund", "Åre", Decimal("63.3991235"), Decimal("13.0815556")), "2": ("Bo", None, None, None),
                     "3": (None, None, None, None)}

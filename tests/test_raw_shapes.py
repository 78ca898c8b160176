"""Saved API responses into flat feeds (all JSON made up for the tests)."""

import datetime as dt
import json

from merchantlake.plans.customers import current_customers
from merchantlake.plans.inventory import current_levels, current_locations
from merchantlake.plans.raw_shapes import (customer_feed_from_export, location_nodes_from_pages,
                                           refund_feed_from_responses, stock_pulls_from_pages)
from merchantlake.plans.refunds import current_refunds

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _pages(spark, docs, col="page"):
    return spark.createDataFrame([(1, T0, json.dumps(d)) for d in docs], f"store_id long, pulled_at timestamp, {col} string")


def test_inventory_and_location_pages(spark):
    locations = location_nodes_from_pages(_pages(spark, [{"edges": [
        {"node": {"id": "gid://shop/Location/1", "legacyResourceId": "1", "name": "Main", "isActive": True,
                  "address": {"city": "Town", "country": "CA"}}},
        {"node": None}], "pageInfo": {"hasNextPage": False}}]))
    (loc,) = current_locations(locations).collect()
    assert (loc["gid"], loc["is_active"], loc["ships_inventory"], loc["city"], loc["country_code"]) == (
        "gid://shop/Location/1", True, False, "Town", "CA")
    item = {"id": "gid://shop/InventoryItem/9", "legacyResourceId": "9", "sku": "S-9", "tracked": True,
            "variant": {"id": "gid://shop/ProductVariant/3"},
            "inventoryLevels": {"edges": [
                {"node": {"location": {"id": "gid://shop/Location/1"},
                          "quantities": [{"name": "available", "quantity": 4}, {"name": "on_hand", "quantity": "x"},
                                         {"name": "available", "quantity": 5}]}},
                {"node": {"location": {"id": "gid://shop/Location/404"}, "quantities": []}}]}}
    pulls = stock_pulls_from_pages(_pages(spark, [{"edges": [{"node": item}]}]))
    assert pulls.count() == 2
    (level,) = current_levels(pulls, locations).collect()
    assert (level["item_gid"], level["available"], level["on_hand"], level["variant_gid"]) == (
        "gid://shop/InventoryItem/9", 5, None, "gid://shop/ProductVariant/3")


def test_refund_responses(spark):
    # Made up for the test: a refund just before midnight in its own zone, and one without a numeric id.
    response = {"order": {"id": "gid://shop/Order/77", "refunds": [
        {"id": "gid://shop/Refund/31", "createdAt": "2026-08-09T00:00:00Z", "totalRefundedSet": None},
        {"id": "gid://shop/Refund/30", "legacyResourceId": "30", "createdAt": "2026-08-08T23:45:00+09:00",
         "totalRefundedSet": {"shopMoney": {"amount": "0.075", "currencyCode": "JPY"}}}]}}
    feed = refund_feed_from_responses(_pages(spark, [response], col="response"))
    got = {r["gid"]: r for r in current_refunds(feed).collect()}
    assert set(got) == {"gid://shop/Refund/30"}
    r = got["gid://shop/Refund/30"]
    assert (str(r["amount"]), r["currency_code"], r["order_gid"], r["created_at"]) == (
        "0.0750", "JPY", "gid://shop/Order/77", dt.datetime(2026, 8, 8, 14, 45))


def test_customer_export_lines(spark):
    lines = [json.dumps({"id": "gid://shop/Customer/1", "legacyResourceId": "1", "email": " A@x.test ",
                         "numberOfOrders": "12", "amountSpent": {"amount": "99.10", "currencyCode": "USD"},
                         "emailMarketingConsent": {"marketingState": "SUBSCRIBED"},
                         "createdAt": "2025-01-01T00:00:00Z", "updatedAt": "2026-01-01T00:00:00Z"}),
             "not json", json.dumps({"email": "no id"})]
    df = spark.createDataFrame([(1, line, T0) for line in lines], "store_id long, line string, ingested_at timestamp")
    (c,) = current_customers(customer_feed_from_export(df)).collect()
    assert (c["email"], c["orders_count"], str(c["total_spent"]), c["accepts_marketing"]) == (
        " A@x.test ", 12, "99.1000", True)

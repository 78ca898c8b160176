"""Report rules on small hand-built feeds."""

from decimal import Decimal

import pytest

from merchantlake.plans import inventory, kpi, lookups, orders, refunds, revenue, sales
from tests.feeds import line, money, order, shop, ts, write_feeds


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_store_comparison_over_half_a_year(spark, tmp_path):
    """Store 4 sells in two currencies over the window's borders, store 6 only has a refund, store 9 is closed."""
    base = write_feeds(spark, str(tmp_path), {
        "shops": [shop(4, currency="EUR"), shop(6), shop(9, active=False)],
        "order_feed": [
            order(4, 41, "paid", "17.35", processed="2026-01-01T00:00:00", currency="EUR", lines=[line(4), line(None)]),
            order(4, 42, "Paid", "8.15", processed="2026-06-30T23:59:59", currency="SEK", lines=[line(0)]),
            order(4, 43, "paid", "900", processed="2026-07-01T00:00:00", currency="SEK", lines=[line(7)]),
            order(4, 44, "VOIDED", "61", currency="SEK", lines=[line(8)]),
            order(4, 45, "lost", "3", currency="EUR"),
            order(9, 91, "paid", "12"),
        ],
        "refund_feed": [
            {"store_id": store, "gid": f"gid://shop/Refund/{n}", "legacy_id": n, "order_gid": "gid://shop/Order/43",
             "amount": money(amount), "created_at": ts(created), "pulled_at": ts("2026-09-09T00:00:00")}
            for store, n, amount, created in [(4, 7, "30.25", "2026-06-30T10:00:00"), (4, 8, "2", "2026-07-01T00:00:00"),
                                              (6, 9, "1.75", "2026-01-01T00:00:00")]],
    })
    found = {r["store_id"]: r.asDict() for r in revenue.compare_stores(spark, base).collect()}
    assert found == {
        4: {"store_id": 4, "store_key": "store-4", "order_count": 4, "paid_revenue": money("25.50"), "units": 5,
            "refunds_total": money("30.25"), "net_revenue": money("-4.75"), "currency": "EUR",
            "status_counts": {"paid": 2, "voided": 1}, "mixed_currency": False},
        6: {"store_id": 6, "store_key": "store-6", "order_count": 0, "paid_revenue": money(0), "units": 0,
            "refunds_total": money("1.75"), "net_revenue": money("-1.75"), "currency": None, "status_counts": {},
            "mixed_currency": False}}


def test_compare_keeps_store_without_orders_and_rejects_empty_window(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"shops": [shop(1)], "order_feed": [order(1, 1, processed="2025-01-01")]})
    (row,) = revenue.compare_stores(spark, base).collect()
    assert row["order_count"] == 0 and row["paid_revenue"] == 0 and row["currency"] is None
    assert dict(row["status_counts"]) == {} and row["mixed_currency"] is False
    with pytest.raises(ValueError):
        revenue.compare_stores(spark, base, since="2026-01-01", until="2026-01-01")


def test_half_open_window(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"order_feed": [
        order(1, 1, processed="2026-01-01T00:00:00"), order(1, 2, processed="2026-01-01T12:00:00"),
        order(1, 3, processed="2026-01-02T00:00:00")]})
    out = revenue.count_by_status(spark, base, since="2026-01-01T00:00:00Z", until="2026-01-02T00:00:00Z")
    assert rows(out, "store_id", "financial_status", "order_count") == [(1, "paid", 2)]


def test_latest_version_wins_not_last_arrival(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"order_feed": [
        order(1, 1, "pending", updated="2026-02-02T00:00:00", ingested="2026-02-03T00:00:00"),
        order(1, 1, "paid", updated="2026-02-05T00:00:00", ingested="2026-02-01T00:00:00"),
        order(1, 1, "paid", updated="2026-02-05T00:00:00", ingested="2026-02-01T00:00:00"),
    ]})
    assert rows(orders.sync_orders(spark, base), "gid", "financial_status") == [("gid://shop/Order/1", "paid")]


def test_line_rules(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"order_feed": [order(1, 1, lines=[
        line(quantity=6, discount=None, allocations=[0.25, 0.25, 0.25]),
        line(quantity=None, discount=3, allocations=[]),
        line(quantity=0, discount=1.1, allocations=[None, 0.9], variant=None, title=None),
    ])]})
    got = rows(orders.sync_order_lines(spark, base), "line_position", "quantity", "total_discount", "variant_id",
               "title", "requires_shipping")
    assert got == [(1, 6, Decimal("0.7500"), 11, "Item", True), (2, 1, Decimal("3.0000"), 11, "Item", True),
                   (3, 0, Decimal("2.0000"), None, "", True)]


def test_source_name_and_status_mapping(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"order_feed": [
        order(1, 1, "Paid", source_name="web", fulfillment_status="IN_PROGRESS"),
        order(1, 2, "unknown", source_name="", fulfillment_status="fulfilled"),
        order(1, 3, None, fulfillment_status="ON_HOLD")]})
    got = rows(orders.sync_orders(spark, base), "legacy_id", "financial_status", "fulfillment_status", "source_name")
    assert got == [(1, "paid", "partial", "WEB"), (2, None, None, None), (3, None, "unfulfilled", None)]


def test_kpi_counts_current_orders_on_days_with_sessions(spark, tmp_path):
    cells = [["2026-02-27", "16", "0"], ["2026-02-28", None, "0"], ["2026-03-02", "7", "0"], ["2026-07-01", "5", "0"]]
    base = write_feeds(spark, str(tmp_path), {
        "session_reports": [{"report_id": "r", "store_id": 4, "pulled_at": ts("2026-07-02T00:00:00"),
                             "columns": ["day", "sessions", "orders"], "cells": cells}],
        "order_feed": [
            # The first order was paid, then refunded: it counts, without revenue or units.
            order(4, 1, "paid", 80, "2026-02-27T23:59:59", updated="2026-02-28T01:00:00", lines=[line(9)]),
            order(4, 1, "refunded", 80, "2026-02-27T23:59:59", updated="2026-03-05T00:00:00", lines=[line(9)]),
            order(4, 2, "paid", 10.01, "2026-02-27T00:00:00", lines=[line(2), line(0)]),
            order(4, 3, "paid", 0, "2026-02-27T05:00:00"),
            order(4, 4, "paid", 31, "2026-02-28T00:00:00", lines=[line(1)]),
            order(4, 5, "paid", 12, "2026-03-01T12:00:00")]})
    got = rows(kpi.kpi_daily(spark, base), "date", "sessions", "orders", "units", "revenue", "conversion_rate", "aov")
    assert [(d.isoformat(), *rest) for d, *rest in got] == [
        ("2026-02-27", 16, 3, 2, money(10.01), money(0.1875), money(3.3367)),
        ("2026-02-28", None, 1, 1, money(31), None, money(31)),
        ("2026-03-02", 7, 0, 0, money(0), money(0), None)]


def _stock(store, item, location, available, day=2):
    return {"store_id": store, "pulled_at": ts(f"2026-04-0{day}T00:00:00"), "item_gid": f"gid://shop/InventoryItem/{item}",
            "item_legacy_id": item, "sku": f"S{item}", "tracked": True,
            "location_gid": f"gid://shop/Location/{location}", "quantities": [{"name": "available", "quantity": available}]}


def _stock_feeds(spark, root, pulls):
    places = [{"store_id": store, "gid": f"gid://shop/Location/{n}", "legacy_id": n, "name": f"Depot {store}-{n}",
               "pulled_at": ts("2026-04-01T00:00:00")} for store in (1, 2) for n in (1, 2)]
    return write_feeds(spark, root, {"location_nodes": places, "stock_pulls": pulls})


def test_low_stock_ranks_the_latest_levels_of_each_store(spark, tmp_path):
    base = _stock_feeds(spark, str(tmp_path), [
        _stock(1, 7, 1, -3, day=1), _stock(1, 7, 1, 9, day=3),  # restocked since
        _stock(1, 8, 2, -1), _stock(1, 8, 1, -1),  # a tie goes by location
        _stock(1, 6, 1, 10), _stock(1, 5, 1, None), _stock(1, 4, 3, 0),  # at the threshold, unknown, unknown location
        _stock(2, 7, 2, 8)])
    got = rows(inventory.low_stock_ranked(spark, base), "store_id", "rank", "sku", "available", "location_name")
    assert got == [(1, 1, "S8", -1, "Depot 1-1"), (1, 2, "S8", -1, "Depot 1-2"), (1, 3, "S7", 9, "Depot 1-1"),
                   (2, 1, "S7", 8, "Depot 2-2")]


def test_levels_by_store_location_and_sku(spark, tmp_path):
    base = _stock_feeds(spark, str(tmp_path), [_stock(1, 1, 1, 5), _stock(1, 2, 2, 6), _stock(2, 1, 1, 7)])
    assert rows(inventory.filter_levels(spark, base, store_ids=[1]), "available") == [(5,), (6,)]
    assert rows(inventory.filter_levels(spark, base, location_gid="gid://shop/Location/1", sku="S1"), "available") == [
        (5,), (7,)]


def test_order_spec_by_customer_email_tag_and_sku(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"order_feed": [
        order(1, 1, customer_gid="c1", email="a@x.test", tags=["gift"], lines=[line(sku="K"), line(sku="K")]),
        order(1, 2, customer_gid="c1", email="b@x.test", lines=[line(sku="L")]),
        order(1, 3, email=None, lines=[line(sku="K")])]})

    def found(**parts):
        out = lookups.filter_orders(spark, base, fulfillment_statuses=None, **parts)
        return [r["name"] for r in out.orderBy("name").collect()]
    assert found(customer_gid="c1") == ["#1", "#2"] and found(sku="K") == ["#1", "#3"]
    assert found(customer_gid="c1", sku="L", email="b@x.test") == ["#2"] and found(tag="gift") == ["#1"]


def test_keyset_pages_do_not_overlap(spark, tmp_path):
    feed = [order(1, n, processed=f"2026-03-0{n}T00:00:00") for n in range(1, 6)]
    base = write_feeds(spark, str(tmp_path), {"order_feed": feed})
    first = lookups.latest_orders_page(spark, base, after=("2026-12-31T00:00:00Z", 0), size=2).collect()
    assert [r["legacy_id"] for r in first] == [5, 4] and all(r["has_more"] for r in first)
    last = first[-1]
    second = lookups.latest_orders_page(spark, base, after=(last["processed_at"].isoformat(), last["legacy_id"]),
                                        size=2).collect()
    assert [r["legacy_id"] for r in second] == [3, 2]
    third = lookups.latest_orders_page(spark, base, after=("2026-03-02T00:00:00Z", 2), size=2).collect()
    assert [r["legacy_id"] for r in third] == [1] and not third[0]["has_more"]


def test_distinct_orders_per_product_day(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"order_feed": [
        order(1, 1, lines=[line(1, price=10, product=7), line(2, price=10, discount=1, product=7)]),
        order(1, 2, lines=[line(1, price=5, product=7)])]})
    (r,) = sales.product_daily_sales(spark, base).collect()
    assert (r["units"], r["revenue"], r["orders"]) == (4, Decimal("34.0000"), 2)


def test_refund_defaults_and_rejects(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"refund_feed": [
        {"store_id": 1, "gid": "gid://shop/Refund/1", "legacy_id": 1, "order_gid": "o", "amount": None,
         "created_at": ts("2026-01-01T00:00:00"), "pulled_at": ts("2026-01-02T00:00:00")},
        {"store_id": 2, "gid": "gid://shop/Refund/1", "legacy_id": 1, "order_gid": "o", "amount": money(3),
         "currency_code": "CAD", "created_at": ts("2026-01-01T00:00:00"), "pulled_at": ts("2026-01-02T00:00:00")},
        {"store_id": 1, "gid": "gid://shop/Refund/9", "legacy_id": None, "order_gid": "o",
         "created_at": ts("2026-01-01T00:00:00"), "pulled_at": ts("2026-01-02T00:00:00")}]})
    got = rows(refunds.sync_refunds(spark, base), "store_id", "gid", "amount", "currency_code")
    assert got == [(1, "gid://shop/Refund/1", Decimal("0.0000"), "USD"), (2, "gid://shop/Refund/1", Decimal("3.0000"), "CAD")]


def test_local_day_uses_store_zone(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"shops": [shop(1, tz="America/Los_Angeles")], "order_feed": [
        order(1, 1, processed="2026-03-13T02:00:00"), order(1, 2, processed="2026-03-08T09:30:00")]})
    got = rows(revenue.local_day_sales(spark, base), "local_day", "orders")
    assert [(d.isoformat(), n) for d, n in got] == [("2026-03-08", 1), ("2026-03-12", 1)]

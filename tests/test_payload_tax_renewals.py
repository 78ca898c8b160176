"""Payload fields, sales tax and missed renewals on small cases. All values are made up for the tests."""

import datetime as dt

from merchantlake.plans import payload_fields, renewals, tax
from tests.feeds import money, order, shop, ts, write_feeds

UTC = dt.timezone.utc


def test_payload_fields_by_week(spark):
    events = [
        ("a", "2026-01-05T00:00:00", '{"id": 1, "lines": [{"price": "2"}, {"price": 3}, {"price": 4}], "x": null}'),
        ("a", "2026-01-11T23:59:59", '{"lines": [], "id": 2}'),
        ("a", "2026-01-12T00:00:00", '{"id": "3", "a.b": 1, "a": {"b": 2}, "id": 4, "m": [[true]]}'),
        ("b", "2026-01-12T00:00:00", '{"id": 1} x'), ("b", "2026-01-12T00:00:00", "[1]"),
        ("b", "2026-01-12T00:00:00", ""), ("b", "2026-01-12T00:00:00", '{"half": NaN}'),
        ("b", "2026-01-12T00:00:00", '{"n": ' + "9" * 5000 + "}")]
    rows = spark.createDataFrame([(t, ts(at), p) for t, at, p in events], "topic string, received_at timestamp, payload string")
    first, second = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
    assert {tuple(r) for r in payload_fields.fields_of(rows).collect()} == {
        ("a", first, "id", "number", 2, 2, True), ("a", first, "lines", "array", 2, 2, True),
        ("a", first, "lines[]", "object", 1, 2, True), ("a", first, "lines[].price", "string", 1, 2, True),
        ("a", first, "lines[].price", "number", 1, 2, True), ("a", first, "x", "null", 1, 2, True),
        ("a", second, "id", "number", 1, 1, False), ("a", second, "a.b", "number", 1, 1, True),
        ("a", second, "a", "object", 1, 1, True), ("a", second, "m", "array", 1, 1, True),
        ("a", second, "m[]", "array", 1, 1, True), ("a", second, "m[][]", "boolean", 1, 1, True),
        ("b", second, "n", "number", 1, 1, True)}
    assert payload_fields.fields_of(rows.limit(0)).count() == 0


def test_deeply_nested_payloads_do_not_stop_the_report():
    assert payload_fields.payload_fields('{"a":' * 200 + "1" + "}" * 200) is not None
    assert payload_fields.payload_fields("[" * 10**6) is None


def test_sales_tax_by_local_month_and_place(spark, tmp_path):
    def sold(n, processed, country, province, tax_paid, **extra):
        place = {"country_code": country, "province": province}
        return order(extra.pop("store", 1), n, processed=processed, total=10, total_tax=money(tax_paid),
                     total_shipping=money(2), shipping_address=place if country else None, **extra)

    base = write_feeds(spark, str(tmp_path), {"shops": [shop(1, tz="America/New_York")], "order_feed": [
        sold(1, "2026-02-01T04:59:00", " us", "ny ", 1), sold(2, "2026-01-20T00:00:00", "US", "NY", 0, status="REFUNDED"),
        sold(3, "2026-02-01T05:00:00", "US", "", 1), sold(4, "2026-02-01T05:00:00", None, None, 1),
        sold(5, "2026-02-01T05:00:00", "US", "NY", 1, status="VOIDED"),
        sold(6, "2026-02-01T04:59:00", "US", "NY", 1, store=2)]})
    found = {(r["store_id"], str(r["month"]), r["country_code"], r["province"]):
             (r["orders"], r["sales"], r["shipping"], r["tax"], r["untaxed_sales"])
             for r in tax.sales_tax_report(spark, base).collect()}
    one = (1, 10, 2, 1, 0)
    assert found == {(1, "2026-01-01", "US", "NY"): (2, 20, 4, 1, 10), (1, "2026-02-01", "US", None): one,
                     (1, "2026-02-01", None, None): one, (2, "2026-02-01", "US", "NY"): one}


def test_renewals_fall_due_after_the_last_order_or_the_start(spark):
    start = ts("2026-10-31T12:00:00")
    contracts = [(1, name, customer, "active", interval, count, created) for name, customer, interval, count, created in [
        ("month", "c", "month", 1, start), ("week", "c", "week", 8, start), ("year", "c", "year", 1, start),
        ("ordered", "d", "day", 10, start), ("unknown", "e", "day", 1, None), ("never", "c", "year", 2**60, start),
        ("late", "d", "day", 30, start), ("no count", "c", "day", 0, start), ("nobody", None, "day", 1, start)]]
    contracts.append((1, "paused", "c", "paused", "day", 1, start))
    subscriptions = spark.createDataFrame(contracts, "store_id long, public_id string, customer_gid string, status string, "
                                          "frequency_interval string, frequency_count long, created_at timestamp")
    orders = spark.createDataFrame([(1, "d", ts("2026-12-10T06:00:00")), (1, "d", ts("2026-12-31T00:00:00")),
                                    (2, "c", ts("2026-12-30T00:00:00"))], "store_id long, customer_gid string, processed_at timestamp")
    found = renewals.missed_renewals_of(subscriptions, orders).selectExpr(
        "public_id", "string(last_order_at)", "string(due_at)", "overdue_days").collect()
    assert {tuple(r) for r in found} == {
        ("month", None, "2026-11-30 12:00:00", 30), ("week", None, "2026-12-26 12:00:00", 4),
        ("ordered", "2026-12-10 06:00:00", "2026-12-20 06:00:00", 10)}

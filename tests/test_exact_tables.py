"""Stored tables stay exact over reruns; single bad values don't stop a job. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from merchantlake.functions.json_text import is_json_object
from merchantlake.functions.money import count_decimal, ratio
from merchantlake.functions.privacy import mask_email
from merchantlake.operators.latest import latest_by_key
from merchantlake.plans import lookups, subscriptions
from merchantlake.plans.orders import addresses_of_versions, order_versions
from merchantlake.schemas import ORDER_FEED, RATE, SUBSCRIPTION_RECORDS


def at(month, day=1):
    return dt.datetime(2026, month, day, tzinfo=dt.timezone.utc)


def order(spark, rows):
    """Feed rows from a few values each; the rest are null or zero."""
    full = []
    for row in rows:
        defaults = {"store_id": 1, "gid": "gid://shop/Order/1", "legacy_id": 1, "name": "#1", "tags": [], "line_items": [],
                    "created_at": at(1), "updated_at": at(1), "ingested_at": at(1)}
        defaults |= dict.fromkeys(["subtotal_price", "total_price", "total_tax", "total_discounts"], Decimal(0))
        defaults |= row
        full.append(tuple(defaults.get(f.name) for f in ORDER_FEED.fields))
    return spark.createDataFrame(full, ORDER_FEED)


def line(gid):
    return {"gid": gid, "title": "t", "vendor": "v", "quantity": 1, "price": Decimal(1), "requires_shipping": True,
            "taxable": True}


def test_lines_and_address_come_from_one_version_when_versions_tie(spark):
    address = {"first_name": "A", "last_name": "B", "address1": "x", "city": "c", "country_code": "DE", "zip": "1"}
    rows = [{"gid": f"gid://shop/Order/{k}", "line_items": [line(f"{v}")], "shipping_address": address | {"city": f"{v}"}}
            for k in range(30) for v in "ab"]
    feed = order(spark, rows)
    lines = {r["gid"]: r["line_items"][0]["gid"] for r in order_versions(feed, ["line_items"]).collect()}
    cities = {r["gid"]: r["shipping_address"]["city"] for r in order_versions(feed, ["shipping_address"]).collect()}
    assert lines == cities and len(lines) == 30


def test_rows_that_differ_in_where_a_null_stands_are_told_apart(spark):
    rows = [(1, "x", None), (1, None, "x")]
    picks = {tuple(latest_by_key(spark.createDataFrame(r, "k int, a string, b string"), ["k"], [F.col("k")]).first())
             for r in (rows, rows[::-1])}
    assert len(picks) == 1


def test_values_that_do_not_fit_become_null(spark):
    rate = spark.createDataFrame([(5000, 1)], "a long, b long").select(
        ratio(count_decimal(F.col("a")), count_decimal(F.col("b")), 4, RATE).alias("r")).first()["r"]
    assert rate is None
    address = {"first_name": "A", "last_name": "B", "address1": "x", "city": "c", "country_code": "DE", "zip": "1",
               "latitude": 1e12, "longitude": 7.5}
    found = addresses_of_versions(order(spark, [{"shipping_address": address}])).first()
    assert found["latitude"] is None and float(found["longitude"]) == 7.5


def test_only_whole_objects_are_json_objects(spark):
    texts = {'{"id":1}': True, ' {"id":1}\n': True, '{"id":1} x': False, '{"id":1} {"id":2}': False, '{"id":': False,
             "[1]": False, "": False}
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select(
        "t", is_json_object(F.col("t")).alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in rows} == texts | {None: False}


def test_a_shared_legacy_id_does_not_double_a_subscription(spark):
    record = {"store_id": 1, "public_id": "p", "customer": "7", "created": "2026-01-01 00:00:00",
              "updated": "2026-01-01 00:00:00", "pulled_at": at(1)}
    records = spark.createDataFrame([tuple(record.get(f.name) for f in SUBSCRIPTION_RECORDS.fields)], SUBSCRIPTION_RECORDS)
    customers = spark.createDataFrame([(1, "b", 7), (1, "a", 7)], "store_id long, gid string, legacy_id long")
    assert [r["customer_gid"] for r in subscriptions.current_subscriptions(records, customers).collect()] == ["a"]


def test_all_orders_of_a_customer_are_found(spark, tmp_path):
    rows = [{"gid": f"gid://shop/Order/{k}", "legacy_id": k, "customer_gid": "c"} for k in range(250)]
    order(spark, rows).write.parquet(f"{tmp_path}/order_feed.parquet")
    assert lookups.customer_orders(spark, str(tmp_path), customer_gid="c").count() == 250
    assert lookups.customer_orders(spark, str(tmp_path), customer_gid="c", limit=3).count() == 3


def test_a_single_letter_before_the_at_is_hidden(spark):
    row = spark.createDataFrame([("a@x.org", "ab@x.org")], "a string, b string").select(
        mask_email(F.col("a")).alias("a"), mask_email(F.col("b")).alias("b")).first()
    assert tuple(row) == ("***@x.org", "a***@x.org")

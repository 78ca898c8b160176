"""Overdue orders while events arrive file by file. All events are made up for the tests."""

import json

from merchantlake.schemas import HOOK_EVENTS, ORDER_FEED
from merchantlake.streaming.overdue import OverdueOrders
from tests.feeds import order, shop, ts, write_feeds


def event(number, received, updated, order_id=1, topic="orders/updated", **payload):
    body = {"id": order_id, "updated_at": f"{updated}+00:00", **payload}
    return {"event_id": number, "store_id": 1, "topic": topic, "delivery_id": f"d{number}", "received_at": ts(received),
            "hmac_valid": True, "payload": json.dumps(body), "payload_size": 9, "status": "received"}


def test_reports_come_once_when_the_time_has_passed_and_late_deliveries_correct_them(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"shops": [shop(1)]})
    feed, events = f"{tmp_path}/feed", f"{tmp_path}/events"

    def arrive(*rows, schema=HOOK_EVENTS, folder=events):
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.mode(
            "append").parquet(folder)

    def run():
        """A new job each time, as after a restart; returns its overdue orders and the number of rows reported so far."""
        job = OverdueOrders(spark, f"{tmp_path}/job", spark.read.parquet(f"{base}/shops.parquet"))
        job.run(events, feed)
        return sorted((r["order_gid"][-1], r["paid_at"].day, r["due_at"].day) for r in job.overdue().collect()), \
            job.log.read_all().count()

    arrive(order(1, 2, "PAID", updated="2026-03-01T00:00:00"),
           order(1, 3, "PAID", updated="2026-03-01T00:00:00", cancelled_at=ts("2026-03-02T00:00:00")),
           schema=ORDER_FEED, folder=feed)
    arrive(event(1, "2026-03-02T08:00:00", "2026-03-02T08:00:00", financial_status="Paid", fulfillment_status="partial"))
    assert run() == ([], 0)
    # Another kind of event moves the clock past the first due time only.
    arrive(event(2, "2026-03-03T12:00:00", "2026-03-03T12:00:00", topic="customers/update"))
    assert run() == ([("2", 1, 3)], 1)
    arrive(event(3, "2026-03-09T00:00:00", "2026-03-09T00:00:00", order_id=9),
           event(4, "2026-03-09T00:00:00", "2026-03-09T00:00:00", financial_status="paid", fulfillment_status="fulfilled"))
    assert run() == ([("1", 2, 4), ("2", 1, 3)], 2)
    assert run() == ([("1", 2, 4), ("2", 1, 3)], 2)
    # A late delivery shows that order 2 was fulfilled in time.
    arrive(event(5, "2026-03-10T00:00:00", "2026-03-02T00:00:00", order_id=2, fulfillment_status="fulfilled"))
    assert run() == ([("1", 2, 4)], 3)


def test_a_batch_keeps_one_row_for_all_versions_of_an_order(spark, tmp_path):
    base = write_feeds(spark, str(tmp_path), {"shops": [shop(1)]})
    pulls = [order(1, k % 3, "PAID", updated=f"2026-03-0{1 + k % 5}T00:00:00") for k in range(60)]
    rows = [tuple(r.get(f.name) for f in ORDER_FEED) for r in pulls]
    spark.createDataFrame(rows, ORDER_FEED).write.parquet(f"{tmp_path}/feed")
    spark.createDataFrame([tuple(event(1, "2026-03-03T00:00:00", "2026-03-03T00:00:00", topic="customers/update").get(f.name)
                                 for f in HOOK_EVENTS)], HOOK_EVENTS).write.parquet(f"{tmp_path}/events")
    job = OverdueOrders(spark, f"{tmp_path}/job", spark.read.parquet(f"{base}/shops.parquet"))
    job.run(f"{tmp_path}/events", f"{tmp_path}/feed")
    assert job.times.read_all().where("gid IS NOT NULL").count() == 3
    # All three were first paid on the first of March, so they are due exactly when the event arrives.
    assert sorted((r["order_gid"][-1], r["paid_at"].day) for r in job.overdue().collect()) == [("0", 1), ("1", 1), ("2", 1)]

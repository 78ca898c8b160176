"""Orders that are paid but not fulfilled in time, reported while the stream runs.

Every micro-batch adds the earliest payment and the earliest fulfillment or
cancellation of each of its orders to a log.  An order is looked at again when
a version of it arrives, and when the accepted events have passed its due time,
whether or not anything else arrives for it.  What changed since its last
report is reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.plans import events as E
from merchantlake.plans.oracle_sql import EVENTS_CTE
from merchantlake.schemas import HOOK_EVENTS, ORDER_FEED
from merchantlake.session import new_run_dir
from merchantlake.sources.tables import read_feed
from merchantlake.streaming.batch_log import BatchLog

ALLOWED = dt.timedelta(hours=48)
_ALLOWED_US = ALLOWED // dt.timedelta(microseconds=1)

REPORTS = "store_id long, order_gid string, paid_at long, overdue boolean"
# Of the versions of an order in one batch; rows without an order only tell how far the events have come.
TIMES = "store_id long, gid string, paid long, settled long, received long"


def order_versions(events: DataFrame, shops: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Versions of orders from both streams: when received, paid, and fulfilled or cancelled, in microseconds.

    Accepted events that say neither have no ``gid``; they only move the clock.
    """
    accepted = E.parse_payload(E.classify(events, shops).where("accepted"))
    p = F.col("p")
    usable = E.applicable_order()
    from_events = accepted.select(
        F.unix_micros("received_at").alias("received"), "store_id", F.when(usable, E.order_gid(p)).alias("gid"),
        p["updated_at"].try_cast("timestamp").alias("updated_at"), p["financial_status"].alias("financial_status"),
        p["fulfillment_status"].alias("fulfillment_status"), p["cancelled_at"].isNotNull().alias("cancelled"))
    from_feed = order_feed.select(
        F.lit(None).cast("long").alias("received"), "store_id", "gid", "updated_at", "financial_status",
        "fulfillment_status", F.col("cancelled_at").isNotNull().alias("cancelled"))
    settled = (F.lower("fulfillment_status") == "fulfilled") | F.col("cancelled")
    at = F.unix_micros("updated_at")
    return from_events.unionByName(from_feed).select(
        "received", "store_id", "gid", F.when(F.lower("financial_status") == "paid", at).alias("paid"),
        F.when(settled, at).alias("settled")).withColumn(
        "gid", F.when(F.coalesce("paid", "settled").isNotNull(), F.col("gid")))


def of_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows that belong to one of ``orders``."""
    wanted = orders.select(F.col("store_id").alias("_store"), F.col("gid").alias("_gid"))
    return rows.join(wanted, F.col("store_id").eqNullSafe(F.col("_store")) & (F.col("gid") == F.col("_gid")), "left_semi")


class OverdueOrders:
    """Reports overdue orders batch by batch below ``root``; a restart goes on where it stopped."""

    def __init__(self, spark: SparkSession, root: str, shops: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.shops = shops
        self.times = BatchLog(spark, f"{self.root}/times", spark.createDataFrame([], TIMES).schema)
        self.log = BatchLog(spark, f"{self.root}/reports", spark.createDataFrame([], REPORTS).schema)
        self.commits = BatchLog(spark, f"{self.root}/commits", spark.createDataFrame([], "clock long").schema)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self.times.write(batch.groupBy("store_id", "gid").agg(
            F.min("paid").alias("paid"), F.min("settled").alias("settled"), F.max("received").alias("received")), batch_id)
        new = self.times.read_all().where(F.col("batch_id") == batch_id)
        done = self.commits.read_all().where(F.col("batch_id") < batch_id)
        before = done.agg(F.max("clock")).first()[0]
        clock = max((x for x in (before, new.agg(F.max("received")).first()[0]) if x is not None), default=None)
        self.log.write(self._changes(new, done, before, clock, batch_id), batch_id)
        self.commits.write(self.spark.createDataFrame([(clock,)], "clock long"), batch_id)

    def _changes(self, new: DataFrame, done: DataFrame, before: int | None, clock: int | None, batch_id: int) -> DataFrame:
        """Orders that became overdue while the clock went on from ``before``, or that a late delivery disproves."""
        due, now = F.col("paid") + _ALLOWED_US, F.lit(clock).cast("long")
        earlier = self.times.read(done, before=batch_id)
        came_due = earlier.where((due <= now) & (F.lit(before is None) | (due > F.lit(before).cast("long"))))
        new = new.where("gid IS NOT NULL")
        affected = new.select("store_id", "gid").unionByName(came_due.select("store_id", "gid"))
        times = new.unionByName(of_orders(earlier, affected), allowMissingColumns=True)
        reports = of_orders(self.log.read(done, before=batch_id).withColumnRenamed("order_gid", "gid"), affected).select(
            "store_id", "gid", F.struct("batch_id", "paid_at", "overdue").alias("report"))
        orders = times.unionByName(reports, allowMissingColumns=True).groupBy("store_id", "gid").agg(
            F.min("paid").alias("paid"), F.min("settled").alias("settled"), F.max("report").alias("last"))
        late = (due <= now) & (F.col("settled").isNull() | (F.col("settled") > due))
        reported, found = F.when(F.col("last.overdue"), F.col("last.paid_at")), F.when(late, F.col("paid"))
        return orders.where(~found.eqNullSafe(reported)).select(
            "store_id", F.col("gid").alias("order_gid"), F.coalesce(found, reported).alias("paid_at"),
            found.isNotNull().alias("overdue"))

    def run(self, events: str, order_feed: str) -> None:
        """Process the available files of both sources and stop."""
        stream = self.spark.readStream
        versions = order_versions(stream.schema(HOOK_EVENTS).parquet(events), self.shops,
                                  stream.schema(ORDER_FEED).parquet(order_feed))
        versions.writeStream.foreachBatch(self._write).option(
            "checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()

    def overdue(self) -> DataFrame:
        """Orders that are overdue by all deliveries so far."""
        rows = self.log.read(self.commits.read_all().select("batch_id"))
        last = rows.groupBy("store_id", "order_gid").agg(F.max_by(F.struct("paid_at", "overdue"), "batch_id").alias("last"))
        paid = F.timestamp_micros("last.paid_at")
        return last.where("last.overdue").select("store_id", "order_gid", paid.alias("paid_at"),
                                                 (paid + F.lit(ALLOWED)).alias("due_at"))


def overdue_fulfillments(spark: SparkSession, base: str) -> DataFrame:
    """Orders paid but not fulfilled within two days, over the whole event log and order feed."""
    jobs = OverdueOrders(spark, new_run_dir(spark, "overdue"), read_feed(spark, base, "shops"))
    folder = base.rstrip("/")
    # As patterns, since a file stream reads folders or patterns.
    jobs.run(f"{folder}/hook_event[s].parquet", f"{folder}/order_fee[d].parquet")
    return jobs.overdue()


# Overdue orders, restated in SQL.
OVERDUE_FULFILLMENTS_SQL = f"""
WITH {EVENTS_CTE},
versions AS (
  SELECT store_id, gid, updated_at, lower(financial_status) AS paid, lower(fulfillment_status) AS sent,
         cancelled_at IS NOT NULL AS cancelled FROM order_feed
  UNION ALL
  SELECT store_id, coalesce(j->>'admin_graphql_api_id', 'gid://shop/Order/' || (j->>'id')),
         TRY_CAST(j->>'updated_at' AS TIMESTAMPTZ), lower(j->>'financial_status'), lower(j->>'fulfillment_status'),
         (j->>'cancelled_at') IS NOT NULL
  FROM ev_out WHERE outcome = 'processed' AND topic LIKE 'orders/%'),
paid AS (SELECT store_id, gid, min(updated_at) AS paid_at FROM versions WHERE paid = 'paid' GROUP BY 1, 2)
SELECT store_id, gid AS order_gid, paid_at, paid_at + INTERVAL 48 HOUR AS due_at FROM paid p
WHERE paid_at + INTERVAL 48 HOUR <= (SELECT max(received_at) FROM ev_acc)
  AND NOT EXISTS (SELECT 1 FROM versions v WHERE v.store_id = p.store_id AND v.gid = p.gid
                  AND v.updated_at <= p.paid_at + INTERVAL 48 HOUR AND (v.sent = 'fulfilled' OR v.cancelled))
"""

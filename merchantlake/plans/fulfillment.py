"""Fulfillment lead time: how long orders wait between processing and fulfillment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.plans.events import event_fulfillments_batch
from merchantlake.plans.oracle_sql import CURRENT_ORDERS_CTE, EVENTS_CTE, FULFILLMENTS_CTE
from merchantlake.plans.orders import current_orders_at


def fulfillment_lead_time(spark: SparkSession, base: str) -> DataFrame:
    """Per store and UTC day of fulfillment: fulfillments, distinct orders and lead hours.

    Lead time runs from the order's processed_at to the fulfillment's
    created_at; fulfillments of orders the order table does not know are left
    out.  ``avg_lead_hours`` is exact; ``max_lead_hours`` shows the slowest.
    """
    fulfillments = event_fulfillments_batch(spark, base).select("store_id", "order_gid", "gid", "created_at")
    orders = current_orders_at(spark, base, ["store_id", "gid", "processed_at"]).withColumnRenamed(
        "gid", "order_gid")
    joined = fulfillments.join(orders, ["store_id", "order_gid"])
    hours = (F.unix_micros("created_at") - F.unix_micros("processed_at")) / F.lit(3_600_000_000.0)
    return joined.groupBy("store_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fulfillments"), F.countDistinct("order_gid").alias("orders"),
        F.avg(hours).alias("avg_lead_hours"), F.max(hours).alias("max_lead_hours"))


# Fulfillment lead time per store and day, restated in SQL.
FULFILLMENT_LEAD_TIME_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {EVENTS_CTE}, {FULFILLMENTS_CTE},
j AS (SELECT f.store_id, f.order_gid, f.created_at,
             (epoch_us(f.created_at) - epoch_us(o.processed_at)) / 3600000000.0 AS hours
      FROM cur_fulfillments f JOIN cur_orders o ON o.store_id = f.store_id AND o.gid = f.order_gid)
SELECT store_id, CAST(created_at AS DATE) AS day, count(*) AS fulfillments, count(DISTINCT order_gid) AS orders,
       avg(hours) AS avg_lead_hours, max(hours) AS max_lead_hours
FROM j GROUP BY 1, 2
"""

"""Active subscriptions whose next delivery fell due without an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.time import ts_lit, whole_seconds_between
from merchantlake.plans.customers import current_customers
from merchantlake.plans.oracle_sql import CURRENT_ORDERS_CTE, SUBSCRIPTIONS_CTE
from merchantlake.plans.orders import current_orders_at
from merchantlake.plans.subscriptions import current_subscriptions
from merchantlake.sources.tables import read_feed

AS_OF = "2026-12-31T00:00:00Z"
# Longer steps lead past any date in use, and further ones past what a timestamp holds.
_MOST_YEARS = 5_000


def _after(start: Column, interval: Column, count: Column) -> Column:
    """``start`` and ``count`` intervals; null when that lies thousands of years ahead.

    Months and years lead to the same day and time, or to the last day of a shorter month.
    """
    def step(unit: str, per_year: int, length: Column) -> Column:
        return F.when((interval == unit) & (count <= _MOST_YEARS * per_year), start + length)

    whole = F.when(count <= _MOST_YEARS * 366, count).cast("int")
    return F.coalesce(step("day", 366, F.make_dt_interval(whole)), step("week", 53, F.make_dt_interval(whole * 7)),
                      step("month", 12, F.make_ym_interval(F.lit(0), whole)),
                      step("year", 1, F.make_ym_interval(F.when(count <= _MOST_YEARS, whole))))


def missed_renewals_of(subscriptions: DataFrame, orders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Active contracts that were due before ``as_of``, counted from the customer's last order or the contract's start.

    Orders do not say which contract they renew, so one order counts for all contracts of its customer.
    """
    last = orders.where(F.col("customer_gid").isNotNull() & (F.col("processed_at") < ts_lit(as_of))).groupBy(
        "store_id", "customer_gid").agg(F.max("processed_at").alias("last_order_at"))
    active = subscriptions.where((F.col("status") == "active") & F.col("customer_gid").isNotNull()
                                 & F.col("frequency_interval").isNotNull() & (F.col("frequency_count") > 0))
    due = _after(F.greatest("last_order_at", "created_at"), F.col("frequency_interval"), F.col("frequency_count"))
    return active.join(last, ["store_id", "customer_gid"], "left").withColumn("due_at", due).where(
        F.col("due_at") < ts_lit(as_of)).select(
        "store_id", "public_id", "customer_gid", "last_order_at", "due_at",
        F.floor(whole_seconds_between(F.col("due_at"), ts_lit(as_of)) / 86_400).alias("overdue_days"))


def missed_renewals(spark: SparkSession, base: str) -> DataFrame:
    """Overdue subscriptions of all stores."""
    customers = current_customers(read_feed(spark, base, "customer_feed"), ["store_id", "gid", "legacy_id"])
    subscriptions = current_subscriptions(read_feed(spark, base, "subscription_records"), customers)
    return missed_renewals_of(subscriptions, current_orders_at(spark, base, ["store_id", "customer_gid", "processed_at"]))


# Overdue subscriptions at the end of 2026, restated in SQL.
MISSED_RENEWALS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {SUBSCRIPTIONS_CTE},
last_order AS (SELECT store_id, customer_gid, max(processed_at) AS last_order_at FROM cur_orders
               WHERE processed_at < TIMESTAMPTZ '2026-12-31 00:00:00+00' GROUP BY 1, 2),
due AS (
  SELECT s.store_id, s.public_id, s.customer_gid, l.last_order_at,
         greatest(l.last_order_at, s.created_at::TIMESTAMPTZ) + CASE s.frequency_interval
           WHEN 'day' THEN to_days(s.frequency_count::INT) WHEN 'week' THEN to_days(7 * s.frequency_count::INT)
           WHEN 'month' THEN to_months(s.frequency_count::INT) ELSE to_years(s.frequency_count::INT) END AS due_at
  FROM cur_subscriptions s LEFT JOIN last_order l USING (store_id, customer_gid)
  WHERE s.status = 'active' AND s.customer_gid IS NOT NULL AND s.frequency_interval IS NOT NULL AND s.frequency_count > 0)
SELECT *, floor(epoch(TIMESTAMPTZ '2026-12-31 00:00:00+00' - due_at) / 86400)::BIGINT AS overdue_days
FROM due WHERE due_at < TIMESTAMPTZ '2026-12-31 00:00:00+00'
"""

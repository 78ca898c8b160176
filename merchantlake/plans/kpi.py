"""Daily KPIs per store: from stored orders against report sessions, or straight from the report.

The whole window is one plan: sessions rows left-joined with a per-(store,
day) order rollup.  A day without a sessions row gets no KPI row; the skipped
days are reported separately.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.money import count_decimal, ratio, sum_money
from merchantlake.functions.time import in_window
from merchantlake.plans import defaults as D
from merchantlake.plans.oracle_sql import CURRENT_ORDERS_CTE, SESSIONS_CTE
from merchantlake.plans.orders import current_orders_at, order_units
from merchantlake.plans.sessions import sessions_from_reports
from merchantlake.schemas import MONEY, RATE
from merchantlake.sources.buckets import upsert_table
from merchantlake.sources.tables import read_feed

KPI_COLUMNS = ["store_id", "date", "sessions", "orders", "units", "revenue", "conversion_rate", "aov"]


def _days(first_day: str, last_day: str):
    return F.lit(first_day).cast("date"), F.lit(last_day).cast("date")


def daily_order_rollup(orders: DataFrame) -> DataFrame:
    """Per (store_id, UTC date): all-status orders, paid revenue and paid units."""
    paid = F.col("financial_status") == "paid"
    return orders.groupBy("store_id", F.to_date("processed_at").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"), sum_money(F.when(paid, F.col("total_price"))).alias("revenue"),
        F.coalesce(F.sum(F.when(paid, F.col("units"))), F.lit(0)).cast("bigint").alias("units"))


def kpi_rows(sessions: DataFrame, orders: DataFrame, first_day: str, last_day: str) -> DataFrame:
    d0, d1 = _days(first_day, last_day)
    end = f"{dt.date.fromisoformat(last_day) + dt.timedelta(days=1)}T00:00:00Z"
    in_days = sessions.filter(F.col("date").between(d0, d1)).select("store_id", "date", "sessions")
    rollup = daily_order_rollup(orders.filter(in_window(F.col("processed_at"), f"{first_day}T00:00:00Z", end)))
    joined = in_days.join(rollup, ["store_id", "date"], "left")
    orders_n = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)
    return joined.select(
        "store_id", "date", "sessions", orders_n.alias("orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"), revenue.alias("revenue"),
        ratio(count_decimal(orders_n), count_decimal(F.col("sessions")), 4, RATE).alias("conversion_rate"),
        ratio(revenue, count_decimal(orders_n), 4, MONEY).alias("aov"))


def kpi_daily(spark: SparkSession, base: str, first_day=D.KPI_FIRST_DAY, last_day=D.KPI_LAST_DAY) -> DataFrame:
    """Daily KPI per store for the days (both ends included) that have a sessions row."""
    sessions = sessions_from_reports(read_feed(spark, base, "session_reports"))
    orders = current_orders_at(spark, base,
                            ["store_id", "financial_status", "total_price", "processed_at", "line_items"])
    orders = orders.withColumn("units", order_units("line_items")).drop("line_items")
    return kpi_rows(sessions, orders, first_day, last_day)


def kpi_skipped_days(spark: SparkSession, base: str, first_day=D.KPI_FIRST_DAY, last_day=D.KPI_LAST_DAY) -> DataFrame:
    """Per store: window days with a sessions row, days skipped, and the first skipped day."""
    d0, d1 = _days(first_day, last_day)
    total = (dt.date.fromisoformat(last_day) - dt.date.fromisoformat(first_day)).days + 1
    sessions = (sessions_from_reports(read_feed(spark, base, "session_reports"))
                .filter(F.col("date").between(d0, d1)).select("store_id", "date"))
    shops = read_feed(spark, base, "shops").select("store_id")
    calendar = shops.select("store_id", F.explode(F.sequence(d0, d1)).alias("date"))
    skipped = calendar.join(sessions, ["store_id", "date"], "left_anti").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("skipped"), F.min("date").alias("first_skipped"))
    computed = sessions.groupBy("store_id").agg(F.count(F.lit(1)).alias("computed"))
    out = shops.join(computed, "store_id", "left").join(skipped, "store_id", "left")
    computed_days = F.coalesce(F.col("computed"), F.lit(0)).cast("int")
    return out.select("store_id", computed_days.alias("computed_days"),
                      (F.lit(total) - computed_days).cast("int").alias("skipped_days"), "first_skipped")


def kpi_from_report(spark: SparkSession, base: str) -> DataFrame:
    """KPI straight from the report's own orders and sales (no order data read)."""
    s = sessions_from_reports(read_feed(spark, base, "session_reports"))
    has_orders = F.col("orders").isNotNull() & (F.col("orders") != 0)
    conversion = F.when(has_orders, ratio(count_decimal(F.col("orders")), count_decimal(F.col("sessions")), 4, RATE))
    aov = F.when(has_orders, ratio(F.col("total_sales"), count_decimal(F.col("orders")), 4, MONEY))
    return s.select("store_id", "date", "sessions", "orders", F.lit(None).cast("int").alias("units"),
                    F.col("total_sales").alias("revenue"), conversion.alias("conversion_rate"), aov.alias("aov"),
                    F.lit("report").alias("basis"))


def kpi_window_totals(spark: SparkSession, base: str, first_day=D.KPI_FIRST_DAY, last_day=D.KPI_LAST_DAY) -> DataFrame:
    """Totals of the daily KPI rows per store, plus one grand total row (store_id null)."""
    kpi = kpi_daily(spark, base, first_day, last_day)
    return kpi.rollup("store_id").agg(
        F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.sum("orders").cast("bigint").alias("orders"), F.sum("units").cast("bigint").alias("units"),
        sum_money(F.col("revenue")).alias("revenue"))


_KPI_ORDERS = """
kpi_orders AS (
  SELECT store_id, CAST(processed_at AS DATE) AS date, count(*) AS orders,
         coalesce(sum(total_price) FILTER (WHERE financial_status = 'paid'), 0) AS revenue,
         coalesce(sum((SELECT coalesce(sum(coalesce(li.quantity, 1)), 0) FROM (SELECT unnest(line_items) AS li)))
                  FILTER (WHERE financial_status = 'paid'), 0) AS units
  FROM cur_orders GROUP BY 1, 2
)"""

# Daily KPI over the default window, restated in SQL.
KPI_DAILY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {SESSIONS_CTE}, {_KPI_ORDERS}
SELECT s.store_id, s.date, s.sessions, coalesce(o.orders, 0) AS orders, coalesce(o.units, 0)::BIGINT AS units,
       coalesce(o.revenue, 0)::DECIMAL(19,4) AS revenue,
       CASE WHEN s.sessions <> 0 THEN round(coalesce(o.orders, 0)::DECIMAL(20,0) / s.sessions::DECIMAL(20,0), 4) END
         AS conversion_rate,
       CASE WHEN coalesce(o.orders, 0) <> 0 THEN round(o.revenue / o.orders::DECIMAL(20,0), 4) END AS aov
FROM cur_sessions s LEFT JOIN kpi_orders o USING (store_id, date)
WHERE s.date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
"""

# Computed and skipped KPI days per store, restated in SQL.
KPI_SKIPPED_DAYS_SQL = f"""
WITH {SESSIONS_CTE},
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
have AS (SELECT store_id, date FROM cur_sessions WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30')
SELECT s.store_id, (SELECT count(*) FROM have h WHERE h.store_id = s.store_id)::INTEGER AS computed_days,
       (181 - (SELECT count(*) FROM have h WHERE h.store_id = s.store_id))::INTEGER AS skipped_days,
       (SELECT min(d.date) FROM days d WHERE NOT EXISTS
          (SELECT 1 FROM have h WHERE h.store_id = s.store_id AND h.date = d.date)) AS first_skipped
FROM shops s
"""

# KPI from the report's own figures, restated in SQL.
KPI_FROM_REPORT_SQL = f"""
WITH {SESSIONS_CTE}
SELECT store_id, date, sessions, orders, NULL::INTEGER AS units, total_sales AS revenue,
       CASE WHEN orders <> 0 AND sessions <> 0 THEN round(orders::DECIMAL(20,0) / sessions::DECIMAL(20,0), 4) END
         AS conversion_rate,
       CASE WHEN orders <> 0 THEN round(total_sales / orders::DECIMAL(20,0), 4) END AS aov,
       'report' AS basis
FROM cur_sessions
"""

# Window totals of the daily KPI with a grand total row, restated in SQL.
KPI_WINDOW_TOTALS_SQL = f"""
WITH k AS ({KPI_DAILY_SQL})
SELECT store_id, count(*) AS days, coalesce(sum(sessions), 0)::BIGINT AS sessions, sum(orders)::BIGINT AS orders,
       sum(units)::BIGINT AS units, sum(revenue)::DECIMAL(19,4) AS revenue
FROM k GROUP BY ROLLUP (store_id)
"""


def write_kpi_daily(spark: SparkSession, base: str, lake: str, first_day=D.KPI_FIRST_DAY,
                    last_day=D.KPI_LAST_DAY) -> DataFrame:
    """Upsert the day rows of the window into ``<lake>/kpi_daily`` by (store_id, date).

    A rerun over the same days replaces those rows and never duplicates them.
    """
    rows = kpi_daily(spark, base, first_day, last_day).withColumn("computed_at", F.current_timestamp())
    return upsert_table(spark, f"{lake}/kpi_daily", rows, ["store_id", "date"])

"""Daily sessions: from analytics report envelopes, and derived from raw web events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlake.operators.latest import latest_by_key
from merchantlake.plans.oracle_sql import SESSIONS_CTE
from merchantlake.schemas import MONEY
from merchantlake.sources.buckets import upsert_table
from merchantlake.sources.tables import read_feed

SESSION_COLUMNS = ["store_id", "date", "sessions", "orders", "total_sales", "units_sold", "source", "pulled_at"]
REPORT_SOURCE = "report"
EVENTS_SOURCE = "events"


def _cell(name: str) -> Column:
    """The report cell under column ``name`` (by position); null when the column is absent."""
    idx = F.array_position(F.col("columns"), F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col("cell"), idx))


def _int_text(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def report_rows(reports: DataFrame) -> DataFrame:
    """One row per report cell row with typed day, sessions, orders and sales."""
    cells = reports.select("report_id", "store_id", "pulled_at", "columns", F.explode("cells").alias("cell"))
    day = _cell("day")
    return cells.select(
        "report_id", "store_id", "pulled_at",
        F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date")).alias("date"),
        _int_text(_cell("sessions")).alias("sessions"), _int_text(_cell("orders")).alias("orders"),
        _cell("total_sales").try_cast(MONEY).alias("total_sales"))


def report_rejects(reports: DataFrame) -> DataFrame:
    """Envelopes without rows or without columns."""
    return reports.filter((F.size("cells") <= 0) | (F.size("columns") <= 0)).withColumn(
        "reason", F.when(F.size("columns") <= 0, F.lit("no_columns")).otherwise(F.lit("no_rows")))


def sessions_from_reports(reports: DataFrame) -> DataFrame:
    """One sessions row per (store_id, date): from the latest report holding the day."""
    rows = report_rows(reports).filter(F.col("date").isNotNull())
    latest = latest_by_key(rows, ["store_id", "date"], [F.col("pulled_at").desc(), F.col("report_id").desc()])
    return latest.select("store_id", "date", "sessions", "orders", "total_sales",
                         F.lit(None).cast("int").alias("units_sold"), F.lit(REPORT_SOURCE).alias("source"),
                         "pulled_at")


def sync_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions_from_reports(read_feed(spark, base, "session_reports"))


def sessionize(events: DataFrame, gap_minutes: int = 30, store_count: int = 5) -> DataFrame:
    """Sessions per (store_id, day) from raw user events split by an inactivity gap.

    An event ``gap_minutes`` or more after the user's previous event starts a
    new session.  Events are first joined to runs without such a gap inside
    (user, hour) buckets; only runs are ordered over a user's whole history,
    so a user with a huge share of all events is still spread over many tasks.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    ev = (events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
          .select("user_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("us"))
          .withColumn("bucket", F.floor(F.col("us") / F.lit(3_600_000_000))))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("us")
    ev = ev.withColumn("after_gap", F.when(F.col("us") - F.lag("us").over(in_bucket) >= gap_us, F.col("us")))
    # A range frame includes events with the same timestamp, whatever their order.
    ev = ev.withColumn("run", F.max("after_gap").over(
        in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = ev.groupBy("user_id", "bucket", "run").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count(F.lit(1)).alias("n"))
    across = Window.partitionBy("user_id").orderBy("first_us")
    prev = F.lag("last_us").over(across)
    runs = runs.withColumn("is_start", prev.isNull() | (F.col("first_us") - prev >= gap_us))
    # Start of the session each run belongs to: the latest start at or before it.
    start = F.max(F.when(F.col("is_start"), F.col("first_us"))).over(
        across.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = runs.select("user_id", "n", "is_start", F.to_date(F.timestamp_micros(start)).alias("day"),
                       F.pmod(F.col("user_id"), F.lit(store_count)).cast("bigint").alias("store_id"))
    return runs.groupBy("store_id", "day").agg(
        F.sum(F.col("is_start").cast("bigint")).alias("sessions"),
        F.countDistinct("user_id").alias("users"),
        F.sum("n").alias("events"))


def sessionize_events(spark: SparkSession, base: str) -> DataFrame:
    """Web sessions per store and day from the raw events (stores mapped as user_id mod 5)."""
    return sessionize(read_feed(spark, base, "events"))


def sessions_daily_from_events(spark: SparkSession, base: str) -> DataFrame:
    """The derived sessions in the sessions_daily shape, tagged with their own source."""
    return sessionize_events(spark, base).select(
        "store_id", F.col("day").alias("date"), F.col("sessions").cast("int").alias("sessions"),
        F.lit(None).cast("int").alias("orders"), F.lit(None).cast(MONEY).alias("total_sales"),
        F.lit(None).cast("int").alias("units_sold"), F.lit(EVENTS_SOURCE).alias("source"),
        F.current_timestamp().alias("pulled_at"))


# The sessions_daily rows from the reports, restated in SQL.
SYNC_SESSIONS_SQL = f"WITH {SESSIONS_CTE} SELECT * FROM cur_sessions"

# Sessions by a thirty-minute gap per store and day, restated in SQL.
SESSIONIZE_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM ev),
f AS (SELECT user_id, ts, (prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE)::INT AS is_start FROM g),
s AS (SELECT user_id, ts, is_start,
             sum(is_start) OVER (PARTITION BY user_id ORDER BY ts, is_start DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f),
sess AS (SELECT user_id, sid, min(ts) AS start_ts, count(*) AS n FROM s GROUP BY 1, 2)
SELECT (user_id % 5)::BIGINT AS store_id, CAST(start_ts AS DATE) AS day, count(*) AS sessions,
       count(DISTINCT user_id) AS users, sum(n)::BIGINT AS events
FROM sess GROUP BY 1, 2
"""


def write_sessions_daily(spark: SparkSession, base: str, lake: str, rows: DataFrame | None = None) -> DataFrame:
    """Upsert sessions rows (from the reports unless given) into ``<lake>/sessions_daily``.

    Keyed by (store_id, date, source), so report rows and rows derived from web
    events live side by side.
    """
    rows = rows if rows is not None else sync_sessions(spark, base)
    return upsert_table(spark, f"{lake}/sessions_daily", rows, ["store_id", "date", "source"])

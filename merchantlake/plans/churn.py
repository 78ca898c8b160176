"""Subscriptions started, cancelled and active per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlake.plans.subscriptions import latest_records, naive_utc
from merchantlake.sources.tables import read_feed, write_table

FIRST_MONTH, LAST_MONTH = "2025-07-01", "2026-12-01"


def _left_out() -> Column:
    """Why a contract cannot be counted; null if it can."""
    ended = F.coalesce(F.col("cancelled"), F.lit("")) != ""
    start, end = naive_utc(F.col("created")), naive_utc(F.col("cancelled"))
    return (F.when(start.isNull(), F.lit("bad_start")).when(ended & end.isNull(), F.lit("bad_end"))
            .when(ended & (end < start), F.lit("end_before_start")))


def churn_rejects(records: DataFrame) -> DataFrame:
    """Current subscription records without a usable start and end, with the reason."""
    return latest_records(records).withColumn("reason", _left_out()).where("reason IS NOT NULL")


def churn_of(records: DataFrame, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Per store and month: contracts started, cancelled, active at its end, and the share that left.

    Starts and ends are counted per store and month, then added up along the
    months; months before ``first_month`` only feed the opening balance.
    """
    def month(at: str) -> Column:
        return F.to_date(F.date_trunc("month", naive_utc(F.col(at))))

    contracts = latest_records(records).where(_left_out().isNull()).select(
        "store_id", month("created").alias("start"), month("cancelled").alias("end"))
    changes = contracts.select("store_id", F.explode(F.array(
        F.struct(F.col("start").alias("month"), F.lit(1).alias("started"), F.lit(0).alias("cancelled"),
                 F.lit(0).alias("left")),
        F.struct(F.col("end").alias("month"), F.lit(0).alias("started"), F.lit(1).alias("cancelled"),
                 (F.col("start") < F.col("end")).cast("int").alias("left")))).alias("c")).select("store_id", "c.*")
    months = contracts.select("store_id").distinct().select("store_id", F.explode(F.sequence(
        F.lit(first_month).cast("date"), F.lit(last_month).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.lit(0).alias("started"), F.lit(0).alias("cancelled"), F.lit(0).alias("left"))
    monthly = changes.where("month IS NOT NULL").unionByName(months).groupBy("store_id", "month").agg(
        F.sum("started").alias("started"), F.sum("cancelled").alias("cancelled"), F.sum("left").alias("left"))
    so_far = Window.partitionBy("store_id").orderBy("month")
    active = F.sum(F.col("started") - F.col("cancelled")).over(so_far)
    at_start = F.col("active_at_end") - F.col("started") + F.col("cancelled")
    return monthly.withColumn("active_at_end", active).where(
        F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"))).select(
        "store_id", "month", "started", "cancelled", "active_at_end",
        F.when(at_start > 0, F.col("left").cast("double") / at_start).alias("churn_rate"))


def subscription_churn(spark: SparkSession, base: str) -> DataFrame:
    """Monthly subscription churn of every store."""
    return churn_of(read_feed(spark, base, "subscription_records"))


def write_subscription_churn(spark: SparkSession, base: str, lake: str) -> None:
    """Store the churn table and, beside it, the records it leaves out."""
    records = read_feed(spark, base, "subscription_records")
    write_table(churn_of(records), f"{lake}/subscription_churn")
    write_table(churn_rejects(records), f"{lake}/subscription_churn_rejects")


# Monthly subscription churn, restated in SQL.
SUBSCRIPTION_CHURN_SQL = """
WITH latest AS (
  SELECT store_id, public_id, created, nullif(cancelled, '') AS cancelled FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, public_id ORDER BY pulled_at DESC, updated DESC) AS rn
    FROM subscription_records) WHERE rn = 1),
timed AS (
  SELECT store_id, cancelled,
         CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(created AS TIMESTAMP) END AS s,
         CASE WHEN regexp_full_match(cancelled, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(cancelled AS TIMESTAMP) END AS e
  FROM latest),
c AS (SELECT * FROM timed WHERE s IS NOT NULL AND (cancelled IS NULL OR e >= s)),
m AS (SELECT unnest(generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS m),
g AS (SELECT st.store_id, m.m, m.m + INTERVAL 1 MONTH AS n FROM (SELECT DISTINCT store_id FROM c) st, m)
SELECT g.store_id, g.m::DATE AS month, count(*) FILTER (s >= m AND s < n) AS started,
       count(*) FILTER (e >= m AND e < n) AS cancelled,
       count(*) FILTER (s < n AND (e IS NULL OR e >= n)) AS active_at_end,
       count(*) FILTER (s < m AND e >= m AND e < n)::DOUBLE
         / nullif(count(*) FILTER (s < m AND (e IS NULL OR e >= m)), 0) AS churn_rate
FROM g JOIN c ON c.store_id = g.store_id GROUP BY 1, 2
"""

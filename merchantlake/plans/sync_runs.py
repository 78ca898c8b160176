"""Sync state per store and resource from the sync run log, and its lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.time import ts_lit, whole_seconds_between
from merchantlake.plans.oracle_sql import SYNC_STATE_CTE
from merchantlake.sources.tables import read_feed

ORDERS_RESOURCE = "orders"


def sync_state_of(runs: DataFrame) -> DataFrame:
    """Last successful completion and current error; an error keeps the previous completion."""
    completed = F.col("outcome") == "completed"
    latest = F.max(F.struct("started_at", "run_id", "outcome", "error"))
    agg = runs.groupBy("store_id", "resource").agg(
        F.max(F.when(completed, F.col("finished_at"))).alias("last_completed_at"),
        latest.alias("latest"),
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("outcome") == "error", F.lit(1))).alias("failed_runs"))
    is_error = F.col("latest.outcome") == "error"
    return agg.select("store_id", "resource", "last_completed_at",
                      F.when(is_error, F.col("latest.error")).alias("last_error"),
                      F.when(is_error, F.col("latest.started_at")).alias("last_error_at"),
                      "runs", "failed_runs")


def sync_state(spark: SparkSession, base: str) -> DataFrame:
    return sync_state_of(read_feed(spark, base, "sync_runs"))


def sync_lag(spark: SparkSession, base: str, as_of="2027-01-01T00:00:00Z", alert_after_s: int = 1800) -> DataFrame:
    """Seconds since the last completed sync; orders alert when never completed or older than the limit."""
    state = sync_state(spark, base)
    lag = whole_seconds_between(F.col("last_completed_at"), ts_lit(as_of))
    return state.select(
        "store_id", "resource", "last_completed_at", lag.alias("lag_s"),
        ((F.col("resource") == ORDERS_RESOURCE) & (lag.isNull() | (lag > alert_after_s))).alias("alert"))


# The sync state per store and resource, restated in SQL.
SYNC_STATE_SQL = f"WITH {SYNC_STATE_CTE} SELECT * FROM cur_sync_state"

# Sync lag at 2027-01-01 with the orders alert, restated in SQL.
SYNC_LAG_SQL = f"""
WITH {SYNC_STATE_CTE},
l AS (SELECT store_id, resource, last_completed_at,
             trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_completed_at)) / 1000000)::BIGINT
               AS lag_s
      FROM cur_sync_state)
SELECT *, resource = 'orders' AND (lag_s IS NULL OR lag_s > 1800) AS alert FROM l
"""

"""Weekly unit sales of every product for the weeks ahead, for purchasing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.time import in_window, instant, ts_lit
from merchantlake.plans.orders import line_facts_at

FIRST_WEEK = "2026-11-30"
WEEKS_AHEAD = 4
# The pace of the last weeks follows changes, that of half a year is steadier; the forecast lies half way.
RECENT_WEEKS, STEADY_WEEKS = 8, 26


def forecast_of(lines: DataFrame, first_week: str = FIRST_WEEK, weeks: int = WEEKS_AHEAD) -> DataFrame:
    """Expected and actual units per product and week, from the Monday ``first_week`` on.

    ``lines(store_id, product_id, processed_at, quantity)`` before that day make
    the forecast, later ones only the actual units.  Products that sold nothing
    before it have no rows.  A product younger than half a year is judged by the
    weeks since its first sale, but by no fewer than the recent ones.
    """
    start = instant(f"{first_week}T00:00:00Z")

    def units(from_week: int, to_week: int) -> Column:
        since, until = (start + dt.timedelta(weeks=n) for n in (from_week, to_week))
        return F.coalesce(F.sum(F.when(in_window(F.col("processed_at"), since, until), F.col("quantity"))), F.lit(0))

    known = lines.where(F.col("product_id").isNotNull() & (F.col("processed_at") < ts_lit(start + dt.timedelta(weeks=weeks))))
    # All sums come from one pass, added up before rows are shuffled.
    sums = known.groupBy("store_id", "product_id").agg(
        F.min("processed_at").alias("first"), units(-RECENT_WEEKS, 0).alias("recent"), units(-STEADY_WEEKS, 0).alias("steady"),
        F.array(*(F.struct(F.date_add(F.lit(first_week).cast("date"), 7 * n).alias("week_start"),
                           units(n, n + 1).cast("long").alias("actual_units")) for n in range(weeks))).alias("weeks"))
    age = F.ceil((F.unix_timestamp(ts_lit(start)) - F.unix_timestamp("first")) / (7 * 86_400))
    steady = F.col("steady") / F.greatest(F.lit(RECENT_WEEKS), F.least(F.lit(STEADY_WEEKS), age))
    expected = F.greatest(F.lit(0.0), (F.col("recent") / RECENT_WEEKS + steady) / 2)
    return sums.where(F.col("first") < ts_lit(start)).select(
        "store_id", "product_id", expected.alias("forecast_units"), F.explode("weeks").alias("week")).select(
        "store_id", "product_id", "week.week_start", "forecast_units", "week.actual_units")


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast of all products beside what was sold."""
    return forecast_of(line_facts_at(spark, base).select("store_id", "product_id", "processed_at", "quantity"))

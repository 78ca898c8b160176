"""The sales forecast on a small case made up for the test, and its error on the feeds."""

from pyspark.sql import functions as F

from merchantlake.plans import forecast, orders
from tests.feeds import ts

LINES = "store_id long, product_id long, processed_at timestamp, quantity int"


def test_forecast_uses_only_earlier_sales(spark):
    before = [(1, 7, ts("2026-11-29T23:59:59"), 8), (1, 7, ts("2026-07-01T00:00:00"), 14), (1, 8, ts("2026-01-01T00:00:00"), 5),
              (1, None, ts("2026-11-01T00:00:00"), 5), (2, 7, ts("2026-11-20T00:00:00"), 16)]
    later = [(1, 7, ts("2026-11-30T00:00:00"), 3), (1, 9, ts("2026-12-01T00:00:00"), 3), (1, 7, ts("2026-12-28T00:00:00"), 3)]
    plain, whole = ({(r["store_id"], r["product_id"], str(r["week_start"])): (r["forecast_units"], r["actual_units"])
                     for r in forecast.forecast_of(spark.createDataFrame(rows, LINES)).collect()}
                    for rows in (before, before + later))
    assert len(whole) == 12 and {k: v[0] for k, v in whole.items()} == {k: v[0] for k, v in plain.items()}
    assert whole[1, 7, "2026-11-30"] == ((1 + 22 / 22) / 2, 3) and whole[1, 7, "2026-12-21"] == (1.0, 0)
    assert whole[1, 8, "2026-12-07"] == (0.0, 0) and whole[2, 7, "2026-12-14"] == (2.0, 0)


def test_forecast_is_as_good_as_the_mean_of_eight_weeks(spark, sf):
    lines = orders.line_facts_at(spark, sf)
    mean = lines.where("processed_at >= '2026-10-05' AND processed_at < '2026-11-30'").groupBy("store_id", "product_id").agg(
        (F.sum("quantity") / 8).alias("plain"))
    error = forecast.demand_forecast(spark, sf).join(mean, ["store_id", "product_id"], "left").fillna(0.0, ["plain"]).agg(
        F.sum(F.pow(F.col("forecast_units") - F.col("actual_units"), 2)).alias("own"),
        F.sum(F.pow(F.col("plain") - F.col("actual_units"), 2)).alias("plain")).first()
    assert error["own"] <= 1.05 * error["plain"]

"""Current refunds from the refund pulls.

Refunds are pulled per order and some are pulled twice.  A refund without a
numeric id cannot be keyed and goes to the rejects instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.ids import gid_numeric_id
from merchantlake.functions.money import sum_money, zero_if_null
from merchantlake.functions.time import in_window
from merchantlake.operators.latest import latest_by_key
from merchantlake.plans import defaults as D
from merchantlake.plans.oracle_sql import CURRENT_LINES_CTE, CURRENT_ORDERS_CTE, CURRENT_REFUNDS_CTE
from merchantlake.plans.orders import line_facts_at, line_revenue
from merchantlake.schemas import DEFAULT_CURRENCY
from merchantlake.sources.tables import read_feed

REFUND_COLUMNS = ["store_id", "gid", "legacy_id", "order_gid", "amount", "currency_code", "note", "created_at"]
def refund_order() -> list[F.Column]:
    """Latest pull first; ties to the greater amount, currency and note (nulls lowest)."""
    return [F.col("pulled_at").desc(), F.col("amount").desc_nulls_last(),
            F.col("currency_code").desc_nulls_last(), F.col("note").desc_nulls_last()]


def refund_rejects(feed: DataFrame) -> DataFrame:
    """Pulled refunds that cannot be merged, with the reason."""
    return feed.filter(F.col("legacy_id").isNull()).withColumn("reason", F.lit("no_legacy_id"))


def current_refunds(feed: DataFrame) -> DataFrame:
    """One row per (store_id, gid): the latest pull, defaults for amount and currency."""
    return latest_pulls(feed).drop("pulled_at")


def latest_pulls(feed: DataFrame) -> DataFrame:
    """:func:`current_refunds` with the time of the chosen pull, to which refund lines belong."""
    valid = feed.filter(F.col("legacy_id").isNotNull()).select(*REFUND_COLUMNS, "pulled_at")
    latest = latest_by_key(valid, ["store_id", "gid"], refund_order())
    return latest.select(
        "store_id", "gid", "legacy_id", "order_gid", zero_if_null(F.col("amount")).alias("amount"),
        F.coalesce(F.col("currency_code"), F.lit(DEFAULT_CURRENCY)).alias("currency_code"), "note", "created_at", "pulled_at")


def sync_refunds(spark: SparkSession, base: str) -> DataFrame:
    return current_refunds(read_feed(spark, base, "refund_feed"))


def refund_rate_by_product(spark: SparkSession, base: str, since=D.HALF_YEAR_SINCE,
                           until=D.HALF_YEAR_UNTIL) -> DataFrame:
    """Refunded amount over gross line revenue per store, product and currency in ``[since, until)``.

    Revenue counts by the order's time, refunds by their own, so the rate may
    exceed 1.  Only lines of a refund's latest pull count.
    """
    key = ["store_id", "product_id", "currency_code"]
    sold = line_facts_at(spark, base, ["currency_code"]).where(in_window(F.col("processed_at"), since, until)).where(
        "product_id IS NOT NULL").groupBy(*key).agg(sum_money(line_revenue()).alias("gross_revenue"))
    refunds = latest_pulls(read_feed(spark, base, "refund_feed")).where(
        in_window(F.col("created_at"), since, until)).select("store_id", F.col("gid").alias("refund_gid"), "pulled_at",
                                                             "currency_code")
    lines = read_feed(spark, base, "refund_lines").distinct().withColumn(
        "product_id", gid_numeric_id(F.col("product_gid"))).where("product_id IS NOT NULL")
    refunded = lines.join(refunds, ["store_id", "refund_gid", "pulled_at"]).groupBy(*key).agg(
        sum_money(F.col("subtotal")).alias("refunded_amount"))
    gross, back = zero_if_null(F.col("gross_revenue")), zero_if_null(F.col("refunded_amount"))
    return sold.join(refunded, key, "full").select(
        *key, gross.alias("gross_revenue"), back.alias("refunded_amount"),
        F.when(gross > 0, back.cast("double") / gross.cast("double")).alias("refund_rate"))


# The current refunds table, restated in SQL.
SYNC_REFUNDS_SQL = f"WITH {CURRENT_REFUNDS_CTE} SELECT * FROM cur_refunds"

# Refund rate per product, restated in SQL.
REFUND_RATE_BY_PRODUCT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE}, {CURRENT_REFUNDS_CTE},
sold AS (SELECT l.store_id, l.product_id, o.currency_code, sum(l.price * l.quantity - l.total_discount) AS gross
         FROM cur_lines l JOIN cur_orders o ON o.store_id = l.store_id AND o.gid = l.order_gid
         WHERE l.product_id IS NOT NULL AND l.processed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
           AND l.processed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1, 2, 3),
pulls AS (SELECT store_id, gid, max(pulled_at) AS pulled_at FROM refund_feed WHERE legacy_id IS NOT NULL GROUP BY 1, 2),
back AS (SELECT r.store_id, CAST(split_part(l.product_gid, '/', -1) AS BIGINT) AS product_id, r.currency_code,
                sum(coalesce(l.subtotal, 0)) AS refunded
         FROM cur_refunds r JOIN pulls p ON p.store_id = r.store_id AND p.gid = r.gid
         JOIN (SELECT DISTINCT * FROM refund_lines) l
           ON l.store_id = r.store_id AND l.refund_gid = r.gid AND l.pulled_at = p.pulled_at
         WHERE l.product_gid IS NOT NULL AND r.created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
           AND r.created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1, 2, 3)
SELECT store_id, product_id, currency_code, coalesce(gross, 0)::DECIMAL(19,4) AS gross_revenue,
       coalesce(refunded, 0)::DECIMAL(19,4) AS refunded_amount,
       CASE WHEN gross > 0 THEN coalesce(refunded, 0)::DOUBLE / gross::DOUBLE END AS refund_rate
FROM sold FULL JOIN back USING (store_id, product_id, currency_code)
"""

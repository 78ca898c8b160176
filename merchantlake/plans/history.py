"""How orders changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlake.functions.status import financial_status
from merchantlake.operators.latest import latest_by_key
from merchantlake.plans.oracle_sql import FINANCIAL_DOMAIN, ORDER_LIGHT_FILLED
from merchantlake.plans.orders import HEAVY_ORDER_COLUMNS, ORDER_KEY, version_order
from merchantlake.sources.tables import read_feed


def order_status_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per period in which an order kept its financial status.

    Versions of one instant are reduced to the one that the current orders
    would take, so repeated rows and arrival order change nothing.
    """
    feed = read_feed(spark, base, "order_feed").drop(*HEAVY_ORDER_COLUMNS)
    versions = latest_by_key(feed, [*ORDER_KEY, "updated_at"], version_order()).select(
        *ORDER_KEY, "updated_at", financial_status(F.col("financial_status")).alias("financial_status"))
    of_order = Window.partitionBy(*ORDER_KEY).orderBy("updated_at")
    before = F.lag(F.struct("financial_status")).over(of_order)
    changes = versions.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("_before.financial_status").eqNullSafe(F.col("financial_status")))
    return changes.select(
        *ORDER_KEY, F.row_number().over(of_order).alias("seq"), "financial_status",
        F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(of_order).alias("valid_to"))


# Periods of each order's financial status, restated in SQL.
ORDER_STATUS_HISTORY_SQL = f"""
WITH v AS (
  SELECT store_id, gid, updated_at,
         CASE WHEN lower(financial_status) IN {FINANCIAL_DOMAIN} THEN lower(financial_status) END AS financial_status
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, gid, updated_at
                                     ORDER BY ingested_at DESC, {ORDER_LIGHT_FILLED} DESC) AS rn FROM order_feed)
  WHERE rn = 1),
c AS (SELECT *, row_number() OVER w AS n, lag(financial_status) OVER w AS before FROM v
      WINDOW w AS (PARTITION BY store_id, gid ORDER BY updated_at))
SELECT store_id, gid, (row_number() OVER w)::INTEGER AS seq, financial_status, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to
FROM c WHERE n = 1 OR before IS DISTINCT FROM financial_status
WINDOW w AS (PARTITION BY store_id, gid ORDER BY updated_at)
"""

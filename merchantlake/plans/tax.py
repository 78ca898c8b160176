"""Sales tax per store, month and destination, as tax returns ask for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.money import sum_money
from merchantlake.operators.sizing import sized_broadcast
from merchantlake.plans.oracle_sql import CURRENT_ORDERS_CTE
from merchantlake.plans.orders import current_orders_at
from merchantlake.sources.tables import read_feed

# Orders whose money was received, whether or not it was paid back later.
TAXED_STATUSES = ["paid", "partially_refunded", "refunded"]


def _place(name: Column) -> Column:
    """A place's name in upper case without surrounding spaces; null when empty."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def sales_tax_of(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Orders, sales, shipping and tax per store, local month, destination and currency.

    A month is that of the shop's time zone, or of UTC where none is known.
    Refunds are not subtracted: the feeds do not say how much tax they hold.
    """
    zones = sized_broadcast(shops.select("store_id", "timezone"))
    local = F.from_utc_timestamp("processed_at", F.coalesce("timezone", F.lit("UTC")))
    taxed = orders.where(F.col("financial_status").isin(TAXED_STATUSES)).join(zones, "store_id", "left")
    return taxed.groupBy(
        "store_id", F.to_date(F.date_trunc("month", local)).alias("month"),
        _place(F.col("shipping_address.country_code")).alias("country_code"),
        _place(F.col("shipping_address.province")).alias("province"), "currency_code").agg(
        F.count("*").alias("orders"), sum_money(F.col("subtotal_price")).alias("sales"),
        sum_money(F.col("total_shipping")).alias("shipping"), sum_money(F.col("total_tax")).alias("tax"),
        sum_money(F.when(F.col("total_tax") == 0, F.col("subtotal_price"))).alias("untaxed_sales"))


def sales_tax_report(spark: SparkSession, base: str) -> DataFrame:
    """Sales tax of all stores over the whole history."""
    orders = current_orders_at(spark, base, ["store_id", "financial_status", "currency_code", "processed_at",
                                             "subtotal_price", "total_shipping", "total_tax", "shipping_address"])
    return sales_tax_of(orders, read_feed(spark, base, "shops"))


# Sales tax per store, month and destination, restated in SQL.
SALES_TAX_REPORT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT o.store_id, date_trunc('month', timezone(coalesce(s.timezone, 'UTC'), o.processed_at))::DATE AS month,
       nullif(upper(trim(o.shipping_address.country_code, ' ')), '') AS country_code,
       nullif(upper(trim(o.shipping_address.province, ' ')), '') AS province, o.currency_code, count(*) AS orders,
       sum(subtotal_price)::DECIMAL(19,4) AS sales, sum(total_shipping)::DECIMAL(19,4) AS shipping,
       sum(total_tax)::DECIMAL(19,4) AS tax,
       coalesce(sum(subtotal_price) FILTER (total_tax = 0), 0)::DECIMAL(19,4) AS untaxed_sales
FROM cur_orders o LEFT JOIN shops s USING (store_id)
WHERE financial_status IN ('paid', 'partially_refunded', 'refunded') GROUP BY 1, 2, 3, 4, 5
"""

"""Subscription contracts from the subscription provider's records."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.operators.latest import latest_by_key
from merchantlake.operators.ranking import top_n_per_group
from merchantlake.plans.customers import current_customers
from merchantlake.plans.oracle_sql import SUBSCRIPTIONS_CTE
from merchantlake.schemas import INTERVAL_CODES
from merchantlake.sources.tables import read_feed

SUBSCRIPTION_COLUMNS = ["store_id", "public_id", "contract_gid", "customer_gid", "status", "frequency_interval",
                        "frequency_count", "currency_code", "created_at", "updated_at"]
NAIVE_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def naive_utc(text: F.Column) -> F.Column:
    """``YYYY-MM-DD HH:MM:SS`` text read as UTC; anything else gives null."""
    return F.when(text.rlike(NAIVE_TS), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def latest_records(records: DataFrame) -> DataFrame:
    """The latest pull of every subscription, as delivered."""
    return latest_by_key(records, ["store_id", "public_id"], [F.col("pulled_at").desc(), F.col("updated").desc()])


def subscription_rejects(records: DataFrame) -> DataFrame:
    """Records whose created or updated time does not parse."""
    return records.filter(naive_utc(F.col("created")).isNull() | naive_utc(F.col("updated")).isNull()).withColumn(
        "reason", F.lit("bad_time"))


def current_subscriptions(records: DataFrame, customers: DataFrame) -> DataFrame:
    """One contract per (store_id, public_id) with mapped status, interval and customer link."""
    latest = latest_records(records)
    intervals = F.create_map(*[F.lit(x) for x in chain.from_iterable(INTERVAL_CODES.items())])
    status = (F.when(F.coalesce(F.col("cancelled"), F.lit("")) != "", F.lit("cancelled"))
              .when(F.col("live") == F.lit(False), F.lit("paused")).otherwise(F.lit("active")))
    customer_id = F.when(F.col("customer").rlike(r"^[0-9]+$"), F.col("customer").try_cast("bigint"))
    typed = latest.select(
        "store_id", "public_id",
        F.coalesce(F.nullif(F.col("external_id"), F.lit("")), F.nullif(F.col("extra_data.contract_gid"), F.lit("")))
        .alias("contract_gid"),
        customer_id.alias("customer_legacy_id"), status.alias("status"),
        F.try_element_at(intervals, F.col("every_period")).alias("frequency_interval"),
        F.col("every").alias("frequency_count"), "currency_code",
        naive_utc(F.col("created")).alias("created_at"), naive_utc(F.col("updated")).alias("updated_at"))
    # Should customers of a store share a legacy id, the first by gid is linked.
    links = customers.groupBy("store_id", F.col("legacy_id").alias("customer_legacy_id")).agg(
        F.min("gid").alias("customer_gid"))
    return typed.join(links, ["store_id", "customer_legacy_id"], "left").select(*SUBSCRIPTION_COLUMNS)


def _subscriptions(spark: SparkSession, base: str) -> DataFrame:
    customers = current_customers(read_feed(spark, base, "customer_feed"), ["store_id", "gid", "legacy_id"])
    return current_subscriptions(read_feed(spark, base, "subscription_records"), customers)


def sync_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    return _subscriptions(spark, base)


def subscription_list(spark: SparkSession, base: str, status: str = "active", per_store: int = 50) -> DataFrame:
    """Per store, the most recently updated subscriptions with ``status``."""
    subs = _subscriptions(spark, base).filter(F.col("status") == status)
    ranked = top_n_per_group(subs, ["store_id"], [F.col("updated_at").desc_nulls_last(),
                                                  F.col("public_id").desc()], per_store)
    return ranked.select("store_id", F.col("rank").cast("int").alias("rank"), "public_id", "customer_gid",
                         "frequency_interval", "frequency_count", "updated_at")


def subscription_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return _subscriptions(spark, base).groupBy("store_id", "status", "frequency_interval").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.count("customer_gid").alias("with_customer"))


# Current subscription contracts, restated in SQL.
SYNC_SUBSCRIPTIONS_SQL = f"WITH {SUBSCRIPTIONS_CTE} SELECT * FROM cur_subscriptions"

# The fifty latest active subscriptions per store, restated in SQL.
SUBSCRIPTION_LIST_SQL = f"""
WITH {SUBSCRIPTIONS_CTE}
SELECT store_id, rank::INTEGER AS rank, public_id, customer_gid, frequency_interval, frequency_count, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC NULLS LAST, public_id DESC) AS rank
  FROM cur_subscriptions WHERE status = 'active') WHERE rank <= 50
"""

# Subscriptions per store, status and interval, restated in SQL.
SUBSCRIPTION_STATUS_COUNTS_SQL = f"""
WITH {SUBSCRIPTIONS_CTE}
SELECT store_id, status, frequency_interval, count(*) AS subscriptions, count(customer_gid) AS with_customer
FROM cur_subscriptions GROUP BY 1, 2, 3
"""


def filter_subscriptions(spark: SparkSession, base: str, store_ids=None, customer_gid: str | None = None,
                         status: str | None = None) -> DataFrame:
    """Current subscriptions matching every given part of a spec (parts left as None are not applied)."""
    subs = _subscriptions(spark, base)
    cond = F.lit(True)
    if store_ids is not None:
        cond = cond & F.col("store_id").isin(list(store_ids))
    if customer_gid is not None:
        cond = cond & (F.col("customer_gid") == customer_gid)
    if status is not None:
        cond = cond & (F.col("status") == status)
    return subs.filter(F.coalesce(cond, F.lit(False)))

"""The full refresh: every sync for all stores in dependency order, then the KPI window.

One batch job over all stores.  Tables that need each other are written one
after the other: inventory levels before items, customers before
subscriptions, orders and sessions before the daily KPIs.  The rest are
written at the same time, so that small tables fill the cores that large ones
leave idle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.status import financial_status
from merchantlake.plans import defaults as D
from merchantlake.plans.catalog import parse_lines, products_of, rejects_of, variants_of
from merchantlake.plans.customers import current_customers
from merchantlake.plans.events import store_lifecycle
from merchantlake.plans.inventory import current_levels, current_locations, inventory_items, unknown_location_pulls
from merchantlake.plans.kpi import kpi_rows
from merchantlake.plans.orders import ORDER_STATE, order_units
from merchantlake.plans.refunds import current_refunds, refund_rejects
from merchantlake.plans.sessions import (REPORT_SOURCE, report_rejects, sessions_daily_from_events, sync_sessions,
                                         write_sessions_daily)
from merchantlake.plans.subscriptions import current_subscriptions, subscription_rejects
from merchantlake.plans.sync_jobs import OrderSyncState, record_completion, run_order_sync
from merchantlake.plans.sync_runs import sync_state_of
from merchantlake.session import new_run_dir
from merchantlake.sources.buckets import replace_table, upsert_table
from merchantlake.sources.tables import read_feed


def run_full_refresh(spark: SparkSession, base: str, lake: str, first_day=D.KPI_FIRST_DAY,
                     last_day=D.KPI_LAST_DAY) -> DataFrame:
    """Run all syncs into ``lake`` and return one summary row per written table."""
    def feed(name: str) -> DataFrame:
        return read_feed(spark, base, name)

    stored: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        stored[name] = replace_table(spark, f"{lake}/{name}", df)
        return stored[name]

    def orders() -> None:
        run_order_sync(spark, base, lake)

    def sessions() -> None:
        # Sessions derived from web events lie beside the reported ones, which the KPIs use.
        rows = sync_sessions(spark, base).unionByName(sessions_daily_from_events(spark, base))
        stored["sessions_daily"] = write_sessions_daily(spark, base, lake, rows)
        save("session_report_rejects", report_rejects(feed("session_reports")))

    def catalog() -> None:
        parsed = parse_lines(feed("catalog_lines")).persist()
        try:
            save("products", products_of(parsed))
            save("variants", variants_of(parsed))
            save("catalog_rejects", rejects_of(parsed))
        finally:
            parsed.unpersist()

    def customers() -> None:
        current = save("customers", current_customers(feed("customer_feed")))
        save("subscription_contracts", current_subscriptions(feed("subscription_records"), current))
        save("subscription_rejects", subscription_rejects(feed("subscription_records")))

    def inventory() -> None:
        save("locations", current_locations(feed("location_nodes")))
        levels = save("inventory_levels", current_levels(feed("stock_pulls"), feed("location_nodes")))
        save("inventory_items", inventory_items(levels))
        save("inventory_rejects", unknown_location_pulls(feed("stock_pulls"), feed("location_nodes")))

    def stores() -> None:
        # An uninstalled store stays inactive, whatever the shop feed says.
        lifecycle = store_lifecycle(spark, base).drop("store_key")
        save("stores", feed("shops").drop("active").join(lifecycle, "store_id"))
        save("sync_state", sync_state_of(feed("sync_runs")))

    def refunds() -> None:
        save("refunds", current_refunds(feed("refund_feed")))
        save("refund_rejects", refund_rejects(feed("refund_feed")))

    syncs = [orders, sessions, catalog, customers, inventory, stores, refunds]
    with ThreadPoolExecutor(len(syncs)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(sync)) for sync in syncs]:
            done.result()
    record_completion(spark, lake, ["locations", "products", "inventory", "customers", "refunds", "sessions",
                                    "subscriptions"], stored["stores"])
    order_tables = OrderSyncState(spark, lake).tables
    current = order_tables.read(ORDER_STATE).select(
        "store_id", financial_status(F.col("financial_status")).alias("financial_status"), "total_price",
        F.coalesce("processed_at", "created_at").alias("processed_at"), order_units("line_items").alias("units"))
    reported = stored["sessions_daily"].where(F.col("source") == REPORT_SOURCE)
    kpi = kpi_rows(reported, current, first_day, last_day).withColumn("computed_at", F.current_timestamp())
    # Days outside the window keep their rows.
    stored["kpi_daily"] = upsert_table(spark, f"{lake}/kpi_daily", kpi, ["store_id", "date"])
    stored |= {name: order_tables.read(name) for name in order_tables.schemas}
    summary = None
    for name, rows in sorted(stored.items()):
        part = rows.groupBy().agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Full refresh into a fresh lake folder under the checkpoint root; returns rows per table."""
    return run_full_refresh(spark, base, new_run_dir(spark, "full-refresh"))

"""Compare the stored orders, customers and refunds with their feeds, and repair only what differs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.operators.table_diff import differing_rows
from merchantlake.plans.customers import current_customers
from merchantlake.plans.orders import current_orders
from merchantlake.plans.refunds import current_refunds
from merchantlake.plans.sync_jobs import OrderSyncState
from merchantlake.session import state_root
from merchantlake.sources.buckets import keyed_table, upsert_table
from merchantlake.sources.tables import read_feed

KEY = ["store_id", "gid"]


def repair_stored_tables(spark: SparkSession, base: str, lake: str) -> DataFrame:
    """Bring the stored tables of ``lake`` in line with the feeds of ``base``; returns what was wrong.

    One row per ``resource``, store_id and gid that was missing or outdated.
    The list is stored before the repair, which rewrites the listed rows; run
    again, it finds nothing.
    """
    state_root(spark)  # checkpoints need the shared folder
    feed = read_feed(spark, base, "order_feed")
    stored = OrderSyncState(spark, lake)
    found = {"orders": differing_rows(stored.orders(), current_orders(feed), KEY).checkpoint()}
    stored.merge(feed.join(found["orders"], KEY, "left_semi"))
    for resource, current in (("customers", current_customers(read_feed(spark, base, "customer_feed"))),
                              ("refunds", current_refunds(read_feed(spark, base, "refund_feed")))):
        path = f"{lake}/{resource}"
        found[resource] = differing_rows(keyed_table(spark, path, current.schema), current, KEY).checkpoint()
        upsert_table(spark, path, current.join(found[resource], KEY, "left_semi"), KEY)
    parts = [rows.select(F.lit(resource).alias("resource"), *rows.columns) for resource, rows in found.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

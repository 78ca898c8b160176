"""Current customers merged from bulk, order-embedded and event sources.

All columns come from the newest version, except marketing consent: order
payloads do not carry consent, so it comes from the newest version of a
source that does.  A customer seen only inside orders reads as not consenting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.money import zero_if_null
from merchantlake.operators.latest import filled_count
from merchantlake.plans.oracle_sql import CURRENT_CUSTOMERS_CTE
from merchantlake.schemas import MONEY
from merchantlake.sources.tables import read_feed

CUSTOMER_COLUMNS = ["store_id", "gid", "legacy_id", "email", "phone", "first_name", "last_name",
                    "accepts_marketing", "orders_count", "total_spent", "currency_code", "created_at", "updated_at"]
_VALUE_COLUMNS = ["legacy_id", "email", "phone", "first_name", "last_name", "number_of_orders", "amount_spent",
                  "currency_code", "created_at", "source"]
ORDER_EMBEDDED_SOURCE = "order"


def orders_count(text: F.Column) -> F.Column:
    """Order count text as int when it is digits only, else 0."""
    return F.coalesce(F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int")), F.lit(0))


def current_customers(feed: DataFrame, columns=tuple(CUSTOMER_COLUMNS)) -> DataFrame:
    """One row per (store_id, gid) in a single grouped pass.

    ``max(struct(...))`` picks the newest version (updated_at, ingested_at,
    then the more complete row, then a hash of the row) and, separately, the newest consent-carrying
    version; both are partial aggregates, so a key with many versions is
    reduced on the map side.
    """
    filled = filled_count(feed.columns).alias("filled")
    digest = F.xxhash64(*feed.columns).alias("h")
    version = F.struct(F.col("updated_at"), F.col("ingested_at"), filled, digest, *[F.col(c) for c in _VALUE_COLUMNS])
    consent = F.when(F.col("source") != ORDER_EMBEDDED_SOURCE,
                     F.struct(F.col("updated_at"), F.col("ingested_at"), filled, digest, F.col("marketing_state")))
    grouped = feed.groupBy("store_id", "gid").agg(F.max(version).alias("v"), F.max(consent).alias("c"))
    v = F.col("v")
    exprs = {
        "store_id": F.col("store_id"), "gid": F.col("gid"), "legacy_id": v["legacy_id"], "email": v["email"],
        "phone": v["phone"], "first_name": v["first_name"], "last_name": v["last_name"],
        "accepts_marketing": F.coalesce(F.col("c")["marketing_state"] == "SUBSCRIBED", F.lit(False)),
        "orders_count": orders_count(v["number_of_orders"]),
        "total_spent": zero_if_null(v["amount_spent"]).cast(MONEY),
        "currency_code": v["currency_code"], "created_at": v["created_at"], "updated_at": v["updated_at"],
        "source": v["source"], "ingested_at": v["ingested_at"],
    }
    return grouped.select(*[exprs[c].alias(c) for c in columns])


def sync_customers(spark: SparkSession, base: str) -> DataFrame:
    return current_customers(read_feed(spark, base, "customer_feed"))


# The current customers table, restated in SQL.
SYNC_CUSTOMERS_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT store_id, gid, legacy_id, email, phone, first_name, last_name, accepts_marketing, orders_count, total_spent,
       currency_code, created_at, updated_at
FROM cur_customers
"""

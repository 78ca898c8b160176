"""The people behind the orders of all stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.operators.components import connected_components
from merchantlake.plans.customers import current_customers
from merchantlake.plans.orders import current_orders_at
from merchantlake.sources.tables import read_feed

# Address that a marketplace puts on all of its orders; it belongs to nobody.
RELAY_EMAIL = "orders@relay.marketplace.invalid"


def _mark(kind: str, value: Column) -> Column:
    """Text that records of one person share; null where ``value`` is missing or empty."""
    return F.concat(F.lit(f"{kind}:"), F.nullif(value, F.lit("")))


def _customer_mark(gid: str) -> Column:
    return F.when(F.col(gid) != "", _mark("customer", F.concat_ws("/", "store_id", gid)))


def _email_mark() -> Column:
    email = F.lower(F.trim("email"))
    return F.when(email != RELAY_EMAIL, _mark("email", email))


def buyer_identities(spark: SparkSession, base: str) -> DataFrame:
    """The person behind every current order, found through shared customer ids, emails and phone numbers.

    Records of orders and customers that have a mark in common belong to one
    person, also through a chain of others.  A person is named by their first
    order by store and gid; an order without marks is a person of its own.
    """
    orders = current_orders_at(spark, base, ["store_id", "gid", "customer_gid", "email"]).select(
        "store_id", "gid", F.array_compact(F.array(_customer_mark("customer_gid"), _email_mark())).alias("marks"))
    phone = _mark("phone", F.regexp_replace("phone", "[^0-9]", ""))
    customers = current_customers(read_feed(spark, base, "customer_feed"), ["store_id", "gid", "email", "phone"]).select(
        F.array_compact(F.array(_customer_mark("gid"), _email_mark(), phone)).alias("marks"))
    # Only marks are linked: a mark on very many records is one node, and equal links are one edge.
    links = orders.select("marks").union(customers).where("size(marks) > 1").select(
        F.element_at("marks", 1).alias("a"), F.explode(F.slice("marks", 2, 2)).alias("b"))
    people = connected_components(links)
    own = F.concat_ws("/", F.lit("order:"), "store_id", "gid")
    first_mark = F.coalesce(F.try_element_at("marks", F.lit(1)), own)
    owned = orders.select("store_id", "gid", first_mark.alias("node")).join(people, "node", "left").select(
        "store_id", "gid", F.coalesce("component", "node").alias("person"))
    per_store = owned.groupBy("person", "store_id").agg(F.min("gid").alias("gid"), F.count("*").alias("orders"))
    persons = per_store.groupBy("person").agg(
        F.min(F.struct("store_id", "gid")).alias("first"), F.sum("orders").alias("person_orders"),
        F.count("*").alias("person_stores"))
    return owned.join(persons, "person").select(
        "store_id", "gid", F.col("first.store_id").alias("person_store_id"), F.col("first.gid").alias("person_gid"),
        "person_orders", "person_stores")

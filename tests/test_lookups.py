"""Key-set lookups and merged top-k lists."""

from pyspark.sql import functions as F

from merchantlake.plans import inventory, lookups, orders


def test_orders_by_keys_is_a_semi_join(spark, sf):
    current = orders.sync_orders(spark, sf)
    keys = current.select("store_id", "gid").limit(5)
    doubled = keys.unionByName(keys)
    got = lookups.orders_by_keys(spark, sf, doubled)
    assert got.count() == 5
    assert got.join(keys, ["store_id", "gid"], "left_anti").count() == 0


def test_customer_orders_by_gid_and_by_email(spark, sf):
    current = orders.sync_orders(spark, sf).filter(F.col("customer_gid").isNotNull())
    customer = current.groupBy("customer_gid").count().orderBy(F.col("count").desc(), "customer_gid").first()
    got = lookups.customer_orders(spark, sf, customer_gid=customer["customer_gid"])
    assert got.count() == customer["count"]
    times = [r["processed_at"] for r in got.collect()]
    assert times == sorted(times, reverse=True)
    by_email = lookups.customer_orders(spark, sf, email="orders@relay.marketplace.invalid", limit=10000)
    assert by_email.count() == lookups.orders_by_email(spark, sf).count()


def test_merge_top_k_and_levels_for_variants(spark, sf):
    a = spark.createDataFrame([(1, 5), (1, 3)], "s long, x long")
    b = spark.createDataFrame([(2, 4), (2, 9)], "s long, x long")
    assert [r["x"] for r in lookups.merge_top_k([a, b], ["x"], 3).collect()] == [9, 5, 4]
    levels = inventory.sync_inventory_levels(spark, sf).filter(F.col("variant_gid").isNotNull())
    picked = levels.select("store_id", "variant_gid").distinct().limit(3)
    got = inventory.levels_for_variants(spark, sf, picked)
    assert got.count() == levels.join(picked, ["store_id", "variant_gid"], "left_semi").count() > 0

"""Who buys, how often, and what together: reports over the whole order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlake.functions.ids import gid_numeric_id
from merchantlake.functions.money import count_decimal, ratio
from merchantlake.functions.time import date_value
from merchantlake.operators.ranking import top_n_per_group
from merchantlake.plans import defaults as D
from merchantlake.plans.customers import current_customers
from merchantlake.plans.oracle_sql import CURRENT_CUSTOMERS_CTE, CURRENT_LINES_CTE, CURRENT_ORDERS_CTE
from merchantlake.plans.orders import current_orders_at, order_versions_at
from merchantlake.schemas import MONEY
from merchantlake.sources.tables import read_feed

REPEAT_HOURS = 2160


def customer_repeat_rate(spark: SparkSession, base: str, hours: int = REPEAT_HOURS) -> DataFrame:
    """Customers per store and month of first order, and the share that ordered again within ``hours``.

    Only the two earliest orders of a customer matter; Spark cuts the others
    before the shuffle.  Guest orders are left out.
    """
    orders = current_orders_at(spark, base, ["store_id", "gid", "customer_gid", "processed_at"]).where(
        "customer_gid IS NOT NULL AND processed_at IS NOT NULL")
    earliest = top_n_per_group(orders, ["store_id", "customer_gid"], [F.col("processed_at"), F.col("gid")], 2)
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    customers = earliest.groupBy("store_id", "customer_gid").agg(
        F.min("processed_at").alias("first_at"), F.max("processed_at").alias("second_at"), F.count("*").alias("orders"))
    again = ((F.col("orders") > 1) & (F.col("second_at") < F.col("first_at") + span)).cast("bigint")
    rate = ratio(count_decimal(F.sum(again)), count_decimal(F.count("*")), 4, "decimal(7,4)")
    return customers.groupBy("store_id", F.to_date(F.date_trunc("month", "first_at")).alias("cohort_month")).agg(
        F.count("*").alias("customers"), F.sum(again).alias("repeat_customers"),
        rate.alias("repeat_rate"))


def active_customers(spark: SparkSession, base: str, first_day=D.KPI_FIRST_DAY, last_day=D.KPI_LAST_DAY,
                     spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Distinct and returning customers per store over the days up to each date, exact for every span.

    A returning customer also ordered before the span began.  An order makes
    its customer active for as many days as the span has; days that an earlier
    order already covers are cut off, so the counts only change where such a
    stretch begins or ends.  Each order day thus gives two small rows per
    figure, whatever the span, and their running sum is the figure.
    """
    orders = current_orders_at(spark, base, ["store_id", "customer_gid", "processed_at"]).select(
        "store_id", "customer_gid", F.to_date("processed_at").alias("day"))
    by_customer = Window.partitionBy("store_id", "customer_gid")
    days = orders.where("customer_gid IS NOT NULL AND day IS NOT NULL").distinct().withColumns({
        "before": F.lag("day").over(by_customer.orderBy("day")), "first": F.min("day").over(by_customer)})
    names = [f"{kind}_{span}d" for kind in ("active", "returning") for span in spans]
    changes = []
    for span in spans:
        end = F.date_add("day", span)
        active_from = F.greatest("day", F.date_add("before", span))
        returning_from = F.greatest(active_from, F.date_add("first", span))
        for name, begin in ((f"active_{span}d", active_from), (f"returning_{span}d", returning_from)):
            for date, step in ((begin, 1), (end, -1)):
                counts = [F.lit(step if n == name else 0).cast("bigint").alias(n) for n in names]
                changes.append(F.when(begin < end, F.struct(date.alias("date"), *counts)))
    steps = days.select("store_id", F.explode(F.array_compact(F.array(*changes))).alias("s")).select("store_id", "s.*")
    first, last = F.lit(date_value(first_day)), F.lit(date_value(last_day))
    calendar = orders.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(first, last)).alias("date"), *[F.lit(0).cast("bigint").alias(n) for n in names])
    running = Window.partitionBy("store_id").orderBy("date")  # a row per store and day
    daily = steps.unionByName(calendar).groupBy("store_id", "date").agg(*[F.sum(n).alias(n) for n in names])
    return daily.select("store_id", "date", *[F.sum(n).over(running).alias(n) for n in names]).where(
        F.col("date").between(first, last))


def buyers_across_stores(spark: SparkSession, base: str) -> DataFrame:
    """One row per buyer email, whatever its case and surrounding spaces, over all stores.

    The linked customer's email counts before the order's own.  Orders shrink
    to one row per email, store and currency first, so an email that a
    marketplace puts on very many orders does not burden one task.
    """
    orders = current_orders_at(spark, base, ["store_id", "email", "customer_gid", "financial_status", "currency_code",
                                             "total_price", "processed_at"])
    customers = current_customers(read_feed(spark, base, "customer_feed"), ["store_id", "gid", "email"]).select(
        "store_id", F.col("gid").alias("customer_gid"), F.col("email").alias("linked_email"))
    email = F.lower(F.trim(F.coalesce(F.nullif("linked_email", F.lit("")), F.col("email"))))
    paid = F.col("financial_status") == "paid"
    parts = orders.join(customers, ["store_id", "customer_gid"], "left").withColumn("email", email).where(
        "email <> ''").groupBy("email", "store_id", "currency_code").agg(
        F.count("*").alias("orders"), F.count_if(paid).alias("paid_orders"),
        F.sum(F.when(paid, F.col("total_price"))).alias("paid_total"),
        F.min("processed_at").alias("first_at"), F.max("processed_at").alias("last_at"))
    by_currency = parts.groupBy("email", "currency_code").agg(
        F.sum("orders").alias("orders"), F.sum("paid_orders").alias("paid_orders"),
        F.coalesce(F.sum("paid_total"), F.lit(0)).cast(MONEY).alias("paid_total"),
        F.collect_set("store_id").alias("stores"), F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"))
    # At most one row per currency and email is left to gather.
    total = F.when(F.col("paid_orders") > 0, F.struct("currency_code", "paid_total"))
    return by_currency.groupBy("email").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("stores")))).cast("bigint").alias("stores"),
        F.sum("orders").alias("orders"), F.map_from_entries(F.collect_list(total)).alias("paid_totals"),
        F.min("first_at").alias("first_order_at"), F.max("last_at").alias("last_order_at"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of products of one order per store, and how much more often than by chance they meet.

    One grouping counts pairs, single products (paired with themselves) and
    orders (the pair without products), so the orders are read once.
    """
    versions = order_versions_at(spark, base, ["line_items"])
    ids = F.transform("line_items", lambda li: gid_numeric_id(li["product_gid"]))
    orders = versions.select("store_id", F.array_distinct(F.array_compact(ids)).alias("products")).where(
        F.size("products") > 0)
    pairs = orders.select("store_id", "products", F.explode(F.concat(
        F.array(F.lit(None).cast("bigint")), "products")).alias("product_a")).select(
        "store_id", "product_a", F.explode(F.expr(
            "if(product_a IS NULL, array(cast(null AS bigint)), filter(products, b -> b >= product_a))"))
        .alias("product_b"))
    counts = pairs.groupBy("store_id", "product_a", "product_b").agg(F.count("*").alias("orders_together"))
    stores = counts.where("product_a IS NULL").select("store_id", F.col("orders_together").alias("store_orders"))
    single = counts.where("product_a = product_b")
    one = single.select("store_id", "product_a", F.col("orders_together").alias("orders_a"))
    two = single.select("store_id", "product_b", F.col("orders_together").alias("orders_b"))
    joined = counts.where("product_a < product_b").join(one, ["store_id", "product_a"]).join(
        two, ["store_id", "product_b"]).join(stores, "store_id")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return joined.select("store_id", "product_a", "product_b", "orders_together", "orders_a", "orders_b",
                         (F.col("orders_together").cast("double") * F.col("store_orders") / chance).alias("lift"))


# Repeat customers per store and month of first order, restated in SQL.
CUSTOMER_REPEAT_RATE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
firsts AS (SELECT store_id, customer_gid, min(processed_at) AS first_at FROM cur_orders
           WHERE customer_gid IS NOT NULL GROUP BY 1, 2),
c AS (SELECT f.store_id, f.customer_gid, f.first_at,
             (count(*) FILTER (epoch_us(o.processed_at) - epoch_us(f.first_at) < 2160 * 3600000000) > 1)::INT AS again
      FROM firsts f JOIN cur_orders o USING (store_id, customer_gid) GROUP BY 1, 2, 3)
SELECT store_id, date_trunc('month', first_at)::DATE AS cohort_month, count(*) AS customers,
       sum(again)::BIGINT AS repeat_customers, round(sum(again)::DOUBLE / count(*), 4)::DECIMAL(7,4) AS repeat_rate
FROM c GROUP BY 1, 2
"""

# Buyers by email over all stores, restated in SQL.
BUYERS_ACROSS_STORES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_CUSTOMERS_CTE},
o AS (SELECT lower(trim(coalesce(nullif(c.email, ''), o.email), ' ')) AS email, o.store_id, o.currency_code,
             o.financial_status, o.total_price, o.processed_at
      FROM cur_orders o LEFT JOIN cur_customers c ON c.store_id = o.store_id AND c.gid = o.customer_gid),
paid AS (SELECT email, map_from_entries(list((currency_code, total))) AS paid_totals
         FROM (SELECT email, currency_code, sum(total_price)::DECIMAL(19,4) AS total FROM o
               WHERE financial_status = 'paid' GROUP BY 1, 2) GROUP BY 1)
SELECT o.email, count(DISTINCT store_id) AS stores, count(*) AS orders,
       coalesce(any_value(p.paid_totals), MAP {{}}) AS paid_totals,
       min(processed_at) AS first_order_at, max(processed_at) AS last_order_at
FROM o LEFT JOIN paid p ON p.email = o.email WHERE o.email <> '' GROUP BY o.email
"""

# Pairs of products of one order, restated in SQL.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_LINES_CTE},
p AS (SELECT DISTINCT store_id, order_gid, product_id FROM cur_lines WHERE product_id IS NOT NULL),
n AS (SELECT store_id, count(DISTINCT order_gid) AS n FROM p GROUP BY 1),
s AS (SELECT store_id, product_id, count(*) AS n FROM p GROUP BY 1, 2),
t AS (SELECT a.store_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM p a JOIN p b ON a.store_id = b.store_id AND a.order_gid = b.order_gid AND a.product_id < b.product_id
      GROUP BY 1, 2, 3)
SELECT t.*, a.n AS orders_a, b.n AS orders_b, t.orders_together * n.n / (a.n * b.n)::DOUBLE AS lift
FROM t JOIN s a ON a.store_id = t.store_id AND a.product_id = t.product_a
JOIN s b ON b.store_id = t.store_id AND b.product_id = t.product_b JOIN n ON n.store_id = t.store_id
"""

# Active and returning customers, restated in SQL.
ACTIVE_CUSTOMERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
days AS (SELECT DISTINCT store_id, customer_gid, CAST(processed_at AS DATE) AS day FROM cur_orders
         WHERE customer_gid IS NOT NULL),
firsts AS (SELECT store_id, customer_gid, min(day) AS first FROM days GROUP BY 1, 2),
dates AS (SELECT s.store_id, CAST(d AS DATE) AS date FROM (SELECT DISTINCT store_id FROM cur_orders) s,
                 generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY) g(d)),
seen AS (SELECT x.store_id, x.date, d.customer_gid, max(d.day) AS last, min(f.first) AS first
         FROM dates x JOIN days d ON d.store_id = x.store_id AND d.day BETWEEN x.date - 29 AND x.date
         JOIN firsts f ON f.store_id = d.store_id AND f.customer_gid = d.customer_gid GROUP BY 1, 2, 3)
SELECT x.store_id, x.date, count(s.customer_gid) FILTER (s.last >= x.date - 6) AS active_7d,
       count(s.customer_gid) AS active_30d,
       count(s.customer_gid) FILTER (s.last >= x.date - 6 AND s.first < x.date - 6) AS returning_7d,
       count(s.customer_gid) FILTER (s.first < x.date - 29) AS returning_30d
FROM dates x LEFT JOIN seen s ON s.store_id = x.store_id AND s.date = x.date GROUP BY 1, 2
"""

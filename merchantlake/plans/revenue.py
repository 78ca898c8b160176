"""Cross-store revenue: comparison, status counts, refund totals and day series.

All stores are answered by one plan.  Orders are reduced to order grain first
(units come from the nested line array of the chosen version), so no join
fans out and the header money is never summed twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlake.functions.money import sum_money
from merchantlake.functions.time import check_window, in_window, instant, relative_window, RELATIVE_PHRASE_DAYS
from merchantlake.operators.sizing import sized_broadcast
from merchantlake.plans import defaults as D
from merchantlake.plans.oracle_sql import CURRENT_ORDERS_CTE, CURRENT_REFUNDS_CTE
from merchantlake.plans.orders import current_orders_at, order_units
from merchantlake.plans.refunds import current_refunds
from merchantlake.schemas import MONEY
from merchantlake.sources.tables import read_feed

PAID = "paid"


def _is_paid() -> F.Column:
    return F.col("financial_status") == PAID


def order_rollup(orders: DataFrame) -> DataFrame:
    """Per store: all-status order count, paid revenue and units, dominant currency, status map.

    Orders are reduced once to (store, status, currency) cells; the cells of a
    store are bounded by the status and currency domains, so they are
    gathered into one short list per store and every store-level figure is
    read from that list.  One scan, two small shuffles.
    """
    cells = orders.groupBy("store_id", "financial_status", "currency_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(_is_paid(), F.col("total_price"))).alias("paid"),
        F.sum(F.when(_is_paid(), F.col("units"))).alias("paid_units"))
    per_store = cells.groupBy("store_id").agg(
        F.collect_list(F.struct("financial_status", "currency_code", "n", "paid", "paid_units")).alias("c"))
    total = "aggregate(c, 0L, (a, x) -> a + x.n)"
    paid = "aggregate(c, cast(0 as decimal(38,4)), (a, x) -> a + coalesce(x.paid, 0))"
    units = "aggregate(c, 0L, (a, x) -> a + coalesce(x.paid_units, 0))"
    # Most frequent currency; ties to the alphabetically smallest.
    currency = ("array_min(transform(array_distinct(transform(c, x -> x.currency_code)), "
                "cur -> named_struct('neg', -aggregate(filter(c, x -> x.currency_code <=> cur), 0L, "
                "(a, x) -> a + x.n), 'currency', cur))).currency")
    statuses = "array_sort(array_distinct(filter(transform(c, x -> x.financial_status), s -> s is not null)))"
    counts = (f"map_from_arrays({statuses}, transform({statuses}, "
              "s -> aggregate(filter(c, x -> x.financial_status = s), 0L, (a, x) -> a + x.n)))")
    return per_store.select(
        "store_id", F.expr(total).alias("order_count"), F.expr(paid).cast(MONEY).alias("paid_revenue"),
        F.expr(units).cast("bigint").alias("units"), F.expr(currency).alias("currency"),
        F.expr(counts).alias("status_counts"))


def refund_rollup(refunds: DataFrame, since, until) -> DataFrame:
    return (refunds.filter(in_window(F.col("created_at"), since, until))
            .groupBy("store_id").agg(F.sum("amount").alias("refunds_total")))


def compare_orders(stores: DataFrame, orders: DataFrame, refunds: DataFrame, since, until) -> DataFrame:
    """Comparison rows for the given stores from current orders (with ``units``) and refunds.

    Both sides are aggregated to one row per store before the joins, so the
    joins are store-sized whatever the order volume.
    """
    check_window(since, until)
    in_win = orders.filter(in_window(F.col("processed_at"), since, until))
    joined = (stores.select("store_id", "store_key")
              .join(order_rollup(in_win), "store_id", "left")
              .join(refund_rollup(refunds, since, until), "store_id", "left"))
    empty_map = F.create_map().cast("map<string,bigint>")
    rows = joined.select(
        "store_id", "store_key",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("paid_revenue"), F.lit(0)).cast(MONEY).alias("paid_revenue"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("refunds_total"), F.lit(0)).cast(MONEY).alias("refunds_total"),
        "currency",
        F.coalesce(F.col("status_counts"), empty_map).alias("status_counts"))
    rows = rows.withColumn("net_revenue", (F.col("paid_revenue") - F.col("refunds_total")).cast(MONEY))
    # One row per store: the flag over the whole (store-sized) result.
    everything = Window.partitionBy()
    rows = rows.withColumn("mixed_currency", F.size(F.collect_set("currency").over(everything)) > 1)
    return rows.select("store_id", "store_key", "order_count", "paid_revenue", "units", "refunds_total",
                       "net_revenue", "currency", "status_counts", "mixed_currency")


def _orders_for_revenue(spark: SparkSession, base: str) -> DataFrame:
    orders = current_orders_at(spark, base,
                            ["store_id", "financial_status", "currency_code", "total_price", "processed_at",
                             "line_items"])
    return orders.withColumn("units", order_units("line_items")).drop("line_items")


def compare_stores(spark: SparkSession, base: str, since=D.HALF_YEAR_SINCE, until=D.HALF_YEAR_UNTIL) -> DataFrame:
    """Compare active stores over ``[since, until)``: orders, paid revenue, refunds, net, units."""
    shops = read_feed(spark, base, "shops").filter(F.col("active"))
    refunds = current_refunds(read_feed(spark, base, "refund_feed"))
    return compare_orders(sized_broadcast(shops), _orders_for_revenue(spark, base), refunds, since, until)


def total_net_revenue(spark: SparkSession, base: str, since=D.HALF_YEAR_SINCE, until=D.HALF_YEAR_UNTIL,
                      strict: bool = False) -> DataFrame:
    """Totals of the comparison per currency; amounts of different currencies are never added.

    With ``strict`` the job refuses a comparison that mixes currencies.
    """
    rows = compare_stores(spark, base, since, until).filter(F.col("currency").isNotNull())
    if strict and rows.select("currency").distinct().limit(2).count() > 1:
        raise ValueError("the comparison mixes currencies; totals are per currency")
    return rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("stores"), sum_money(F.col("paid_revenue")).alias("paid_revenue"),
        sum_money(F.col("refunds_total")).alias("refunds_total"),
        sum_money(F.col("net_revenue")).alias("net_revenue"))


def count_by_status(spark: SparkSession, base: str, since=D.HALF_YEAR_SINCE, until=D.HALF_YEAR_UNTIL) -> DataFrame:
    """Current orders per store and financial status in ``[since, until)``; null status left out."""
    orders = current_orders_at(spark, base, ["store_id", "financial_status", "processed_at"])
    return (orders.filter(in_window(F.col("processed_at"), since, until) & F.col("financial_status").isNotNull())
            .groupBy("store_id", "financial_status").agg(F.count(F.lit(1)).alias("order_count")))


def refund_total(spark: SparkSession, base: str, since=D.HALF_YEAR_SINCE, until=D.HALF_YEAR_UNTIL) -> DataFrame:
    """Refunds per store and currency by refund time in ``[since, until)``."""
    refunds = current_refunds(read_feed(spark, base, "refund_feed"))
    return (refunds.filter(in_window(F.col("created_at"), since, until))
            .groupBy("store_id", "currency_code")
            .agg(F.count(F.lit(1)).alias("refund_count"), sum_money(F.col("amount")).alias("refunds_total")))


def _order_facts(spark: SparkSession, base: str) -> DataFrame:
    return current_orders_at(spark, base,
                          ["store_id", "financial_status", "total_price", "processed_at"])


def local_day_sales(spark: SparkSession, base: str, first_day="2026-03-01", last_day="2026-03-31") -> DataFrame:
    """Orders and paid revenue per store by local calendar day in the store's own zone.

    The local day of an instant is its date after conversion to the shop's
    zone (daylight saving applied by the zone rules); a null zone is UTC.
    """
    shops = sized_broadcast(read_feed(spark, base, "shops").select(
        "store_id", F.coalesce(F.col("timezone"), F.lit("UTC")).alias("tz")))
    orders = _order_facts(spark, base)
    # Coarse UTC prefilter (zones are within +-14 h) so partition and row-group pruning apply.
    lo = instant(f"{first_day}T00:00:00Z") - dt.timedelta(days=1)
    hi = instant(f"{last_day}T00:00:00Z") + dt.timedelta(days=2)
    local = (orders.filter(in_window(F.col("processed_at"), lo, hi)).join(shops, "store_id")
             .withColumn("local_day", F.to_date(F.from_utc_timestamp(F.col("processed_at"), F.col("tz")))))
    return (local.filter(F.col("local_day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
            .groupBy("store_id", "local_day")
            .agg(F.count(F.lit(1)).alias("orders"),
                 sum_money(F.when(_is_paid(), F.col("total_price"))).alias("paid_revenue")))


def relative_window_orders(spark: SparkSession, base: str, as_of="2026-11-15T12:00:00Z") -> DataFrame:
    """Orders and paid revenue per store for each relative date phrase against ``as_of``.

    The six phrase windows are a literal array on every row; each order keeps
    the windows that hold it (``filter`` + ``explode``), so there is no join.
    """
    windows = [(p, *relative_window(p, as_of)) for p in RELATIVE_PHRASE_DAYS]
    earliest = min(w[1] for w in windows)
    phrases = F.array(*[F.struct(F.lit(p).alias("phrase"), F.lit(lo).cast("timestamp").alias("window_start"),
                                 F.lit(hi).cast("timestamp").alias("window_end")) for p, lo, hi in windows])
    orders = _order_facts(spark, base).filter(in_window(F.col("processed_at"), earliest, as_of))
    holding = F.filter(phrases, lambda w: (F.col("processed_at") >= w["window_start"])
                       & (F.col("processed_at") < w["window_end"]))
    tagged = orders.select("*", F.explode(holding).alias("w")).select("*", "w.*")
    return (tagged.groupBy("phrase", "store_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("orders"),
                 sum_money(F.when(_is_paid(), F.col("total_price"))).alias("paid_revenue"))
            .select("phrase", "store_id", "window_start", "window_end", "orders", "paid_revenue"))


def daily_order_series(orders: DataFrame) -> DataFrame:
    """Per (store_id, UTC day): all-status orders and paid revenue."""
    return (orders.groupBy("store_id", F.to_date("processed_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 sum_money(F.when(_is_paid(), F.col("total_price"))).alias("paid_revenue")))


def trailing_kpi(spark: SparkSession, base: str, first_day=D.KPI_FIRST_DAY, last_day=D.KPI_LAST_DAY) -> DataFrame:
    """Trailing 7- and 30-day sums of orders and paid revenue per store and day.

    Days before ``first_day`` contribute their real values, so the series is
    read from 29 days earlier; every store with a current order gets a row
    for every day (days without orders count 0).
    """
    orders = _order_facts(spark, base)
    start = dt.date.fromisoformat(first_day) - dt.timedelta(days=29)
    lo, hi = f"{start}T00:00:00Z", f"{dt.date.fromisoformat(last_day) + dt.timedelta(days=1)}T00:00:00Z"
    # Calendar grid per store by generating the day sequence on each store row.
    grid = orders.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(F.lit(start), F.lit(last_day).cast("date"))).alias("date"))
    daily = daily_order_series(orders.filter(in_window(F.col("processed_at"), lo, hi)))
    series = grid.join(daily, ["store_id", "date"], "left").select(
        "store_id", "date", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("paid_revenue", F.lit(0)).cast(MONEY).alias("paid_revenue"))
    day_n = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w7 = Window.partitionBy("store_id").orderBy(day_n).rangeBetween(-6, 0)
    w30 = Window.partitionBy("store_id").orderBy(day_n).rangeBetween(-29, 0)
    out = series.select(
        "store_id", "date",
        F.sum("orders").over(w7).cast("bigint").alias("orders_7d"),
        F.sum("paid_revenue").over(w7).cast(MONEY).alias("revenue_7d"),
        F.sum("orders").over(w30).cast("bigint").alias("orders_30d"),
        F.sum("paid_revenue").over(w30).cast(MONEY).alias("revenue_30d"))
    return out.filter(F.col("date") >= F.lit(first_day).cast("date"))


_WINDOW = "processed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND processed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'"

# The comparison over the default half-year window, restated in SQL.
COMPARE_STORES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {CURRENT_REFUNDS_CTE},
win AS (SELECT *, (SELECT coalesce(sum(coalesce(li.quantity, 1)), 0) FROM (SELECT unnest(line_items) AS li)) AS units
        FROM cur_orders WHERE {_WINDOW}),
o AS (SELECT store_id, count(*) AS order_count,
             coalesce(sum(total_price) FILTER (WHERE financial_status = 'paid'), 0) AS paid_revenue,
             coalesce(sum(units) FILTER (WHERE financial_status = 'paid'), 0) AS units
      FROM win GROUP BY store_id),
cur AS (SELECT store_id, currency_code AS currency FROM (
          SELECT store_id, currency_code, row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, currency_code) AS r
          FROM win GROUP BY store_id, currency_code) WHERE r = 1),
st AS (SELECT store_id, map_from_entries(list((financial_status, n) ORDER BY financial_status)) AS status_counts
       FROM (SELECT store_id, financial_status, count(*) AS n FROM win WHERE financial_status IS NOT NULL
             GROUP BY 1, 2) GROUP BY store_id),
r AS (SELECT store_id, sum(amount) AS refunds_total FROM cur_refunds
      WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      GROUP BY store_id),
rows AS (
  SELECT s.store_id, s.store_key, coalesce(o.order_count, 0) AS order_count,
         coalesce(o.paid_revenue, 0)::DECIMAL(19,4) AS paid_revenue, coalesce(o.units, 0)::BIGINT AS units,
         coalesce(r.refunds_total, 0)::DECIMAL(19,4) AS refunds_total,
         (coalesce(o.paid_revenue, 0) - coalesce(r.refunds_total, 0))::DECIMAL(19,4) AS net_revenue,
         cur.currency, coalesce(st.status_counts, MAP {{}}) AS status_counts
  FROM shops s LEFT JOIN o USING (store_id) LEFT JOIN r USING (store_id) LEFT JOIN cur USING (store_id)
  LEFT JOIN st USING (store_id)
  WHERE s.active)
SELECT *, (SELECT count(DISTINCT currency) FROM rows) > 1 AS mixed_currency FROM rows
"""

_REFUND_WINDOW = _WINDOW.replace("processed_at", "created_at")

# Orders per store and status in the default window, restated in SQL.
COUNT_BY_STATUS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT store_id, financial_status, count(*) AS order_count FROM cur_orders
WHERE {_WINDOW} AND financial_status IS NOT NULL GROUP BY 1, 2
"""

# Refunds per store and currency in the default window, restated in SQL.
REFUND_TOTAL_SQL = f"""
WITH {CURRENT_REFUNDS_CTE}
SELECT store_id, currency_code, count(*) AS refund_count, sum(amount)::DECIMAL(19,4) AS refunds_total
FROM cur_refunds WHERE {_REFUND_WINDOW} GROUP BY 1, 2
"""

# Per-currency totals of the comparison, restated in SQL.
TOTAL_NET_REVENUE_SQL = f"""
WITH cmp AS ({COMPARE_STORES_SQL})
SELECT currency, count(*) AS stores, sum(paid_revenue)::DECIMAL(19,4) AS paid_revenue,
       sum(refunds_total)::DECIMAL(19,4) AS refunds_total, sum(net_revenue)::DECIMAL(19,4) AS net_revenue
FROM cmp WHERE currency IS NOT NULL GROUP BY currency
"""

# Orders and paid revenue by local day in March 2026, restated in SQL.
LOCAL_DAY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
loc AS (
  SELECT o.store_id, o.financial_status, o.total_price,
         CAST(timezone(coalesce(s.timezone, 'UTC'), o.processed_at) AS DATE) AS local_day
  FROM cur_orders o JOIN shops s USING (store_id)
)
SELECT store_id, local_day, count(*) AS orders,
       coalesce(sum(total_price) FILTER (WHERE financial_status = 'paid'), 0)::DECIMAL(19,4) AS paid_revenue
FROM loc WHERE local_day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' GROUP BY 1, 2
"""

# Orders per relative date phrase against 2026-11-15 12:00 UTC, restated in SQL.
RELATIVE_WINDOW_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
phrases(phrase, n) AS (VALUES ('7d', 7), ('yesterday', 1), ('last_week', 7), ('last_month', 30),
                              ('last_quarter', 90), ('last_year', 365)),
win AS (SELECT phrase, TIMESTAMPTZ '2026-11-15 00:00:00+00' - to_days(n) AS window_start,
               TIMESTAMPTZ '2026-11-15 12:00:00+00' AS window_end FROM phrases)
SELECT w.phrase, o.store_id, w.window_start, w.window_end, count(*) AS orders,
       coalesce(sum(o.total_price) FILTER (WHERE o.financial_status = 'paid'), 0)::DECIMAL(19,4) AS paid_revenue
FROM win w JOIN cur_orders o ON o.processed_at >= w.window_start AND o.processed_at < w.window_end
GROUP BY 1, 2, 3, 4
"""

# Trailing 7- and 30-day order and paid revenue sums, restated in SQL.
TRAILING_KPI_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
stores AS (SELECT DISTINCT store_id FROM cur_orders),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-12-03', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT store_id, CAST(processed_at AS DATE) AS date, count(*) AS orders,
                 coalesce(sum(total_price) FILTER (WHERE financial_status = 'paid'), 0) AS rev
          FROM cur_orders GROUP BY 1, 2),
series AS (SELECT s.store_id, d.date, coalesce(x.orders, 0) AS orders, coalesce(x.rev, 0) AS rev
           FROM stores s CROSS JOIN days d LEFT JOIN daily x ON x.store_id = s.store_id AND x.date = d.date),
t AS (SELECT store_id, date,
             sum(orders) OVER (PARTITION BY store_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS orders_7d,
             sum(rev) OVER (PARTITION BY store_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d,
             sum(orders) OVER (PARTITION BY store_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS orders_30d,
             sum(rev) OVER (PARTITION BY store_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS revenue_30d
      FROM series)
SELECT store_id, date, orders_7d::BIGINT AS orders_7d, revenue_7d::DECIMAL(19,4) AS revenue_7d,
       orders_30d::BIGINT AS orders_30d, revenue_30d::DECIMAL(19,4) AS revenue_30d
FROM t WHERE date >= DATE '2026-01-01'
"""


def channel_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders and paid revenue per store, UTC month and sales channel (canonical source name).

    Amounts of different currencies stay apart.
    Orders without a source name are reported under a null channel.
    """
    orders = current_orders_at(spark, base, ["store_id", "source_name", "currency_code", "financial_status",
                                             "total_price", "processed_at"])
    return (orders.groupBy("store_id", F.trunc("processed_at", "month").alias("month"),
                           F.col("source_name").alias("channel"), "currency_code")
            .agg(F.count(F.lit(1)).alias("orders"),
                 sum_money(F.when(_is_paid(), F.col("total_price"))).alias("paid_revenue")))


# Orders and paid revenue per store, month and channel, restated in SQL.
CHANNEL_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT store_id, CAST(date_trunc('month', processed_at) AS DATE) AS month, source_name AS channel,
       currency_code, count(*) AS orders,
       coalesce(sum(total_price) FILTER (WHERE financial_status = 'paid'), 0)::DECIMAL(19,4) AS paid_revenue
FROM cur_orders GROUP BY 1, 2, 3, 4
"""

"""API audit log: daily usage rollup and redacted parameter rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.functions.json_text import is_json_object, json_entries
from merchantlake.functions.privacy import redact_value
from merchantlake.functions.time import in_window
from merchantlake.session import new_run_dir
from merchantlake.sources.tables import read_feed, write_table

# Relative accuracy 1/ACCURACY of the percentile sketch, far inside a 1 % rank tolerance.
PERCENTILE_ACCURACY = 10000
# Size of the stored quantile sketches; a percentile's rank is off by about 0.7 % at most.
SKETCH_SIZE = 400


def audit_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per (UTC day, caller, route): calls, errors (status >= 400) and p50 / p95 latency.

    Percentiles come from Spark's mergeable quantile sketch, so a hot route
    is summarized per map task and never gathered into one place.
    """
    calls = read_feed(spark, base, "audit_calls")
    latency = F.col("latency_ms")
    return calls.groupBy(F.to_date("called_at").alias("day"), "caller", "route_or_tool").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("status_code") >= 400, F.lit(1))).alias("errors"),
        F.percentile_approx(latency, 0.5, PERCENTILE_ACCURACY).cast("int").alias("p50_ms"),
        F.percentile_approx(latency, 0.95, PERCENTILE_ACCURACY).cast("int").alias("p95_ms"))


def hourly_latency(calls: DataFrame) -> DataFrame:
    """Calls and a quantile sketch of their latency per UTC hour, caller and route."""
    return calls.groupBy(F.date_trunc("hour", "called_at").alias("hour"), "caller", "route_or_tool").agg(
        F.count("*").alias("calls"), F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.kll_sketch_agg_bigint(F.col("latency_ms").cast("bigint"), SKETCH_SIZE).alias("latency"))


def write_hourly_latency(spark: SparkSession, base: str, lake: str, since=None, until=None) -> DataFrame:
    """Store the hourly sketches of the calls in ``[since, until)`` in place of the same days' old ones.

    Give whole days.  Calls that were summarized need not be read again.
    """
    calls = read_feed(spark, base, "audit_calls")
    if since is not None:
        calls = calls.where(in_window(F.col("called_at"), since, until))
    rows = hourly_latency(calls).withColumn("day", F.to_date("hour"))
    write_table(rows, f"{lake}/hourly_latency", partition_by=["day"])
    return spark.read.schema(rows.schema).parquet(f"{lake}/hourly_latency")


def latency_of_period(hourly: DataFrame, *period: Column) -> DataFrame:
    """Calls, errors and latency percentiles per ``period`` and route, merged from hourly sketches.

    The rank of a percentile is off by less than one percent.
    """
    merged = hourly.groupBy(*period, "route_or_tool").agg(
        F.sum("calls").alias("calls"), F.sum("errors").alias("errors"),
        F.kll_merge_agg_bigint("latency", SKETCH_SIZE).alias("latency"))
    known = F.kll_sketch_get_n_bigint("latency") > 0
    return merged.select(*merged.columns[:-1], *[
        F.when(known, F.kll_sketch_get_quantile_bigint("latency", F.lit(rank))).cast("int").alias(name)
        for name, rank in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99))])


def monthly_latency(spark: SparkSession, base: str) -> DataFrame:
    """Calls, errors and latency percentiles per month and route, from freshly stored hourly sketches."""
    hourly = write_hourly_latency(spark, base, new_run_dir(spark, "latency"))
    return latency_of_period(hourly, F.to_date(F.date_trunc("month", "hour")).alias("month"))


def audit_redaction(spark: SparkSession, base: str) -> DataFrame:
    """One row per (call, parameter key); values of sensitive keys replaced by a fixed marker.

    The params JSON object is parsed as a map of text values (strings unquoted,
    other values as their JSON text); null or non-object params give no rows.
    Redaction happens in the same projection as the parse, so no unredacted
    value reaches any output.
    """
    calls = read_feed(spark, base, "audit_calls").filter(is_json_object(F.col("params")))
    params = calls.select("call_id", F.explode(json_entries(F.col("params"))).alias("key", "value"))
    return params.select("call_id", "key", redact_value(F.col("key"), F.coalesce("value", F.lit("null"))).alias("value"))


# Redacted parameter rows, restated in SQL.
AUDIT_REDACTION_SQL = """
WITH p AS (SELECT call_id, params FROM audit_calls
           WHERE coalesce(CASE WHEN json_valid(params) THEN json_type(params) = 'OBJECT' END, false)),
kv AS (SELECT call_id, unnest(json_keys(params)) AS key, params FROM p)
SELECT call_id, key,
       CASE WHEN lower(key) IN ('password', 'token', 'secret', 'authorization', 'api_key') THEN '[REDACTED]'
            WHEN json_type(params::JSON -> ('$."' || key || '"')) = 'VARCHAR' THEN params::JSON ->> ('$."' || key || '"')
            ELSE CAST(params::JSON -> ('$."' || key || '"') AS VARCHAR) END AS value
FROM kv
"""

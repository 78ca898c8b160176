"""Exports round-trip, masking never leaks contacts, audit rollup within its rank tolerance."""

import bisect
import math

from pyspark.sql import functions as F

from merchantlake.plans import audit, exports, orders
from merchantlake.sources.tables import read_feed


def test_order_json_round_trips_to_current_orders(spark, sf):
    docs = exports.order_export_json(spark, sf)
    schema = ("struct<store_id:bigint,gid:string,financial_status:string,total_price:string,processed_at:string,"
              "lines:array<struct<line_position:int,price:string,quantity:int>>>")
    parsed = docs.select(F.from_json("document", schema).alias("d")).select("d.*")
    back = parsed.select("store_id", "gid", "financial_status", F.col("total_price").cast("decimal(19,4)"),
                         F.to_timestamp("processed_at").alias("processed_at"), F.size("lines").alias("n"))
    current = orders.sync_orders(spark, sf).select("store_id", "gid", "financial_status", "total_price",
                                                   "processed_at")
    lines = orders.sync_order_lines(spark, sf).groupBy("store_id", F.col("order_gid").alias("gid")).count()
    want = current.join(lines, ["store_id", "gid"], "left").select(
        "store_id", "gid", "financial_status", "total_price", "processed_at",
        F.coalesce("count", F.lit(0)).cast("int").alias("n"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    sample = docs.first()["document"]
    assert '"total_price":"' in sample and "+00:00" in sample


def test_masked_views_never_show_contacts(spark, sf):
    masked = exports.contact_masking(spark, sf)
    raw = read_feed(spark, sf, "customer_feed").select("email").union(read_feed(spark, sf, "order_feed").select("email"))
    leaked = masked.join(raw.filter(F.col("email").isNotNull() & (F.length("email") > 1)), "email")
    assert leaked.count() == 0
    phones = masked.filter(F.col("phone").isNotNull()).select("phone").collect()
    assert all(set(p[0][:-2]) <= {"*"} for p in phones)


def test_audit_rollup_exact_counts_and_percentiles_within_tolerance(spark, sf):
    got = {(r["day"], r["caller"], r["route_or_tool"]): r for r in audit.audit_rollup(spark, sf).collect()}
    calls = read_feed(spark, sf, "audit_calls").select(
        F.to_date("called_at").alias("day"), "caller", "route_or_tool", "status_code", "latency_ms").collect()
    groups = {}
    for c in calls:
        groups.setdefault((c["day"], c["caller"], c["route_or_tool"]), []).append(c)
    assert set(got) == set(groups)
    for key, rows in groups.items():
        r = got[key]
        assert r["calls"] == len(rows)
        assert r["errors"] == sum(1 for x in rows if x["status_code"] is not None and x["status_code"] >= 400)
        values = sorted(x["latency_ms"] for x in rows if x["latency_ms"] is not None)
        for p, col in [(0.5, "p50_ms"), (0.95, "p95_ms")]:
            if not values:
                assert r[col] is None
                continue
            exact_rank = math.ceil(p * len(values))
            slack = math.ceil(0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= slack


def test_redaction_hides_sensitive_values(spark, sf):
    rows = audit.audit_redaction(spark, sf)
    sensitive = rows.filter(F.lower("key").isin("password", "token", "secret", "authorization", "api_key"))
    assert sensitive.count() > 0
    assert sensitive.filter(F.col("value") != "[REDACTED]").count() == 0


def test_export_writers_partition_by_store(spark, sf, tmp_path):
    lines_dir, json_dir = str(tmp_path / "lines"), str(tmp_path / "json")
    exports.write_order_line_export(spark, sf, lines_dir)
    written = spark.read.parquet(lines_dir)
    assert written.count() == exports.order_line_export(spark, sf).count()
    assert "store_id" in written.columns
    exports.write_order_json(spark, sf, json_dir)
    docs = spark.read.text(json_dir)
    assert docs.count() == orders.sync_orders(spark, sf).count()
    assert docs.filter(F.col("value").startswith("{")).count() == docs.count()


def test_percentiles_of_a_month_come_from_stored_hours(spark, tmp_path):
    """Ranks of merged sketches are within one percent; an hour without any latency gives none."""
    calls = spark.range(60_000).select(
        F.col("id").alias("call_id"), F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") * 40).alias("called_at"),
        F.lit("app").alias("caller"), F.when(F.col("id") % 7 > 0, "orders").otherwise("stock").alias("route_or_tool"),
        F.when(F.col("id") % 50 == 0, 500).otherwise(200).alias("status_code"),
        F.when(F.col("id") % 7 > 0, F.pmod(F.xxhash64("id"), F.lit(10_000))).alias("latency_ms"))
    month = F.date_trunc("month", "hour").alias("month")
    found = {(r["month"].month, r["route_or_tool"]): r for r in audit.latency_of_period(audit.hourly_latency(calls), month).collect()}
    assert len(found) == 2 and found[1, "stock"]["p50_ms"] is None and found[1, "stock"]["calls"] == 8572
    values = sorted(r[0] for r in calls.where("latency_ms IS NOT NULL").select("latency_ms").collect())
    for name, rank in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
        assert abs(bisect.bisect(values, found[1, "orders"][name]) / len(values) - rank) < 0.01


def test_stored_hours_of_a_day_are_replaced(spark, sf, tmp_path):
    once = audit.write_hourly_latency(spark, sf, str(tmp_path)).agg(F.sum("calls")).first()[0]
    again = audit.write_hourly_latency(spark, sf, str(tmp_path), "2026-05-01T00:00:00Z", "2026-06-01T00:00:00Z")
    assert again.agg(F.sum("calls")).first()[0] == once == read_feed(spark, sf, "audit_calls").count()

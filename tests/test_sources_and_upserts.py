"""Raw response readers, payload decoding and keyed upserts (all inputs made up for the tests)."""

import gzip
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlake.plans import kpi
from merchantlake.sources.pages import decode_payloads, read_connection_pages, read_result_envelopes, report_rows
from merchantlake.sources.buckets import replace_table, upsert_table


def test_connection_pages_drop_null_nodes(spark, tmp_path):
    path = tmp_path / "pages.jsonl"
    pages = [{"edges": [{"node": {"id": "gid://shop/Location/1", "name": "A"}}, {"node": None}],
              "pageInfo": {"hasNextPage": True}},
             {"edges": [{"node": {"id": "gid://shop/Location/2", "name": "B"}}], "pageInfo": {"hasNextPage": False}}]
    path.write_text("\n".join(json.dumps(p) for p in pages))
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
    got = sorted(tuple(r) for r in read_connection_pages(spark, str(path), schema).collect())
    assert got == [("gid://shop/Location/1", "A"), ("gid://shop/Location/2", "B")]


def test_result_envelopes_keep_objects_only(spark, tmp_path):
    path = tmp_path / "results.jsonl"
    path.write_text(json.dumps({"results": [{"public_id": "a"}, "junk", 5, {"public_id": "b"}], "next": None}))
    schema = T.StructType([T.StructField("public_id", T.StringType())])
    assert sorted(r[0] for r in read_result_envelopes(spark, str(path), schema).collect()) == ["a", "b"]


def test_report_rows_positional_and_keyed(spark):
    env = json.dumps({"columns": [{"name": "day"}, {"name": "sessions"}],
                      "rows": [["2026-01-01", "12"], {"sessions": "7", "day": "2026-01-02"}]})
    df = spark.createDataFrame([(1, env)], "store_id long, report string")
    got = sorted(tuple(r) for r in report_rows(df, ["day", "sessions", "orders"]).drop("report").collect())
    assert got == [(1, "2026-01-01", "12", None), (1, "2026-01-02", "7", None)]


def test_gzip_and_plain_payloads_decode(spark):
    body = json.dumps({"id": 1})
    rows = [(1, bytearray(gzip.compress(body.encode()))), (2, bytearray(body.encode())), (3, bytearray(b"\x1f\x8bxx")),
            (4, None)]
    df = spark.createDataFrame(rows, "event_id long, payload binary")
    got = dict((r[0], r[1]) for r in decode_payloads(df).collect())
    assert got == {1: body, 2: body, 3: None, 4: None}


def test_upsert_replaces_by_key_and_is_idempotent(spark, tmp_path):
    first = spark.createDataFrame([(1, "2026-01-01", 5), (1, "2026-01-02", 6), (2, "2026-01-01", 7)],
                                  "store_id long, date string, sessions int").selectExpr(
        "store_id", "cast(date as date) date", "sessions")
    path = str(tmp_path / "t")
    upsert_table(spark, path, first, ["store_id", "date"])
    change = spark.createDataFrame([(1, "2026-01-02", 60), (1, "2026-01-03", 8)], "store_id long, date string, sessions int") \
        .selectExpr("store_id", "cast(date as date) date", "sessions")
    upsert_table(spark, path, change, ["store_id", "date"])
    out = upsert_table(spark, path, change, ["store_id", "date"])
    got = sorted((r["store_id"], r["date"].isoformat(), r["sessions"]) for r in out.collect())
    assert got == [(1, "2026-01-01", 5), (1, "2026-01-02", 60), (1, "2026-01-03", 8), (2, "2026-01-01", 7)]


def test_upsert_computes_its_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(store):
        computed.add(1)
        return store

    rows = spark.range(6).select(F.udf(count, "long")("id").alias("store_id"), F.lit("2026-01-01").alias("date"))
    path = str(tmp_path / "t")
    for times in (1, 2):
        assert upsert_table(spark, path, rows, ["store_id", "date"]).count() == 6
        assert computed.value == 6 * times


def test_kpi_upsert_rerun_does_not_duplicate(spark, sf, tmp_path):
    lake = str(tmp_path / "lake")
    once = kpi.write_kpi_daily(spark, sf, lake).count()
    twice = kpi.write_kpi_daily(spark, sf, lake).count()
    assert once == twice == kpi.kpi_daily(spark, sf).count()


def test_small_stores_share_files(spark, tmp_path):
    rows = spark.range(3000).selectExpr("id store_id", "id % 7 amount")
    table = replace_table(spark, str(tmp_path / "t"), rows)
    assert len(list((tmp_path / "t" / "rows").rglob("*.parquet"))) <= 100
    assert sorted(map(tuple, table.collect())) == [(k, k % 7) for k in range(3000)]

"""Column helpers on small made-up values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from merchantlake.functions.ids import gid_kind, gid_numeric_id, make_gid
from merchantlake.functions.money import count_decimal, money_text, ratio
from merchantlake.functions.privacy import mask_email, mask_phone, redact_value
from merchantlake.functions.status import (financial_status, line_fulfillment_status, order_fulfillment_status,
                                           order_number, product_status, source_name)
from merchantlake.functions.time import relative_window, whole_seconds_between
from merchantlake.schemas import RATE


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first()["x"]


def test_gid_parts(spark):
    assert _one(spark, gid_kind, "gid://shop/ProductVariant/12") == "ProductVariant"
    assert _one(spark, gid_kind, "ProductVariant/12") is None
    assert _one(spark, gid_numeric_id, "gid://shop/Order/123") == 123
    assert _one(spark, gid_numeric_id, "gid://shop/Order/12a") is None
    assert _one(spark, gid_numeric_id, "gid://shop/Order/99999999999999999999") is None
    assert _one(spark, lambda c: make_gid("Order", c), 5, "long") == "gid://shop/Order/5"


def test_status_and_name_rules(spark):
    assert _one(spark, financial_status, "PARTIALLY_REFUNDED") == "partially_refunded"
    assert _one(spark, financial_status, "") is None
    assert _one(spark, order_fulfillment_status, "PENDING_FULFILLMENT") == "unfulfilled"
    assert _one(spark, order_fulfillment_status, "fulfilled") is None
    assert _one(spark, line_fulfillment_status, "Not_Eligible") == "not_eligible"
    assert _one(spark, product_status, "UNLISTED") == "active"
    assert _one(spark, product_status, "Draft") == "draft"
    assert _one(spark, source_name, "pos") == "POS"
    assert _one(spark, source_name, "") is None
    assert _one(spark, order_number, "#1042") == 1042
    assert _one(spark, order_number, "#10-42") is None
    assert _one(spark, order_number, "1042") is None


def test_money_and_rounding(spark):
    assert _one(spark, money_text, "") == Decimal("0.0000")
    assert _one(spark, lambda c: money_text(c, default_zero=False), "") is None
    assert _one(spark, money_text, "12.3456") == Decimal("12.3456")
    assert _one(spark, money_text, "abc") is None
    row = spark.createDataFrame([(1, 3), (4, 1000), (1, 8), (0, 0)], "a long, b long").select(
        ratio(count_decimal(F.col("a")), count_decimal(F.col("b")), 4, RATE).alias("r")).collect()
    assert [r["r"] for r in row] == [Decimal("0.3333"), Decimal("0.0040"), Decimal("0.1250"), None]
    # 1/8 = 0.125 rounds half up at 2 places.
    half = spark.createDataFrame([(1, 8)], "a long, b long").select(
        ratio(count_decimal(F.col("a")), count_decimal(F.col("b")), 2, "decimal(7,2)").alias("r")).first()["r"]
    assert half == Decimal("0.13")


def test_time_windows(spark):
    start, end = relative_window("last_month", "2026-05-12T08:00:00Z")
    assert start == dt.datetime(2026, 4, 12, tzinfo=dt.timezone.utc) and end.hour == 8
    assert relative_window("7d", "2026-05-12T00:00:00Z")[0].date() == dt.date(2026, 5, 5)
    assert relative_window("last_year", "2026-05-12T00:00:00Z")[0].date() == dt.date(2025, 5, 12)
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 10, 500000), dt.datetime(2026, 1, 1, 0, 0, 0))],
                               "a timestamp, b timestamp")
    assert df.select(whole_seconds_between(F.col("b"), F.col("a"))).first()[0] == 10
    assert df.select(whole_seconds_between(F.col("a"), F.col("b"))).first()[0] == -10


def test_masking_and_redaction(spark):
    # Contacts and secrets made up for the test.
    assert _one(spark, mask_email, "jane.doe@example.test") == "j***@example.test"
    assert _one(spark, mask_email, "broken") == "***"
    assert _one(spark, mask_phone, "+1 (555) 010-9988") == "*********88"
    assert _one(spark, mask_phone, None) is None
    df = spark.createDataFrame([("API_KEY", "k1"), ("api-key", "k2"), ("Password", "p"), ("limit", "5")], "k string, v string")
    got = dict(df.select("k", redact_value(F.col("k"), F.col("v"))).collect())
    assert got == {"API_KEY": "[REDACTED]", "api-key": "k2", "Password": "[REDACTED]", "limit": "5"}

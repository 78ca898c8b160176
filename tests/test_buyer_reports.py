"""Buyer, refund, history and churn reports on small hand-built feeds (all values made up)."""

from decimal import Decimal

from merchantlake.plans import buyers, churn, exports, history, refunds
from tests.feeds import line, money, order, ts, write_feeds


def test_order_reports_follow_their_rules(spark, tmp_path):
    ada, bo = "gid://shop/Customer/1", "gid://shop/Customer/2"
    again = order(1, 2, "pending", 40, "2026-05-02T09:59:59", customer_gid=ada, email="ada@x.invalid",
                  lines=[line(product=7), line(product=8), line(product=7)])
    base = write_feeds(spark, str(tmp_path), {
        "order_feed": [
            order(1, 1, "PENDING", 30, "2026-02-01T10:00:00", customer_gid=ada, email=" ADA@x.invalid ",
                  lines=[line(2, 15, product=7)]),
            order(1, 1, "PAID", 30, "2026-02-01T10:00:00", updated="2026-02-03T00:00:00", customer_gid=ada,
                  email=" ADA@x.invalid ", lines=[line(2, 15, product=7)]),
            again, again,
            # Ninety days to the second after the first order are too late.
            order(1, 3, "PAID", 5, "2026-02-01T10:00:00", customer_gid=bo, email="bo@x.invalid"),
            order(1, 4, "PAID", 5, "2026-05-02T10:00:00", customer_gid=bo, email="bo@x.invalid"),
            order(2, 5, "PAID", 8, "2026-03-01T10:00:00", currency="CAD", email="ada@X.invalid"),
        ],
        "refund_feed": [{"store_id": 1, "gid": "gid://shop/Refund/1", "legacy_id": 1, "amount": money(9),
                         "created_at": ts("2026-03-01T00:00:00"), "pulled_at": ts(f"2026-03-0{day}T00:00:00")}
                        for day in (2, 3)],
        "refund_lines": [{"store_id": 1, "gid": "gid://shop/RefundLine/1", "refund_gid": "gid://shop/Refund/1",
                          "product_gid": "gid://shop/Product/7", "subtotal": money(amount),
                          "pulled_at": ts(f"2026-03-0{day}T00:00:00")} for day, amount in ((2, 30), (3, 10), (3, 10))],
    })
    cohort = buyers.customer_repeat_rate(spark, base).collect()
    assert [(r["customers"], r["repeat_customers"], r["repeat_rate"]) for r in cohort] == [(2, 1, Decimal("0.5000"))]

    profile = {r["email"]: r for r in buyers.buyers_across_stores(spark, base).collect()}
    assert set(profile) == {"ada@x.invalid", "bo@x.invalid"}
    assert (profile["ada@x.invalid"]["stores"], profile["ada@x.invalid"]["orders"]) == (2, 3)
    assert profile["ada@x.invalid"]["paid_totals"] == {"USD": money(30), "CAD": money(8)}

    pair, = buyers.products_bought_together(spark, base).collect()
    assert tuple(pair) == (1, 7, 8, 1, 2, 1, 1.0)

    rates = {r["product_id"]: r for r in refunds.refund_rate_by_product(spark, base).collect()}
    assert rates[7]["gross_revenue"] == money(50) and rates[7]["refunded_amount"] == money(10)
    assert rates[7]["refund_rate"] == 0.2 and rates[8]["refund_rate"] == 0.0

    periods = [(r["seq"], r["financial_status"], r["valid_to"] is None) for r in history.order_status_history(
        spark, base).where("gid = 'gid://shop/Order/1'").orderBy("seq").collect()]
    assert periods == [(1, "pending", False), (2, "paid", True)]

    pages = exports.order_export_pages(spark, base, page_orders=2).orderBy("page").collect()
    assert [(r["orders_in_page"], r["rows_in_page"], r["next_gid"]) for r in pages] == [
        (2, 4, "gid://shop/Order/2"), (2, 2, "gid://shop/Order/3"), (1, 1, None)]


def test_churn_leaves_out_contracts_with_bad_times(spark, tmp_path):
    def record(name, created, cancelled=None):
        return {"store_id": 1, "public_id": name, "created": created, "updated": created, "cancelled": cancelled,
                "pulled_at": ts("2026-12-01T00:00:00")}

    base = write_feeds(spark, str(tmp_path), {"subscription_records": [
        record("a", "2025-06-10 00:00:00", "2025-08-01 00:00:00"), record("b", "2025-06-10 00:00:00", ""),
        record("c", "2025-08-05 00:00:00", "2025-08-06 00:00:00"), record("d", "2025-13-05 00:00:00"),
        record("e", "2025-08-05 00:00:00", "soon"), record("f", "2025-08-05 00:00:00", "2025-08-04 00:00:00")]})
    months = churn.subscription_churn(spark, base).orderBy("month").collect()
    assert len(months) == 18
    assert [tuple(r)[2:] for r in months[:3]] == [(0, 0, 2, 0.0), (1, 2, 1, 0.5), (0, 0, 1, 0.0)]
    lake = str(tmp_path / "lake")
    churn.write_subscription_churn(spark, base, lake)
    left_out = spark.read.parquet(f"{lake}/subscription_churn_rejects").collect()
    assert {r["public_id"]: r["reason"] for r in left_out} == {"d": "bad_start", "e": "bad_end", "f": "end_before_start"}


def test_customers_stay_active_for_the_span_and_return_after_it(spark, tmp_path):
    """Customer 1 orders on days 1, 5 and 20; customer 2 last year and on day 9; a guest on day 3."""
    one, two = "gid://shop/Customer/1", "gid://shop/Customer/2"
    base = write_feeds(spark, str(tmp_path), {"order_feed": [
        order(1, 1, processed="2026-01-01T23:59:59", customer_gid=one), order(1, 2, processed="2026-01-05", customer_gid=one),
        order(1, 3, processed="2026-01-05T12:00:00", customer_gid=one), order(1, 4, processed="2026-01-20", customer_gid=one),
        order(1, 5, processed="2025-03-01", customer_gid=two), order(1, 6, processed="2026-01-09", customer_gid=two),
        order(1, 7, processed="2026-01-03"), order(2, 8, processed="2026-08-01", customer_gid=one)]})
    found = {(r["store_id"], r["date"].day): tuple(r)[2:] for r in buyers.active_customers(
        spark, base, "2026-01-01", "2026-01-31").collect()}
    assert len(found) == 62 and all(found[2, day] == (0, 0, 0, 0) for day in range(1, 32))
    # active in 7 and 30 days, returning in 7 and 30 days
    expected = {1: (1, 1, 0, 0), 7: (1, 1, 0, 0), 8: (1, 1, 1, 0), 9: (2, 2, 2, 1), 11: (2, 2, 2, 1), 12: (1, 2, 1, 1),
                16: (0, 2, 0, 1), 20: (1, 2, 1, 1), 30: (0, 2, 0, 1), 31: (0, 2, 0, 2)}
    assert {day: found[1, day] for day in expected} == expected

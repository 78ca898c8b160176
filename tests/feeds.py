"""Build small raw feeds as Parquet folders for tests (all values made up)."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from merchantlake.schemas import FEEDS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def write_feeds(spark, root: str, feeds: dict[str, list[dict]]) -> str:
    """Write each feed's rows (dicts, missing keys = null) with its declared schema; returns the folder."""
    base = os.path.join(root, f"feeds-{uuid.uuid4().hex[:8]}")
    for name, schema in FEEDS.items():
        rows = feeds.get(name, [])
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(tuples, schema).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def shop(store_id: int, active: bool = True, tz: str | None = "UTC", currency: str = "USD") -> dict:
    return {"store_id": store_id, "store_key": f"store-{store_id}", "display_name": f"Store {store_id}",
            "active": active, "timezone": tz, "currency_code": currency, "installed_at": ts("2024-01-01T00:00:00")}


def line(quantity=1, price=10, discount=0, allocations=None, sku="SKU-1", product=1, variant=11, **extra) -> dict:
    row = {"gid": f"gid://shop/LineItem/{uuid.uuid4().int % 10**9}", "title": "Item", "sku": sku, "vendor": "V",
           "quantity": quantity, "variant_gid": f"gid://shop/ProductVariant/{variant}" if variant else None,
           "product_gid": f"gid://shop/Product/{product}" if product else None, "price": money(price),
           "total_discount": money(discount) if discount is not None else None,
           "discount_allocations": [money(a) if a is not None else None for a in allocations]
           if allocations is not None else None,
           "fulfillment_status": None, "requires_shipping": None, "taxable": None}
    row.update(extra)
    return row


def order(store_id: int, n: int, status="PAID", total=100, processed="2026-02-01T10:00:00", updated=None,
          ingested=None, lines=None, currency="USD", **extra) -> dict:
    row = {"store_id": store_id, "gid": f"gid://shop/Order/{n}", "legacy_id": n, "name": f"#{n}",
           "financial_status": status, "currency_code": currency, "subtotal_price": money(total),
           "total_price": money(total), "total_tax": money(0), "total_discounts": money(0), "tags": [],
           "processed_at": ts(processed) if processed else None, "created_at": ts("2026-01-01T00:00:00"),
           "updated_at": ts(updated or processed or "2026-01-01T00:00:00"),
           "ingested_at": ts(ingested or "2026-12-01T00:00:00"), "line_items": lines if lines is not None else []}
    row.update(extra)
    return row

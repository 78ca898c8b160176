"""Catalog export lines: roots, children, rejects (all lines made up for the tests)."""

import json

from merchantlake.plans import catalog
from merchantlake.sources.tables import read_feed
from tests.feeds import write_feeds


def _line(export, n, obj, store=1):
    text = obj if isinstance(obj, str) else json.dumps(obj)
    return {"export_id": export, "store_id": store, "line_no": n, "line": text}


def _root(gid, updated, status="ACTIVE", tags=("a", "", " ")):
    return {"id": f"gid://shop/Product/{gid}", "legacyResourceId": str(gid), "title": f"P{gid}", "handle": f"p{gid}",
            "status": status, "tags": list(tags), "createdAt": "2025-01-01T00:00:00+00:00", "updatedAt": updated}


def _variant(vid, parent, price="1.50", sku="S"):
    return {"id": f"gid://shop/ProductVariant/{vid}", "__parentId": f"gid://shop/Product/{parent}", "sku": sku,
            "price": price, "position": 1, "inventoryItem": {"id": f"gid://shop/InventoryItem/{vid}"}}


def test_roots_children_and_rejects(spark, tmp_path):
    lines = [
        _line("e1", 1, _root(1, "2026-01-01T00:00:00+00:00", status="UNLISTED")),
        _line("e1", 2, _variant(11, 1, price="")),
        _line("e1", 3, {"id": "gid://shop/MediaImage/5", "__parentId": "gid://shop/Product/1"}),
        _line("e1", 4, _variant(12, 99)),
        _line("e1", 5, "   "),
        _line("e1", 6, '{"id": "gid://shop/Product/2", "title": '),
        _line("e1", 7, {"title": "no id"}),
        _line("e1", 8, _root(1, "2025-12-31T23:00:00-02:00", status="draft")),
        _line("e2", 1, _root(1, "2026-01-01T00:30:00+01:00", status="archived")),
        _line("e2", 2, _variant(13, 1)),
    ]
    base = write_feeds(spark, str(tmp_path), {"catalog_lines": lines})
    products = catalog.sync_products(spark, base).collect()
    assert len(products) == 1
    # 2025-12-31T23:00-02:00 is 2026-01-01T01:00Z: the latest instant wins over later exports.
    assert products[0]["status"] == "draft" and products[0]["tags"] == ["a", " "]
    variants = {r["gid"]: r for r in catalog.sync_variants(spark, base).collect()}
    assert set(variants) == {"gid://shop/ProductVariant/11"}
    assert str(variants["gid://shop/ProductVariant/11"]["price"]) == "0.0000"
    rejects = sorted((r["export_id"], r["line_no"], r["reason"])
                     for r in catalog.catalog_rejects(read_feed(spark, base, "catalog_lines")).collect())
    assert rejects == [("e1", 3, "unknown_child_type"), ("e1", 4, "orphan_child"), ("e1", 6, "not_json"),
                       ("e1", 7, "no_id")]

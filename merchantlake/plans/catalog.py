"""Products and variants from raw bulk catalog export lines.

An export is a file of JSON lines: product roots, and child lines that name
their root through ``__parentId``.  Lines are parsed in parallel with an
explicit schema; nothing is regrouped in memory.  Children are attached to
roots with a join on ``(store_id, export_id, parent id)``.  Every line that
cannot be used goes to the rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlake.functions.ids import gid_kind, gid_numeric_id
from merchantlake.functions.json_text import is_json_object
from merchantlake.functions.money import money_text
from merchantlake.functions.status import product_status
from merchantlake.operators.latest import latest_by_key
from merchantlake.plans.oracle_sql import CATALOG_CTE
from merchantlake.sources.tables import read_feed

VARIANT_KIND = "ProductVariant"

# Fields read from a catalog export line; numbers are read as text and cast,
# so one odd value never nulls a whole line.
LINE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("id", T.StringType()), ("__parentId", T.StringType()), ("legacyResourceId", T.StringType()),
    ("title", T.StringType()), ("handle", T.StringType()), ("status", T.StringType()),
    ("vendor", T.StringType()), ("productType", T.StringType()), ("tags", T.ArrayType(T.StringType())),
    ("createdAt", T.StringType()), ("updatedAt", T.StringType()), ("sku", T.StringType()),
    ("barcode", T.StringType()), ("position", T.StringType()), ("price", T.StringType()),
    ("compareAtPrice", T.StringType()), ("inventoryItem", T.StructType([T.StructField("id", T.StringType())])),
]])

PRODUCT_COLUMNS = ["store_id", "gid", "legacy_id", "title", "handle", "status", "vendor", "product_type", "tags",
                   "created_at", "updated_at"]
VARIANT_COLUMNS = ["store_id", "product_gid", "gid", "legacy_id", "title", "sku", "barcode", "position", "price",
                   "compare_at_price", "inventory_item_gid"]
def product_version_order() -> list[F.Column]:
    """Latest updatedAt instant first, then the later export, then the later line."""
    return [F.col("updated_at").desc_nulls_last(), F.col("export_id").desc(), F.col("line_no").desc()]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``is_object`` and the parsed fields in ``j``."""
    non_blank = lines.filter(~F.col("line").rlike(r"^\s*$"))
    return non_blank.select(
        "export_id", "store_id", "line_no", "line",
        is_json_object(F.col("line")).alias("is_object"),
        F.from_json("line", LINE_SCHEMA).alias("j"))


def _objects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("is_object") & F.col("j.id").isNotNull())


def product_roots(parsed: DataFrame) -> DataFrame:
    """Every root object with an id, as a typed product version."""
    j = F.col("j")
    roots = _objects(parsed).filter(j["__parentId"].isNull())
    return roots.select(
        "store_id", "export_id", "line_no", j["id"].alias("gid"),
        j["legacyResourceId"].try_cast("bigint").alias("legacy_id"),
        F.coalesce(j["title"], F.lit("")).alias("title"), F.coalesce(j["handle"], F.lit("")).alias("handle"),
        product_status(j["status"]).alias("status"), j["vendor"].alias("vendor"),
        j["productType"].alias("product_type"),
        F.filter(j["tags"], lambda t: t != "").alias("tags"),
        j["createdAt"].try_cast("timestamp").alias("created_at"),
        j["updatedAt"].try_cast("timestamp").alias("updated_at"))


def chosen_products(parsed: DataFrame) -> DataFrame:
    """The chosen version per (store_id, gid), with the export it came from."""
    return latest_by_key(product_roots(parsed), ["store_id", "gid"], product_version_order(), tie_break=False)


def products_of(parsed: DataFrame) -> DataFrame:
    """Current products of lines that :func:`parse_lines` has read."""
    return chosen_products(parsed).select(*PRODUCT_COLUMNS)


def current_products(lines: DataFrame) -> DataFrame:
    return products_of(parse_lines(lines))


def sync_products(spark: SparkSession, base: str) -> DataFrame:
    """Current product rows from the catalog export lines."""
    return current_products(read_feed(spark, base, "catalog_lines"))


def _children(parsed: DataFrame) -> DataFrame:
    """Child objects, flagged with whether their parent is a root of the same export."""
    j = F.col("j")
    roots = (_objects(parsed).filter(j["__parentId"].isNull())
             .select("store_id", "export_id", j["id"].alias("parent_gid")).distinct())
    children = _objects(parsed).filter(j["__parentId"].isNotNull()).select(
        "store_id", "export_id", "line_no", "line", "j", j["__parentId"].alias("parent_gid"))
    return children.join(roots.withColumn("has_root", F.lit(True)), ["store_id", "export_id", "parent_gid"], "left")


def current_variants(lines: DataFrame) -> DataFrame:
    """Variants under the chosen version of their product (latest line within that export)."""
    return variants_of(parse_lines(lines))


def variants_of(parsed: DataFrame) -> DataFrame:
    """:func:`current_variants` of lines that :func:`parse_lines` has read."""
    j = F.col("j")
    children = _children(parsed).filter(F.col("has_root") & (gid_kind(j["id"]) == VARIANT_KIND))
    chosen = chosen_products(parsed).select("store_id", F.col("gid").alias("parent_gid"), "export_id")
    attached = children.join(chosen, ["store_id", "parent_gid", "export_id"], "left_semi")
    typed = attached.select(
        "store_id", "line_no", "export_id", F.col("parent_gid").alias("product_gid"), j["id"].alias("gid"),
        gid_numeric_id(j["id"]).alias("legacy_id"), F.coalesce(j["title"], F.lit("")).alias("title"),
        j["sku"].alias("sku"), j["barcode"].alias("barcode"), j["position"].try_cast("int").alias("position"),
        money_text(j["price"]).alias("price"), money_text(j["compareAtPrice"], default_zero=False)
        .alias("compare_at_price"), j["inventoryItem"]["id"].alias("inventory_item_gid"))
    latest = latest_by_key(typed, ["store_id", "gid"], [F.col("line_no").desc(), F.col("export_id").desc()])
    return latest.select(*VARIANT_COLUMNS)


def sync_variants(spark: SparkSession, base: str) -> DataFrame:
    return current_variants(read_feed(spark, base, "catalog_lines"))


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Unusable export lines with ``export_id``, ``line_no`` and a reason.

    Reasons: ``not_json`` (not a JSON object), ``no_id`` (object without id),
    ``orphan_child`` (parent is no root of the same export) and
    ``unknown_child_type`` (a child that is not a variant, e.g. media).
    Blank lines are skipped, not rejected.
    """
    return rejects_of(parse_lines(lines))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """:func:`catalog_rejects` of lines that :func:`parse_lines` has read."""
    j = F.col("j")
    bad = parsed.filter(~F.col("is_object") | j["id"].isNull()).select(
        "store_id", "export_id", "line_no", "line",
        F.when(~F.col("is_object"), F.lit("not_json")).otherwise(F.lit("no_id")).alias("reason"))
    children = _children(parsed)
    child_bad = children.filter(F.col("has_root").isNull() | (F.coalesce(gid_kind(j["id"]), F.lit("")) != VARIANT_KIND))
    child_bad = child_bad.select(
        "store_id", "export_id", "line_no", "line",
        F.when(F.col("has_root").isNull(), F.lit("orphan_child")).otherwise(F.lit("unknown_child_type"))
        .alias("reason"))
    return bad.unionByName(child_bad)


def catalog_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return catalog_rejects(read_feed(spark, base, "catalog_lines"))


# Current products, restated in SQL.
SYNC_PRODUCTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT store_id, gid, legacy_id, title, handle, status, vendor, product_type, tags, created_at, updated_at
FROM cur_products
"""

# Current variants, restated in SQL.
SYNC_VARIANTS_SQL = f"WITH {CATALOG_CTE} SELECT * FROM cur_variants"

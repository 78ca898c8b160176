"""Global ids of the form ``gid://shop/<Kind>/<n>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gid_kind(gid: Column) -> Column:
    """The kind segment (fourth '/'-separated part) of a gid, e.g. ``ProductVariant``."""
    return F.when(gid.startswith("gid://"), F.split(gid, "/").getItem(3))


def gid_numeric_id(gid: Column) -> Column:
    """Digits after the last '/' as bigint; null when absent, not digits or too large."""
    tail = F.substring_index(gid, "/", -1)
    return F.when(tail.rlike(r"^[0-9]+$"), tail.try_cast("bigint"))


def make_gid(kind: str, numeric_id: Column) -> Column:
    """Build ``gid://shop/<kind>/<id>`` from a numeric id (null id gives null)."""
    return F.concat(F.lit(f"gid://shop/{kind}/"), numeric_id.cast("string"))

"""Mapping of raw status text to the canonical domains in :mod:`merchantlake.schemas`."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchantlake.schemas import (DEFAULT_PRODUCT_STATUS, FINANCIAL_STATUSES, LINE_FULFILLMENT_STATUSES,
                                  ORDER_FULFILLMENT_MAP, PRODUCT_STATUSES)


def _in_domain_lower(raw: Column, domain: list[str]) -> Column:
    lowered = F.lower(raw)
    return F.when(lowered.isin(domain), lowered)


def financial_status(raw: Column) -> Column:
    """Lower-cased financial status; null, empty or unknown gives null."""
    return _in_domain_lower(raw, FINANCIAL_STATUSES)


def order_fulfillment_status(raw: Column) -> Column:
    """Exact upper-case raw text through the fulfillment table; anything else null."""
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(ORDER_FULFILLMENT_MAP.items())])
    return F.try_element_at(table, raw)


def line_fulfillment_status(raw: Column) -> Column:
    return _in_domain_lower(raw, LINE_FULFILLMENT_STATUSES)


def product_status(raw: Column) -> Column:
    """Lower-cased product status; null, empty or unknown reads as active."""
    return F.coalesce(_in_domain_lower(raw, PRODUCT_STATUSES), F.lit(DEFAULT_PRODUCT_STATUS))


def source_name(raw: Column) -> Column:
    """Canonical order source: empty gives null, else upper-case."""
    return F.upper(F.nullif(raw, F.lit("")))


def order_number(name: Column) -> Column:
    """The digits of ``#1234``-style names as int; other forms give null."""
    return F.when(name.rlike(r"^#[0-9]+$"), F.substring(name, 2, 1 << 20).try_cast("int"))

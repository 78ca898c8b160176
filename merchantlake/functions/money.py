"""Exact decimal money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchantlake.schemas import MONEY


def money_text(text: Column, default_zero: bool = True) -> Column:
    """Decimal text to ``decimal(19,4)``: null or empty gives 0 (or null), bad text gives null."""
    filled = F.nullif(text, F.lit(""))
    return (F.coalesce(filled, F.lit("0")) if default_zero else filled).try_cast(MONEY)


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0).cast(MONEY))


def sum_money(col: Column) -> Column:
    """Sum as ``decimal(19,4)``; an empty group gives 0."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def round_half_up(col: Column, scale: int, dtype) -> Column:
    """Round half away from zero to ``scale`` places and cast to ``dtype``."""
    return F.round(col, scale).cast(dtype)


COUNT_DECIMAL = "decimal(20,0)"


def ratio(numerator: Column, denominator: Column, scale: int, dtype) -> Column:
    """Decimal quotient rounded half-up once; null when the denominator is 0 or null or the
    result does not fit ``dtype``.

    Operands must already be decimals of small precision (counts as
    ``decimal(20,0)``, money as ``decimal(19,4)``) so that Spark keeps at least
    18 fractional digits in the quotient before the single rounding step.
    """
    return F.when(denominator != 0, F.round(F.try_divide(numerator, denominator), scale).try_cast(dtype))


def count_decimal(col: Column) -> Column:
    return col.cast(COUNT_DECIMAL)

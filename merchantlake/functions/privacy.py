"""Masking of contact data and redaction of sensitive request parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchantlake.schemas import REDACTED, SENSITIVE_PARAM_KEYS


def mask_email(email: Column) -> Column:
    """Keep the first character of a longer local part and the domain: ``j***@example.com``."""
    at = F.instr(email, "@")
    return F.when(email.isNull(), None).when(
        at == 2, F.concat(F.lit("***@"), F.substring_index(email, "@", -1))).when(
        at > 2, F.concat(F.substring(email, 1, 1), F.lit("***@"), F.substring_index(email, "@", -1))
    ).otherwise(F.lit("***"))


def mask_phone(phone: Column) -> Column:
    """Replace every digit but the last two with ``*``."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    keep = F.substring(digits, -2, 2)
    return F.when(phone.isNull(), None).when(F.length(digits) > 2, F.concat(
        F.repeat(F.lit("*"), F.length(digits) - 2), keep)).otherwise(F.lit("**"))


def is_sensitive_key(key: Column) -> Column:
    return F.lower(key).isin(SENSITIVE_PARAM_KEYS)


def redact_value(key: Column, value: Column) -> Column:
    return F.when(is_sensitive_key(key), F.lit(REDACTED)).otherwise(value)

"""Which fields and types event payloads carry, week by week.

Payloads follow their source, which adds, drops and retypes fields without
notice.  The report names no field itself, so it shows new ones by itself.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchantlake.sources.tables import read_feed

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def payload_fields(payload: str | None) -> set[tuple[str, str]] | None:
    """Path and type of every field of a JSON object; None for any other text.

    Objects nested deeper than the parser goes count as other text.
    """
    try:
        top = json.loads(payload or "", parse_int=float, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, dict):
        return None
    found, open_values = set(), [(None, top)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((name, _TYPES[type(v)]) for name, v in inner)
        open_values += [(name, v) for name, v in inner if isinstance(v, (dict, list))]
    # Half of a surrogate pair is no text that can be stored.
    return {(path.encode("utf-8", "replace").decode(), kind) for path, kind in found}


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Payloads per topic, week and field of each batch; those without a path count all payloads."""
    for batch in batches:
        counts = Counter()
        for topic, week, payload in zip(batch["topic"], batch["week"], batch["payload"]):
            fields = payload_fields(payload)
            if fields is not None:
                counts[topic, week, None, None] += 1
                counts.update((topic, week, path, kind) for path, kind in fields)
        yield pd.DataFrame([(*key, count) for key, count in counts.items()],
                           columns=["topic", "week", "path", "json_type", "payloads"])


def fields_of(events: DataFrame) -> DataFrame:
    """Per topic, week, path and type: payloads that have it, all payloads, and whether it is new to the topic.

    Payloads are counted where they are read, so only counts are shuffled.
    """
    week = F.to_date(F.date_trunc("week", "received_at"))
    counts = events.select("topic", week.alias("week"), "payload").mapInPandas(
        _counted, "topic string, week date, path string, json_type string, payloads long")
    counts = counts.groupBy("topic", "week", "path", "json_type").agg(F.sum("payloads").alias("payloads"))
    whole = F.max(F.when(F.col("path").isNull(), F.col("payloads"))).over(Window.partitionBy("topic", "week"))
    first = F.min("week").over(Window.partitionBy("topic", "path", "json_type"))
    return counts.withColumn("topic_payloads", whole).where("path IS NOT NULL").select(
        "topic", "week", "path", "json_type", "payloads", "topic_payloads",
        (F.col("week") == first).alias("is_new"))


def event_payload_fields(spark: SparkSession, base: str) -> DataFrame:
    """Fields and types of all event payloads per topic and week."""
    return fields_of(read_feed(spark, base, "hook_events"))

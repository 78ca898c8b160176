"""Readers for raw API response shapes saved as JSON lines.

* connection pages: ``{"edges": [{"node": {...}}], "pageInfo": {...}}`` -> one row per node
* result envelopes: ``{"results": [{...}], "next": ...}`` -> one row per object result
* report envelopes: ``{"columns": [{"name": ...}], "rows": [[...] | {...}]}`` -> named columns

Each reader takes the schema of the node / result it expects, so nothing is
inferred, and drops null nodes and non-object results.
"""

from __future__ import annotations

import gzip
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_connection_pages(spark: SparkSession, path: str, node_schema: T.StructType) -> DataFrame:
    """One row per non-null node of saved paginated responses."""
    page = T.StructType([T.StructField("edges", T.ArrayType(T.StructType([T.StructField("node", node_schema)])))])
    pages = spark.read.schema(page).json(path)
    return pages.select(F.explode("edges").alias("e")).filter(F.col("e.node").isNotNull()).select("e.node.*")


def read_result_envelopes(spark: SparkSession, path: str, result_schema: T.StructType) -> DataFrame:
    """One row per object in the ``results`` list of saved envelopes; other values are dropped."""
    lines = spark.read.text(path)
    results = lines.select(F.explode(F.from_json("value", "struct<results: array<string>>")["results"]).alias("r"))
    objects = results.filter(F.json_object_keys("r").isNotNull())
    return objects.select(F.from_json("r", result_schema).alias("x")).select("x.*")


def report_rows(envelopes: DataFrame, names: list[str]) -> DataFrame:
    """Rows of report envelopes (``columns`` names, ``rows`` as text lists or objects) as named text columns.

    ``envelopes`` has a ``report`` column of JSON text.  Positional rows map to
    the column names by position, object rows by key; a name missing from the
    report gives null.
    """
    parsed = envelopes.select(
        "*", F.from_json("report", "struct<columns: array<struct<name: string>>, rows: array<string>>").alias("env"))
    exploded = parsed.select("*", F.col("env.columns.name").alias("__names"), F.explode("env.rows").alias("__row"))
    as_list = F.from_json("__row", "array<string>")
    as_map = F.from_json("__row", "map<string,string>")
    cols = []
    for name in names:
        idx = F.array_position(F.col("__names"), F.lit(name)).cast("int")
        positional = F.when(idx > 0, F.try_element_at(as_list, idx))
        keyed = F.try_element_at(as_map, F.lit(name))
        cols.append(F.when(F.col("__row").startswith("["), positional).otherwise(keyed).alias(name))
    return exploded.select(*[c for c in envelopes.columns], *cols)


def _gunzip(batches):
    for pdf in batches:
        def decode(value):
            if value is None:
                return None
            raw = bytes(value)
            if raw[:2] == b"\x1f\x8b":
                try:
                    raw = gzip.decompress(raw)
                except (OSError, EOFError, zlib.error):
                    return None
            return raw.decode("utf-8", errors="replace")
        out = pdf.copy()
        out["payload"] = pdf["payload"].map(decode)
        yield out


def decode_payloads(events: DataFrame) -> DataFrame:
    """Turn binary event bodies (gzip or plain UTF-8) into text in the ``payload`` column.

    Spark has no built-in gzip decoder, so bodies are decoded per Arrow batch
    with ``mapInPandas``; the rest of the event pipeline stays in built-in
    expressions.  A body that fails to decompress becomes null and is then
    classified as a bad payload.
    """
    schema = T.StructType([f if f.name != "payload" else T.StructField("payload", T.StringType())
                           for f in events.schema.fields])
    return events.mapInPandas(_gunzip, schema)


__all__ = ["read_connection_pages", "read_result_envelopes", "report_rows", "decode_payloads"]

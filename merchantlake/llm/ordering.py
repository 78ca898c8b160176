"""Number rows in a given order without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchantlake.llm.staging import Keep, staged

# Spark's increasing ids hold the partition above this many bits and the row below them.
_ROW_BITS = 33


def numbered(rows: DataFrame, part: str, order: list[str], keep: Keep = staged) -> DataFrame:
    """``rows`` with their ``position`` from 0 within their ``part`` and the part's ``total`` of rows.

    Rows are dealt to tasks by ranges of ``part`` and ``order``, so a part that
    holds most rows is spread as well; only the row counts of the ranges are
    added up.  Rows that are equal in all of ``order`` may take each other's
    place.  Nulls come first, and a null part is a part of its own.
    """
    dealt = rows.repartitionByRange(part, *order).sortWithinPartitions(part, *order)
    kept = keep(dealt.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    kept = kept.withColumns({"_range": F.shiftright("_id", _ROW_BITS), "_row": F.col("_id") % (1 << _ROW_BITS)})
    ranges = kept.groupBy(F.col(part).alias("_part"), F.col("_range").alias("_of")).agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    in_part = Window.partitionBy("_part")
    before = F.sum("_rows").over(in_part.orderBy("_of")) - F.col("_rows")
    shifts = ranges.select("_part", "_of", (before - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(in_part).alias("total"))
    return kept.join(shifts, F.col(part).eqNullSafe(F.col("_part")) & (F.col("_range") == F.col("_of"))).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("position"), "total")

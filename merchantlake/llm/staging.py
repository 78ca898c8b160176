"""Write intermediate results to the shared state folder and read them back."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from merchantlake.session import new_run_dir
from merchantlake.sources.tables import remove_staging

# What a Python worker gets at once: so many rows, or fewer when their texts are long.
BATCH_ROWS = 1_000
BATCH_BYTES = 16 << 20

Keep = Callable[[DataFrame, str], DataFrame]


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after making its session hand rows to Python workers a few at a time."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared state folder and reread.

    Later steps read the files instead of repeating the work, and a lost
    executor costs only the tasks it was running.
    """
    return _written(df, new_run_dir(df.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Keep]:
    """Gives a function like :func:`staged` whose files go when the block ends."""
    root, count = new_run_dir(spark, "scratch"), 0

    def keep(df: DataFrame, name: str) -> DataFrame:
        nonlocal count
        count += 1
        return _written(df, f"{root}/{count}-{name}")

    try:
        yield keep
    finally:
        remove_staging(spark, root)

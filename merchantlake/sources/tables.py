"""Typed table scan and partitioned write.

Every feed lives at ``<base>/<name>.parquet`` (a file or a folder of files) and
is read with its explicit schema from :mod:`merchantlake.schemas`.  Column
pruning and filter pushdown reach the Parquet scan because the readers return
plain scans; callers select and filter afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchantlake.schemas import FEEDS
from merchantlake.session import apply_runtime_conf


def feed_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one raw feed with its declared schema.

    Also pins the session settings every job relies on (UTC day boundaries,
    last-wins map keys), so results never depend on a machine's zone.
    """
    apply_runtime_conf(spark)
    return spark.read.schema(FEEDS[name]).parquet(feed_path(base, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", sort_within: list[str] | None = None, whole: bool = False,
                gather: bool = True) -> None:
    """Write a lake table as Parquet.

    An overwrite replaces only the partitions present in ``df``, so a job that
    touched two stores rewrites two store folders, not the table.  With
    ``whole`` the rows are the whole table: partitions they leave empty go too.

    Rows are gathered by their partition and sort columns before the write.
    Adaptive execution splits what is too large for one task, such as a
    dominant store, and joins what is small, whatever the table's size.  Without
    ``gather`` they are written where they are, for rows that already lie together.
    """
    order = list(partition_by or []) + list(sort_within or [])
    out = df
    if order and gather:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by or order]).sortWithinPartitions(*order)
    writer = out.write.mode(mode)
    if partition_by:
        # Per write, so the session's own setting is left as the user set it.
        writer = writer.option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a lake table; the ``store_id`` partition column comes back as bigint.

    With ``schema`` an empty table (a folder without data files) reads as an
    empty frame instead of failing schema inference.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if "store_id" in df.columns:
        df = df.withColumn("store_id", df["store_id"].cast("bigint"))
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)]


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run (never a caller's path)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)

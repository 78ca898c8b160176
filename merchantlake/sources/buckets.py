"""Stored tables that are updated a bucket at a time, all or nothing.

Stores are dealt to a bounded number of buckets, so that a table of thousands
of small stores has few files; a large store is spread over several buckets.  An
update writes the touched buckets to a new version folder of every table and
then commits one small file that says which version of each bucket holds.
Readers follow the newest commit, so they see all tables before or after an
update, never between, and a job that stops anywhere leaves the old rows in
place.  One job at a time may write.  Replaced versions stay until the table's
retention removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlake.sources.tables import folder_names, path_exists, write_table

# Feed rows of a store that share a bucket when the tables are created.
ROWS_PER_BUCKET = 500_000
# Buckets over which the stores are dealt, at least.
LEAST_BUCKETS = 100
COMMIT_SCHEMA = "bucket int, version string, store_id long, store_buckets int, buckets int, watermark timestamp"
PLACE = [T.StructField("version", T.StringType()), T.StructField("bucket", T.IntegerType())]


@dataclass(frozen=True)
class Commit:
    """The version of every bucket, the number of buckets of every large store, and how far the feed was applied."""

    number: int = 0
    versions: dict[int, str] = field(default_factory=dict)
    buckets: dict[int, int] = field(default_factory=dict)
    total: int = LEAST_BUCKETS
    watermark: dt.datetime | None = None

    def bucket(self, key: str) -> Column:
        """The bucket of a row; only stores in ``buckets`` are divided by ``key``."""
        large = [F.lit(value) for item in self.buckets.items() for value in item]
        count = F.coalesce(F.create_map(*large)[F.col("store_id")], F.lit(1)) if large else F.lit(1)
        return F.pmod(F.xxhash64("store_id") % self.total + F.pmod(F.xxhash64(key), count), F.lit(self.total)).cast("int")

    def resized(self, rows: dict[int, int], rows_per_bucket: int) -> Commit:
        """The same commit with buckets for so many rows of each store."""
        large = {store: -(-n // rows_per_bucket) for store, n in rows.items() if n > rows_per_bucket and store is not None}
        return replace(self, buckets=large, total=max(LEAST_BUCKETS, -(-sum(rows.values()) // rows_per_bucket)))


class BucketedTables:
    """Tables of ``store_id`` and a key, in buckets of both."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def current(self) -> Commit:
        folder = f"{self.root}/_bucket_commits"
        if not path_exists(self.spark, folder):
            return Commit()
        for number in sorted((int(n) for n in folder_names(self.spark, folder) if n.isdigit()), reverse=True):
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{folder}/{number}").collect()
            if rows:  # a commit that was stopped has no file yet
                return Commit(number, {r["bucket"]: r["version"] for r in rows if r["version"] is not None},
                              {r["store_id"]: r["store_buckets"] for r in rows if r["store_id"] is not None},
                              rows[0]["buckets"], rows[0]["watermark"])
        return Commit()

    def commit(self, after: Commit) -> None:
        """Make ``after`` the one that holds, in one file."""
        rest = (after.total, after.watermark)
        rows = [(bucket, version, None, None, *rest) for bucket, version in after.versions.items()]
        rows += [(None, None, store, count, *rest) for store, count in after.buckets.items()]
        rows.append((None, None, None, None, *rest))  # so that a commit of empty tables has a row as well
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/_bucket_commits/{after.number}")

    def read(self, table: str, only: Iterable[int] | None = None, at: Commit | None = None) -> DataFrame:
        """The rows of ``table``, or those of the buckets ``only``; other buckets' files are not opened."""
        at = at or self.current()
        wanted = at.versions if only is None else {b: at.versions[b] for b in only if b in at.versions}
        schema = self.schemas[table]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.root}/{table}/version={v}" for v in sorted(set(wanted.values()))]
        rows = self.spark.read.schema(T.StructType([*schema, *PLACE])).option(
            "basePath", f"{self.root}/{table}").parquet(*folders)
        places = [f"{version}/{bucket}" for bucket, version in wanted.items()]
        return rows.where(F.concat_ws("/", "version", "bucket").isin(places)).select(*schema.names)

    def write(self, first: str, rows: DataFrame, derived: dict[str, tuple[Callable[[DataFrame], DataFrame], str]],
              key: str, before: Commit, watermark, whole: bool = False) -> None:
        """Store ``rows`` as the new content of their buckets, and the tables ``derived`` from them.

        ``before`` also says how rows are dealt to buckets; rows that have a
        column ``bucket`` already lie together by it.  The table ``first`` is
        written before the others, which are derived from its files, so all
        hold the same rows, and derived rows stay in the tasks that read their
        bucket.  ``derived`` names the column of each that holds the key.  With
        ``whole`` the rows are all there are, else buckets without rows stay as
        they are.
        """
        version = uuid.uuid4().hex
        dealt = "bucket" in rows.columns
        write_table(rows if dealt else rows.withColumn("bucket", before.bucket(key)), f"{self.root}/{first}/version={version}",
                    partition_by=["bucket"], whole=True, gather=not dealt)
        if derived:
            stored = self.spark.read.schema(T.StructType([*self.schemas[first], PLACE[1]])).parquet(
                f"{self.root}/{first}/version={version}")
        for table, (derive, owner) in derived.items():
            write_table(derive(stored).withColumn("bucket", before.bucket(owner)), f"{self.root}/{table}/version={version}",
                        partition_by=["bucket"], whole=True, gather=False)
        # Only buckets with rows have a folder, so their files need not be read to name them.
        names = folder_names(self.spark, f"{self.root}/{first}/version={version}")
        touched = {int(name.removeprefix("bucket=")): version for name in names if name.startswith("bucket=")}
        self.commit(replace(before, number=before.number + 1, watermark=watermark,
                            versions=touched if whole else {**before.versions, **touched}))


def keyed_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that :func:`replace_table` and :func:`upsert_table` keep at ``path``."""
    return BucketedTables(spark, path, {"rows": schema}).read("rows")


def replace_table(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Make ``rows`` all that ``path`` holds; until they are complete, the old ones stay."""
    tables = BucketedTables(spark, path, {"rows": rows.schema})
    tables.write("rows", rows, {}, "store_id", tables.current(), None, whole=True)
    return tables.read("rows")


def upsert_table(spark: SparkSession, path: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the rows of ``path`` whose ``keys`` appear in ``rows``, and add the new ones.

    ``keys`` are ``store_id`` and others.  Only the buckets of the stores in
    ``rows`` are read and rewritten, and they change at once or not at all.  Rerunning with the
    same rows leaves the table unchanged.  Returns the whole table.  ``rows``
    are computed once.
    """
    tables = BucketedTables(spark, path, {"rows": rows.schema})
    before = tables.current()
    if not before.versions:
        tables.write("rows", rows, {}, "store_id", before, None)
        return tables.read("rows")
    fresh = rows.persist()
    try:
        touched = [r["bucket"] for r in fresh.select(before.bucket("store_id").alias("bucket")).distinct().collect()]
        kept = tables.read("rows", touched, before).join(fresh.select(*keys), keys, "left_anti")
        tables.write("rows", kept.unionByName(fresh), {}, "store_id", before, None)
    finally:
        fresh.unpersist()
    return tables.read("rows")

"""Web sessions from a live stream of user events.

Sessions are ``session_window`` aggregates per user with a thirty-minute gap
(an event at or after 30 minutes of inactivity opens a new session, as in the
batch rule).  A watermark bounds the state: a session is emitted once the
watermark passes its end, and each closed session is appended to a batch log.
Daily counts per store are a view over the closed sessions.  Sessions still
open at the end of the input are emitted when later events move the
watermark; the batch job (``plans.sessions.sessionize``) gives the same
numbers over a finished day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchantlake.schemas import WEB_EVENTS
from merchantlake.streaming.batch_log import BatchLog

SESSION_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("user_id", T.LongType()), ("session_start", T.TimestampType()), ("session_end", T.TimestampType()),
    ("events", T.LongType())]])


class SessionStream:
    """Closed web sessions appended per micro-batch, with daily counts as a view."""

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30, lateness: str = "1 hour",
                 store_count: int = 5):
        self.spark = spark
        self.root = root.rstrip("/")
        # Spark keeps an event exactly one gap after the previous one in the same
        # session; one microsecond less makes "gap or more" open a new session.
        self.gap = f"{gap_minutes * 60 * 1_000_000 - 1} microseconds"
        self.lateness = lateness
        self.store_count = store_count
        self.sessions_log = BatchLog(spark, f"{self.root}/sessions", SESSION_SCHEMA)
        self.commits = BatchLog(spark, f"{self.root}/commits", T.StructType([T.StructField("committed",
                                                                                           T.BooleanType())]))

    def sessions(self, events: DataFrame) -> DataFrame:
        """Streaming session aggregates of a stream of raw web events."""
        clean = (events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
                 .withColumn("ts", F.col("ts").cast("timestamp"))
                 .withWatermark("ts", self.lateness)
                 .dropDuplicatesWithinWatermark(["event_id", "user_id", "ts"]))
        return clean.groupBy(F.session_window("ts", self.gap).alias("s"), "user_id").agg(
            F.count(F.lit(1)).alias("events")).select(
            "user_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "events")

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self.sessions_log.write(batch, batch_id)
        self.commits.write(self.spark.createDataFrame([(True,)], "committed boolean"), batch_id)

    def run(self, source: str, checkpoint: str | None = None) -> None:
        """Process the available event files and stop (restartable from the checkpoint)."""
        events = self.spark.readStream.schema(WEB_EVENTS).parquet(source)
        query = (self.sessions(events).writeStream.outputMode("append").foreachBatch(self._write)
                 .option("checkpointLocation", checkpoint or f"{self.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def closed_sessions(self) -> DataFrame:
        return self.sessions_log.read(self.commits.read_all().select("batch_id")).drop("batch_id")

    def daily(self) -> DataFrame:
        """Closed sessions per (store, day of session start): sessions, users and events."""
        s = self.closed_sessions()
        return s.groupBy(F.pmod(F.col("user_id"), F.lit(self.store_count)).cast("bigint").alias("store_id"),
                         F.to_date("session_start").alias("day")).agg(
            F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("users"),
            F.sum("events").alias("events"))

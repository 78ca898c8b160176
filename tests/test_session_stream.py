"""Streaming sessions: closed sessions equal the batch sessions (events made up for the test)."""

import datetime as dt

from merchantlake.plans.sessions import sessionize
from merchantlake.schemas import WEB_EVENTS
from merchantlake.streaming.sessions import SessionStream


def test_closed_sessions_match_batch_sessions(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, 8, 0, 0)
    minutes = {1: [0, 10, 39, 69, 100], 2: [0, 0, 29], 6: [5, 200]}
    pairs = [(user, m) for user, ms in minutes.items() for m in ms]
    rows = [(i, t0 + dt.timedelta(minutes=m), user, "view", 1.0, "{}") for i, (user, m) in enumerate(pairs)]
    # A late event far ahead closes every session above through the watermark.
    closer = (999, t0 + dt.timedelta(days=1), 7, "view", 1.0, "{}")
    folder = str(tmp_path / "events")
    spark.createDataFrame(rows + [closer], WEB_EVENTS).coalesce(1).write.parquet(folder)
    stream = SessionStream(spark, str(tmp_path / "state"))
    stream.run(f"{folder}/*.parquet")
    got = sorted((r["store_id"], r["day"], r["sessions"], r["users"], r["events"]) for r in stream.daily().collect())
    batch = sessionize(spark.createDataFrame(rows, WEB_EVENTS))
    want = sorted((r["store_id"], r["day"], r["sessions"], r["users"], r["events"]) for r in batch.collect())
    assert got == want


def test_session_stream_resumes_from_its_checkpoint(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 2, 8, 0, 0)
    first = [(1, t0, 11, "view", 1.0, "{}"), (2, t0 + dt.timedelta(minutes=20), 11, "view", 1.0, "{}")]
    second = [(3, t0 + dt.timedelta(minutes=45), 11, "view", 1.0, "{}"),
              (4, t0 + dt.timedelta(minutes=200), 11, "view", 1.0, "{}")]
    closer = [(5, t0 + dt.timedelta(days=1), 12, "view", 1.0, "{}")]
    folder, state = str(tmp_path / "events"), str(tmp_path / "state")
    spark.createDataFrame(first, WEB_EVENTS).coalesce(1).write.parquet(f"{folder}/a")
    SessionStream(spark, state).run(f"{folder}/*/*.parquet")
    spark.createDataFrame(second + closer, WEB_EVENTS).coalesce(1).write.parquet(f"{folder}/b")
    resumed = SessionStream(spark, state)
    resumed.run(f"{folder}/*/*.parquet")
    got = sorted((r["session_start"], r["events"]) for r in resumed.closed_sessions().filter("user_id = 11").collect())
    assert got == [(t0, 3), (t0 + dt.timedelta(minutes=200), 1)]


def test_batch_sessions_read_the_events_once(spark):
    events = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1, "view", 1.0, "{}")], WEB_EVENTS)
    assert sessionize(events)._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1

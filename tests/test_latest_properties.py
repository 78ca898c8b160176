"""Properties of the latest-by-key merge on generated rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from merchantlake.operators.latest import latest_by_key
from merchantlake.operators.ranking import top_n_per_group

ROW = st.tuples(st.integers(0, 3), st.integers(0, 4), st.integers(0, 5), st.one_of(st.none(), st.text(max_size=3)))
SCHEMA = "k long, version long, arrival long, v string"


def _latest(df):
    return latest_by_key(df, ["k"], [F.col("version").desc(), F.col("arrival").desc()])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_merge_is_order_independent_idempotent_and_picks_the_newest(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = _rows(_latest(df))
    assert once == _rows(_latest(spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)))
    assert _rows(_latest(_latest(df).unionByName(df))) == once
    assert len(once) == len({r[0] for r in rows})
    for k, version, arrival, _ in once:
        best = max((r[1], r[2]) for r in rows if r[0] == k)
        assert (version, arrival) == best
        candidates = {r for r in rows if r[0] == k and (r[1], r[2]) == best}
        if len(candidates) == 1:
            assert (k, version, arrival, _) in candidates


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 1000)), min_size=1, max_size=40, unique_by=lambda r: r),
       st.integers(1, 4))
def test_top_n_matches_sorting_each_group(spark, rows, n):
    df = spark.createDataFrame(rows, "g long, x long")
    got = sorted((r["g"], r["rank"], r["x"]) for r in top_n_per_group(df, ["g"], [F.col("x").desc()], n).collect())
    want = []
    for g in {r[0] for r in rows}:
        xs = sorted((r[1] for r in rows if r[0] == g), reverse=True)[:n]
        want += [(g, i + 1, x) for i, x in enumerate(xs)]
    assert got == sorted(want)


def test_sized_broadcast_hints_only_under_a_known_bound(spark, tmp_path):
    from merchantlake.operators.sizing import sized_broadcast

    path = str(tmp_path / "small")
    spark.createDataFrame([(1, "a")], "k long, v string").write.parquet(path)
    small = spark.read.parquet(path)
    unknown = spark.createDataFrame([(1, "a")], "k long, v string")
    big = spark.range(0, 1000).withColumnRenamed("id", "k")

    def plan(df):
        return big.join(df, "k")._jdf.queryExecution().executedPlan().toString()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(sized_broadcast(small))
        assert "BroadcastHashJoin" not in plan(sized_broadcast(small, max_bytes=0))
        # A frame without a size estimate is never hinted.
        assert "BroadcastHashJoin" not in plan(sized_broadcast(unknown))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

from pyspark.sql import functions as F

from merchantlake.operators import table_diff
from merchantlake.plans import orders


def test_exactly_the_differing_keys_are_found(spark, monkeypatch):
    monkeypatch.setattr(table_diff, "KEYS_PER_RANGE", 10)
    fresh = spark.range(500).select("id", F.lit("a").alias("name"), (F.col("id") * 2).cast("decimal(9,2)").alias("price"))
    stored = fresh.where("id <> 7").select(
        "id", F.expr("if(id = 9, null, name)").alias("name"), F.expr("if(id IN (9, 11), 1, price)").cast("decimal(9,2)").alias("price"))
    found = {r["id"]: (r["issue"], r["changed_columns"]) for r in table_diff.differing_rows(stored, fresh, ["id"]).collect()}
    assert found == {7: ("missing", []), 9: ("outdated", ["name", "price"]), 11: ("outdated", ["price"])}
    assert table_diff.differing_rows(fresh, fresh, ["id"]).count() == 0
    assert table_diff.differing_rows(fresh.limit(0), fresh, ["id"]).count() == 500
    assert table_diff.differing_rows(fresh, fresh.limit(0), ["id"]).count() == 0


def test_the_fresh_rows_are_not_derived_only_to_be_counted(spark, monkeypatch):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "store_id long, name string")
    fresh = spark.createDataFrame([(1, "a"), (2, "c"), (3, "d")], "store_id long, name string")
    counted, count = [], type(fresh).count
    monkeypatch.setattr(type(fresh), "count", lambda rows: counted.append(rows) or count(rows))
    found = table_diff.differing_rows(stored, fresh, ["store_id"]).collect()
    assert sorted((r["store_id"], r["issue"], r["changed_columns"]) for r in found) == [
        (2, "outdated", ["name"]), (3, "missing", [])]
    assert not any(rows is fresh for rows in counted)

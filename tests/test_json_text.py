import pytest
from pyspark.sql import functions as F

from merchantlake.functions.json_text import is_json_object, json_entries


@pytest.mark.parametrize("text, valid", [
    ('{"id":1}', True), (' {"a":[1,{"b":"]"}]}\n', True), ("{}", True),
    ('{"id":1}]', False), ('{"id":1}] x [', False), ('{"id":1},5] x [', False), ('{"id":1} x', False),
    ('{"id":1},{"id":2}', False), ("[1]", False), ('{"id":', False), ("", False), (None, False)])
def test_only_a_whole_json_object_counts(spark, text, valid):
    row = spark.createDataFrame([(text,)], "text string")
    assert row.select(is_json_object(F.col("text"))).first()[0] is valid


def test_entries_keep_numbers_as_written(spark):
    text = r'{"a":1.50,"b":"1.50 \"x\" 2.0","c":1e3,"d":[-0.10,"7.0",{"e":2.00}],"f":true,"12.0":12345678901234567890123,"g":null}'
    found = spark.createDataFrame([(text,)], "text string").select(json_entries(F.col("text"))).first()[0]
    assert found == {"a": "1.50", "b": '1.50 "x" 2.0', "c": "1e3", "d": '[-0.10,"7.0",{"e":2.00}]', "f": "true",
                     "12.0": "12345678901234567890123", "g": None}

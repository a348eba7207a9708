"""Numbers of messages written as text."""

import json

import pytest
from pyspark.sql import functions as F

from tickstream.functions.json import value_kind, value_text
from tickstream.functions.sql import register_sql

NUMBERS = ["2", "2.00", "1.50", "1e-05", "0.00001", "0.0001", "0.00050", "1E0", "0", "-0.25", "12345678.9", "1e15", "9999999999999998", "1e16", "1.5e22", "1e-300", "123456789012345678901234", "-7e-10"]


def test_each_number_has_one_text(spark):
    value = F.try_parse_json("t")
    got = spark.createDataFrame([(n,) for n in NUMBERS], "t string").select("t", value_text(value, value_kind(value)).alias("text")).collect()
    assert {r.t: r.text for r in got} == {n: repr(json.loads(n)) for n in NUMBERS}


@pytest.mark.parametrize("price", ["1e400", "-1e400", '"Infinity"', "1.5", "null", "[1]"])
def test_parse_event_keeps_numbers_beyond_doubles(spark, price):
    register_sql(spark)
    text = f'{{"a":{price},"timestamp":0,"b":"-Infinity"}}'
    got = json.loads(spark.createDataFrame([(text,)], "t string").selectExpr("parse_event(t)").first()[0])
    at = "1970-01-01 00:00:00.000000"
    assert got == [{"name": "a", "price": json.loads(price), "timestamp": at}, {"name": "b", "price": "-Infinity", "timestamp": at}]

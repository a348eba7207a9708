"""Property checks: epoch rounding, stamping round trips and insert-if-absent."""

import datetime as dt
import json
import random
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickstream.functions.time import epoch_millis, epoch_to_timestamp
from tickstream.operators.frames import _seconds_variant
from tickstream.plans.common import fresh_table

UTC = dt.timezone.utc


def _python_instant(x: float):
    """Python's own reading of epoch seconds (half-even rounding to the microsecond)."""
    return dt.datetime.fromtimestamp(x, UTC).replace(tzinfo=None)


def test_epoch_rounding_matches_python(spark):
    rnd = random.Random(11)
    xs = [rnd.uniform(-2e9, 4e9) for _ in range(4000)]
    xs += [1700000000.0009997, -0.5, 0.0000005, 1.0000005, -1.0000005, 1709254125.618617]
    xs += [round(rnd.uniform(0, 2e9), 6) + 0.0000005 for _ in range(1000)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i long, x double")
    got = {r.i: r.t for r in df.select("i", epoch_to_timestamp(F.col("x")).alias("t")).collect()}
    bad = [(x, got[i], _python_instant(x)) for i, x in enumerate(xs) if got[i] != _python_instant(x)]
    assert not bad, bad[:5]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-10**15, max_value=4 * 10**15), min_size=1, max_size=40))
def test_stamps_read_back_exactly(spark, micros):
    df = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("t"))
    out = df.select("t", F.to_json(F.create_map(F.lit("timestamp"), _seconds_variant(F.col("t")))).alias("j"),
                    epoch_millis(F.col("t")).alias("ms")).collect()
    for r in out:
        seconds = json.loads(r.j)["timestamp"]
        assert _python_instant(seconds) == r.t
        assert _python_instant(r.ms / 1000) == r.t


names = st.sampled_from(["bitcoin", "Bitcoin", "bitcoin ", "xrp", "AAPL"])
prices = st.sampled_from([0.0, 1.5, 1.50, 2.0, 61234.56])
times = st.integers(min_value=0, max_value=5).map(lambda i: dt.datetime(2024, 3, 1) + dt.timedelta(hours=20 * i))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(names, prices, times), max_size=30), st.lists(st.tuples(names, prices, times), max_size=30))
def test_insert_if_absent_is_a_set_union(spark, a, b):
    table = fresh_table(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "p")
    schema = "name string, price double, timestamp timestamp"
    table.insert_if_absent(spark.createDataFrame(a, schema))
    table.insert_if_absent(spark.createDataFrame(b, schema))
    table.insert_if_absent(spark.createDataFrame(a, schema))
    rows = [tuple(r) for r in table.read().collect()]
    assert sorted(rows) == sorted(set(a) | set(b))

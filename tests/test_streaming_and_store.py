"""Checkpointed ingest (restart, replay, start position, rate cap) and the price table's behaviour."""

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F
from tickstream.plans.common import fresh_table, table_from_store
from tickstream.sources import read_topic


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def _small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _split_topic(spark, d, root, parts):
    """Copy the topic into ``parts`` files by offset range, in a folder of its own."""
    topic = read_topic(spark, d)
    edges = topic.selectExpr(f"percentile_approx(offset, array({','.join(str(i / parts) for i in range(1, parts))}))").first()[0]
    bounds = [None] + list(edges) + [None]
    paths = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("offset") > lo)
        if hi is not None:
            cond = cond & (F.col("offset") <= hi)
        path = f"{root}/part{i}"
        topic.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_insert_if_absent_is_idempotent(spark):
    root = _root()
    table = fresh_table(spark, root, "t")
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0, 123000)
    rows = [("a", 1.5, t0), ("a", 1.5, t0), ("a", 1.50, t0), ("a", 2.0, t0), ("b", 9.0, t0 - dt.timedelta(days=30))]
    df = spark.createDataFrame(rows, "name string, price double, timestamp timestamp")
    added = table.insert_if_absent(df, return_added=True)
    assert added.count() == 3
    assert table.insert_if_absent(df, return_added=True).count() == 0
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(set(rows))


def test_compaction_swaps_each_day_and_keeps_rows(spark):
    d = _small_dir(os.environ["TEST_DATA_DIR"])
    root = _root()
    table = table_from_store(spark, d, root)
    before = _rows(table)
    days = table.compact()
    assert days
    assert _rows(table) == before
    locations = spark.sql(f"DESCRIBE TABLE EXTENDED {table.name} PARTITION (day = DATE'{days[0].isoformat()}')")
    loc = [r for r in locations.collect() if r[0] == "Location"][0][1]
    assert "_compacted" in loc
    table.compact()
    assert _rows(table) == before


def test_table_files_are_clustered(spark):
    root = _root()
    table = fresh_table(spark, root, "c")
    t0 = dt.datetime(2024, 3, 1)
    rows = [(n, float(p), t0 + dt.timedelta(seconds=s)) for n in ("b", "a") for p in (3, 1, 2) for s in (5, 1)]
    table.insert_if_absent(spark.createDataFrame(rows, "name string, price double, timestamp timestamp"))
    per_file = spark.read.parquet(f"{root}/c").withColumn("f", F.input_file_name()).collect()
    files = {}
    for r in per_file:
        files.setdefault(r.f, []).append((r.name, r.price, r.timestamp))
    for rs in files.values():
        assert rs == sorted(rs)


def test_tick_list_round_trip(spark):
    from tickstream.functions import ticks_from_json
    from tickstream.functions.sql import register_sql

    register_sql(spark)
    # Made-up quote message for the test.
    msg = '{"b":"1.5","a":2,"timestamp":1700000000.5}'
    row = spark.createDataFrame([(msg,)], "s string").select(
        ticks_from_json(F.expr("parse_event(s)")).alias("t")).first()
    assert [(x.name, x.price, x.timestamp) for x in row.t] == [
        ("b", "1.5", dt.datetime(2023, 11, 14, 22, 13, 20, 500000)),
        ("a", "2", dt.datetime(2023, 11, 14, 22, 13, 20, 500000))]


def test_fragmented_days_are_compacted(spark):
    root = _root()
    table = fresh_table(spark, root, "frag")
    t0 = dt.datetime(2024, 3, 1, 12)
    schema = "name string, price double, timestamp timestamp"
    for i in range(4):
        # Made-up ticks: four small inserts into the same two days.
        rows = [("a", float(i * 10 + j), t0 + dt.timedelta(minutes=j)) for j in range(3)]
        rows += [("b", float(i), t0 + dt.timedelta(days=1))]
        table.insert_if_absent(spark.createDataFrame(rows, schema))
    before = _rows(table)
    counts = table.files_per_day()
    assert counts["2024-03-01"] >= 4
    days = table.fragmented_days(min_files=4)
    assert dt.date(2024, 3, 1) in days
    table.compact(days=days)
    assert table.files_per_day()["2024-03-01"] == 1
    assert _rows(table) == before


TICKS = "name string, price double, timestamp timestamp"


def test_time_range_reads_only_its_days(spark):
    table = fresh_table(spark, _root(), "ranges")
    rows = [("a", float(d), dt.datetime(2024, 3, d, 12)) for d in range(1, 8)]
    table.insert_if_absent(spark.createDataFrame(rows, TICKS))
    found = table.read(dt.datetime(2024, 3, 3), dt.datetime(2024, 3, 4, 12))
    assert [r.price for r in found.collect()] == [3.0]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "day" in plan.split("PartitionFilters:")[1].split("]")[0]


def _hash_tasks(df):
    """Numbers of tasks that the exchanges of a plan deal rows to by their hash."""
    return [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", df._jdf.queryExecution().executedPlan().toString())]


def test_a_large_scan_is_dealt_to_tasks_by_its_rows(spark):
    from tickstream.sources import dealt

    assert dealt(spark.range(0, 1000, 1, 1).toDF("x"), 100).rdd.getNumPartitions() == 10
    assert dealt(spark.range(0, 1000, 1, 4).toDF("x"), 1000).rdd.getNumPartitions() == 4

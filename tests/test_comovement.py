"""Groups of names against correlating every pair in Python."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickstream.operators import analytics, comovement
from tickstream.plans import prices


def _expected(returns, least_hours=30, least_corr=0.9):
    wide = pd.DataFrame(returns, columns=["name", "hour", "ret"]).pivot(index="hour", columns="name", values="ret")
    names = sorted(wide.columns, key=lambda n: n.encode())
    close = wide[names].corr(min_periods=least_hours).to_numpy() >= least_corr
    component, lone = {n: n for n in names}, set(names)
    for i, j in zip(*np.nonzero(np.triu(close, 1))):
        lone -= {names[i], names[j]}
        low, high = sorted((component[names[i]], component[names[j]]), key=lambda n: n.encode())
        component = {n: low if c == high else c for n, c in component.items()}
    sizes = pd.Series(component).value_counts()
    return {(n, c, sizes[c]) for n, c in component.items() if n not in lone}


def test_price_table(spark, tables_dir):
    store = spark.read.parquet(f"{tables_dir}/price_store.parquet")
    returns = analytics.hourly_returns(store)
    busy = returns.groupBy("name").count().where("count >= 30").select("name")
    want = _expected([tuple(r) for r in returns.join(busy, "name").select("name", "hour", "ret").collect()])
    got = [tuple(r) for r in prices.comovement_groups(spark, tables_dir).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("block", [7, 256])
def test_made_up_returns(spark, monkeypatch, block):
    monkeypatch.setattr(comovement, "BLOCK", block)
    monkeypatch.setattr(comovement, "HOURS_AT_ONCE", 50)
    rng = np.random.default_rng(4)
    factors, start, rows = rng.normal(size=(6, 200)), dt.datetime(2024, 1, 1), []
    for i in range(60):
        held = rng.random(200) < rng.choice([0.12, 0.5, 0.9])
        series = factors[i % 6] + rng.normal(size=200) * rng.choice([0.1, 0.45, 3]) if i % 10 else np.full(200, 0.1)
        rows += [(f"n{i:02d}é" if i % 7 else f"N{i}", start + dt.timedelta(hours=h), float(series[h])) for h in np.flatnonzero(held).tolist()]
    want = _expected(rows)
    table = spark.createDataFrame(rows, "name string, hour timestamp, ret double")
    got = [tuple(r) for r in comovement.comovement_groups(table).collect()]
    assert len(want) > 20 and len(got) == len(want) and set(got) == want
    assert comovement.comovement_groups(table.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 300).select(F.format_string("%03d", "id").alias("a"), F.format_string("%03d", F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in comovement.components(links).collect()} == {(f"{i:03d}", "000") for i in range(300)}

"""Jobs over the price table: catalogues, bars, returns, smoothing, lookups and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import analytics as A
from tickstream.operators import comovement, history, store, swings
from tickstream.operators.store import write_clustered
from tickstream.operators.summaries import DailySketches
from tickstream.plans.common import table_from_store, work_folder
from tickstream.session import prepare
from tickstream.sources import read_price_store, table_path

UTC = dt.timezone.utc


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_price_store(spark, tables_dir)


def asset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.asset_catalog(_prices(spark, tables_dir))


def heavy_hitter_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.heavy_hitters(_prices(spark, tables_dir), 20)


def same_instant_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.same_instant_prices(_prices(spark, tables_dir))


def latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_price(_prices(spark, tables_dir))


def price_as_of(spark: SparkSession, tables_dir: str,
                instant: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=UTC)) -> DataFrame:
    return A.price_as_of(_prices(spark, tables_dir), instant)


def price_history_lookup(spark: SparkSession, tables_dir: str, name: str = "bitcoin",
                         start: dt.datetime = dt.datetime(2024, 2, 1, tzinfo=UTC),
                         end: dt.datetime = dt.datetime(2024, 2, 2, tzinfo=UTC)) -> DataFrame:
    return A.history(_prices(spark, tables_dir), name, start, end)


def stale_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = _prices(spark, tables_dir)
    now = A.newest_tick(prices)
    return A.stale_names(prices, now, 3600)


def ohlc_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ohlc(_prices(spark, tables_dir), "minute")


def daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_ohlc(_prices(spark, tables_dir))


def top_movers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_movers_daily(_prices(spark, tables_dir), 10)


def price_spike_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.price_spikes(_prices(spark, tables_dir), 0.10)


def price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.price_gaps(_prices(spark, tables_dir), 6.0)


def tick_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.tick_returns(_prices(spark, tables_dir))


def realized_volatility_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.realized_volatility_hourly(_prices(spark, tables_dir))


def moving_average_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.moving_average(_prices(spark, tables_dir), 20)


def ewma_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ewma(_prices(spark, tables_dir), 0.1)


def price_clustered_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows stored in clustering order, each with its position among its name's rows."""
    path = f"{work_folder(spark, 'clustered-order')}/prices"
    write_clustered(_prices(spark, tables_dir), path)
    return A.stored_positions(spark.read.parquet(path))


def minute_close_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.minute_close_pivot(_prices(spark, tables_dir))


def minute_grid_fill(spark: SparkSession, tables_dir: str,
                     start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=UTC),
                     end: dt.datetime = dt.datetime(2024, 3, 8, tzinfo=UTC)) -> DataFrame:
    return A.minute_grid(_prices(spark, tables_dir), start, end)


def asof_stock_crypto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.asof_join(_prices(spark, tables_dir), "AAPL", "bitcoin")


def cross_asset_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    returns = A.hourly_returns(_prices(spark, tables_dir), A.SUBSCRIBED)
    return A.pairwise_correlation(returns, list(A.SUBSCRIBED), 3)


def distinct_names_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_names_per_day(_prices(spark, tables_dir))


def price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.price_quantiles(_prices(spark, tables_dir))


def price_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the table, rewrite every day into fewer clustered files, and return its rows with day."""
    root = work_folder(spark, "compaction")
    table = table_from_store(spark, tables_dir, root)
    table.compact()
    return table.read_with_day()


def price_table_thinning(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Full detail for the last ``days`` days, one closing tick for each name and hour before; return the table."""
    table = table_from_store(spark, tables_dir, work_folder(spark, "thinning"))
    newest = table.read().agg(F.to_date(F.max("timestamp")).alias("day")).first()["day"]
    if newest:
        table.thin(newest - dt.timedelta(days=days))
    return table.read()


def fragmented_days(spark: SparkSession, tables_dir: str, most_files: int = 10) -> DataFrame:
    """Days of the price table that lie in more than ``most_files`` files, to aim compaction at them."""
    return store.fragmented_days(spark.read.parquet(table_path(tables_dir, "price_files")), most_files)


def time_weighted_price(spark: SparkSession, tables_dir: str,
                        start: dt.datetime = dt.datetime(2024, 2, 5, tzinfo=UTC),
                        end: dt.datetime = dt.datetime(2024, 2, 12, tzinfo=UTC)) -> DataFrame:
    """Average price of each name from ``start`` up to ``end``, weighted by how long each price held."""
    table = table_from_store(spark, tables_dir, work_folder(spark, "time-weighted"))
    return A.time_weighted_price(table.read(start, end), end)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.max_drawdown(_prices(spark, tables_dir))


def bitcoin_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.market_beta(_prices(spark, tables_dir), "bitcoin")


def hourly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name, hour, ret``: finite log returns between the closes of consecutive hours."""
    return A.hourly_returns(_prices(spark, tables_dir)).where(F.abs("ret") < float("inf"))


def comovement_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of names whose hourly returns correlate by 0.9 or more over 30 shared hours or more."""
    return comovement.comovement_groups(hourly_returns(spark, tables_dir), 30, 0.9)


def price_swings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rises and falls of five percent or more in each name's price history."""
    return swings.price_swings(_prices(spark, tables_dir), 0.05)


def _closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_closes(_prices(spark, tables_dir)).where((F.col("close") > 0) & (F.col("close") < float("inf")))


def volatility_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calm and turbulent periods of each name, by the size of its hourly returns."""
    return history.volatility_regimes(hourly_returns(spark, tables_dir))


def recurring_price_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day-long stretch of a name's hourly prices, the most similar other stretch of its history."""
    return history.recurring_shapes(_closes(spark, tables_dir), 24)


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holding a name while its daily average price is above its weekly one, compared with always holding."""
    return history.crossover_backtest(_closes(spark, tables_dir), 24, 168)


def weekly_price_bands(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Usual price range of each name over the past ``days`` days, for each day, from daily summaries."""
    sketches = DailySketches(spark, f"{work_folder(spark, 'price-bands')}/days")
    sketches.renew(_prices(spark, tables_dir))
    return sketches.bands(days)

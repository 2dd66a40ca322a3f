"""Analyses of whole price histories get them in partitions of bounded size."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from barsignals import config
from barsignals.operators import backtest, history
from barsignals.plans import history as history_plans
from barsignals.plans import runs, weekly
from barsignals.sources import bars as bar_ops
from barsignals.sources.tables import SCHEMAS

BARS, TICKERS = 200, 12


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up bars of 40 tickers with a dividend every 20 bars, and a window for every second ticker."""
    path = str(tmp_path_factory.mktemp("bars"))
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(days=i + i // 5 * 2)
    rows = [(k * BARS + i, f"T{k}", day(i), 50.0 + (i * i * 7 + k * 13) % 101 / 4, 0.5 if i % 20 == 9 else 0.0) for k in range(TICKERS) for i in range(BARS)]
    spark.createDataFrame(rows, "id long, ticker string, date date, close double, dividends double").write.parquet(f"{path}/price_bars.parquet")
    windows = [(f"T{k}", 10 + k) for k in range(0, TICKERS, 2)]
    spark.createDataFrame(windows, "ticker string, window_size int").write.parquet(f"{path}/window_params.parquet")
    for name in ("landed_bars", "watchlist", "threshold_params"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def partitions_of_bars(monkeypatch, module, operator, call):
    """Run `call` with partitions of at most about 100 bars; returns how many partitions `operator` was given, and the rows."""
    given, real = [], getattr(module, operator)
    with monkeypatch.context() as m:
        m.setattr(module, operator, lambda bars, *a, **b: given.append(bars.rdd.getNumPartitions()) or real(bars, *a, **b))
        m.setattr(config, "BARS_PER_PARTITION", 100, raising=False)
        rows = sorted(map(str, call().collect()))
    return given, rows


@pytest.mark.parametrize("module, operator, query", [
    (backtest, "grid_backtest", weekly.weekly_report),
    (history, "recommendation_backfill", history_plans.recommendation_backfill),
    (history, "recommendation_backfill", history_plans.allocation_backtest),
    (history, "recommendation_backfill", history_plans.label_transitions),
    (history, "recommendation_backfill", history_plans.market_breadth),
    (backtest, "signal_return_quantiles", weekly.signal_return_quantiles),
])
def test_histories_come_in_bounded_partitions(spark, folder, monkeypatch, module, operator, query):
    want = sorted(map(str, query(spark, folder).collect()))
    given, rows = partitions_of_bars(monkeypatch, module, operator, lambda: query(spark, folder))
    assert given and all(n == TICKERS * BARS // 100 for n in given)
    assert rows == want and rows


def test_strategy_returns_walk_the_histories_once(spark, folder):
    returns = weekly.strategy_returns(spark, folder)
    assert returns._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    rows = returns.filter("ticker = 'T3'").collect()
    compared = weekly.strategy_comparison(spark, folder).filter("ticker = 'T3'").collect()
    want = {(r.strategy, r.return_pct) for r in compared} | {("Biweekly Buy & Hold", compared[0].biweekly_return_pct)}
    assert len(rows) == 6 and {(r.strategy, r.return_pct) for r in rows} == want


@pytest.mark.parametrize("query", [weekly.strategy_comparison])
def test_cleaning_and_ledgers_share_one_shuffle(spark, folder, monkeypatch, query):
    monkeypatch.setattr(config, "BARS_PER_PARTITION", 100)
    assert query(spark, folder)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_repeats_of_a_reloaded_ticker_do_not_meet_in_one_task(spark, monkeypatch):
    """Made-up bars: ticker R was loaded 40 times; some rows have no ticker, load time or usable close, or come twice."""
    day, nan = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i), float("nan")
    time = lambda i: dt.datetime(2024, 3, 1 + i % 7, i % 24)
    rows = [(load * 30 + i, "R", day(i), 10.0 + load, nan if load % 3 else 0.5, time(load)) for load in range(40) for i in range(30)]
    rows += [(5000 + k * 30 + i, f"T{k}", day(i), 20.0 + i, 0.0, None) for k in range(12) for i in range(30)]
    rows += [(9000 + i, None, day(i % 3), 5.0 + i, nan, time(i)) for i in range(9)]
    rows += [(9100 + i, "R", day(40 + i), close, 0.0, time(39)) for i, close in enumerate((None, nan, 0.0, -1.0))]
    rows += rows[::7]
    raw = spark.createDataFrame(rows, "id long, ticker string, date date, close double, dividends double, created_at timestamp_ntz")
    want = sorted(map(str, bar_ops.clean_bars(raw, columns=("close", "dividends")).collect()))

    largest, spread = [], bar_ops.spread

    def measured(df, *keys, rows=None):
        df = spread(df, *keys, rows=rows)
        largest.append(df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return df

    monkeypatch.setattr(bar_ops, "spread", measured)
    monkeypatch.setattr(config, "BARS_PER_PARTITION", 100)
    monkeypatch.setattr(config, "MOST_TRADING_DAYS", 50)
    got = sorted(map(str, bar_ops.histories(raw, ("close", "dividends")).collect()))
    assert got == want and len(got) == 30 + 12 * 30 + 3
    assert max(largest) < 600

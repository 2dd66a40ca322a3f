"""Worked examples and edge cases on small inputs built here.

Every ticker, date and price in this file is made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from barsignals.operators import backtest, params, signals, sizing
from barsignals.sources import bars as bar_ops
from barsignals.sources.tables import BAR_SCHEMA, SCHEMAS

D = dt.date


def make_bars(spark, series):
    """Bars from {ticker: [(date, close), ...]} with open = close."""
    rows = [(t, d, float(c), float(c), float(c), float(c), 1000, 0.0, 0.0) for t, pts in series.items() for d, c in pts]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def weekdays(start, n):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


LABEL_CLOSES = {
    "LOW": (110, 105, 100), "NEAR": (110, 100, 100.4), "HIGH": (100, 105, 110),
    "UPPER": (90, 100, 96), "MID": (80, 120, 100), "FLAT": (100, 100, 100),
}
LABEL_DATES = (D(2024, 6, 26), D(2024, 6, 27), D(2024, 6, 28))


def test_live_and_mart_labels_and_sizing(spark):
    series = {t: list(zip(LABEL_DATES, c)) for t, c in LABEL_CLOSES.items()}
    series["GONE"] = [(D(2024, 6, 26), 50.0), (D(2024, 6, 27), 51.0)]  # no bar on the 28th
    b = make_bars(spark, series)
    live = {r.ticker: r for r in signals.recommendations(b).collect()}
    mart = {r.ticker: r for r in signals.metrics_mart(b).collect()}
    assert set(live) == set(LABEL_CLOSES) and set(mart) == set(LABEL_CLOSES)
    want_live = {"LOW": "MEDIUM BUY", "NEAR": "WEAK BUY", "HIGH": "MEDIUM SELL", "UPPER": "WEAK SELL",
                 "MID": "HOLD", "FLAT": "MEDIUM BUY"}
    want_mart = {"LOW": "WEAK BUY", "NEAR": "HOLD", "HIGH": "WEAK SELL", "UPPER": "HOLD", "MID": "HOLD",
                 "FLAT": "WEAK BUY"}
    for t in LABEL_CLOSES:
        assert live[t].recommendation.startswith(want_live[t] + " " + t), live[t].recommendation
        assert mart[t].recommendation.startswith(want_mart[t] + " " + t), mart[t].recommendation
    assert mart["FLAT"].buy_signal == "WEAK_BUY" and mart["FLAT"].sell_signal == "WEAK_SELL"
    assert live["NEAR"].notes == ("Analysis based on 30-day exploration window. Buy threshold: 5.0%, "
                                  "Sell threshold: 5.0%. Current price relative to min: 0.40%, to max: -8.73%.")
    pos = {r.ticker: r for r in sizing.position_sizing(signals.recommendations(b)).collect()}
    assert pos["NEAR"].confidence_score == pytest.approx(0.28)
    assert pos["UPPER"].confidence_score == pytest.approx(2.8)
    assert pos["UPPER"].allocation_pct == pytest.approx(50.0)
    assert pos["NEAR"].allocation_pct == pytest.approx(10.0)  # 5 before the floor
    assert pos["UPPER"].example_shares == 5.0 and pos["NEAR"].example_shares == 1.0
    for t in ("LOW", "HIGH", "MID", "FLAT"):
        assert pos[t].confidence_score == 0 and pos[t].allocation_pct == 0 and pos[t].example_shares == 0


def test_sizing_floor_cap_and_rounding(spark):
    rows = [("A", "WEAK SELL A (0.5% below exploration max)", 96.0, 90.0, 100.0),
            ("B", "WEAK SELL B (0.5% below exploration max)", 96.0, 90.0, 100.0),
            ("C", "WEAK SELL C (0.5% below exploration max)", 96.0, 90.0, 100.0),
            ("Z", "HOLD BUYZ", 200.0, 150.0, 250.0)]
    recs = spark.createDataFrame(rows, "ticker string, recommendation string, close double, "
                                       "exploration_min double, exploration_max double")
    for c in ("price_vs_min", "price_vs_max", "buy_strong", "buy_medium", "buy_weak", "sell_strong",
              "sell_medium", "sell_weak"):
        recs = recs.withColumn(c, F.lit(0.0))
    recs = recs.withColumn("date", F.lit(D(2024, 6, 28)))
    pos = sizing.position_sizing(recs)
    got = {r.ticker: r for r in pos.collect()}
    assert got["Z"].confidence_score == 0  # 'HOLD BUYZ' is a hold, not a buy
    assert [got[t].allocation_pct for t in "ABC"] == [50.0, 50.0, 50.0]
    tot = sizing.total_allocation(pos, total_cap=100).first()
    assert tot.positions == 3 and tot.total_pct == 150.0 and tot.capped_total_pct == 100.0
    capped = {r.ticker: r.allocation_pct for r in sizing.capped_positions(pos, 100).collect()}
    assert capped["A"] == pytest.approx(100 / 3)
    # 500 at a close of 200 is 2.5 shares, rounded half to even.
    half = spark.createDataFrame([(2.5,)], "x double").select(F.rint("x").alias("r")).first().r
    assert half == 2.0


def test_backtest_worked_example(spark):
    dates = weekdays(D(2024, 1, 1), 6)
    b = make_bars(spark, {"EX": list(zip(dates, [10.0, 11.0, 9.0, 12.0, 8.0, 13.0]))})
    g = backtest.grid_backtest(b, windows=(2,), buys=(1.0,), sells=(1.0,), horizon=1, min_bars=0).first()
    assert (g.buy_count, g.sell_count) == (2, 2)
    assert g.buy_frequency == pytest.approx(50) and g.sell_frequency == pytest.approx(50)
    assert g.buy_accuracy == pytest.approx(100) and g.sell_accuracy == pytest.approx(50)
    assert g.avg_buy_return_1d == pytest.approx(47.916667, abs=1e-6)
    assert g.avg_sell_return_1d == pytest.approx(-33.333333, abs=1e-6)
    assert g.buy_performance == pytest.approx(707.106781, abs=1e-6)
    assert g.sell_performance == pytest.approx(353.553391, abs=1e-6)
    assert g.overall_performance == pytest.approx(530.330086, abs=1e-6)


def test_backtest_minimum_history(spark):
    dates = weekdays(D(2020, 1, 1), 180)
    closes = [100 + (i % 7) - (i % 5) for i in range(180)]
    b = make_bars(spark, {"S179": list(zip(dates[:179], closes[:179])), "S180": list(zip(dates, closes))})
    g = backtest.grid_backtest(b)
    assert g.filter("ticker = 'S179'").count() == 0
    assert g.filter("ticker = 'S180'").count() == 150
    w180 = g.filter("ticker = 'S180' AND window_size = 180").collect()
    assert len(w180) == 25
    for r in w180:
        assert r.buy_count == 0 and r.sell_count == 0 and r.buy_frequency == 0 and r.sell_frequency == 0
        assert r.buy_accuracy is None and r.overall_performance is None


def test_rising_series_has_no_best_row(spark):
    dates = weekdays(D(2020, 1, 1), 200)
    b = make_bars(spark, {"UP": [(d, 100 * 1.02 ** i) for i, d in enumerate(dates)]})
    g = backtest.grid_backtest(b)
    assert g.filter("buy_count > 0").count() == 0
    assert g.filter("overall_performance IS NOT NULL").count() == 0
    assert backtest.best_parameters(g).count() == 0


def grid_rows(spark, rows):
    return spark.createDataFrame(
        [("T", w, b, s, sc) for w, b, s, sc in rows],
        "ticker string, window_size int, buy_threshold double, sell_threshold double, overall_performance double")


RETUNE_ROWS = [(14, 0.1, 0.1, 90.0), (14, 1.0, 1.0, 100.0), (30, 0.1, 0.1, 100.0), (30, 0.5, 0.5, 119.0),
               (60, 0.5, 0.5, 125.0)]


def test_retuning_worked_example(spark):
    g = grid_rows(spark, RETUNE_ROWS)
    empty_w = spark.createDataFrame([], SCHEMAS["window_params"])
    empty_t = spark.createDataFrame([], SCHEMAS["threshold_params"])
    wc = params.tune_windows(g, empty_w).collect()
    assert len(wc) == 1 and (wc[0].old_window, wc[0].new_window) == (30, 60)
    assert wc[0].improvement_pct == pytest.approx(25.0)
    assert wc[0].reason == "Automated change: 60-day window outperformed 30-day window by 25.0%"
    tc = params.tune_thresholds(g, empty_t).collect()
    assert len(tc) == 1 and (tc[0].new_buy_threshold, tc[0].new_sell_threshold) == (0.5, 0.5)
    assert tc[0].reason == "Automated change: 0.5%/0.5% thresholds outperformed 5.0%/5.0% by 25.0%"
    near = params.nearest_threshold_score(g, empty_t).first()
    assert (near.matched_window, near.matched_buy, near.matched_sell, near.current_score) == (14, 1.0, 1.0, 100.0)
    off = spark.createDataFrame([("T", 45, dt.datetime(2024, 6, 1), None, None)], SCHEMAS["window_params"])
    assert params.tune_windows(g, off).count() == 0
    assert params.current_window_score(g, off).count() == 0


def test_zero_current_score_is_infinite_improvement(spark):
    g = grid_rows(spark, [(14, 0.1, 0.1, 0.0), (30, 0.1, 0.1, 0.0), (60, 0.1, 0.1, 50.0)])
    wc = params.tune_windows(g, None).first()
    assert math.isinf(wc.improvement_pct) and wc.reason.endswith("by inf%")


def test_monthly_refresh(spark):
    rows = [("A", 30, dt.datetime(2024, 6, 1), "x", 1.0), ("B", 60, dt.datetime(2024, 5, 31, 23, 59, 59, 999999),
                                                           None, None),
            ("C", 90, dt.datetime(2024, 7, 2), None, 3.0)]
    w = spark.createDataFrame(rows, SCHEMAS["window_params"])
    out = {r.ticker: r for r in params.refresh_windows(w, "2024-06-29 09:00:00").collect()}
    assert set(out) == {"B", "C"}
    assert out["B"].window_size == 14 and out["B"].performance_score is None
    assert out["B"].change_reason == "Monthly update for June 2024"
    t = spark.createDataFrame([("A", 0.5, 20.0, dt.datetime(2024, 1, 1), None, None),
                               ("B", 5.0, 5.0, dt.datetime(2023, 6, 10), None, None)], SCHEMAS["threshold_params"])
    first = {r.ticker: r for r in params.refresh_thresholds(t, "2024-06-29 09:00:00", seed=7).collect()}
    again = {r.ticker: r for r in params.refresh_thresholds(t, "2024-06-29 09:00:00", seed=7).collect()}
    for k in first:
        assert first[k].buy_threshold == again[k].buy_threshold
    assert 0.5 <= first["A"].buy_threshold <= 1.0 and 19.5 <= first["A"].sell_threshold <= 20.0
    assert 4.5 <= first["B"].buy_threshold <= 5.5


def test_missing_close_column_is_rejected(spark):
    raw = spark.createDataFrame([("A", D(2024, 1, 1), 1.0)], "ticker string, date date, open double")
    with pytest.raises(ValueError, match="close"):
        bar_ops.clean_bars(raw)


def test_range_without_the_latest_day(spark):
    b = make_bars(spark, {"LOW": list(zip(LABEL_DATES, (110.0, 105.0, 100.0)))})
    r = signals.recommendations(b, include_latest=False).first()
    # the range is 105..110, so a close of 100 is more than 0.5% below its minimum
    assert (r.exploration_min, r.exploration_max) == (105.0, 110.0)
    assert r.recommendation == "STRONG BUY LOW (0.5% below exploration min)"


def test_custom_profile_reaches_watch(spark):
    from barsignals.functions.labels import TargetProfile

    # bands narrow enough that a close 0.05% above the minimum is only "approaching"
    tight = TargetProfile(0.99, 0.999, 0.9995, 1.01, 1.001, 1.0005, "(x)", "(y)", False)
    b = make_bars(spark, {"W": list(zip(LABEL_DATES, (100.0, 120.0, 100.05)))})
    assert signals.recommendations(b, profile=tight).first().recommendation == "WATCH W - APPROACHING BUY POINT"


def test_latest_valid_date_search_widens_past_bad_rows(spark):
    rows = [("A", D(2024, 5, 1), 10.0, dt.datetime(2024, 5, 2), 1),
            ("A", D(2024, 6, 27), float("nan"), dt.datetime(2024, 6, 28), 2),
            ("B", D(2024, 6, 28), -1.0, dt.datetime(2024, 6, 29), 3)]
    raw = spark.createDataFrame(rows, "ticker string, date date, close double, created_at timestamp_ntz, id long")
    assert bar_ops.latest_valid_date(raw) == D(2024, 5, 1)
    for near in (D(1999, 1, 4), D(2030, 1, 4)):
        assert bar_ops.latest_valid_date(raw, near) == D(2024, 5, 1)
    assert bar_ops.latest_valid_date(raw, near=D(2024, 6, 28)) == D(2024, 5, 1)
    empty = raw.filter("close > 100")
    assert bar_ops.latest_valid_date(empty, near=D(2024, 6, 28)) is None


def test_provider_style_columns_are_normalized_and_cleaned(spark):
    from barsignals.sources.tables import BAR_SCHEMA, conform

    rows = [("A", D(2024, 1, 2), 10.0, 0.0), ("A", D(2024, 1, 2), 11.0, 0.0),
            ("A", D(2024, 1, 3), float("nan"), 2.0), ("B", D(2024, 1, 2), 5.0, 0.5)]
    raw = spark.createDataFrame(rows, "Ticker string, Date date, Close double, `Stock Splits` double")
    typed = conform(raw, BAR_SCHEMA, ("ticker", "date", "close"))
    assert typed.columns == [n for n, _ in [(f.name, f) for f in BAR_SCHEMA.fields]]
    clean = {(r.ticker, r.date): r for r in bar_ops.clean_bars(typed).collect()}
    assert set(clean) == {("A", D(2024, 1, 2)), ("B", D(2024, 1, 2))}
    assert clean[("B", D(2024, 1, 2))].stock_splits == 0.5

"""Checks of queries that have no plain SQL statement: brute force, exact ranks and step-by-step walks."""

import datetime as dt
import math
import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barsignals.operators import backtest, history
from barsignals.plans import feed, inputs, weekly
from compare import duck


def test_walk_forward_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    bars = inputs.clean(spark, folder)
    got = {(r.ticker, r.year): r for r in history.walk_forward_tuning(bars).collect()}
    assert got
    # Training by brute force: every (ticker, year) prefix becomes its own ticker and is backtested whole.
    # every bar belongs to the training prefix of each later year
    prefixes = bars.filter(F.year("date") < 2024).select(
        "date", "close", "ticker",
        F.explode(F.sequence(F.greatest(F.year("date") + 1, F.lit(2000)), F.lit(2024))).alias("year"),
    ).select(F.concat_ws("|", "ticker", F.col("year").cast("string")).alias("ticker"), "date", "close")
    best = {r.ticker: r for r in backtest.best_parameters(backtest.grid_backtest(prefixes)).collect()}
    pdf = bars.select("ticker", "date", "close").toPandas().sort_values(["ticker", "date"])
    has_year = {(t, d.year) for t, d in zip(pdf.ticker, pdf.date)}
    want_keys = {(k.split("|")[0], int(k.split("|")[1])) for k in best} & has_year
    assert set(got) == want_keys
    for (t, y), r in got.items():
        b = best[f"{t}|{y}"]
        assert (r.window_size, r.buy_threshold, r.sell_threshold) == (b.window_size, b.buy_threshold, b.sell_threshold)
        assert math.isclose(r.train_score, b.overall_performance, rel_tol=1e-9)
        # Test score on the year's bars, with forward returns from the whole history.
        g = pdf[pdf.ticker == t]
        closes, dates = g.close.to_numpy(), list(g.date)
        w, n = r.window_size, len(closes)
        days = bn = sn = bh = sh = 0
        for i in range(w, n):
            if dates[i].year != y:
                continue
            days += 1
            prev = closes[i - w:i]
            ret = (closes[i + 14] / closes[i] - 1) * 100 if i + 14 < n else None
            if closes[i] <= prev.min() * (1 + r.buy_threshold / 100):
                bn += 1
                bh += ret is not None and ret > 0
            if closes[i] >= prev.max() * (1 - r.sell_threshold / 100):
                sn += 1
                sh += ret is not None and ret < 0
        if bn == 0 or sn == 0:
            assert r.test_score is None
        else:
            score = (bh / bn * 100 * math.sqrt(bn / days * 100) + sh / sn * 100 * math.sqrt(sn / days * 100)) / 2
            assert math.isclose(r.test_score, score, rel_tol=1e-9), (t, y, r.test_score, score)


def test_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    q = weekly.signal_return_quantiles(spark, folder).toPandas()
    pdf = inputs.clean(spark, folder).select("ticker", "date", "close").toPandas().sort_values(["ticker", "date"])
    checked = 0
    for t, g in pdf.groupby("ticker"):
        c = g.close.to_numpy()
        n = len(c)
        if n < 180:
            assert (q.ticker == t).sum() == 0
            continue
        fwd = np.full(n, np.nan)
        fwd[:-14] = (c[14:] / c[:-14] - 1) * 100
        for w in (14, 30, 60, 90, 120, 180):
            lo = np.array([c[i - w:i].min() if i >= w else np.nan for i in range(n)])
            hi = np.array([c[i - w:i].max() if i >= w else np.nan for i in range(n)])
            for side, th_list in (("buy", (0.1, 0.25, 0.5, 0.75, 1.0)), ("sell", (0.1, 0.25, 0.5, 0.75, 1.0))):
                for th in th_list:
                    with np.errstate(invalid="ignore"):
                        sig = c <= lo * (1 + th / 100) if side == "buy" else c >= hi * (1 - th / 100)
                    vals = np.sort(fwd[sig & ~np.isnan(fwd)])
                    col = "buy_threshold" if side == "buy" else "sell_threshold"
                    rows = q[(q.ticker == t) & (q.window_size == w) & (q.side == side) & (q[col] == th)]
                    if len(vals) == 0:
                        assert len(rows) == 0
                        continue
                    assert len(rows) == 5 and (rows.n == len(vals)).all()
                    r = rows.iloc[0]
                    for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
                        ranks = np.nonzero(vals == v)[0] + 1
                        target = math.ceil(p * len(vals))
                        assert ranks.size and min(abs(ranks - target)) <= max(1, 0.01 * len(vals))
                    checked += 1
    assert checked > 0


def test_feed_coverage_close_to_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.date: r for r in feed.feed_coverage_daily(spark, folder).collect()}
    exact = duck(folder, "SELECT date, count(DISTINCT ticker) AS t, count(*) AS n FROM landed_bars GROUP BY date")
    assert len(got) == len(exact)
    for d, t, n in exact.itertuples(index=False):
        r = got[pd.Timestamp(d).date()]
        assert r.rows == n and abs(r.tickers - t) <= 0.05 * t


def test_horizon_14_equals_grid(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    grid = weekly.grid_backtest(spark, folder)
    h = weekly.horizon_grid_backtest(spark, folder).filter("horizon = 14").drop("horizon")
    key = ["ticker", "window_size", "buy_threshold", "sell_threshold"]
    a = {tuple(r[k] for k in key): r for r in grid.collect()}
    b = {tuple(r[k] for k in key): r for r in h.collect()}
    assert set(a) == set(b)
    for k, r in a.items():
        assert r.buy_count == b[k].buy_count and r.overall_performance == b[k].overall_performance


def test_plans_stay_in_the_jvm(spark, data_root):
    from barsignals.plans import daily, history as hp

    folder = os.path.join(data_root, "sf0.001")
    plans = [daily.recommendations, daily.metrics_mart, daily.position_sizing, weekly.grid_backtest,
             weekly.strategy_comparison, weekly.breakout_ledger, hp.recommendation_backfill,
             hp.walk_forward_tuning, weekly.signal_return_quantiles]
    for plan in plans:
        text = plan(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in text, (plan.__name__, node)


def test_labels_read_only_the_recent_tail(spark, data_root):
    from barsignals.plans import daily

    folder = os.path.join(data_root, "sf0.001")
    text = daily.recommendations(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date," in text
    assert dt.date(2024, 1, 1).isoformat()[:4] in text


def test_history_views_with_many_windows_and_a_very_long_one(spark):
    rng = random.Random(8)
    rows, sizes = [], {f"T{i}": n for i, n in enumerate([1, 2, 3, 5, 8, 13, 31, 32, 33, 64, 100, 3650])}
    for ticker in sizes:
        day = dt.date(2015, 1, 1)
        for _ in range(300):
            day += dt.timedelta(days=rng.choice([1, 1, 1, 3, 9]))
            rows.append((ticker, day, round(rng.uniform(5, 9), 2)))
    bars = spark.createDataFrame(rows, "ticker string, date date, close double")
    windows = spark.createDataFrame([(t, n) for t, n in sizes.items()], "ticker string, window_size int")
    closes = {}
    for ticker, day, close in rows:
        closes.setdefault(ticker, []).append((day, close))
    found = {(r.ticker, r.date): (r.exploration_min, r.exploration_max) for r in history.recommendation_backfill(bars, windows).collect()}
    assert len(found) == len(rows)
    for ticker, own in closes.items():
        for day, _ in own:
            inside = [c for d, c in own if 0 <= (day - d).days < sizes[ticker]]
            assert found[ticker, day] == (min(inside), max(inside))
    thresholds = spark.createDataFrame([(t, 5.0, 5.0) for t in sizes], "ticker string, buy_threshold double, sell_threshold double")
    logged = {(r.ticker, r.date): (r.channel_min, r.channel_max) for r in history.band_signal_log(bars, windows, thresholds).collect()}
    assert len({t for t, _ in logged}) == len(sizes) - 1
    for (ticker, day), channel in logged.items():
        before = [c for d, c in closes[ticker] if d < day][-sizes[ticker]:]
        assert len(before) == sizes[ticker] and channel == (min(before), max(before))

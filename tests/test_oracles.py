"""Every query with a DuckDB statement of its result, compared row by row with the Spark plan."""

import os

import pytest

from barsignals.operators import backtest, params
from barsignals.plans import feed, weekly
from barsignals.sources import bars
from compare import assert_same


def _more_cases():
    from barsignals.operators import history
    from barsignals.plans import history as history_plans

    return [
        ("recommendation_backfill", history_plans.recommendation_backfill, history.RECOMMENDATION_BACKFILL_SQL,
         ["ticker", "date"]),
        ("market_breadth", history_plans.market_breadth, history.MARKET_BREADTH_SQL, ["date"]),
        ("band_signal_log", history_plans.band_signal_log, history.BAND_SIGNAL_LOG_SQL, ["ticker", "date", "side"]),
        ("label_transitions", history_plans.label_transitions, history.LABEL_TRANSITIONS_SQL, ["ticker", "date"]),
        ("horizon_grid_backtest", weekly.horizon_grid_backtest, backtest.HORIZON_GRID_BACKTEST_SQL,
         ["ticker", "window_size", "buy_threshold", "sell_threshold", "horizon"]),
        ("signal_return_profile", weekly.signal_return_profile, backtest.SIGNAL_RETURN_PROFILE_SQL,
         ["ticker", "window_size", "buy_threshold", "sell_threshold", "side", "horizon"]),
        ("current_window_score", weekly.current_window_score, params.CURRENT_WINDOW_SCORE_SQL, ["ticker"]),
        ("nearest_threshold_score", weekly.nearest_threshold_score, params.NEAREST_THRESHOLD_SCORE_SQL, ["ticker"]),
        ("tune_windows", weekly.tune_windows, params.TUNE_WINDOWS_SQL, ["ticker"]),
        ("tune_thresholds", weekly.tune_thresholds, params.TUNE_THRESHOLDS_SQL, ["ticker"]),
    ]


MORE = _more_cases()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,plan,sql,keys", MORE, ids=[c[0] for c in MORE])
def test_more_match_duckdb(spark, data_root, folder, name, plan, sql, keys):
    path = os.path.join(data_root, folder)
    assert_same(plan(spark, path), sql, path, keys)

"""Defaults shared by the operators. Every one of them is also a keyword argument."""

import datetime as _dt

# Run clock used by the jobs when no `now` is given: the morning after the last trading day.
DEFAULT_NOW = _dt.datetime(2024, 6, 29, 9, 0, 0)

# Parameters used for a ticker without a stored row.
DEFAULT_WINDOW = 30
DEFAULT_BUY_THRESHOLD = 5.0
DEFAULT_SELL_THRESHOLD = 5.0

# Backtest grid: channel windows (bars) and band thresholds (percent).
GRID_WINDOWS = (14, 30, 60, 90, 120, 180)
GRID_BUY_THRESHOLDS = (0.1, 0.25, 0.5, 0.75, 1.0)
GRID_SELL_THRESHOLDS = (0.1, 0.25, 0.5, 0.75, 1.0)
FORWARD_HORIZONS = (1, 3, 5, 10, 14)
SCORE_HORIZON = 14
BACKTEST_MIN_BARS = 180

# Strategy comparison: breakout channel windows, capital and the two-week deposit plan.
BREAKOUT_WINDOWS = (5, 8, 10, 15, 20)
INITIAL_CAPITAL = 10000.0
DEPOSIT_AMOUNT = 500.0
DEPOSIT_EVERY_DAYS = 14
COMPARISON_MIN_BARS = 30

# Bars in one partition of a long table, where an analysis reads whole price histories.
BARS_PER_PARTITION = 200_000

# More trading days than any ticker has (about 80 years). One with more stored rows was loaded over and over.
MOST_TRADING_DAYS = 20_000

# Retuning: minimum improvement (percent) before a stored parameter is replaced.
WINDOW_MIN_IMPROVEMENT = 20.0
THRESHOLD_MIN_IMPROVEMENT = 15.0

# Monthly refresh: window rotation list (indexed by month number mod 6) and threshold bounds.
MONTHLY_WINDOWS = (14, 30, 60, 90, 120, 180)
THRESHOLD_FLOOR = 0.5
THRESHOLD_CEILING = 20.0
THRESHOLD_MAX_NUDGE = 0.5

# Position sizing: top allocation, floor for any positive confidence, example budget.
MAX_ALLOCATION_PCT = 50.0
MIN_ALLOCATION_PCT = 10.0
EXAMPLE_BUDGET = 1000.0

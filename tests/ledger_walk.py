"""Step-by-step simulation of both strategy ledgers, bar by bar, for testing the closed form."""

from __future__ import annotations

import math


def walk(dates, closes, windows=(5, 8, 10, 15, 20), initial=10000.0, amount=500.0, every=14):
    """Per window: (final value, max drawdown, trades, per-bar rows) of breakout trading, plus the
    baseline's (final value, max drawdown, trades, paid). Bars must be sorted by date."""
    first = dates[0]
    p = [math.floor((d - first).days / every) for d in dates]
    dep = [0.0] + [amount * (p[i] - p[i - 1]) for i in range(1, len(p))]
    paid = initial + amount * max(p)
    out = {}
    for w in windows:
        cash, shares, peak, mdd, trades, rows = initial, 0.0, None, 0.0, 0, []
        for i, c in enumerate(closes):
            cash += dep[i]
            sig = None
            if i >= w:
                prev = closes[i - w:i]
                if c < min(prev):
                    sig = "buy"
                elif c > max(prev):
                    sig = "sell"
            trade = None
            if sig == "buy" and cash > 0:
                shares += cash / c
                cash = 0.0
                trade = "buy"
            elif sig == "sell" and shares > 0:
                cash += shares * c
                shares = 0.0
                trade = "sell"
            trades += trade is not None
            value = cash + shares * c
            peak = value if peak is None else max(peak, value)
            mdd = min(mdd, (value / peak - 1) * 100)
            rows.append((dates[i], sig, trade, dep[i], cash, shares, value, (value / peak - 1) * 100))
        out[w] = (value, mdd, trades, rows)
    shares, peak, mdd = 0.0, None, 0.0
    for i, c in enumerate(closes):
        shares += (initial if i == 0 else dep[i]) / c
        value = shares * c
        peak = value if peak is None else max(peak, value)
        mdd = min(mdd, (value / peak - 1) * 100)
    return out, (value, mdd, max(p) + 1, paid)

"""Best scores on shifted returns against scoring every combination and shift one by one, on made-up prices."""

import datetime as dt
import math
import random

import pytest

from barsignals.operators.confidence import retuning_confidence

WINDOWS, BUYS, SELLS, HORIZON = (3, 8), (0.5, 2.0), (0.5, 1.0), 2


def best_score(closes, shift):
    bars = range(max(WINDOWS), len(closes) - HORIZON)
    gains = [closes[t + HORIZON] / closes[t] - 1 for t in bars]
    gains = gains[shift:] + gains[:shift]
    best = 0.0
    for w in WINDOWS:
        for b in BUYS:
            for s in SELLS:
                bought = [g for t, g in zip(bars, gains) if closes[t] <= min(closes[t - w:t]) * (1 + b / 100)]
                sold = [g for t, g in zip(bars, gains) if closes[t] >= max(closes[t - w:t]) * (1 - s / 100)]
                if bought and sold:
                    side = lambda hits, n: hits / n * 100 * math.sqrt(n / len(gains) * 100)
                    best = max(best, (side(sum(g > 0 for g in bought), len(bought)) + side(sum(g < 0 for g in sold), len(sold))) / 2)
    return best


def test_equals_every_shift_scored_alone(spark):
    rng = random.Random(8)
    prices = {"RANDOM": [100.0], "SHORT": [1.0 + i for i in range(11)], "ONE": [1.0] * 11, "TWO": [5.0, 4.0] * 6, "RISING": [1.0 + i for i in range(40)]}
    for _ in range(90):
        prices["RANDOM"].append(round(prices["RANDOM"][-1] * rng.uniform(0.97, 1.03), 2))
    # Repeats every ten days, so many shifts reach exactly the same score.
    prices["WAVE"] = [100 - 3 * min(i % 10, 10 - i % 10) for i in range(85)]
    rows = [(ticker, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(c)) for ticker, closes in prices.items() for i, c in enumerate(closes)]
    rng.shuffle(rows)
    bars = spark.createDataFrame(rows, "ticker string, date date, close double")
    found = {r.ticker: r for r in retuning_confidence(bars, WINDOWS, BUYS, SELLS, HORIZON).collect()}
    assert set(found) == {"RANDOM", "TWO", "RISING", "WAVE"}
    for ticker, r in found.items():
        m = len(prices[ticker]) - max(WINDOWS) - HORIZON
        scores = [best_score(prices[ticker], shift) for shift in range(m)]
        assert r.bars == m and r.best_score == pytest.approx(scores[0])
        assert r.chance_score == pytest.approx(sum(scores[1:]) / (m - 1))
        assert r.p_value == pytest.approx(sum(s >= scores[0] - 1e-9 for s in scores[1:]) / (m - 1))
    assert found["RANDOM"].p_value > 0.05
    assert retuning_confidence(bars.limit(0)).isEmpty()

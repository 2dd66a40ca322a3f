"""Band targets, the nine-way recommendation label and the side signals.

Two profiles exist. `live` is the daily labelling rule set; `mart` is its SQL
mart variant with tighter medium and weak bands and slightly different texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TargetProfile:
    """Multipliers of the range min (buy side) and max (sell side) that define the bands."""

    buy_strong: float
    buy_medium: float
    buy_weak: float
    sell_strong: float
    sell_medium: float
    sell_weak: float
    strong_buy_text: str
    strong_sell_text: str
    range_inclusive: bool


# Live rule set: strong bands 0.5% beyond the range, medium at it, weak buy 0.5% above the min,
# weak sell 5% below the max.
LIVE = TargetProfile(0.995, 1.0, 1.005, 1.005, 1.0, 0.95,
                     "(0.5% below exploration min)", "(0.5% above exploration max)", False)
# Mart rule set: medium and weak bands a quarter point either side of the range edges.
MART = TargetProfile(0.995, 0.9975, 1.0025, 1.005, 1.0025, 0.9975,
                     "(>0.5% below exploration min)", "(>0.5% above exploration max)", True)

PROFILES = {"live": LIVE, "mart": MART}


def target_columns(lo: Column, hi: Column, profile: TargetProfile) -> list[Column]:
    """The six target prices, named buy_strong ... sell_weak."""
    return [
        (lo * F.lit(profile.buy_strong)).alias("buy_strong") if profile.buy_strong != 1.0 else lo.alias("buy_strong"),
        (lo * F.lit(profile.buy_medium)).alias("buy_medium") if profile.buy_medium != 1.0 else lo.alias("buy_medium"),
        (lo * F.lit(profile.buy_weak)).alias("buy_weak") if profile.buy_weak != 1.0 else lo.alias("buy_weak"),
        (hi * F.lit(profile.sell_strong)).alias("sell_strong") if profile.sell_strong != 1.0 else hi.alias("sell_strong"),
        (hi * F.lit(profile.sell_medium)).alias("sell_medium") if profile.sell_medium != 1.0 else hi.alias("sell_medium"),
        (hi * F.lit(profile.sell_weak)).alias("sell_weak") if profile.sell_weak != 1.0 else hi.alias("sell_weak"),
    ]


def recommendation_label(profile: TargetProfile, ticker="ticker", close="close") -> Column:
    """First matching rule wins; the text embeds the ticker. Expects the target columns present."""
    t = F.col(ticker)
    c = F.col(close)

    def txt(prefix, suffix):
        return F.concat(F.lit(prefix), t, F.lit(suffix))

    return (
        F.when(c < F.col("buy_strong"), txt("STRONG BUY ", " " + profile.strong_buy_text))
        .when(c <= F.col("buy_medium"), txt("MEDIUM BUY ", " (At exploration min)"))
        .when(c <= F.col("buy_weak"), txt("WEAK BUY ", " (0.5% above exploration min)"))
        .when(c > F.col("sell_strong"), txt("STRONG SELL ", " " + profile.strong_sell_text))
        .when(c >= F.col("sell_medium"), txt("MEDIUM SELL ", " (At exploration max)"))
        .when(c >= F.col("sell_weak"), txt("WEAK SELL ", " (0.5% below exploration max)"))
        .when(F.abs(F.col("price_vs_min")) < 0.1, txt("WATCH ", " - APPROACHING BUY POINT"))
        .when(F.abs(F.col("price_vs_max")) < 0.1, txt("WATCH ", " - APPROACHING SELL POINT"))
        .otherwise(txt("HOLD ", ""))
    )


def buy_signal(close="close") -> Column:
    c = F.col(close)
    return (
        F.when(c < F.col("buy_strong"), F.lit("STRONG_BUY"))
        .when(c <= F.col("buy_medium"), F.lit("MEDIUM_BUY"))
        .when(c <= F.col("buy_weak"), F.lit("WEAK_BUY"))
    )


def sell_signal(close="close") -> Column:
    c = F.col(close)
    return (
        F.when(c > F.col("sell_strong"), F.lit("STRONG_SELL"))
        .when(c >= F.col("sell_medium"), F.lit("MEDIUM_SELL"))
        .when(c >= F.col("sell_weak"), F.lit("WEAK_SELL"))
    )


def label_strength(label="recommendation") -> Column:
    """Leading word of a label: STRONG, MEDIUM, WEAK, WATCH or HOLD (anything else reads as HOLD)."""
    first = F.split(F.col(label), " ").getItem(0)
    return F.when(first.isin("STRONG", "MEDIUM", "WEAK", "WATCH"), first).otherwise(F.lit("HOLD"))


def label_side(label="recommendation") -> Column:
    """BUY or SELL from the word after the strength (STRONG BUY ...), WATCH, or HOLD."""
    words = F.split(F.col(label), " ")
    first = words.getItem(0)
    second = words.getItem(1)
    return (
        F.when(first.isin("STRONG", "MEDIUM", "WEAK") & second.isin("BUY", "SELL"), second)
        .when(first == "WATCH", F.lit("WATCH"))
        .otherwise(F.lit("HOLD"))
    )

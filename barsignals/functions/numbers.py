"""Number rounding and text formatting that agree with IEEE doubles exactly.

Spark's `format_string('%.2f')` and `round` round the shortest decimal form of a
double half-up, so 2.675 (stored as 2.67499999...) prints as 2.68. The helpers
here round the exact binary value instead, half to even on true ties, which is
what a correctly rounded formatter prints. They stay plain column arithmetic, so
they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: Veltkamp's constant that splits a double into two 26-bit halves.
_SPLITTER = 134217729.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _product_error(x: Column, m: float):
    """Return (p, e) with p = fl(x * m) and p + e == x * m exactly (Dekker), for a small integer m."""
    c = F.lit(_SPLITTER) * x
    hi = c - (c - x)
    lo = x - hi
    p = x * F.lit(float(m))
    e = (hi * F.lit(float(m)) - p) + lo * F.lit(float(m))
    return p, e


def scaled_round_even(x, places: int = 2) -> Column:
    """Integer nearest to x * 10**places in exact arithmetic, ties to even (as a double)."""
    x = _col(x)
    p, e = _product_error(x, 10 ** places)
    k = F.rint(p)
    d = p - k
    return (
        F.when((d == 0.5) & (e > 0), k + 1)
        .when((d == -0.5) & (e < 0), k - 1)
        .otherwise(k)
    )


def round_even(x, places: int = 2) -> Column:
    """x correctly rounded to `places` decimals, ties to even; NULL stays NULL."""
    return scaled_round_even(x, places) / F.lit(float(10 ** places))


def fixed(x, places: int = 2) -> Column:
    """Text of x with exactly `places` decimals, correctly rounded (as Python's '%.2f' prints it).

    Negative values keep their sign even when they round to zero ('-0.00'); infinities print as
    'inf' / '-inf' and NaN as 'nan'.
    """
    x = _col(x)
    k = scaled_round_even(F.abs(x), places).cast("decimal(38,0)")
    scale = 10 ** places
    whole = F.floor(k / F.lit(scale)).cast("string")
    frac = F.lpad((k % F.lit(scale)).cast("string"), places, "0")
    body = F.concat(whole, F.lit("."), frac) if places > 0 else whole
    sign = F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(F.concat(sign, body))
    )


def shortest(x) -> Column:
    """Shortest decimal text that reads back as the same double (5.0, 0.25, 4.667305885988091).

    Values from 1e-3 up to 1e7 print in plain positional form, identical to Python's repr (the
    range of every threshold and percentage here); outside it Spark writes E-notation.
    """
    x = _col(x)
    return (
        F.when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(F.isnan(x), F.lit("nan"))
        .otherwise(x.cast("string"))
    )


def pct_change(new, base) -> Column:
    """(new / base - 1) * 100, NULL when base is NULL or zero."""
    return (F.try_divide(_col(new), _col(base)) - F.lit(1.0)) * F.lit(100.0)

"""Rounding, safe ratios and log-probability masses as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LN_2PI = math.log(2.0 * math.pi)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c, digits: int) -> Column:
    """Round half to even on the binary value, as NumPy and pandas do.

    ``rint(x * 10^d) / 10^d`` matches ``numpy.round``; ``F.round`` rounds half up and
    ``bround`` rounds the decimal expansion, and both disagree on many quotients.
    """
    scale = float(10 ** digits)
    x = col_(c).cast("double")
    return F.rint(x) if digits == 0 else F.rint(x * F.lit(scale)) / F.lit(scale)


def ratio(num, den) -> Column:
    """num / den as a double; null for a null input or a zero denominator."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def medal_rate(medals, game) -> Column:
    """Medals out over medals in, (M + 3G) / 3G, rounded to 3 decimals."""
    m, g = col_(medals).cast("double"), col_(game).cast("double")
    return round_even(ratio(m + F.lit(3.0) * g, F.lit(3.0) * g), 3)


def games_per(game, count, digits: int = 1) -> Column:
    """Games per bonus (``game / count``), rounded; null when the count is 0."""
    return round_even(ratio(game, count), digits)


def log_factorial(k) -> Column:
    """ln(k!) for integer k >= 0.

    Exact through ``factorial`` up to 20 (its limit); above that Stirling's series
    through the k^-5 term, whose error is far below double rounding for k > 20.
    """
    k = col_(k)
    x = k.cast("double")
    stirling = (x * F.log(x) - x + F.lit(0.5) * (F.lit(LN_2PI) + F.log(x))
                + F.lit(1.0) / (F.lit(12.0) * x)
                - F.lit(1.0) / (F.lit(360.0) * F.pow(x, 3))
                + F.lit(1.0) / (F.lit(1260.0) * F.pow(x, 5)))
    return F.when(k <= 20, F.log(F.factorial(F.greatest(k, F.lit(0)).cast("int")).cast("double"))) \
        .otherwise(stirling)


def log_poisson(k, mean, log_k_factorial=None) -> Column:
    """ln Pois(k; mean); -inf for a negative or fractional count, null for null input.

    Pass ``log_k_factorial`` (a column holding ln k!) when the same k is scored against
    several means, so the factorial term is computed once per row.
    """
    k, m = col_(k), col_(mean).cast("double")
    kd = k.cast("double")
    valid = (kd >= 0) & (F.floor(kd) == kd)
    lf = col_(log_k_factorial) if log_k_factorial is not None else log_factorial(kd.cast("long"))
    base = F.when(kd == 0, -m).otherwise(kd * F.log(m) - m - lf)
    return F.when(k.isNull() | m.isNull(), F.lit(None).cast("double")) \
        .when(~valid, F.lit(float("-inf"))).otherwise(base)


def normal_quantile(p: float) -> float:
    """Standard normal quantile, by bisection on the erfc-based distribution function."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie in (0, 1)")
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if 0.5 * math.erfc(-mid / math.sqrt(2.0)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0

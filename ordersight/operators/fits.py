"""Models of repeat purchase fitted by maximum likelihood.

People are reduced by Spark to counts: per number of days, or per segment size and number of
repeaters. The calendar and the number of segments bound these tables, whatever the number of
people, and the likelihood needs nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.optimize import minimize

RETURN_COLUMNS = "people long, events long, return_share_pct double, shape double, scale_days double, median_days double, chi2 double"


def _best_share(events: float, censored: np.ndarray, done: np.ndarray) -> float:
    """The share r in (0, 1] that maximises events * log(r) + sum of censored * log(1 - r * done)."""
    slope = lambda r: events / r - (censored * done / np.maximum(1 - r * done, 1e-300)).sum()
    if slope(1.0) >= 0:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return (low + high) / 2


def return_time_fit(days: np.ndarray, events: np.ndarray, censored: np.ndarray) -> tuple[float, float, float, float]:
    """Share who ever return, shape, scale in days and chi-square against a constant rate of return,
    from the number of second orders and of people last seen on each day."""

    def loss(point: np.ndarray) -> tuple[float, float]:
        scale, shape = math.exp(min(point[0], 50.0)), math.exp(min(point[1], 5.0))
        upto = -np.expm1(-(((days + 1) / scale) ** shape))
        on_day = np.exp(-((days / scale) ** shape)) - np.exp(-(((days + 1) / scale) ** shape))
        share = _best_share(events.sum(), censored, upto)
        gained = (events[events > 0] * np.log(np.maximum(share * on_day[events > 0], 1e-300))).sum()
        return -gained - (censored * np.log(np.maximum(1 - share * upto, 1e-300))).sum(), share

    centre = math.log((events * (days + 1)).sum() / events.sum())
    constant, without = minimize(lambda p: loss(np.array([p[0], 0.0]))[0], [[centre + x] for x in (-1, 0, 1, 3)])
    start = [constant[0], 0.0]
    best, least = minimize(lambda p: loss(p)[0], [start, [centre, 0.5], [centre, -0.5], [centre + 2, -0.3]])
    return loss(best)[1], math.exp(best[1]), math.exp(best[0]), max(0.0, 2 * (without - least))


def return_time_model(times: DataFrame) -> DataFrame:
    """How many people ever place a second order, and how fast: a Weibull curve with a share of people
    who never return. Takes days ``t`` and ``event`` per person and gives one row.

    ``chi2`` says how much better the curve fits than one with a constant rate of return. With
    fewer than three different days with a second order, all but the counts is NULL.
    """
    counts = times.groupBy("t").agg(F.count(F.lit(1)).alias("n"), F.sum("event").alias("events")).orderBy("t").collect()
    days, n, events = (np.array([r[i] for r in counts], float) for i in range(3))
    row = [int(n.sum()), int(events.sum()), None, None, None, None, None]
    if (events > 0).sum() >= 3:
        share, shape, scale, chi2 = return_time_fit(days, events, n - events)
        row[2:] = [100 * share, shape, scale, scale * math.log(2) ** (1 / shape), chi2]
    return times.sparkSession.createDataFrame([tuple(row)], RETURN_COLUMNS)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up to where it is exact."""
    shift = np.zeros_like(x)
    for _ in range(10):
        small = x < 10
        shift -= np.where(small, np.log(np.where(small, x, 1.0)), 0.0)
        x = np.where(small, x + 1, x)
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + series


def rate_spread_fit(n: np.ndarray, x: np.ndarray, times: np.ndarray) -> tuple[float, float | None]:
    """Mean and size (a + b) of the beta distribution from which the groups' rates are drawn, given
    x successes in n trials in so many groups. No size: the rates do not spread beyond chance."""
    overall = (times * x).sum() / (times * n).sum()
    if not 0 < overall < 1:
        return overall, None

    def loss(point: np.ndarray) -> float:
        m, s = 1 / (1 + math.exp(-max(min(point[0], 30.0), -30.0))), math.exp(min(point[1], 25.0))
        a, b = np.full(1, m * s), np.full(1, (1 - m) * s)
        drawn = _log_gamma(a + x) - _log_gamma(a) + _log_gamma(b + n - x) - _log_gamma(b) - _log_gamma(a + b + n) + _log_gamma(a + b)
        return -(times * drawn).sum()

    centre = math.log(overall / (1 - overall))
    best, least = minimize(loss, [[centre, math.log(s)] for s in (3, 30, 300, 3000)])
    alike = -(times * (x * math.log(overall) + (n - x) * math.log(1 - overall))).sum()
    if best[1] > 18 or least > alike - 1e-6:
        return overall, None
    return 1 / (1 + math.exp(-best[0])), math.exp(best[1])


def segment_repeat_estimates(flags: DataFrame, by: Sequence[str]) -> DataFrame:
    """The 90-day repeat rate of every combination of the columns ``by``, drawn towards the average
    the more, the fewer people a combination has.

    The rates of all combinations are taken to come from one beta distribution, fitted to them.
    """
    segments = flags.groupBy(*by).agg(F.count(F.lit(1)).alias("people"), F.sum("repeat_90d").cast("long").alias("repeaters_90d"))
    sizes = segments.groupBy("people", "repeaters_90d").agg(F.count(F.lit(1)).alias("times")).collect()
    if not sizes:
        return segments.withColumn("estimated_rate_pct", F.lit(None).cast("double"))
    mean, size = rate_spread_fit(*(np.array([r[i] for r in sizes], float) for i in range(3)))
    estimate = F.lit(100.0 * mean)
    if size is not None:
        estimate = 100.0 * (F.col("repeaters_90d") + mean * size) / (F.col("people") + size)
    return segments.withColumn("estimated_rate_pct", estimate)

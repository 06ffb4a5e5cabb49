"""A two-arm test read at several planned looks, at one false-alarm rate for all of them.

Looking again and again at a growing test makes a false alarm likelier. One boundary for the
absolute z statistic of every look keeps the chance that any look crosses it at ``alpha``
(Pocock 1977). It depends on how much was known at each look, and is found by following the
distribution of the statistic from look to look (Armitage, McPherson and Rowe 1969).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.operators.experiments import CONTROL, TREATMENT

POINTS = 800


def crossing_chance(boundary: float, information: Sequence[float]) -> float:
    """The chance that any look's standard normal statistic exceeds ``boundary`` in absolute value.

    Statistics of looks j < k have the correlation sqrt(information j / information k).
    """
    cdf = np.vectorize(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)))
    at, weight = np.polynomial.legendre.leggauss(POINTS)
    at, weight = at * boundary, weight * boundary
    inside = np.exp(-at * at / 2) / math.sqrt(2 * math.pi)  # density of not having crossed so far
    left = math.erf(boundary / math.sqrt(2))
    for before, now in zip(information, information[1:]):
        share = before / now
        mean, spread = math.sqrt(share) * at, math.sqrt(1 - share)
        stays = cdf((boundary - mean) / spread) - cdf((-boundary - mean) / spread)
        left = float((weight * inside * stays).sum())
        steps = (at[:, None] - mean[None, :]) / spread
        inside = (np.exp(-steps * steps / 2) / (spread * math.sqrt(2 * math.pi))) @ (weight * inside)
    return 1 - left


def pocock_boundary(information: Sequence[float], alpha: float = 0.05) -> float | None:
    """The boundary at which looks with this much information together cross with chance
    ``alpha``; None without any look. Looks that add nothing are the same look."""
    distinct: list[float] = []
    for x in information:
        if x > 0 and (not distinct or x > distinct[-1] * (1 + 1e-4)):
            distinct.append(x)
    if not distinct:
        return None
    low, high = 1.0, 8.0
    for _ in range(45):
        middle = (low + high) / 2
        low, high = (middle, high) if crossing_chance(middle, distinct) > alpha else (low, middle)
    return (low + high) / 2


def sequential_readout(flags: DataFrame, last_day, looks: int = 5, horizon_days: int = 90, treatment: str = TREATMENT, control: str = CONTROL, alpha: float = 0.05) -> DataFrame:
    """The test as it stood at each of ``looks`` looks, planned at equal numbers of people observed
    for ``horizon_days``.

    Takes repeat flags with ``first_ts``; ``last_day`` is a column with the last day observed. People
    are counted per day first, so the looks and the boundary are worked out on a table that the
    calendar bounds. No people observed in full give no rows.
    """
    arm = F.col("first_payment_type")
    people = flags.where(arm.isin(treatment, control)).select(
        arm, "repeat_90d", F.date_add(F.to_date("first_ts"), horizon_days).alias("done"), last_day.alias("last_day")
    )
    of = lambda a, c: F.coalesce(F.sum(F.when(arm == a, c)), F.lit(0)).cast("long")
    counts = {"n1": of(treatment, F.lit(1)), "x1": of(treatment, F.col("repeat_90d")), "n2": of(control, F.lit(1)), "x2": of(control, F.col("repeat_90d"))}
    daily = people.where("done <= last_day").groupBy("done").agg(*[c.alias(name) for name, c in counts.items()])
    upto = Window.orderBy("done").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.select("done", *[F.sum(name).over(upto).alias(name) for name in counts])
    everyone = daily.agg(F.max(F.expr("n1 + n2"))).scalar()
    looked = daily.select("*", everyone.alias("all"), F.explode(F.sequence(F.lit(1), F.lit(looks))).alias("look"))
    looked = looked.where(f"{looks} * (n1 + n2) >= look * all").groupBy("look")
    rows = looked.agg(F.min(F.struct("done", *counts)).alias("at")).select("look", "at.*").orderBy("look").collect()

    boundary = pocock_boundary([r.n1 * r.n2 / (r.n1 + r.n2) for r in rows if r.n1 and r.n2], alpha)
    found = []
    for r in rows:
        pooled = (r.x1 + r.x2) / (r.n1 + r.n2)
        both = bool(r.n1 and r.n2)
        z = (r.x1 / r.n1 - r.x2 / r.n2) / math.sqrt(pooled * (1 - pooled) * (1 / r.n1 + 1 / r.n2)) if both and 0 < pooled < 1 else None
        limit = boundary if both else None
        found.append((r.look, r.done, r.n1, r.x1, r.n2, r.x2, z, limit, z is not None and limit is not None and abs(z) >= limit))
    schema = "look int, look_date date, n1 long, x1 long, n2 long, x2 long, z double, boundary double, crossed boolean"
    return flags.sparkSession.createDataFrame(found, schema)

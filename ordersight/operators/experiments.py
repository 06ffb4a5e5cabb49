"""Two-arm experiment statistics as column expressions.

A person-level table (one row per person with an arm and a 0/1 outcome) is reduced to
counts per segment and arm, the two arms are paired on one row per segment, and every
statistic is a projection of that row. One job therefore reads out any number of
segments or experiments at once and nothing is collected to the driver. Only the
constants c and d0, which depend on alpha and power alone, are computed while the plan
is built.

Undefined statistics (an empty or missing arm, a pooled rate of 0 or 1, a zero effect)
are NULL rather than errors, so one degenerate segment cannot fail the job. The
comparison is observational: arms are whatever the first payment type was, not a
randomised assignment.

Notation: arm 1 is the treatment and arm 2 the control; x successes, n people, p = x/n,
N = n1 + n2, ne = n1*n2/N. Formulas: Cohen's h (Cohen 1988), the Wilson score interval
(Wilson 1927), and the Newcombe hybrid score interval for a difference (Newcombe 1998).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numeric import normal_cdf, normal_sf, power_constants
from ordersight.operators.repeat import repeat_rate

TREATMENT = "credit_card"
CONTROL = "boleto"

READOUT_COLUMNS = [
    "treatment", "control", "x1", "n1", "p1", "x2", "n2", "p2", "diff_pp", "rel_lift_pct", "cohens_h",
    "h_min", "detectable_gap_pp", "n_per_arm", "n_total", "power", "z", "p_value", "ci_low_pp",
    "ci_high_pp", "chi2", "chi2_p_value", "verdict",
]

_LONG_LIMIT = 9.0e18


def pair_arms(
    rates: DataFrame,
    treatment: str = TREATMENT,
    control: str = CONTROL,
    arm: str = "first_payment_type",
    by: Sequence[str] = (),
    successes: str = "repeaters_90d",
    trials: str = "customers",
) -> DataFrame:
    """Put the treatment's and control's counts side by side, one row per segment.

    Arms are matched by exact text. A missing arm gives NULL counts. Without ``by`` the
    result is exactly one row, even for empty input.
    """
    is_t = F.col(arm) == F.lit(treatment)
    is_c = F.col(arm) == F.lit(control)
    g = rates.groupBy(*by).agg(
        F.max(F.when(is_t, F.col(successes))).cast("long").alias("x1"),
        F.max(F.when(is_t, F.col(trials))).cast("long").alias("n1"),
        F.max(F.when(is_c, F.col(successes))).cast("long").alias("x2"),
        F.max(F.when(is_c, F.col(trials))).cast("long").alias("n2"),
    )
    return g.select(
        *by,
        F.lit(treatment).alias("treatment"),
        F.lit(control).alias("control"),
        "x1",
        "n1",
        F.try_divide(F.col("x1").cast("double"), F.col("n1").cast("double")).alias("p1"),
        "x2",
        "n2",
        F.try_divide(F.col("x2").cast("double"), F.col("n2").cast("double")).alias("p2"),
    )


def wilson_bounds(x: Column, n: Column, c: float) -> tuple[Column, Column]:
    """Wilson score bounds (fractions) for x successes in n trials; NULL when n is 0."""
    nd = n.cast("double")
    p = F.try_divide(x.cast("double"), nd)
    ok = nd > 0
    centre = p + F.lit(c * c) / (2.0 * nd)
    half = F.lit(c) * F.sqrt(p * (1.0 - p) / nd + F.lit(c * c) / (4.0 * nd * nd))
    denom = 1.0 + F.lit(c * c) / nd
    return F.when(ok, (centre - half) / denom), F.when(ok, (centre + half) / denom)


def cohens_h(p_a: Column, p_b: Column) -> Column:
    """Cohen's h = 2 asin(sqrt(p_a)) - 2 asin(sqrt(p_b)), signed."""
    return 2.0 * F.asin(F.sqrt(p_a)) - 2.0 * F.asin(F.sqrt(p_b))


def _sample_size(d0: float, h: Column) -> Column:
    raw = 2.0 * F.pow(F.lit(d0) / F.abs(h), 2)
    return F.when((h != 0) & (raw < _LONG_LIMIT), F.ceil(raw).cast("long"))


def two_arm_statistics(pairs: DataFrame, alpha: float = 0.05, power: float = 0.80) -> DataFrame:
    """Add lift, effect size, detectable effect, sample size, power, z-test, Newcombe
    interval, chi-square and verdict to each row of :func:`pair_arms` output."""
    c, d0 = power_constants(alpha, power)
    x1, n1, x2, n2 = (F.col(k).cast("double") for k in ("x1", "n1", "x2", "n2"))
    p1, p2 = F.col("p1"), F.col("p2")
    both = (n1 > 0) & (n2 > 0)
    big_n = n1 + n2
    s = pairs.withColumns(
        {
            "_ne": F.when(both, n1 * n2 / big_n),
            "_q": F.when(both, (x1 + x2) / big_n),
            "diff_pp": 100.0 * (p1 - p2),
            "rel_lift_pct": 100.0 * (F.try_divide(p1, F.nullif(p2, F.lit(0.0))) - 1.0),
            "cohens_h": cohens_h(p1, p2),
        }
    )
    l1, u1 = wilson_bounds(F.col("x1"), F.col("n1"), c)
    l2, u2 = wilson_bounds(F.col("x2"), F.col("n2"), c)
    s = s.withColumns(
        {
            "h_min": F.lit(d0) / F.sqrt(F.col("_ne")),
            "_d": F.abs(F.col("cohens_h")) * F.sqrt(F.col("_ne")),
            "_z": F.when(
                (F.col("_q") > 0) & (F.col("_q") < 1),
                (p1 - p2) / F.sqrt(F.col("_q") * (1.0 - F.col("_q")) / F.col("_ne")),
            ),
            "_l1": l1,
            "_u1": u1,
            "_l2": l2,
            "_u2": u2,
        }
    )
    angle = F.asin(F.sqrt(p2)) + F.col("h_min") / 2.0
    chi_den = n1 * n2 * (x1 + x2) * (big_n - x1 - x2)
    chi2 = F.when(both & (chi_den != 0), big_n * F.pow(x1 * (n2 - x2) - x2 * (n1 - x1), 2) / chi_den)
    s = s.withColumns(
        {
            "_d_minus_c": (F.col("_d") - c).cast("double"),
            "_minus_d_minus_c": (-F.col("_d") - c).cast("double"),
            "_abs_z": F.abs(F.col("_z")).cast("double"),
            "_root_chi2": F.sqrt(chi2),
        }
    )
    s = s.withColumns(
        {
            "detectable_gap_pp": F.when(angle <= math.pi / 2.0, 100.0 * (F.pow(F.sin(angle), 2) - p2)),
            "n_per_arm": _sample_size(d0, F.col("cohens_h")),
            "power": normal_cdf("_d_minus_c") + normal_cdf("_minus_d_minus_c"),
            "z": F.col("_z"),
            "p_value": 2.0 * normal_sf("_abs_z"),
            "ci_low_pp": F.when(
                both, 100.0 * ((p1 - p2) - F.sqrt(F.pow(p1 - F.col("_l1"), 2) + F.pow(F.col("_u2") - p2, 2)))
            ),
            "ci_high_pp": F.when(
                both, 100.0 * ((p1 - p2) + F.sqrt(F.pow(F.col("_u1") - p1, 2) + F.pow(p2 - F.col("_l2"), 2)))
            ),
            "chi2": chi2,
        }
    )
    s = s.withColumns(
        {
            "n_total": 2 * F.col("n_per_arm"),
            "chi2_p_value": 2.0 * normal_sf("_root_chi2"),
            "verdict": verdict_column(F.col("p_value"), alpha),
        }
    )
    return s.drop(
        "_ne", "_q", "_d", "_z", "_l1", "_u1", "_l2", "_u2", "_d_minus_c", "_minus_d_minus_c", "_abs_z", "_root_chi2"
    )


def verdict_column(p_value: Column, alpha: float = 0.05) -> Column:
    """'REJECT H0' when p is strictly below alpha, 'fail to reject H0' otherwise, NULL for NULL p."""
    return F.when(p_value < alpha, F.lit("REJECT H0")).when(p_value.isNotNull(), F.lit("fail to reject H0"))


def experiment_readout(
    flags: DataFrame,
    arm: str = "first_payment_type",
    treatment: str = TREATMENT,
    control: str = CONTROL,
    by: Sequence[str] = (),
    alpha: float = 0.05,
    power: float = 0.80,
) -> DataFrame:
    """The whole readout from person-level repeat flags: one row per segment."""
    rates = repeat_rate(flags, arm=arm, by=by)
    return readout_from_rates(rates, arm, treatment, control, by, alpha, power)


def readout_from_rates(
    rates: DataFrame,
    arm: str = "first_payment_type",
    treatment: str = TREATMENT,
    control: str = CONTROL,
    by: Sequence[str] = (),
    alpha: float = 0.05,
    power: float = 0.80,
) -> DataFrame:
    """The readout from group counts (customers, repeaters_90d per arm)."""
    pairs = pair_arms(rates, treatment, control, arm, by)
    return two_arm_statistics(pairs, alpha, power).select(*by, *READOUT_COLUMNS)


def wilson_intervals(rates: DataFrame, alpha: float = 0.05, arm: str = "first_payment_type") -> DataFrame:
    """Wilson interval of each labelled group's rate in percent, with error-bar lengths.

    Groups with a NULL or empty label are dropped.
    """
    c, _ = power_constants(alpha, 0.8)
    labelled = rates.filter(F.col(arm).isNotNull() & (F.col(arm) != ""))
    lo, hi = wilson_bounds(F.col("repeaters_90d"), F.col("customers"), c)
    p = F.try_divide(F.col("repeaters_90d").cast("double"), F.col("customers").cast("double"))
    return labelled.select(
        arm,
        F.col("customers").cast("long").alias("customers"),
        F.col("repeaters_90d").cast("long").alias("repeaters_90d"),
        (100.0 * p).alias("rate_pct"),
        (100.0 * lo).alias("ci_low_pct"),
        (100.0 * hi).alias("ci_high_pct"),
        (100.0 * (p - lo)).alias("err_low_pct"),
        (100.0 * (hi - p)).alias("err_high_pct"),
    )


def interval_overlap(intervals: DataFrame, arm: str = "first_payment_type") -> DataFrame:
    """For each unordered pair of groups (type_a before type_b), whether their intervals
    overlap; touching counts. The input has one row per labelled group, so the pairing
    runs over that handful of rows only."""
    a = intervals.select(F.col(arm).alias("type_a"), F.col("ci_low_pct").alias("la"), F.col("ci_high_pct").alias("ha"))
    b = intervals.select(F.col(arm).alias("type_b"), F.col("ci_low_pct").alias("lb"), F.col("ci_high_pct").alias("hb"))
    pairs = a.join(b, F.col("type_a") < F.col("type_b"), "inner")
    return pairs.select(
        "type_a", "type_b", ((F.col("la") <= F.col("hb")) & (F.col("lb") <= F.col("ha"))).alias("overlap")
    )


def plan_experiment(
    rates: DataFrame,
    lift_pp: float = 1.0,
    alpha: float = 0.05,
    power: float = 0.80,
    arm: str = "first_payment_type",
) -> DataFrame:
    """People per arm needed to detect ``lift_pp`` points over each labelled group's rate."""
    _, d0 = power_constants(alpha, power)
    p = F.try_divide(F.col("repeaters_90d").cast("double"), F.col("customers").cast("double"))
    target = p + F.lit(lift_pp / 100.0)
    h = F.when(target <= 1.0, cohens_h(target, p))
    return rates.filter(F.col(arm).isNotNull() & (F.col(arm) != "")).select(
        arm,
        (100.0 * p).alias("baseline_pct"),
        h.alias("cohens_h"),
        _sample_size(d0, h).alias("n_per_arm"),
    )


def ship_decision(
    readout: DataFrame, guardrail: bool | Column = True, min_lift_pp: float = 1.0, alpha: float = 0.05
) -> DataFrame:
    """Ship when the lift is at least ``min_lift_pp`` points, p is below alpha and the
    caller's guardrail holds; a NULL statistic means no."""
    g = guardrail if isinstance(guardrail, Column) else F.lit(bool(guardrail))
    ok = (F.col("diff_pp") >= min_lift_pp) & (F.col("p_value") < alpha) & g
    return readout.select("diff_pp", "p_value", F.coalesce(ok, F.lit(False)).alias("ship"))

"""Numeric column helpers.

Money is summed as DECIMAL(18,2) inputs so that the result does not depend on how rows
are split across partitions; reports turn it back into a double at the end.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def money(col: Column | str) -> Column:
    """A money value as an exact two-decimal amount."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_TYPE)


def money_double(col: Column | str) -> Column:
    """An exact decimal sum handed back as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals.

    ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d``; adding 0.0 turns -0.0 into 0.0.
    Spark's ``round`` works on the decimal text of a double and can disagree at halves
    with other engines, so reports use this form everywhere.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    scale = float(10**digits)
    return F.signum(c) * F.floor(F.abs(c) * scale + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(F.lit(100.0) * p.cast("double"), w.cast("double"))


def rounded_ratio(part: Column, whole: Column, digits: int, times: int = 1) -> Column:
    """``times * part / whole`` rounded half away from zero to ``digits`` decimals.

    Both sides are counts or money. They are compared in whole cents, so a value exactly
    half-way is seen as such; a quotient of doubles may fall just short of it. NULL when
    ``whole`` is 0 or either side is NULL.
    """
    cents = lambda c: (c.cast("decimal(22,2)") * 100).cast("decimal(24,0)")
    over = F.abs(cents(part)) * F.lit(2 * times * 10**digits).cast("decimal(10,0)")
    under = F.nullif(F.abs(cents(whole)), F.lit(0).cast("decimal(24,0)"))
    steps = F.call_function("div", over + under, under * F.lit(2).cast("decimal(1,0)"))
    sign = F.signum(part.cast("double")) * F.signum(whole.cast("double"))
    return sign * steps / F.lit(float(10**digits)) + F.lit(0.0)


def rounded_percent(part: Column | str, whole: Column | str, digits: int) -> Column:
    """100 * part / whole, rounded as in :func:`rounded_ratio`."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return rounded_ratio(p, w, digits, times=100)


_TERMS = 60
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _upper_tail_nonneg_sql(x: str) -> str:
    """SQL for Q(x) = 1 - Phi(x) with x >= 0, accurate to about 1e-13 relative.

    Below 3 it uses the series Phi(x) - 1/2 = phi(x) * x * (1 + x^2/3 (1 + x^2/5 (...))),
    from 3 on the continued fraction Q(x) = phi(x) / (x + 1/(x + 2/(x + ...))).
    Both are folded from the 60th term down with ``aggregate``, so the work stays in the
    JVM, and the whole expression is parsed once rather than assembled call by call.
    """
    density = f"(exp(-({x}) * ({x}) / 2.0D) * {_INV_SQRT_2PI!r}D)"
    terms = f"sequence({_TERMS}, 1, -1)"
    series = f"aggregate({terms}, 1.0D, (acc, k) -> 1.0D + acc * ({x}) * ({x}) / (2 * k + 1))"
    fraction = f"aggregate({terms}, CAST({x} AS DOUBLE), (acc, k) -> ({x}) + k / acc)"
    return f"(CASE WHEN ({x}) < 3.0D THEN 0.5D - {density} * ({x}) * {series} ELSE {density} / {fraction} END)"


def _column_sql(col: str) -> str:
    return "`" + col.replace("`", "``") + "`"


def normal_sf(col: str) -> Column:
    """Upper tail 1 - Phi(x) of the standard normal of the named double column, for any
    real x; NULL stays NULL."""
    x = _column_sql(col)
    return F.expr(
        f"CASE WHEN {x} >= 0 THEN {_upper_tail_nonneg_sql(x)} "
        f"ELSE 1.0D - {_upper_tail_nonneg_sql(f'(-{x})')} END"
    )


def normal_cdf(col: str) -> Column:
    """Phi(x) of the standard normal of the named double column; the lower tail is
    evaluated directly for x < 0."""
    x = _column_sql(col)
    return F.expr(
        f"CASE WHEN {x} < 0 THEN {_upper_tail_nonneg_sql(f'(-{x})')} "
        f"ELSE 1.0D - {_upper_tail_nonneg_sql(x)} END"
    )


@lru_cache(maxsize=64)
def power_constants(alpha: float = 0.05, power: float = 0.80) -> tuple[float, float]:
    """Return (c, d0) for a two-sided test.

    c = Phi^-1(1 - alpha/2). d0 solves Phi(d - c) + Phi(-d - c) = power, the standardised
    effect that two-sided power reaches; it is slightly below c + Phi^-1(power) because
    the far tail also counts. Both depend only on the parameters, so they are computed
    once while building the plan and enter it as literals.
    """
    if not 0.0 < alpha < 1.0 or not 0.0 < power < 1.0:
        raise ValueError("alpha and power must lie strictly between 0 and 1")
    nd = NormalDist()
    c = nd.inv_cdf(1.0 - alpha / 2.0)

    def two_sided(d: float) -> float:
        return 0.5 * math.erfc(-(d - c) / math.sqrt(2.0)) + 0.5 * math.erfc((d + c) / math.sqrt(2.0))

    if power <= two_sided(0.0):
        return c, 0.0
    lo, hi = 0.0, c + nd.inv_cdf(power) + 1.0
    while two_sided(hi) < power:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if two_sided(mid) < power:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-15:
            break
    return c, (lo + hi) / 2.0

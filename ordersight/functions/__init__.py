"""Column expressions shared by the operators: rounding, money, dates and normal tails."""

from ordersight.functions.numeric import (
    money,
    money_double,
    normal_cdf,
    normal_sf,
    percent,
    power_constants,
    round_half_away,
    rounded_percent,
    rounded_ratio,
)
from ordersight.functions.dates import calendar_days, month_offset, month_start

__all__ = [
    "calendar_days",
    "money",
    "money_double",
    "month_offset",
    "month_start",
    "normal_cdf",
    "normal_sf",
    "percent",
    "power_constants",
    "round_half_away",
    "rounded_percent",
    "rounded_ratio",
]

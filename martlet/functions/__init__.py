"""Column expressions shared by the operators: exact rounding, zone-free time, JSON checks."""

from martlet.functions.exact import exact_mean, exact_ratio, half_up_ratio
from martlet.functions.time import (
    as_date, day_of, day_start, days_between, next_day_start, ntz, run_timestamp,
)

__all__ = [
    "exact_mean", "exact_ratio", "half_up_ratio",
    "as_date", "day_of", "day_start", "days_between", "next_day_start", "ntz", "run_timestamp",
]

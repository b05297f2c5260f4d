"""Exact arithmetic for means and shares.

Spark's ``avg`` of a decimal keeps only four extra places and ``round`` then
rounds a second time, and doubles cannot represent cents. These helpers
divide once in wide decimals (or in integers for counts) and round once,
half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, places: int, out_type: str) -> Column:
    """``total / count`` rounded once, half away from zero, to ``places``.

    ``total`` is an exact decimal (or integer) sum below 10**20 and ``count`` a
    row count. Spark types the quotient ``decimal(38,18)``, so it keeps 18
    places before the single rounding, which is exact for counts below 10**17.
    NULL when ``count`` is 0.
    """
    quotient = total.cast("decimal(22,2)") / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(quotient, places)).cast(out_type)


def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """Non-negative ``num / den`` rounded half up to ``places``, as a scaled integer.

    Integer arithmetic, ``(2 * num * 10**places + den) div (2 * den)``, done in
    ``decimal(38,0)`` so large sums (microseconds, say) cannot overflow a
    ``bigint`` on the way. NULL when ``den`` is 0.
    """
    scale = 10 ** places
    n, d = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    return F.when(
        den > 0,
        F.call_function("div", n * F.lit(2 * scale) + d, d * F.lit(2)),
    )


def exact_ratio(num: Column, den: Column, places: int, out_type: str, factor: int = 1) -> Column:
    """``factor * num / den`` for non-negative integers, rounded half up, as a decimal.

    Used for percentages (``factor=100``) and per-user rates. NULL when ``den`` is 0.
    """
    scaled = half_up_ratio(num * F.lit(factor), den, places)
    return (scaled.cast("decimal(38,0)") / F.lit(10 ** places)).cast(out_type)

"""Exact decimal measures and display formatting.

Sums stay in decimal so the result does not depend on partitioning. Display
text rounds halves away from zero (``round`` on a decimal is HALF_UP) before
``format_number`` adds thousands separators, because ``format_number`` alone
would round halves to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_2dp(x: Column, suffix: str) -> Column:
    """'1,234.57' + suffix; NULL in gives NULL out."""
    return F.concat(F.format_number(F.round(x, 2), 2), F.lit(suffix))


def truncated_ratio(total: Column, n: Column, scale: int = 6) -> Column:
    """total / n truncated toward zero to ``scale`` decimals, as decimal(p, scale).

    Exact: the decimal quotient is only a first guess that is corrected with
    the integer remainder, so ratings 4, 5, 5 give 4.666666 and no rounding
    can push a value over the next digit. NULL when ``n`` is 0 or NULL.
    """
    factor = F.lit(10**scale).cast("decimal(20,0)")
    x = (F.abs(total) * factor).cast("decimal(38,0)")
    m = n.cast("decimal(20,0)")
    guess = F.floor(x / m).cast("decimal(38,0)")
    rem = x - guess * m
    q = F.when(rem < 0, guess - 1).when(rem >= m, guess + 1).otherwise(guess)
    value = (F.signum(total).cast("decimal(1,0)") * q) / factor
    return F.when(n > 0, value.cast(f"decimal({2 + scale},{scale})"))


def truncated_mean(c: str, scale: int = 6) -> Column:
    """Aggregate: mean of non-NULL values, truncated to ``scale`` decimals."""
    return truncated_ratio(F.sum(c), F.count(c), scale)


def pct_change(new: Column, old: Column) -> Column:
    """100 * (new - old) / old as a double; NULL if either is NULL or old is 0."""
    return F.when(old != 0, (new.cast("double") - old.cast("double")) * 100.0 / old.cast("double"))

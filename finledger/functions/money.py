"""Exact money arithmetic on decimals.

Amounts are ``decimal(20,2)`` and sums ``decimal(38,2)``. Ratios are computed
from unscaled integers and rounded once, half away from zero, because Spark's
decimal division rounds to a fixed scale first and a second rounding can move
the last digit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
TOTAL = "decimal(38,2)"
AVERAGE = "decimal(38,6)"
_INT = "decimal(38,0)"


def to_money(col: Column) -> Column:
    """A double or text amount as ``decimal(20,2)``, half away from zero; NULL if unrepresentable."""
    return col.try_cast(MONEY)


def round_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` for integral decimals, rounded half away from zero.

    NULL when the denominator is 0 or NULL. The result is an integral ``decimal(38,0)``.
    """
    n = numerator.cast(_INT)
    d = F.nullif(denominator.cast(_INT), F.lit(0).cast(_INT))
    rem = n % d
    whole = ((n - rem) / d).cast(_INT)
    away = F.when((n < 0) == (d < 0), F.lit(1)).otherwise(F.lit(-1))
    bump = F.when(F.abs(rem) * 2 >= F.abs(d), away).otherwise(F.lit(0))
    return (whole + bump).cast(_INT)


def pct(a: Column, b: Column) -> Column:
    """``round(a / b * 100, 2)``, half away from zero; NULL when b is 0 or NULL.

    ``a`` and ``b`` are money values with two decimal places.
    """
    hundredths = round_quotient(a.cast(TOTAL) * 1000000, b.cast(TOTAL) * 100)
    return (hundredths / 100).cast(TOTAL)


def exact_avg(total: Column, count: Column) -> Column:
    """Mean of money values from their sum and count, to six places, half away from zero."""
    millionths = round_quotient(total.cast(TOTAL) * 1000000, count)
    return (millionths / 1000000).cast(AVERAGE)

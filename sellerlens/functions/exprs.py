"""Exact decimal arithmetic and date helpers, all JVM-side expressions.

Money is ``decimal(10,2)`` and sums are ``decimal(20,2)``. Means and ratios
are computed as decimal quotients and rounded once, half away from zero, at the
end (ratios of two sums by :func:`exact_ratio`, from the remainder); doubles never enter money figures, so a
mean of 1.005 rounds to 1.01 as it should.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c, precision: int = 20, scale: int = 2) -> Column:
    return col(c).cast(f"decimal({precision},{scale})")


def count_dec(c) -> Column:
    """A count as an integral decimal, so division stays exact."""
    return col(c).cast("decimal(20,0)")


def ratio(num, den) -> Column:
    """``num / den`` as a wide decimal; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num), col(den))


def mean(total, n) -> Column:
    """Exact mean from a decimal total and a row count; NULL when n is 0."""
    return F.try_divide(col(total), count_dec(n))


def exact_ratio(num, den, places: int = 2) -> Column:
    """``num / den`` rounded once, half away from zero, to ``places``; NULL when ``den`` is 0 or NULL.

    Decimal division keeps as few as 6 places of a wide quotient, so the rounding
    decides on the exact remainder of whole numbers instead. ``num`` and ``den``
    have at most 4 decimal places.
    """
    whole = lambda c, up: (F.abs(col(c)) * F.lit(10 ** up).cast("decimal(10,0)")).cast("decimal(38,0)")
    n, d = whole(num, 4 + places), whole(den, 4)
    guess = F.floor(F.try_divide(n, d)).cast("decimal(38,0)")
    rest = n - guess * d
    twice = rest + rest
    units = guess + F.when(twice >= d, 1).when(twice < -d, -1).otherwise(0)
    sign = F.when((col(num) < 0) != (col(den) < 0), -1).otherwise(1)
    return (units * sign).cast("decimal(30,0)") * F.lit(Decimal(1).scaleb(-places))


def percent(num, den) -> Column:
    """``num * 100 / den`` exactly; NULL when ``den`` is 0 or NULL."""
    return ratio(num, den) * F.lit(Decimal("100"))


def growth(current, previous) -> Column:
    """Percent change from ``previous`` to ``current``; NULL when previous is 0 or NULL."""
    return percent(col(current) - col(previous), previous)


def round2(c, precision: int = 20) -> Column:
    """Round half away from zero to 2 places and fix the type."""
    return F.round(col(c), 2).cast(f"decimal({precision},2)")


def round_to(c, scale: int, precision: int = 20) -> Column:
    return F.round(col(c), scale).cast(f"decimal({precision},{scale})")


def percent_text(c) -> Column:
    """A percentage with exactly two decimals and a ``%`` sign; NULL stays NULL."""
    return F.concat(dec(c, 20, 2).cast("string"), F.lit("%"))


def month_start(ts) -> Column:
    """First day of the calendar month of a zone-free timestamp, as a date."""
    return F.trunc(col(ts).cast("date"), "month")


def whole_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", col(start), col(end))


def months_apart(first_month, month) -> Column:
    """Whole calendar months between two month-start dates."""
    return ((F.year(col(month)) - F.year(col(first_month))) * 12
            + F.month(col(month)) - F.month(col(first_month))).cast("int")


def timestamp(text: str) -> Column:
    """A zone-free timestamp literal such as ``'2018-10-01 00:00:00'``."""
    return F.lit(text).cast("timestamp_ntz")


def first_match(branches, default=None) -> Column:
    """CASE WHEN chain: the first branch whose condition is true wins; NULL never matches."""
    expr = None
    for condition, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def ordinal(c, order: list[str]) -> Column:
    """Position of a label in a business order, for sorting."""
    return first_match([(col(c) == label, i) for i, label in enumerate(order)], len(order))

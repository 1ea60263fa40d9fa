"""How long sellers keep selling, what moves revenue from month to month, and when sales change level."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.exprs import months_apart
from sellerlens.operators.bases import TS, delivered_lines
from sellerlens.operators.sellers import clean_sellers
from sellerlens.sources.tables import Marketplace

MONEY = "decimal(20,2)"


def survival_curve(months: DataFrame, cutoff: str = "2018-06-01") -> DataFrame:
    """Kaplan-Meier survival of sellers by the year of their first active month, with a 95% band.

    A seller whose last active month is at or before ``cutoff`` has ended; any other is
    still open, and counts as at risk up to the cutoff. The band is Greenwood's, kept
    within 0 and 1. ``months`` has a row per seller and active month.
    """
    end = F.lit(cutoff).cast("date")
    sellers = months.groupBy("seller_id").agg(F.min("activity_month").alias("first"), F.max("activity_month").alias("last")).filter(F.col("first") <= end)
    has_ended = F.col("last") <= end
    durations = (sellers.groupBy(F.year("first").alias("cohort_year"), months_apart("first", F.when(has_ended, F.col("last")).otherwise(end)).alias("month"))
                 .agg(F.count(F.lit(1)).alias("sellers"), F.count_if(has_ended).alias("ended")))
    # from here on there is one row per cohort year and month
    grid = durations.groupBy("cohort_year").agg(F.max("month").alias("longest")).select(
        "cohort_year", F.explode(F.sequence(F.lit(0), "longest")).alias("month"))
    filled = grid.join(durations, ["cohort_year", "month"], "left").fillna(0, ["sellers", "ended"])
    so_far = Window.partitionBy("cohort_year").orderBy("month")
    counted = filled.withColumn("at_risk", F.sum("sellers").over(Window.partitionBy("cohort_year").orderBy(F.desc("month"))))
    left = F.col("at_risk") - F.col("ended")
    curve = counted.withColumn("survival", F.product(left / F.col("at_risk")).over(so_far)).withColumn(
        "error", 1.96 * F.col("survival") * F.sqrt(F.sum(F.try_divide("ended", F.col("at_risk") * left)).over(so_far)))
    alive = F.col("survival") > 0
    return curve.select("cohort_year", "month", "at_risk", "ended", "survival",
                        F.when(alive, F.greatest(F.lit(0.0), F.col("survival") - F.col("error"))).alias("lower"),
                        F.when(alive, F.least(F.lit(1.0), F.col("survival") + F.col("error"))).alias("upper"))


def gmv_growth_bridge(months: DataFrame) -> DataFrame:
    """Each month's change in delivered revenue, split by what its sellers did since the month before.

    Every seller-month also counts as 'before' in the month that follows, so one grouping by
    seller and month brings both together. Months without sales are included.
    """
    own = months.select("seller_id", F.col("activity_month").alias("year_month"), F.coalesce("monthly_revenue", F.lit(0)).cast(MONEY).alias("now"))
    first = own.groupBy("seller_id").agg(F.min("year_month").alias("first"))
    none = F.lit(None).cast(MONEY)
    both = (own.withColumn("before", none)
            .union(own.select("seller_id", F.add_months("year_month", 1), none, F.col("now")))
            .groupBy("seller_id", "year_month").agg(F.max("now").alias("now"), F.max("before").alias("before"))
            .join(first, "seller_id"))
    now, before, is_first = F.col("now"), F.col("before"), F.col("year_month") == F.col("first")
    new, back = now.isNotNull() & is_first, now.isNotNull() & before.isNull() & ~is_first
    lost, change = now.isNull(), now - before
    total = lambda value, when=F.lit(True): F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast(MONEY)
    parts = both.groupBy("year_month").agg(
        total(before).alias("previous_gmv"), total(now, new).alias("new_gmv"), total(now, back).alias("returned_gmv"),
        total(change, change > 0).alias("growth_gmv"), total(change, change < 0).alias("decline_gmv"), total(-before, lost).alias("lost_gmv"),
        total(now).alias("gmv"), F.count_if(new).alias("new_sellers"), F.count_if(back).alias("returned_sellers"), F.count_if(lost).alias("lost_sellers"))
    span = own.agg(F.min("year_month").alias("a"), F.max("year_month").alias("b")).filter("a is not null")
    every = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("year_month"))
    return every.join(parts, "year_month", "left").fillna(0).select(
        "year_month", *[F.col(c).cast(parts.schema[c].dataType) for c in parts.columns if c != "year_month"])


def steady_runs(series: list[int], penalty: int = 9) -> list[tuple[int, int]]:
    """The cheapest division of a series into runs (start, end), by dynamic programming.

    A run costs its squared deviations from its mean; each break costs ``penalty`` times half the mean
    squared difference between neighbours. At equal cost fewer, then earlier breaks win. All
    costs are whole numbers, multiplied by a common denominator.
    """
    n = len(series)
    unit = lcm(*range(1, n + 1)) * 2 * max(n - 1, 1)
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    one_break = penalty * sum((b - a) ** 2 for a, b in zip(series, series[1:])) * unit // (2 * max(n - 1, 1))
    best: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())]
    for end in range(1, n + 1):
        best.append(min(
            (best[start][0] + (squares[end] - squares[start]) * unit - (sums[end] - sums[start]) ** 2 * (unit // (end - start)) + (one_break if start else 0),
             best[start][1] + (start > 0), (*best[start][2], start) if start else ())
            for start in range(end)))
    cuts = [0, *best[n][2], n]
    return list(zip(cuts, cuts[1:]))


def _two_places(value: Fraction | None) -> Decimal | None:
    if value is None:
        return None
    units = (abs(value) * 100 + Fraction(1, 2)).__floor__()
    return (Decimal(units if value >= 0 else -units) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)


def turning_points(m: Marketplace, first_week: str = "2017-01-02", weeks: int = 86) -> DataFrame:
    """When each state's weekly delivered orders changed level: one row per run of weeks with a steady mean.

    Orders are counted per state and week in Spark; only the ``weeks`` numbers of a state meet in one task.
    """
    start = dt.date.fromisoformat(first_week)
    until = start + dt.timedelta(weeks=weeks)
    lines = delivered_lines(m, item_cols=("seller_id",), order_cols=(TS,), since=f"{start} 00:00:00", until=f"{until} 00:00:00")
    week = F.floor(F.date_diff(F.col(TS).cast("date"), F.lit(start)) / 7).cast("int")
    counts = (lines.join(clean_sellers(m.sellers).select("seller_id", "seller_state"), "seller_id")
              .groupBy("seller_state", week.alias("week")).agg(F.count_distinct("order_id").alias("orders")))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        series = [0] * weeks
        for at, orders in zip(rows["week"], rows["orders"]):
            series[at] = int(orders)
        found, before = [], None
        for a, b in steady_runs(series):
            mean = Fraction(sum(series[a:b]), b - a)
            change = (mean - before) / before * 100 if before else None
            found.append((rows["seller_state"].iloc[0], start + dt.timedelta(weeks=a), start + dt.timedelta(weeks=b - 1), _two_places(mean), _two_places(change)))
            before = mean
        return pd.DataFrame(found, columns=["seller_state", "from_week", "to_week", "mean_orders", "change_percent"])
    return counts.groupBy("seller_state").applyInPandas(
        divide, f"seller_state string, from_week date, to_week date, mean_orders {MONEY}, change_percent {MONEY}")

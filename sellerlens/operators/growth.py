"""Platform growth, seller tenure, retention and momentum.

All figures come from the delivered base. Month series are ordinary rows:
a month without sales has no row, and "previous" always means the previous
row (the previous active month), never the previous calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.exprs import (count_dec, growth, mean, month_start, months_apart, percent,
                                        percent_text, round2, round_to)
from sellerlens.functions.rules import GrowthStatus, GrowthTypes, LifecycleStages, D, paired
from sellerlens.operators.bases import TS, delivered_lines, known_seller_lines, with_seller_state
from sellerlens.sources.tables import Marketplace


def seller_first_order(m: Marketplace) -> DataFrame:
    """Each known seller's earliest delivered purchase time, over all history."""
    first = (delivered_lines(m, item_cols=("seller_id",), order_cols=(TS,))
             .groupBy("seller_id").agg(F.min(TS).alias("first_order_date")))
    return first.join(m.unique_sellers().select("seller_id"), "seller_id")


def _monthly(m: Marketplace, start: str, end: str, premium_price) -> DataFrame:
    lines = known_seller_lines(m, delivered_lines(m, since=start, until=end))
    monthly = lines.groupBy(month_start(TS).alias("year_month")).agg(
        F.count_distinct("seller_id").alias("active_sellers"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("price").cast("decimal(20,2)").alias("gmv"),
        F.count("price").alias("_priced"),
        F.count_distinct(F.when(F.col("price") > D(premium_price), F.col("seller_id")))
        .alias("premium_sellers"),
    )
    # A seller is new in the month of its first delivered sale over all history;
    # that sale is in the delivered base, so the seller is active that month.
    new = (seller_first_order(m)
           .groupBy(month_start("first_order_date").alias("year_month"))
           .agg(F.count(F.lit(1)).alias("new_sellers")))
    return (monthly.join(new, "year_month", "left")
            .withColumn("new_sellers", F.coalesce(F.col("new_sellers"), F.lit(0)).cast("long"))
            .withColumn("_mean_price", mean("gmv", "_priced")))


def monthly_metrics(m: Marketplace, start: str = "2017-01-01 00:00:00",
                    end: str = "2018-09-01 00:00:00", premium_price="100") -> DataFrame:
    """Monthly delivered GMV, orders, customers, and active, premium and new sellers
    for purchases with ``start <= ts < end``."""
    return _monthly(m, start, end, premium_price).select(
        "year_month", "active_sellers", "order_count", "customer_count", "gmv",
        round_to("_mean_price", 6, 16).alias("avg_order_value"),
        "premium_sellers", "new_sellers")


def monthly_growth(m: Marketplace, start: str = "2017-01-01 00:00:00",
                   end: str = "2018-09-01 00:00:00", premium_price="100") -> DataFrame:
    """Month-on-month GMV and seller growth with premium and new-seller ratios (percent)."""
    monthly = _monthly(m, start, end, premium_price)
    by_month = Window.orderBy("year_month")  # one row per month: a short series
    active = count_dec("active_sellers")
    return monthly.select(
        F.date_format("year_month", "yyyy-MM").alias("year_month"),
        "active_sellers", "order_count", "customer_count",
        round2("gmv").alias("gmv"),
        round2("_mean_price", 16).alias("avg_order_value"),
        "premium_sellers", "new_sellers",
        round2(growth("gmv", F.lag("gmv").over(by_month))).alias("gmv_growth_rate"),
        round2(growth(active, F.lag(active).over(by_month))).alias("seller_growth_rate"),
        round2(percent(count_dec("premium_sellers"), active)).alias("premium_seller_ratio"),
        round2(percent(count_dec("new_sellers"), active)).alias("new_seller_ratio"),
    )


def monthly_trend(growth_rows: DataFrame, status: GrowthStatus = GrowthStatus()) -> DataFrame:
    """The platform trend report: percent strings and a growth status, newest month first."""
    return growth_rows.select(
        "year_month", "active_sellers", "order_count", "gmv",
        percent_text("gmv_growth_rate").alias("gmv_growth"),
        percent_text("seller_growth_rate").alias("seller_growth"),
        percent_text("premium_seller_ratio").alias("premium_ratio"),
        percent_text("new_seller_ratio").alias("new_seller_ratio"),
        status.status("gmv_growth_rate").alias("growth_status"),
    ).orderBy(F.col("year_month").desc())


def seller_months(m: Marketplace, since: str | None = None) -> DataFrame:
    """Delivered orders, revenue and products per known seller and active month."""
    per_month = (delivered_lines(m, order_cols=(TS,), since=since)
                 .groupBy("seller_id", month_start(TS).alias("activity_month"))
                 .agg(F.count("new_order").alias("monthly_orders"),
                      F.sum("price").cast("decimal(20,2)").alias("monthly_revenue"),
                      F.count_distinct("product_id").alias("unique_products")))
    return with_seller_state(m, per_month).select(
        "seller_id", "seller_state", "activity_month", "monthly_orders", "monthly_revenue",
        "unique_products")


def seller_tenure(months: DataFrame, wrap_year: bool = True) -> DataFrame:
    """Months since the seller's first active month, and the previous active month's figures.

    ``wrap_year=True`` counts only the month part of the elapsed time (month
    12 becomes 0, 13 becomes 1), the long-standing definition of this report; ``False`` gives
    elapsed months.
    """
    seller = Window.partitionBy("seller_id")
    ordered = seller.orderBy("activity_month")
    elapsed = months_apart(F.min("activity_month").over(seller), "activity_month")
    return months.select(
        *months.columns,
        (elapsed % 12 if wrap_year else elapsed).cast("int").alias("months_since_start"),
        F.lag("monthly_revenue").over(ordered).alias("prev_month_revenue"),
        F.lag("monthly_orders").over(ordered).alias("prev_month_orders"),
    )


def _rate8(current, previous):
    """Growth rate in percent rounded to 8 places, only where the base is positive."""
    return F.when(F.col(previous) > 0, F.round(growth(current, previous), 8))


def lifecycle_retention(tenure: DataFrame, max_month: int = 18,
                        stages: LifecycleStages = LifecycleStages()) -> DataFrame:
    """Retention curve, mean activity, mean growth and stage by tenure month.

    All cohorts share the month-0 base, so a later month can show higher
    retention than an earlier one.
    """
    per_month = (tenure.filter(F.col("months_since_start") <= max_month)
                 .withColumn("_rate", _rate8("monthly_revenue", "prev_month_revenue"))
                 .groupBy("months_since_start").agg(
                     F.count_distinct("seller_id").alias("active_sellers"),
                     F.count(F.lit(1)).alias("_rows"),
                     F.sum("monthly_orders").alias("_orders"),
                     F.sum("monthly_revenue").alias("_revenue"),
                     F.count("monthly_revenue").alias("_revenue_rows"),
                     F.sum("unique_products").alias("_products"),
                     F.sum("_rate").alias("_rate_sum"),
                     F.count("_rate").alias("_rate_rows")))
    curve = Window.partitionBy()  # at most max_month + 1 rows
    base = F.max(F.when(F.col("months_since_start") == 0, F.col("active_sellers"))).over(curve)
    return per_month.select(
        "months_since_start",
        F.col("active_sellers").cast("long").alias("active_sellers"),
        round2(mean(count_dec("_orders"), "_rows")).alias("avg_monthly_orders"),
        round2(mean("_revenue", "_revenue_rows")).alias("avg_monthly_revenue"),
        round2(mean(count_dec("_products"), "_rows")).alias("avg_unique_products"),
        round2(percent(count_dec("active_sellers"), count_dec(base))).alias("retention_rate"),
        round2(mean("_rate_sum", "_rate_rows")).alias("avg_growth_rate"),
        stages.stage("months_since_start").alias("lifecycle_stage"),
    ).orderBy("months_since_start")


def seller_momentum(m: Marketplace, since: str = "2018-01-01 00:00:00", rows: int = 3) -> DataFrame:
    """Per seller and active month from ``since``: revenue, orders, the previous
    active month's figures and a moving average over up to ``rows`` rows."""
    months = seller_months(m, since=since)
    ordered = Window.partitionBy("seller_id").orderBy("activity_month")
    frame = ordered.rowsBetween(-(rows - 1), Window.currentRow)
    return months.select(
        "seller_id", "seller_state",
        F.col("activity_month").alias("sales_month"),
        "monthly_revenue", "monthly_orders",
        F.lag("monthly_revenue").over(ordered).alias("prev_month_revenue"),
        F.lag("monthly_orders").over(ordered).alias("prev_month_orders"),
        round_to(mean(F.sum("monthly_revenue").over(frame), F.count("monthly_revenue").over(frame)), 6)
        .alias("ma3_revenue"),
    )


def high_growth_sellers(momentum: DataFrame, min_months: int = 2, limit: int | None = 20,
                        types: GrowthTypes = GrowthTypes()) -> DataFrame:
    """Sellers ranked by mean monthly revenue growth over months with revenue.

    Lags were taken before months without revenue are dropped. Growth type
    rules use unrounded means; the sort uses the rounded mean, NULL first.
    """
    per_seller = (momentum.filter(F.col("monthly_revenue") > 0)
                  .withColumn("_rate", _rate8("monthly_revenue", "prev_month_revenue"))
                  .groupBy("seller_id", "seller_state").agg(
                      F.max("sales_month").alias("_last"),
                      F.count(F.lit(1)).alias("active_months"),
                      F.sum("monthly_revenue").alias("_total"),
                      F.count("monthly_revenue").alias("_n"),
                      F.max("monthly_revenue").alias("peak_monthly_revenue"),
                      F.sum("_rate").alias("_rate_sum"),
                      F.count("_rate").alias("_rate_rows"),
                      (F.stddev_samp(F.col("monthly_revenue").cast("double"))
                       / F.avg(F.col("monthly_revenue").cast("double"))).alias("revenue_volatility"))
                  .filter(F.col("active_months") >= min_months)
                  .withColumn("_mean_revenue", mean("_total", "_n"))
                  .withColumn("_mean_growth", mean("_rate_sum", "_rate_rows")))
    growth_type, advice = paired(*types.branches("active_months", "_mean_growth", "_mean_revenue",
                                                 "peak_monthly_revenue"))
    out = per_seller.select(
        "seller_id", "seller_state",
        F.date_format("_last", "yyyy-MM").alias("last_active_month"),
        F.col("active_months").cast("long").alias("active_months"),
        round2("_total").alias("total_revenue"),
        round2("_mean_revenue").alias("avg_monthly_revenue"),
        F.col("peak_monthly_revenue").cast("decimal(20,2)").alias("peak_monthly_revenue"),
        round2("_mean_growth").alias("avg_monthly_growth_rate"),
        "revenue_volatility",
        growth_type.alias("growth_type"), advice.alias("growth_suggestion"),
    ).orderBy(F.col("avg_monthly_growth_rate").desc_nulls_first(), F.col("total_revenue").desc(),
              F.col("seller_id").asc())
    return out.limit(limit) if limit is not None else out


def cohort_retention_matrix(months: DataFrame) -> DataFrame:
    """Active sellers and retention by first-activity cohort month and elapsed month."""
    seller = Window.partitionBy("seller_id")
    cohort = F.min("activity_month").over(seller)
    cells = (months.select("seller_id", cohort.alias("cohort_month"),
                           months_apart(cohort, "activity_month").alias("months_since_start"))
             .groupBy("cohort_month", "months_since_start")
             .agg(F.count_distinct("seller_id").alias("active_sellers")))
    size = F.max(F.when(F.col("months_since_start") == 0, F.col("active_sellers"))).over(
        Window.partitionBy("cohort_month"))  # over the small cohort-by-month grid
    return cells.select(
        "cohort_month", F.col("months_since_start").cast("int").alias("months_since_start"),
        F.col("active_sellers").cast("long").alias("active_sellers"),
        size.cast("long").alias("cohort_size"),
        round2(percent(count_dec("active_sellers"), count_dec(size))).alias("retention_rate"),
    )

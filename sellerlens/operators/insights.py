"""Business insights: regional markets, lifetime value and growth opportunities.

Per-state peer figures are computed as a grouped aggregate joined back on
the state (a few rows, broadcast by adaptive execution), never as a window
partitioned by state: one state holds most sellers, and a window would put
all of them in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.exprs import (count_dec, exact_ratio, mean, percent, round2, timestamp,
                                        whole_days, ordinal)
from sellerlens.functions.rules import (VALUE_ORDER, LifetimeSegments, MarketRules, OpportunityRules,
                                        paired)
from sellerlens.operators.bases import TS, delivered_lines, item_lines, with_seller_state
from sellerlens.sources.tables import Marketplace

AS_OF = "2018-10-01 00:00:00"


def _join_on_state(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on seller_state treating NULL as a state of its own."""
    joined = left.join(right, left["seller_state"].eqNullSafe(right["seller_state"]))
    return joined.drop(right["seller_state"])


def regional_markets(m: Marketplace, orders_above: int = 5,
                     rules: MarketRules = MarketRules()) -> DataFrame:
    """Per-state totals, market shares, market type and strategy.

    Counts every item of the state's sellers (any order status); customers
    come from delivered orders only. Shares are over the states kept.
    """
    sellers = m.unique_sellers("seller_state")
    seller_counts = sellers.groupBy("seller_state").agg(F.count(F.lit(1)).alias("seller_count"))
    lines = (item_lines(m) if m.lines is None else m.lines).join(sellers, "seller_id")
    per_state = lines.groupBy("seller_state").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("price").alias("_revenue"),
        F.count("price").alias("_priced"),
        F.count_distinct("customer_id").alias("customer_count"))
    states = (_join_on_state(seller_counts, per_state)
              .filter(F.col("order_count") > orders_above))
    kept = Window.partitionBy()  # one row per kept state
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(20,2)")
    figures = states.select(
        "seller_state",
        F.col("seller_count").cast("long").alias("seller_count"),
        F.col("order_count").cast("long").alias("order_count"),
        round2(revenue).alias("total_revenue"),
        round2(mean("_revenue", "_priced"), 16).alias("avg_order_value"),
        round2(mean(revenue, "seller_count")).alias("revenue_per_seller"),
        F.col("customer_count").cast("long").alias("customer_count"),
        round2(percent(count_dec("seller_count"), count_dec(F.sum("seller_count").over(kept))))
        .alias("seller_market_share"),
        round2(exact_ratio(revenue * 100, F.sum(revenue).over(kept))).alias("revenue_market_share"),
        round2(mean(count_dec("customer_count"), "seller_count")).alias("customers_per_seller"),
    )
    kind, strategy = paired(*rules.branches("seller_count", "total_revenue", "revenue_market_share",
                                            "seller_market_share", "customers_per_seller",
                                            "revenue_per_seller"))
    return (figures.select("*", kind.alias("market_characteristics"), strategy.alias("regional_strategy"))
            .orderBy(F.col("total_revenue").desc(), F.col("seller_state").asc_nulls_last()))


def seller_lifetime(m: Marketplace) -> DataFrame:
    """Lifetime delivered orders, revenue, customers, products, active span and
    mean order interval per known seller."""
    per_seller = delivered_lines(m).groupBy("seller_id").agg(
        F.min(TS).alias("first_order_date"),
        F.max(TS).alias("last_order_date"),
        F.count("new_order").alias("lifetime_orders"),
        F.sum("price").cast("decimal(20,2)").alias("lifetime_revenue"),
        F.count_distinct("customer_id").alias("lifetime_customers"),
        F.count_distinct("product_id").alias("lifetime_products"))
    days = whole_days("first_order_date", "last_order_date").cast("long")
    return with_seller_state(m, per_seller).select(
        "seller_id", "seller_state", "first_order_date", "last_order_date",
        "lifetime_orders", "lifetime_revenue", "lifetime_customers", "lifetime_products",
        days.alias("active_days"),
        round2(mean(count_dec(days), "lifetime_orders")).alias("avg_order_interval_days"),
    )


def ltv_segments(lifetime: DataFrame, seg: LifetimeSegments = LifetimeSegments()) -> DataFrame:
    """Value, loyalty and health segment of each seller with delivered sales."""
    return lifetime.select(
        "seller_id", "seller_state", "lifetime_orders", "lifetime_revenue", "lifetime_customers",
        "lifetime_products", "active_days", "avg_order_interval_days",
        seg.value("lifetime_revenue").alias("ltv_segment"),
        seg.loyalty("lifetime_orders").alias("loyalty_segment"),
        seg.health("active_days", "avg_order_interval_days", "lifetime_orders").alias("health_status"),
    )


def ltv_segment_summary(segments: DataFrame, seg: LifetimeSegments = LifetimeSegments()) -> DataFrame:
    """Seller count, means, daily value density and retention strategy per segment triple."""
    triples = (segments.filter(F.col("ltv_segment") != "no_value")
               .groupBy("ltv_segment", "loyalty_segment", "health_status").agg(
                   F.count(F.lit(1)).alias("seller_count"),
                   F.sum("lifetime_revenue").alias("_revenue"),
                   F.count("lifetime_revenue").alias("_revenue_n"),
                   F.sum("lifetime_orders").alias("_orders"),
                   F.sum("active_days").alias("_days")))
    mean_revenue = mean("_revenue", "_revenue_n")
    mean_days = mean(count_dec("_days"), "seller_count")
    return triples.select(
        "ltv_segment", "loyalty_segment", "health_status",
        F.col("seller_count").cast("long").alias("seller_count"),
        round2(mean_revenue).alias("avg_lifetime_value"),
        round2(mean(count_dec("_orders"), "seller_count")).alias("avg_lifetime_orders"),
        round2(mean_days).alias("avg_active_days"),
        # the quotient of the two means, from their sums
        round2(exact_ratio(F.col("_revenue") * F.col("seller_count"), F.col("_days") * F.col("_revenue_n"))).alias("daily_value_density"),
        seg.retention_strategy("ltv_segment", "loyalty_segment", "health_status").alias("retention_strategy"),
    ).orderBy(ordinal("ltv_segment", VALUE_ORDER), F.col("seller_count").desc(),
              "loyalty_segment", "health_status")


def opportunity_signals(m: Marketplace, as_of: str = AS_OF, recent_days: int = 90,
                        annualize: int = 4, before: str | None = None) -> DataFrame:
    """Lifetime and trailing delivered activity, revenue against state peers and
    growth acceleration per known seller.

    The trailing window starts at midnight ``recent_days`` before ``as_of`` and
    has no upper bound.
    """
    cut = F.date_sub(timestamp(as_of).cast("date"), recent_days).cast("timestamp_ntz")
    recent = F.col(TS) >= cut
    per_seller = delivered_lines(m, until=before).groupBy("seller_id").agg(
        F.count("new_order").alias("current_orders"),
        F.sum("price").cast("decimal(20,2)").alias("current_revenue"),
        F.count_distinct("customer_id").alias("current_customers"),
        F.count(F.when(recent, F.col("new_order"))).alias("recent_orders"),
        F.sum(F.when(recent, F.col("price"))).cast("decimal(20,2)").alias("recent_revenue"))
    sellers = with_seller_state(m, per_seller)
    peers = sellers.groupBy("seller_state").agg(
        F.sum("current_revenue").cast("decimal(24,2)").alias("_peer_sum"), F.count("current_revenue").alias("_peers"))
    with_peers = _join_on_state(sellers, peers)
    return with_peers.select(
        "seller_id", "seller_state",
        F.col("current_orders").cast("long").alias("current_orders"),
        "current_revenue",
        F.col("current_customers").cast("long").alias("current_customers"),
        F.col("recent_orders").cast("long").alias("recent_orders"),
        "recent_revenue",
        round2(exact_ratio(F.col("current_revenue") * F.col("_peers"), "_peer_sum")).alias("regional_performance_ratio"),
        round2(exact_ratio(F.col("recent_revenue") * annualize, "current_revenue")).alias("growth_acceleration"),
    )


def opportunity_ranking(signals: DataFrame, limit: int | None = 25,
                        rules: OpportunityRules = OpportunityRules()) -> DataFrame:
    """Additive opportunity score, type, action plan and priority, best first."""
    active = signals.filter(F.col("current_orders") > 0)
    score = rules.score("current_revenue", "recent_orders", "current_orders",
                        "regional_performance_ratio", "growth_acceleration")
    kind, plan = paired(*rules.branches("current_revenue", "recent_orders", "current_orders",
                                        "current_customers", "regional_performance_ratio",
                                        "growth_acceleration"))
    ranked = active.select(
        "seller_id", "seller_state", "current_orders",
        round2("current_revenue").alias("current_revenue"),
        "current_customers", "recent_orders",
        round2("recent_revenue").alias("recent_revenue"),
        "regional_performance_ratio", "growth_acceleration",
        score.alias("opportunity_score"), kind.alias("opportunity_type"), plan.alias("action_plan"),
    ).withColumn("priority_level", rules.priority("opportunity_score")).orderBy(
        F.col("opportunity_score").desc(), F.col("current_revenue").desc(), F.col("seller_id").asc())
    return ranked.limit(limit) if limit is not None else ranked


def opportunity_backtest(m: Marketplace, dates: tuple[str, ...] = ("2017-10-01", "2018-01-01", "2018-04-01", "2018-07-01"),
                         days: int = 90) -> DataFrame:
    """Per past date and priority level: what the sellers sold in the ``days`` before and after.

    Sellers are scored on what was sold before midnight of the date; later sales never change a score.
    """
    def at(date: str) -> DataFrame:
        start = dt.date.fromisoformat(date)
        midnight, end = f"{start} 00:00:00", f"{start + dt.timedelta(days)} 00:00:00"
        scored = opportunity_ranking(opportunity_signals(m, midnight, days, before=midnight), limit=None)
        later = (delivered_lines(m, since=midnight, until=end).groupBy("seller_id")
                 .agg(F.sum("price").alias("next"), F.lit(True).alias("sold")))
        recent, following = (F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)") for c in ("recent_revenue", "next"))
        return (scored.join(later, "seller_id", "left").groupBy("priority_level").agg(
            F.count("*").alias("seller_count"), F.sum(recent).cast("decimal(20,2)").alias("recent_revenue"),
            F.sum(following).cast("decimal(20,2)").alias("next_revenue"), F.count("sold").alias("still_selling"),
            F.count_if(following > recent).alias("grown")).select(F.lit(start).alias("as_of"), "*"))

    change = (F.col("next_revenue") - F.col("recent_revenue")) * 100
    return reduce(DataFrame.union, map(at, dates)).withColumn("growth_rate", round2(exact_ratio(change, "recent_revenue")))

"""Seller performance and RFM (recency, frequency, monetary) tiering.

Base relation: every distinct seller, left-joined to its items, each item
left-joined to its order only when that order is delivered. Orders, revenue,
mean price and products therefore count every item of the seller (cancelled
ones and items whose order is missing too); customers and purchase times come
from delivered orders only.

Plan shape: items meet the delivered orders first, with one shuffle of each on
order_id, and repeated rows are dropped afterwards. Items are then aggregated per
seller before meeting the sellers table: partial aggregation absorbs a seller that
holds a large share of all lines, and the join back to sellers is one row per
seller on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.exprs import (col, exact_ratio, mean, percent, round2, round_to, timestamp, whole_days,
                                        ordinal)
from sellerlens.functions.rules import TIER_ORDER, FrequencyBands, TierRules
from sellerlens.functions.tiles import add_tiles
from sellerlens.operators.bases import item_lines
from sellerlens.session import checkpoint_root
from sellerlens.sources.tables import Marketplace

TS = "order_purchase_timestamp"
AS_OF = "2018-10-01 00:00:00"


def seller_activity(m: Marketplace, before: str | None = None) -> DataFrame:
    """Per seller with items: item-level activity plus delivered-order figures.

    With ``before`` (a timestamp text) only items whose order exists and was
    placed before that moment are counted: the point-in-time view of history.
    """
    if before is None:
        return activity_of_lines(item_lines(m) if m.lines is None else m.lines)
    placed = m.orders.filter(F.col(TS) < timestamp(before))
    items = m.items.join(placed.select("order_id"), "order_id", "left_semi")  # semi join: repeats harmless
    return activity_of_lines(item_lines(Marketplace(m.sellers, placed, items)))


def activity_of_lines(lines: DataFrame) -> DataFrame:
    """Per seller: activity of distinct item lines that carry customer and purchase time of their delivered order.

    Products are counted if the lines have them.
    """
    products = [F.count_distinct("product_id").alias("products")] if "product_id" in lines.columns else []
    orders = F.count("new_order") if "new_order" in lines.columns else F.count_distinct("order_id")
    return lines.groupBy("seller_id").agg(
        orders.alias("orders"),
        F.sum("price").alias("revenue"),
        F.count("price").alias("priced_items"),
        F.count_distinct("customer_id").alias("customers"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
        *products,
    )


def _all_sellers(m: Marketplace, before: str | None = None) -> DataFrame:
    sellers = m.unique_sellers("seller_state", "seller_city")
    return sellers.join(seller_activity(m, before), "seller_id", "left")


def seller_performance(m: Marketplace, bands: FrequencyBands = FrequencyBands()) -> DataFrame:
    """One row per seller, idle ones included: orders, revenue, mean item price,
    delivered customers, first and last delivered purchase, and a frequency band."""
    return performance_of(_all_sellers(m), bands)


def performance_of(base: DataFrame, bands: FrequencyBands = FrequencyBands()) -> DataFrame:
    """The figures of seller_performance() from sellers with their activity, null for idle ones."""
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    return base.select(
        "seller_id", "seller_state", "seller_city",
        orders.alias("total_orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce(round_to(mean("revenue", "priced_items"), 6, 16), F.lit(0))
        .cast("decimal(16,6)").alias("avg_order_value"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("unique_customers"),
        F.col("first_ts").alias("first_order_date"),
        F.col("last_ts").alias("last_order_date"),
        bands.band(orders).alias("frequency_category"),
    )


def rfm_metrics(m: Marketplace, as_of: str = AS_OF, no_order_days: int = 365,
                point_in_time: bool = False) -> DataFrame:
    """Recency (whole days from the last delivered purchase to ``as_of``, or
    ``no_order_days``), frequency (orders), monetary value (revenue) and more,
    for every seller. ``as_of`` is an anchor, not a filter, unless
    ``point_in_time`` drops items of orders placed at or after it."""
    base = _all_sellers(m, before=as_of if point_in_time else None)
    return base.select(
        "seller_id", "seller_state",
        F.coalesce(whole_days("last_ts", timestamp(as_of)), F.lit(no_order_days)).cast("long")
        .alias("recency_days"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("frequency"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customer_count"),
        F.coalesce(round_to(mean("revenue", "priced_items"), 6, 16), F.lit(0))
        .cast("decimal(16,6)").alias("avg_order_value"),
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("unique_products"),
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5, group_by: list[str] | None = None, tolerance: float = 0.0) -> DataFrame:
    """Quintile scores: 5 is the most recent, most orders or most revenue.

    Every seller takes a place in each sort (ties broken by seller_id), then
    sellers without orders are forced to 1 for recency and frequency and
    sellers without revenue to 1 for money. With ``group_by`` the tiles are
    formed within each group instead of over all sellers. ``tolerance`` is that of
    :func:`add_tiles`.
    """
    # The per-seller table is written once to the shared folder: the three
    # scores read it instead of re-running the item join and aggregation.
    checkpoint_root(metrics.sparkSession)
    base = metrics.checkpoint(eager=True)
    scored = add_tiles(base, {
        "_r": [("recency_days", True), ("seller_id", False)],
        "_f": [("frequency", False), ("seller_id", False)],
        "_m": [("monetary", False), ("seller_id", False)],
    }, tiles, group_by, tolerance)
    idle = F.col("frequency") == 0
    return scored.select(
        *metrics.columns,
        F.when(idle, 1).otherwise(F.col("_r")).cast("int").alias("recency_score"),
        F.when(idle, 1).otherwise(F.col("_f")).cast("int").alias("frequency_score"),
        F.when(F.col("monetary") == 0, 1).otherwise(F.col("_m")).cast("int").alias("monetary_score"),
    )


def rfm_tiers(scores: DataFrame, rules: TierRules = TierRules()) -> DataFrame:
    """Total score, tier and suggested action per seller."""
    total = (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int")
    return scores.select(
        *scores.columns,
        total.alias("rfm_total_score"),
        rules.tier("frequency", total).alias("seller_tier"),
        rules.suggestion("frequency", "recency_score", "frequency_score", "monetary_score")
        .alias("operation_suggestion"),
    )


def rfm_top_sellers(tiers: DataFrame, limit: int | None = 25,
                    rules: TierRules = TierRules()) -> DataFrame:
    """Trading sellers with the most revenue, with scores, tier and priority."""
    ranked = tiers.filter(F.col("frequency") > 0).orderBy(
        F.col("monetary").desc(), F.col("frequency").desc(), F.col("seller_id").asc())
    if limit is not None:
        ranked = ranked.limit(limit)
    return ranked.select(
        "seller_id", "seller_state",
        F.col("frequency").alias("order_count"),
        round2("monetary").alias("total_revenue"),
        "customer_count",
        round2("avg_order_value", 16).alias("avg_order_value"),
        "recency_score", "frequency_score", "monetary_score", "rfm_total_score",
        "seller_tier", "operation_suggestion",
        rules.priority("seller_tier", "operation_suggestion").alias("priority_level"),
    )


def rfm_tier_summary(tiers: DataFrame) -> DataFrame:
    """Size, mean orders, revenue and shares per tier, idle sellers included."""
    per_tier = tiers.groupBy("seller_tier").agg(
        F.count(F.lit(1)).alias("seller_count"),
        F.sum("frequency").alias("_orders"),
        F.sum("monetary").alias("_revenue"),
    )
    everyone = Window.partitionBy()  # at most five rows remain here
    return per_tier.select(
        "seller_tier",
        F.col("seller_count").cast("long").alias("seller_count"),
        round2(mean(col("_orders").cast("decimal(20,0)"), "seller_count")).alias("avg_orders"),
        round2("_revenue").alias("total_revenue"),
        round2(mean("_revenue", "seller_count")).alias("avg_revenue"),
        round2(percent(col("seller_count").cast("decimal(20,0)"),
                       F.sum("seller_count").over(everyone).cast("decimal(20,0)"))).alias("seller_percentage"),
        round2(exact_ratio(col("_revenue") * 100, F.sum("_revenue").over(everyone))).alias("revenue_percentage"),
    ).orderBy(ordinal("seller_tier", TIER_ORDER))


def rfm_top_sellers_by_state(metrics: DataFrame, per_state: int = 5) -> DataFrame:
    """The highest-revenue trading sellers of each state (NULL state is a group).

    The rank filter lets Spark keep a partial top-k per task before the
    shuffle, so a state holding most sellers does not land on one task whole.
    """
    w = Window.partitionBy("seller_state").orderBy(
        F.col("monetary").desc(), F.col("frequency").desc(), F.col("seller_id").asc())
    return (metrics.filter(F.col("frequency") > 0)
            .withColumn("state_rank", F.row_number().over(w).cast("int"))
            .filter(F.col("state_rank") <= per_state)
            .select("seller_state", "state_rank", "seller_id",
                    F.col("frequency").alias("order_count"), F.col("monetary").alias("total_revenue")))


def rfm_tiers_within_state(m: Marketplace, as_of: str = AS_OF) -> DataFrame:
    """Scores and tiers with tiles formed among the sellers of each state."""
    tiers = rfm_tiers(rfm_scores(rfm_metrics(m, as_of), group_by=["seller_state"]))
    return tiers.select("seller_id", "seller_state", "recency_score", "frequency_score",
                        "monetary_score", "rfm_total_score", "seller_tier")


def state_tier_mix(tiers: DataFrame) -> DataFrame:
    """Sellers and revenue per state and tier, with the tier's share of the state."""
    mix = tiers.groupBy("seller_state", "seller_tier").agg(
        F.count(F.lit(1)).alias("seller_count"), F.sum("monetary").alias("monetary"))
    state = Window.partitionBy("seller_state")  # one small row per (state, tier)
    return mix.select(
        "seller_state", "seller_tier",
        F.col("seller_count").cast("long").alias("seller_count"),
        F.col("monetary").cast("decimal(20,2)").alias("monetary"),
        round2(percent(col("seller_count").cast("decimal(20,0)"),
                       F.sum("seller_count").over(state).cast("decimal(20,0)"))).alias("state_share"),
    )


def tiers_as_of(m: Marketplace, as_of: str) -> DataFrame:
    """Point-in-time tiers: history before ``as_of`` only, every seller kept."""
    return rfm_tiers(rfm_scores(rfm_metrics(m, as_of, point_in_time=True)))


def rfm_tier_transitions(m: Marketplace, start: str = "2018-07-01 00:00:00",
                         end: str = AS_OF) -> DataFrame:
    """How many sellers moved from each tier at ``start`` to each tier at ``end``."""
    before = tiers_as_of(m, start).select("seller_id", F.col("seller_tier").alias("from_tier"))
    after = tiers_as_of(m, end).select("seller_id", F.col("seller_tier").alias("to_tier"))
    return (before.join(after, "seller_id")
            .groupBy("from_tier", "to_tier")
            .agg(F.count(F.lit(1)).cast("long").alias("seller_count")))

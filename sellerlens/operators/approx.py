"""Approximate statistics with stated error bounds, for very large inputs.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are merged partially inside each task, so the shuffle carries one
small sketch per group and task whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.exprs import month_start
from sellerlens.operators.bases import TS, delivered_lines, known_seller_lines
from sellerlens.operators.rfm import rfm_scores
from sellerlens.operators.sellers import clean_sellers
from sellerlens.sources.tables import Marketplace


def monthly_distinct_approx(m: Marketplace, rsd: float = 0.01) -> DataFrame:
    """Per month of delivered sales: exact item count and HyperLogLog distinct
    customers, sellers and products (relative standard deviation ``rsd``)."""
    lines = known_seller_lines(m, delivered_lines(m))
    return lines.groupBy(month_start(TS).alias("year_month")).agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"),
        F.approx_count_distinct("seller_id", rsd).cast("long").alias("sellers"),
        F.approx_count_distinct("product_id", rsd).cast("long").alias("products"))


def price_quantiles_by_state(m: Marketplace, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivered item price per seller state."""
    lines = delivered_lines(m, item_cols=("seller_id", "price"), order_cols=()).join(
        m.unique_sellers("seller_state"), "seller_id")
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (lines.filter(F.col("price").isNotNull())
            .groupBy("seller_state")
            .agg(F.count(F.lit(1)).cast("long").alias("items"), q.alias("_q"))
            .select("seller_state", "items", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def hot_sellers_approx(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all item lines (repeats included).

    Line counts per seller combine map-side, so the shuffle carries one row per
    seller and task; the counts are exact, well inside the allowed error, and
    the result is small enough to drive salting or broadcast decisions.
    """
    per_seller = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("line_count"))
    total = items.select(F.count(F.lit(1))).scalar()  # scalar subquery: one number, no join
    return (per_seller
            .filter(F.col("line_count") >= F.lit(min_share) * total)
            .select("seller_id", F.col("line_count").cast("long").alias("line_count"),
                    (F.col("line_count") / total).alias("share")))


def rfm_scores_approx(metrics: DataFrame, tiles: int = 5, tolerance: float = 0.004) -> DataFrame:
    """RFM quintile scores whose tiles start at most ``tolerance`` of all sellers too early.

    Sort orders, the seller_id tie-break and overrides are those of the exact scores; the
    search for the tiles' first keys just ends sooner.
    """
    scores = rfm_scores(metrics, tiles, tolerance=tolerance)
    return scores.select("seller_id", "recency_days", "frequency", "monetary", "recency_score", "frequency_score", "monetary_score")


def customer_sketches(m: Marketplace, log_size: int = 14) -> DataFrame:
    """One theta sketch of delivered customers per month and cleaned seller state; unknown states are left out.

    Sketches can be united and intersected, so any months and states are answered from this small table.
    The relative standard error is ``2 ** (-log_size / 2)``.
    """
    states = clean_sellers(m.sellers).filter("seller_state is not null").select("seller_id", "seller_state")
    return (delivered_lines(m, item_cols=("seller_id",), order_cols=("customer_id", TS)).join(states, "seller_id")
            .groupBy(month_start(TS).alias("month"), "seller_state")
            .agg(F.theta_sketch_agg("customer_id", log_size).alias("customers")))


def shared_customers(sketches: DataFrame, log_size: int = 14) -> DataFrame:
    """Customers of any two states per year, of either and of both, from the table of customer_sketches()."""
    yearly = sketches.groupBy(F.year("month").alias("year"), "seller_state").agg(F.theta_union_agg("customers", log_size).alias("customers"))
    side = lambda s: yearly.select("year", F.col("seller_state").alias(f"state_{s}"), F.col("customers").alias(s))
    pairs = side("a").join(side("b"), "year").filter("state_a < state_b")  # a row per pair of states
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return pairs.select("year", "state_a", "state_b", size("a").alias("customers_a"), size("b").alias("customers_b"),
                        size(F.theta_union("a", "b", log_size)).alias("customers_either"),
                        size(F.theta_intersection("a", "b")).alias("customers_both"))

"""Every analysis as a query over a folder of stored tables.

Each function takes a session and the folder holding ``<table>.parquet``
files and returns a lazy DataFrame with the analysis' default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import approx, changes, growth, insights, peers, quality, rfm, sellers, trends
from sellerlens.sources.tables import load_marketplace, read_table

AS_OF = "2018-10-01 00:00:00"


def _m(spark: SparkSession, data_dir: str):
    return load_marketplace(spark, data_dir)


def _tiers(spark, data_dir, as_of=AS_OF):
    return rfm.rfm_tiers(rfm.rfm_scores(rfm.rfm_metrics(_m(spark, data_dir), as_of)))


# Seller performance and RFM tiering

def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.seller_performance(_m(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(_m(spark, data_dir), AS_OF)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm.rfm_metrics(_m(spark, data_dir), AS_OF))


def rfm_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tiers(spark, data_dir)


def rfm_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_top_sellers(_tiers(spark, data_dir))


def rfm_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_tier_summary(_tiers(spark, data_dir))


def rfm_tiers_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_tiers_within_state(_m(spark, data_dir), AS_OF)


def rfm_top_sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_top_sellers_by_state(rfm.rfm_metrics(_m(spark, data_dir), AS_OF))


def state_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.state_tier_mix(_tiers(spark, data_dir))


def rfm_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_tier_transitions(_m(spark, data_dir), "2018-07-01 00:00:00", AS_OF)


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.rfm_scores_approx(rfm.rfm_metrics(_m(spark, data_dir), AS_OF))


# Growth

def seller_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.seller_first_order(_m(spark, data_dir))


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.monthly_metrics(_m(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.monthly_growth(_m(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.monthly_trend(growth.monthly_growth(_m(spark, data_dir)))


def seller_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.seller_months(_m(spark, data_dir))


def seller_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.seller_tenure(growth.seller_months(_m(spark, data_dir)), wrap_year=True)


def seller_tenure_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.seller_tenure(growth.seller_months(_m(spark, data_dir)), wrap_year=False)


def lifecycle_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.lifecycle_retention(seller_tenure(spark, data_dir))


def lifecycle_retention_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.lifecycle_retention(seller_tenure_elapsed(spark, data_dir))


def seller_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.seller_momentum(_m(spark, data_dir))


def high_growth_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.high_growth_sellers(growth.seller_momentum(_m(spark, data_dir)))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.cohort_retention_matrix(growth.seller_months(_m(spark, data_dir)))


def seller_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.survival_curve(growth.seller_months(_m(spark, data_dir)))


def gmv_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.gmv_growth_bridge(growth.seller_months(_m(spark, data_dir)))


def sales_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.turning_points(_m(spark, data_dir))


# Business insights

def regional_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.regional_markets(_m(spark, data_dir))


def seller_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.seller_lifetime(_m(spark, data_dir))


def ltv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.ltv_segments(insights.seller_lifetime(_m(spark, data_dir)))


def ltv_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.ltv_segment_summary(ltv_segments(spark, data_dir))


def opportunity_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.opportunity_signals(_m(spark, data_dir), AS_OF)


def opportunity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.opportunity_ranking(opportunity_signals(spark, data_dir))


def opportunity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.opportunity_backtest(_m(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    m = _m(spark, data_dir)
    every_seller = m.unique_sellers("seller_state")
    band = rfm.seller_performance(m).select("seller_id", "frequency_category")
    tiers = rfm.rfm_tiers(rfm.rfm_scores(rfm.rfm_metrics(m, AS_OF))).select(
        "seller_id", "seller_tier", "operation_suggestion")
    seg = insights.ltv_segments(insights.seller_lifetime(m)).select(
        "seller_id", "ltv_segment", "loyalty_segment", "health_status")
    opp = insights.opportunity_ranking(insights.opportunity_signals(m, AS_OF), limit=None).select(
        "seller_id", "opportunity_score", "priority_level")
    card = (every_seller.join(band, "seller_id", "left").join(tiers, "seller_id", "left")
            .join(seg, "seller_id", "left").join(opp, "seller_id", "left"))
    return card.select("seller_id", "seller_state", "frequency_category", "seller_tier",
                       "operation_suggestion", "ltv_segment", "loyalty_segment", "health_status",
                       F.col("opportunity_score").cast("int"), "priority_level")


# Sellers: sales by place, deliveries, returning customers, first orders

def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.monthly_sales_rollup(_m(spark, data_dir))


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.delivery_performance(_m(spark, data_dir))


def seller_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.repeat_customers(_m(spark, data_dir))


def seller_onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.onboarding_funnel(_m(spark, data_dir))


def range_extension_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.range_extension(_m(spark, data_dir))


# Data quality

def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_row_counts(_m(spark, data_dir))


def load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_check(_m(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_violations(_m(spark, data_dir))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.type_violations(_m(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_rows(_m(spark, data_dir))


def status_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_value_profile(read_table(spark, data_dir, "order_headers"))


# Change feed

def _changes(spark, data_dir):
    return read_table(spark, data_dir, "order_changes")


def apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.apply_order_changes(read_table(spark, data_dir, "order_headers"),
                                       _changes(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.order_status_history(_changes(spark, data_dir))


def status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.status_reconciliation(read_table(spark, data_dir, "order_headers"),
                                         _changes(spark, data_dir))


def change_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.change_arrival_lag_quantiles(_changes(spark, data_dir))


def monthly_metrics_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.monthly_metrics_restated(_m(spark, data_dir), _changes(spark, data_dir))


# Approximate statistics

def monthly_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.monthly_distinct_approx(_m(spark, data_dir))


def price_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.price_quantiles_by_state(_m(spark, data_dir))


def hot_sellers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.hot_sellers_approx(read_table(spark, data_dir, "order_items"))


# Models

def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from sellerlens.operators import models
    return models.rfm_kmeans_segments(rfm.rfm_metrics(_m(spark, data_dir), AS_OF))


def seller_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from sellerlens.operators import models
    return models.seller_churn_model(_m(spark, data_dir), AS_OF)


def gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from sellerlens.operators import models
    return models.gmv_forecast(_m(spark, data_dir))


def seller_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return peers.peer_comparison(_m(spark, data_dir))

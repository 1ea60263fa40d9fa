"""Classification rules with their default thresholds.

Every rule is first-match: branches are tried in order and a comparison with
NULL never matches. Thresholds live in frozen dataclasses so a caller can
tune them without touching the rule logic.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlens.functions.exprs import col, first_match


def D(x) -> Column:
    """A decimal literal (never a float) for comparisons with decimals."""
    return F.lit(Decimal(str(x)))


@dataclass(frozen=True)
class FrequencyBands:
    """Order-count bands of the seller performance view."""
    low_max: int = 5
    medium_max: int = 20

    def band(self, orders) -> Column:
        o = col(orders)
        return first_match([(o == 0, "none"), (o <= self.low_max, "low"),
                            (o <= self.medium_max, "medium")], "high")


@dataclass(frozen=True)
class TierRules:
    """RFM tier and suggested action from the three quintile scores."""
    top_min: int = 12
    growing_min: int = 8
    active_min: int = 5

    def tier(self, frequency, total) -> Column:
        t = col(total)
        return first_match([(col(frequency) == 0, "inactive"), (t >= self.top_min, "top"),
                            (t >= self.growing_min, "growing"), (t >= self.active_min, "active")],
                           "watch")

    @staticmethod
    def suggestion(frequency, r, f, m) -> Column:
        # "churn_risk" fires on R >= 4, i.e. on the MOST recent sellers; the rule is
        # kept as specified even though the name suggests the opposite.
        r, f, m = col(r), col(f), col(m)
        return first_match([(col(frequency) == 0, "activate"),
                            ((r <= 2) & (f >= 4), "reengage"),
                            ((m >= 4) & (f <= 2), "raise_frequency"),
                            ((r >= 4) & (m >= 3), "churn_risk")], "healthy")

    @staticmethod
    def priority(tier, suggestion) -> Column:
        t = col(tier)
        return first_match([(t == "inactive", "high_priority"), (t == "top", "core_account"),
                            (t == "growing", "key_support"), (col(suggestion) == "churn_risk", "alert")],
                           "routine")


TIER_ORDER = ["top", "growing", "active", "watch", "inactive"]


@dataclass(frozen=True)
class GrowthStatus:
    """Platform month status from the rounded GMV growth rate (percent)."""
    fast_above: str = "20"
    steady_above: str = "5"
    slowing_below: str = "-5"

    def status(self, rate) -> Column:
        g = col(rate)
        return first_match([(g > D(self.fast_above), "fast_growth"),
                            (g > D(self.steady_above), "steady_growth"),
                            (g < D(self.slowing_below), "slowing"),
                            (g.isNull(), "first_month")], "flat")


@dataclass(frozen=True)
class LifecycleStages:
    growth_max: int = 3
    maturity_max: int = 12

    def stage(self, month) -> Column:
        m = col(month)
        return first_match([(m == 0, "introduction"), (m <= self.growth_max, "growth"),
                            (m <= self.maturity_max, "maturity")], "stable")


@dataclass(frozen=True)
class GrowthTypes:
    """Seller growth type and advice, on unrounded means."""
    fast_growth_above: str = "30"
    high_output_revenue_above: str = "500"
    high_output_min_months: int = 3
    hit_peak_above: str = "1000"

    def branches(self, months, mean_growth, mean_revenue, peak):
        return [
            (col(months) == 1, ("newcomer", "onboard")),
            (col(mean_growth) > D(self.fast_growth_above), ("fast_growing", "boost_traffic")),
            ((col(mean_revenue) > D(self.high_output_revenue_above))
             & (col(months) >= self.high_output_min_months), ("steady_high_output", "deepen_partnership")),
            (col(peak) > D(self.hit_peak_above), ("potential_hit", "replicate_hit")),
        ], ("steady", "routine")


@dataclass(frozen=True)
class MarketRules:
    """Regional market type and strategy, on rounded figures."""
    small_market_sellers_below: int = 10
    small_market_revenue_above: str = "5000"
    efficient_revenue_share_above: str = "20"
    efficient_seller_share_below: str = "15"
    buyer_dense_customers_above: str = "50"
    competitive_sellers_above: int = 50
    competitive_revenue_below: str = "100"

    def branches(self, sellers, revenue, revenue_share, seller_share, customers_per_seller,
                 revenue_per_seller):
        return [
            ((col(sellers) < self.small_market_sellers_below)
             & (col(revenue) > D(self.small_market_revenue_above)), ("high_potential", "recruit_sellers")),
            ((col(revenue_share) > D(self.efficient_revenue_share_above))
             & (col(seller_share) < D(self.efficient_seller_share_below)), ("efficient", "back_top_sellers")),
            (col(customers_per_seller) > D(self.buyer_dense_customers_above), ("buyer_dense", "add_sellers")),
            ((col(sellers) > self.competitive_sellers_above)
             & (col(revenue_per_seller) < D(self.competitive_revenue_below)), ("competitive", "prune_sellers")),
        ], ("balanced", "hold_course")


@dataclass(frozen=True)
class LifetimeSegments:
    value_high_min: str = "5000"
    value_upper_mid_min: str = "1000"
    value_mid_min: str = "200"
    loyalty_high_min: int = 20
    loyalty_medium_min: int = 10
    loyalty_low_min: int = 3
    healthy_days_above: int = 180
    healthy_interval_below: str = "30"
    stable_days_above: int = 90
    stable_orders_min: int = 5
    fast_start_days_max: int = 30
    fast_start_orders_min: int = 3
    low_activity_days_above: int = 180
    low_activity_orders_max: int = 3
    new_days_max: int = 90
    new_orders_max: int = 2

    def value(self, revenue) -> Column:
        r = col(revenue)
        return first_match([(r >= D(self.value_high_min), "high"), (r >= D(self.value_upper_mid_min), "upper_mid"),
                            (r >= D(self.value_mid_min), "mid"), (r > 0, "low")], "no_value")

    def loyalty(self, orders) -> Column:
        o = col(orders)
        return first_match([(o >= self.loyalty_high_min, "high"), (o >= self.loyalty_medium_min, "medium"),
                            (o >= self.loyalty_low_min, "low"), (o > 0, "trial")], "inactive")

    def health(self, days, interval, orders) -> Column:
        d, i, o = col(days), col(interval), col(orders)
        return first_match([
            ((d > self.healthy_days_above) & (i < D(self.healthy_interval_below)), "healthy"),
            ((d > self.stable_days_above) & (o >= self.stable_orders_min), "stable"),
            ((d <= self.fast_start_days_max) & (o >= self.fast_start_orders_min), "fast_start"),
            ((d > self.low_activity_days_above) & (o <= self.low_activity_orders_max), "low_activity"),
            ((d <= self.new_days_max) & (o <= self.new_orders_max), "new"),
        ], "developing")

    @staticmethod
    def retention_strategy(value, loyalty, health) -> Column:
        v, lo, h = col(value), col(loyalty), col(health)
        return first_match([((v == "high") & (lo == "high"), "vip_service"),
                            ((v == "upper_mid") & (h == "healthy"), "invest"),
                            (v.isin("mid", "low") & (h == "fast_start"), "guide"),
                            (h == "low_activity", "win_back"), (h == "new", "train")], "routine")


VALUE_ORDER = ["high", "upper_mid", "mid", "low"]


@dataclass(frozen=True)
class OpportunityRules:
    """Additive opportunity score, type, action plan and priority (rounded ratios)."""
    revenue_strong_above: str = "1000"
    recent_share_above: str = "0.3"
    regional_strong_above: str = "1.5"
    acceleration_strong_above: str = "1.2"
    high_growth_acceleration_above: str = "1.5"
    high_growth_revenue_above: str = "500"
    regional_leader_above: str = "2"
    rising_share_above: str = "0.5"
    scale_up_revenue_above: str = "2000"
    repeat_customers_min: int = 10
    repeat_revenue_below: str = "500"
    p0_min: int = 8
    p1_min: int = 6
    p2_min: int = 4

    def score(self, revenue, recent_orders, orders, regional, acceleration) -> Column:
        def term(cond, pts):
            return F.when(cond, F.lit(pts)).otherwise(F.lit(0))

        return (F.when(col(revenue) > D(self.revenue_strong_above), F.lit(3)).otherwise(F.lit(1))
                + term(col(recent_orders) > D(self.recent_share_above) * col(orders), 2)
                + term(col(regional) > D(self.regional_strong_above), 2)
                + term(col(acceleration) > D(self.acceleration_strong_above), 3)).cast("int")

    def branches(self, revenue, recent_orders, orders, customers, regional, acceleration):
        return [
            ((col(acceleration) > D(self.high_growth_acceleration_above))
             & (col(revenue) > D(self.high_growth_revenue_above)), ("high_growth", "assign_advisor")),
            (col(regional) > D(self.regional_leader_above), ("regional_leader", "showcase")),
            (col(recent_orders) > D(self.rising_share_above) * col(orders), ("rising", "support_supply")),
            (col(revenue) > D(self.scale_up_revenue_above), ("scale_up", "extend_range")),
            ((col(customers) >= self.repeat_customers_min)
             & (col(revenue) < D(self.repeat_revenue_below)), ("repeat_purchase", "repeat_campaign")),
        ], ("routine", "routine")

    def priority(self, score) -> Column:
        s = col(score)
        return first_match([(s >= self.p0_min, "P0"), (s >= self.p1_min, "P1"), (s >= self.p2_min, "P2")], "P3")


def paired(branches, default):
    """Split a rule whose branches yield (label, advice) pairs into two columns."""
    label = first_match([(c, pair[0]) for c, pair in branches], default[0])
    advice = first_match([(c, pair[1]) for c, pair in branches], default[1])
    return label, advice

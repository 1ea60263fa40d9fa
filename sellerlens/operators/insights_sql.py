"""Reference SQL (DuckDB) for the business insight reports, used to test the Spark plans."""

from sellerlens.operators.sqlkit import BASE, as_decimal, round_div

REGIONAL_MARKETS = f"""
WITH {BASE},
ss AS (SELECT DISTINCT seller_id, seller_state FROM s),
cnt AS (SELECT seller_state, count(*) AS sellers FROM ss GROUP BY 1),
per AS (SELECT ss.seller_state, count(DISTINCT i.order_id) AS orders, sum(i.c) AS rev, count(i.c) AS priced,
               count(DISTINCT d.customer_id) AS customers
        FROM i JOIN ss USING (seller_id) LEFT JOIN d USING (order_id) GROUP BY 1),
st AS (SELECT cnt.seller_state, sellers, coalesce(orders, 0) AS orders, coalesce(rev, 0) AS rev, priced,
              coalesce(customers, 0) AS customers
       FROM cnt LEFT JOIN per ON cnt.seller_state IS NOT DISTINCT FROM per.seller_state
       WHERE coalesce(orders, 0) > 5),
tot AS (SELECT sum(sellers) AS all_sellers, sum(rev) AS all_rev FROM st),
f AS (SELECT seller_state, CAST(sellers AS BIGINT) AS seller_count, CAST(orders AS BIGINT) AS order_count,
             {as_decimal('rev', 2)} AS total_revenue,
             {round_div('rev', '100 * priced', 2, 16)} AS avg_order_value,
             {round_div('rev', '100 * sellers')} AS revenue_per_seller,
             CAST(customers AS BIGINT) AS customer_count,
             {round_div('sellers * 100', 'all_sellers')} AS seller_market_share,
             {round_div('rev * 100', 'all_rev')} AS revenue_market_share,
             {round_div('customers', 'sellers')} AS customers_per_seller
      FROM st, tot)
SELECT *,
  CASE WHEN seller_count < 10 AND total_revenue > 5000 THEN 'high_potential'
       WHEN revenue_market_share > 20 AND seller_market_share < 15 THEN 'efficient'
       WHEN customers_per_seller > 50 THEN 'buyer_dense'
       WHEN seller_count > 50 AND revenue_per_seller < 100 THEN 'competitive' ELSE 'balanced' END
    AS market_characteristics,
  CASE WHEN seller_count < 10 AND total_revenue > 5000 THEN 'recruit_sellers'
       WHEN revenue_market_share > 20 AND seller_market_share < 15 THEN 'back_top_sellers'
       WHEN customers_per_seller > 50 THEN 'add_sellers'
       WHEN seller_count > 50 AND revenue_per_seller < 100 THEN 'prune_sellers' ELSE 'hold_course' END
    AS regional_strategy
FROM f ORDER BY total_revenue DESC, seller_state ASC NULLS LAST
"""

_LIFETIME = f"""
WITH {BASE},
lt AS (SELECT db.seller_id, ss.seller_state, min(ts) AS first_order_date, max(ts) AS last_order_date,
              count(DISTINCT order_id) AS orders, sum(c) AS rev, count(DISTINCT customer_id) AS customers,
              count(DISTINCT product_id) AS products
       FROM db JOIN (SELECT DISTINCT seller_id, seller_state FROM s) ss USING (seller_id) GROUP BY 1, 2),
life AS (SELECT seller_id, seller_state, first_order_date, last_order_date, CAST(orders AS BIGINT) AS lifetime_orders,
                {as_decimal('rev', 2)} AS lifetime_revenue, CAST(customers AS BIGINT) AS lifetime_customers,
                CAST(products AS BIGINT) AS lifetime_products,
                CAST(date_part('day', last_order_date - first_order_date) AS BIGINT) AS active_days,
                {round_div("CAST(date_part('day', last_order_date - first_order_date) AS BIGINT)", 'orders')}
                  AS avg_order_interval_days
         FROM lt),
seg AS (SELECT seller_id, seller_state, lifetime_orders, lifetime_revenue, lifetime_customers, lifetime_products,
               active_days, avg_order_interval_days,
  CASE WHEN lifetime_revenue >= 5000 THEN 'high' WHEN lifetime_revenue >= 1000 THEN 'upper_mid'
       WHEN lifetime_revenue >= 200 THEN 'mid' WHEN lifetime_revenue > 0 THEN 'low' ELSE 'no_value' END AS ltv_segment,
  CASE WHEN lifetime_orders >= 20 THEN 'high' WHEN lifetime_orders >= 10 THEN 'medium'
       WHEN lifetime_orders >= 3 THEN 'low' WHEN lifetime_orders > 0 THEN 'trial' ELSE 'inactive' END AS loyalty_segment,
  CASE WHEN active_days > 180 AND avg_order_interval_days < 30 THEN 'healthy'
       WHEN active_days > 90 AND lifetime_orders >= 5 THEN 'stable'
       WHEN active_days <= 30 AND lifetime_orders >= 3 THEN 'fast_start'
       WHEN active_days > 180 AND lifetime_orders <= 3 THEN 'low_activity'
       WHEN active_days <= 90 AND lifetime_orders <= 2 THEN 'new' ELSE 'developing' END AS health_status
  FROM life)
"""

SELLER_LIFETIME = _LIFETIME + "SELECT * FROM life"
LTV_SEGMENTS = _LIFETIME + "SELECT * FROM seg"

LTV_SEGMENT_SUMMARY = _LIFETIME + f""",
t AS (SELECT ltv_segment, loyalty_segment, health_status, count(*) AS n,
             sum(CAST(lifetime_revenue * 100 AS HUGEINT)) AS rev, count(lifetime_revenue) AS rev_n,
             sum(lifetime_orders) AS orders, sum(active_days) AS days
      FROM seg WHERE ltv_segment <> 'no_value' GROUP BY 1, 2, 3)
SELECT ltv_segment, loyalty_segment, health_status, CAST(n AS BIGINT) AS seller_count,
       {round_div('rev', '100 * rev_n')} AS avg_lifetime_value,
       {round_div('orders', 'n')} AS avg_lifetime_orders,
       {round_div('days', 'n')} AS avg_active_days,
       {round_div('rev * n', '100 * rev_n * days')} AS daily_value_density,
       CASE WHEN ltv_segment = 'high' AND loyalty_segment = 'high' THEN 'vip_service'
            WHEN ltv_segment = 'upper_mid' AND health_status = 'healthy' THEN 'invest'
            WHEN ltv_segment IN ('mid', 'low') AND health_status = 'fast_start' THEN 'guide'
            WHEN health_status = 'low_activity' THEN 'win_back' WHEN health_status = 'new' THEN 'train'
            ELSE 'routine' END AS retention_strategy
FROM t
ORDER BY CASE ltv_segment WHEN 'high' THEN 0 WHEN 'upper_mid' THEN 1 WHEN 'mid' THEN 2 WHEN 'low' THEN 3 ELSE 4 END,
         seller_count DESC, loyalty_segment, health_status
"""

def _signals(recent_from: str, before: str = "9999-01-01") -> str:
    return f"""
WITH {BASE},
p AS (SELECT db.seller_id, ss.seller_state, count(DISTINCT order_id) AS orders, sum(c) AS rev,
             count(DISTINCT customer_id) AS customers,
             count(DISTINCT CASE WHEN ts >= TIMESTAMP '{recent_from} 00:00:00' THEN order_id END) AS recent_orders,
             sum(CASE WHEN ts >= TIMESTAMP '{recent_from} 00:00:00' THEN c END) AS recent_rev
      FROM db JOIN (SELECT DISTINCT seller_id, seller_state FROM s) ss USING (seller_id)
      WHERE ts < TIMESTAMP '{before} 00:00:00' GROUP BY 1, 2),
peer AS (SELECT seller_state, sum(rev) AS peer_rev, count(rev) AS peer_n FROM p GROUP BY 1),
sig AS (SELECT p.seller_id, p.seller_state, CAST(orders AS BIGINT) AS current_orders,
               {as_decimal('rev', 2)} AS current_revenue, CAST(customers AS BIGINT) AS current_customers,
               CAST(recent_orders AS BIGINT) AS recent_orders, {as_decimal('recent_rev', 2)} AS recent_revenue,
               {round_div('rev * peer_n', 'peer_rev')} AS regional_performance_ratio,
               {round_div('recent_rev * 4', 'rev')} AS growth_acceleration
        FROM p JOIN peer ON p.seller_state IS NOT DISTINCT FROM peer.seller_state)
"""


_SIGNALS = _signals("2018-07-03")

OPPORTUNITY_SIGNALS = _SIGNALS + "SELECT * FROM sig"

_SCORED = """,
sc AS (SELECT *, CAST((CASE WHEN current_revenue > 1000 THEN 3 ELSE 1 END)
                 + (CASE WHEN recent_orders > 0.3 * current_orders THEN 2 ELSE 0 END)
                 + (CASE WHEN regional_performance_ratio > 1.5 THEN 2 ELSE 0 END)
                 + (CASE WHEN growth_acceleration > 1.2 THEN 3 ELSE 0 END) AS INTEGER) AS opportunity_score
       FROM sig WHERE current_orders > 0)
"""

OPPORTUNITY_RANKING = _SIGNALS + _SCORED + """
SELECT seller_id, seller_state, current_orders, current_revenue, current_customers, recent_orders, recent_revenue,
       regional_performance_ratio, growth_acceleration, opportunity_score,
       CASE WHEN growth_acceleration > 1.5 AND current_revenue > 500 THEN 'high_growth'
            WHEN regional_performance_ratio > 2 THEN 'regional_leader'
            WHEN recent_orders > 0.5 * current_orders THEN 'rising'
            WHEN current_revenue > 2000 THEN 'scale_up'
            WHEN current_customers >= 10 AND current_revenue < 500 THEN 'repeat_purchase'
            ELSE 'routine' END AS opportunity_type,
       CASE WHEN growth_acceleration > 1.5 AND current_revenue > 500 THEN 'assign_advisor'
            WHEN regional_performance_ratio > 2 THEN 'showcase'
            WHEN recent_orders > 0.5 * current_orders THEN 'support_supply'
            WHEN current_revenue > 2000 THEN 'extend_range'
            WHEN current_customers >= 10 AND current_revenue < 500 THEN 'repeat_campaign'
            ELSE 'routine' END AS action_plan,
       CASE WHEN opportunity_score >= 8 THEN 'P0' WHEN opportunity_score >= 6 THEN 'P1'
            WHEN opportunity_score >= 4 THEN 'P2' ELSE 'P3' END AS priority_level
FROM sc ORDER BY opportunity_score DESC, current_revenue DESC, seller_id ASC LIMIT 25
"""


def _backtest(date: str, recent_from: str, end: str) -> str:
    return _signals(recent_from, date) + _SCORED + f""",
later AS (SELECT seller_id, sum(c) AS next FROM db WHERE ts >= TIMESTAMP '{date} 00:00:00' AND ts < TIMESTAMP '{end} 00:00:00' GROUP BY 1),
both_sums AS (SELECT CASE WHEN opportunity_score >= 8 THEN 'P0' WHEN opportunity_score >= 6 THEN 'P1'
                     WHEN opportunity_score >= 4 THEN 'P2' ELSE 'P3' END AS priority_level, later.seller_id AS sold,
                     CAST(coalesce(recent_revenue, 0) * 100 AS HUGEINT) AS recent, coalesce(next, 0) AS next
              FROM sc LEFT JOIN later USING (seller_id))
SELECT DATE '{date}' AS as_of, priority_level, count(*) AS seller_count, {as_decimal('sum(recent)', 2)} AS recent_revenue,
       {as_decimal('sum(next)', 2)} AS next_revenue, count(sold) AS still_selling, count(*) FILTER (next > recent) AS grown,
       {round_div('(sum(next) - sum(recent)) * 100', 'sum(recent)')} AS growth_rate
FROM both_sums GROUP BY priority_level
"""


OPPORTUNITY_BACKTEST = " UNION ALL ".join(f"(SELECT * FROM ({_backtest(*dates)}))" for dates in (
    ("2017-10-01", "2017-07-03", "2017-12-30"), ("2018-01-01", "2017-10-03", "2018-04-01"),
    ("2018-04-01", "2018-01-01", "2018-06-30"), ("2018-07-01", "2018-04-02", "2018-09-29")))

"""Reference SQL (DuckDB) for the growth reports, used to test the Spark plans."""

from sellerlens.operators.sqlkit import BASE, as_decimal, round_div, round_units

SELLER_FIRST_ORDER = f"""
WITH {BASE}
SELECT seller_id, min(ts) AS first_order_date FROM db GROUP BY seller_id
"""

_MONTHLY = f"""
WITH {BASE},
first AS (SELECT seller_id, min(ts) AS first_ts FROM db GROUP BY seller_id),
m AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS year_month,
             count(DISTINCT seller_id) AS active_sellers, count(DISTINCT order_id) AS order_count,
             count(DISTINCT customer_id) AS customer_count, sum(c) AS gmv_c, count(c) AS priced,
             count(DISTINCT CASE WHEN price > 100 THEN seller_id END) AS premium_sellers
      FROM db WHERE ts >= TIMESTAMP '2017-01-01 00:00:00' AND ts < TIMESTAMP '2018-09-01 00:00:00'
      GROUP BY 1),
n AS (SELECT CAST(date_trunc('month', first_ts) AS DATE) AS year_month, count(*) AS new_sellers
      FROM first GROUP BY 1),
mm AS (SELECT m.*, CAST(coalesce(n.new_sellers, 0) AS BIGINT) AS new_sellers
       FROM m LEFT JOIN n USING (year_month))
"""

MONTHLY_METRICS = _MONTHLY + f"""
SELECT year_month, CAST(active_sellers AS BIGINT) AS active_sellers, CAST(order_count AS BIGINT) AS order_count,
       CAST(customer_count AS BIGINT) AS customer_count, {as_decimal('gmv_c', 2)} AS gmv,
       {round_div('gmv_c', '100 * priced', 6, 16)} AS avg_order_value,
       CAST(premium_sellers AS BIGINT) AS premium_sellers, new_sellers
FROM mm
"""

_GROWTH = _MONTHLY + f""",
g AS (SELECT *, lag(gmv_c) OVER (ORDER BY year_month) AS prev_c,
             lag(active_sellers) OVER (ORDER BY year_month) AS prev_a FROM mm),
growth AS (
SELECT strftime(year_month, '%Y-%m') AS year_month, CAST(active_sellers AS BIGINT) AS active_sellers,
       CAST(order_count AS BIGINT) AS order_count, CAST(customer_count AS BIGINT) AS customer_count,
       {as_decimal('gmv_c', 2)} AS gmv, {round_div('gmv_c', '100 * priced', 2, 16)} AS avg_order_value,
       CAST(premium_sellers AS BIGINT) AS premium_sellers, new_sellers,
       {round_div('(gmv_c - prev_c) * 100', 'prev_c')} AS gmv_growth_rate,
       {round_div('(active_sellers - prev_a) * 100', 'prev_a')} AS seller_growth_rate,
       {round_div('premium_sellers * 100', 'active_sellers')} AS premium_seller_ratio,
       {round_div('new_sellers * 100', 'active_sellers')} AS new_seller_ratio
FROM g)
"""

MONTHLY_GROWTH = _GROWTH + "SELECT * FROM growth"

MONTHLY_TREND = _GROWTH + """
SELECT year_month, active_sellers, order_count, gmv,
       CAST(gmv_growth_rate AS VARCHAR) || '%' AS gmv_growth,
       CAST(seller_growth_rate AS VARCHAR) || '%' AS seller_growth,
       CAST(premium_seller_ratio AS VARCHAR) || '%' AS premium_ratio,
       CAST(new_seller_ratio AS VARCHAR) || '%' AS new_seller_ratio,
       CASE WHEN gmv_growth_rate > 20 THEN 'fast_growth' WHEN gmv_growth_rate > 5 THEN 'steady_growth'
            WHEN gmv_growth_rate < -5 THEN 'slowing' WHEN gmv_growth_rate IS NULL THEN 'first_month'
            ELSE 'flat' END AS growth_status
FROM growth ORDER BY year_month DESC
"""


def _seller_months(since: str | None = None) -> str:
    where = f"WHERE ts >= TIMESTAMP '{since}'" if since else ""
    return f"""
WITH {BASE},
sm AS (SELECT db.seller_id, s.seller_state, CAST(date_trunc('month', ts) AS DATE) AS activity_month,
              count(DISTINCT order_id) AS monthly_orders, sum(c) AS rev_c,
              CAST(sum(price) AS DECIMAL(20,2)) AS monthly_revenue,
              count(DISTINCT product_id) AS unique_products
       FROM db JOIN (SELECT DISTINCT seller_id, seller_state FROM s) s USING (seller_id) {where}
       GROUP BY 1, 2, 3)
"""


SELLER_MONTHS = _seller_months() + """
SELECT seller_id, seller_state, activity_month, CAST(monthly_orders AS BIGINT) AS monthly_orders,
       monthly_revenue, CAST(unique_products AS BIGINT) AS unique_products FROM sm
"""


def _tenure(wrap: bool) -> str:
    months = ("(date_diff('month', min(activity_month) OVER (PARTITION BY seller_id), activity_month))")
    expr = f"{months} % 12" if wrap else months
    return _seller_months() + f""",
tenure AS (SELECT sm.*, CAST({expr} AS INTEGER) AS months_since_start,
    lag(monthly_revenue) OVER (PARTITION BY seller_id ORDER BY activity_month) AS prev_month_revenue,
    lag(rev_c) OVER (PARTITION BY seller_id ORDER BY activity_month) AS prev_c,
    lag(monthly_orders) OVER (PARTITION BY seller_id ORDER BY activity_month) AS prev_month_orders
  FROM sm)
"""


_TENURE_COLS = """
SELECT seller_id, seller_state, activity_month, CAST(monthly_orders AS BIGINT) AS monthly_orders,
       monthly_revenue, CAST(unique_products AS BIGINT) AS unique_products, months_since_start,
       prev_month_revenue, CAST(prev_month_orders AS BIGINT) AS prev_month_orders FROM tenure
"""

SELLER_TENURE = _tenure(True) + _TENURE_COLS
SELLER_TENURE_ELAPSED = _tenure(False) + _TENURE_COLS

# A growth rate in 10^-8 percent units: (x - p) * 100 / p rounded to 8 places.
_RATE8 = round_units("(rev_c - prev_c) * 100", "prev_c", 8)


def _retention(wrap: bool) -> str:
    return _tenure(wrap) + f""",
r AS (SELECT months_since_start, count(DISTINCT seller_id) AS active, count(*) AS n,
             sum(monthly_orders) AS orders, sum(rev_c) AS rev, count(rev_c) AS rev_n,
             sum(unique_products) AS products,
             sum(CASE WHEN prev_c > 0 THEN {_RATE8} END) AS rate_sum,
             count(CASE WHEN prev_c > 0 AND rev_c IS NOT NULL THEN 1 END) AS rate_n
      FROM tenure WHERE months_since_start <= 18 GROUP BY 1),
b AS (SELECT active AS base FROM r WHERE months_since_start = 0)
SELECT months_since_start, CAST(active AS BIGINT) AS active_sellers,
       {round_div('orders', 'n')} AS avg_monthly_orders,
       {round_div('rev', '100 * rev_n')} AS avg_monthly_revenue,
       {round_div('products', 'n')} AS avg_unique_products,
       {round_div('active * 100', 'base')} AS retention_rate,
       {round_div('rate_sum', 'rate_n * 100000000')} AS avg_growth_rate,
       CASE WHEN months_since_start = 0 THEN 'introduction' WHEN months_since_start <= 3 THEN 'growth'
            WHEN months_since_start <= 12 THEN 'maturity' ELSE 'stable' END AS lifecycle_stage
FROM r, b ORDER BY months_since_start
"""


LIFECYCLE_RETENTION = _retention(True)
LIFECYCLE_RETENTION_ELAPSED = _retention(False)

_MOMENTUM = _seller_months("2018-01-01 00:00:00") + f""",
mo AS (SELECT sm.*,
    lag(monthly_revenue) OVER w AS prev_month_revenue, lag(rev_c) OVER w AS prev_c,
    lag(monthly_orders) OVER w AS prev_month_orders,
    sum(rev_c) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma_c,
    count(rev_c) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma_n
  FROM sm WINDOW w AS (PARTITION BY seller_id ORDER BY activity_month))
"""

SELLER_MOMENTUM = _MOMENTUM + f"""
SELECT seller_id, seller_state, activity_month AS sales_month, monthly_revenue,
       CAST(monthly_orders AS BIGINT) AS monthly_orders, prev_month_revenue,
       CAST(prev_month_orders AS BIGINT) AS prev_month_orders,
       {round_div('ma_c', '100 * ma_n', 6)} AS ma3_revenue
FROM mo
"""

HIGH_GROWTH_SELLERS = _MOMENTUM + f""",
h AS (SELECT seller_id, seller_state, max(activity_month) AS last_m, count(*) AS months, sum(rev_c) AS tot,
             count(rev_c) AS tot_n, max(monthly_revenue) AS peak,
             sum(CASE WHEN prev_c > 0 THEN {_RATE8} END) AS rate_sum,
             count(CASE WHEN prev_c > 0 AND rev_c IS NOT NULL THEN 1 END) AS rate_n,
             stddev_samp(CAST(monthly_revenue AS DOUBLE)) / avg(CAST(monthly_revenue AS DOUBLE)) AS vol
      FROM mo WHERE monthly_revenue > 0 GROUP BY 1, 2 HAVING count(*) >= 2),
k AS (SELECT *, {round_div('rate_sum', 'rate_n * 100000000')} AS g2,
             CASE WHEN rate_n = 0 THEN NULL ELSE rate_sum / (rate_n * 100000000.0) END AS g_raw,
             tot / (tot_n * 100.0) AS mean_raw
      FROM h)
SELECT seller_id, seller_state, strftime(last_m, '%Y-%m') AS last_active_month, CAST(months AS BIGINT) AS active_months,
       {as_decimal('tot', 2)} AS total_revenue, {round_div('tot', '100 * tot_n')} AS avg_monthly_revenue,
       CAST(peak AS DECIMAL(20,2)) AS peak_monthly_revenue, g2 AS avg_monthly_growth_rate,
       vol AS revenue_volatility,
       CASE WHEN months = 1 THEN 'newcomer' WHEN g_raw > 30 THEN 'fast_growing'
            WHEN mean_raw > 500 AND months >= 3 THEN 'steady_high_output' WHEN peak > 1000 THEN 'potential_hit'
            ELSE 'steady' END AS growth_type,
       CASE WHEN months = 1 THEN 'onboard' WHEN g_raw > 30 THEN 'boost_traffic'
            WHEN mean_raw > 500 AND months >= 3 THEN 'deepen_partnership' WHEN peak > 1000 THEN 'replicate_hit'
            ELSE 'routine' END AS growth_suggestion
FROM k ORDER BY g2 DESC NULLS FIRST, tot DESC, seller_id ASC LIMIT 20
"""

COHORT_RETENTION_MATRIX = _seller_months() + f""",
c AS (SELECT seller_id, activity_month, min(activity_month) OVER (PARTITION BY seller_id) AS cohort_month FROM sm),
cells AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, activity_month) AS INTEGER) AS months_since_start,
                 count(DISTINCT seller_id) AS active FROM c GROUP BY 1, 2),
sizes AS (SELECT cohort_month, active AS size FROM cells WHERE months_since_start = 0)
SELECT cohort_month, months_since_start, CAST(active AS BIGINT) AS active_sellers, CAST(size AS BIGINT) AS cohort_size,
       {round_div('active * 100', 'size')} AS retention_rate
FROM cells JOIN sizes USING (cohort_month)
"""

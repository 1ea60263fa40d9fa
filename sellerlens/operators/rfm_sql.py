"""Reference SQL (DuckDB) for the RFM reports, used to test the Spark plans."""

from sellerlens.operators.sqlkit import BASE, as_decimal, round_div

_ACTIVITY = f"""
WITH {BASE},
a AS (SELECT i.seller_id, count(DISTINCT i.order_id) AS orders, sum(i.c) AS cents, count(i.c) AS priced,
             count(DISTINCT d.customer_id) AS customers, min(d.ts) AS first_ts, max(d.ts) AS last_ts,
             count(DISTINCT i.product_id) AS products
      FROM i LEFT JOIN d USING (order_id) GROUP BY i.seller_id),
base AS (SELECT s.*, a.* EXCLUDE (seller_id) FROM s LEFT JOIN a USING (seller_id))
"""

SELLER_PERFORMANCE = _ACTIVITY + f"""
SELECT seller_id, seller_state, seller_city,
       CAST(coalesce(orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(cents, 0) AS DECIMAL(38,0)) * 0.01 AS total_revenue,
       coalesce({round_div('cents', '100 * priced', 6, 16)}, 0) AS avg_order_value,
       CAST(coalesce(customers, 0) AS BIGINT) AS unique_customers,
       first_ts AS first_order_date, last_ts AS last_order_date,
       CASE WHEN coalesce(orders, 0) = 0 THEN 'none' WHEN orders <= 5 THEN 'low'
            WHEN orders <= 20 THEN 'medium' ELSE 'high' END AS frequency_category
FROM base
"""

_METRICS = _ACTIVITY + f""",
metrics AS (
SELECT seller_id, seller_state,
       CAST(coalesce(date_part('day', TIMESTAMP '2018-10-01 00:00:00' - last_ts), 365) AS BIGINT) AS recency_days,
       CAST(coalesce(orders, 0) AS BIGINT) AS frequency,
       CAST(CAST(coalesce(cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS monetary,
       CAST(coalesce(customers, 0) AS BIGINT) AS customer_count,
       coalesce({round_div('cents', '100 * priced', 6, 16)}, 0) AS avg_order_value,
       CAST(coalesce(products, 0) AS BIGINT) AS unique_products
FROM base)
"""

RFM_METRICS = _METRICS + "SELECT * FROM metrics"

_SCORES = _METRICS + """,
tiled AS (SELECT *,
    ntile(5) OVER (ORDER BY recency_days DESC, seller_id ASC) AS r,
    ntile(5) OVER (ORDER BY frequency ASC, seller_id ASC) AS f,
    ntile(5) OVER (ORDER BY monetary ASC, seller_id ASC) AS m
  FROM metrics),
scores AS (SELECT * EXCLUDE (r, f, m),
    CAST(CASE WHEN frequency = 0 THEN 1 ELSE r END AS INTEGER) AS recency_score,
    CAST(CASE WHEN frequency = 0 THEN 1 ELSE f END AS INTEGER) AS frequency_score,
    CAST(CASE WHEN monetary = 0 THEN 1 ELSE m END AS INTEGER) AS monetary_score
  FROM tiled)
"""

RFM_SCORES = _SCORES + "SELECT * FROM scores"

_TIERS = _SCORES + """,
tiers AS (SELECT *, recency_score + frequency_score + monetary_score AS rfm_total_score,
    CASE WHEN frequency = 0 THEN 'inactive'
         WHEN recency_score + frequency_score + monetary_score >= 12 THEN 'top'
         WHEN recency_score + frequency_score + monetary_score >= 8 THEN 'growing'
         WHEN recency_score + frequency_score + monetary_score >= 5 THEN 'active' ELSE 'watch' END AS seller_tier,
    CASE WHEN frequency = 0 THEN 'activate'
         WHEN recency_score <= 2 AND frequency_score >= 4 THEN 'reengage'
         WHEN monetary_score >= 4 AND frequency_score <= 2 THEN 'raise_frequency'
         WHEN recency_score >= 4 AND monetary_score >= 3 THEN 'churn_risk' ELSE 'healthy' END
      AS operation_suggestion
  FROM scores)
"""

RFM_TIERS = _TIERS + "SELECT * FROM tiers"

RFM_TOP_SELLERS = _TIERS + f"""
SELECT seller_id, seller_state, frequency AS order_count, monetary AS total_revenue, customer_count,
       CAST(round(avg_order_value, 2) AS DECIMAL(16,2)) AS avg_order_value,
       recency_score, frequency_score, monetary_score, rfm_total_score, seller_tier, operation_suggestion,
       CASE WHEN seller_tier = 'inactive' THEN 'high_priority' WHEN seller_tier = 'top' THEN 'core_account'
            WHEN seller_tier = 'growing' THEN 'key_support' WHEN operation_suggestion = 'churn_risk' THEN 'alert'
            ELSE 'routine' END AS priority_level
FROM tiers WHERE frequency > 0
ORDER BY monetary DESC, frequency DESC, seller_id ASC LIMIT 25
"""

RFM_TIER_SUMMARY = _TIERS + f""",
per AS (SELECT seller_tier, count(*) AS n, sum(frequency) AS orders, sum(CAST(monetary * 100 AS HUGEINT)) AS c
        FROM tiers GROUP BY seller_tier),
tot AS (SELECT sum(n) AS n_all, sum(c) AS c_all FROM per)
SELECT seller_tier, CAST(n AS BIGINT) AS seller_count,
       {round_div('orders', 'n')} AS avg_orders,
       {as_decimal('c', 2)} AS total_revenue,
       {round_div('c', '100 * n')} AS avg_revenue,
       {round_div('n * 100', 'n_all')} AS seller_percentage,
       {round_div('c * 100', 'c_all')} AS revenue_percentage
FROM per, tot
ORDER BY CASE seller_tier WHEN 'top' THEN 0 WHEN 'growing' THEN 1 WHEN 'active' THEN 2 WHEN 'watch' THEN 3 ELSE 4 END
"""

RFM_TOP_SELLERS_BY_STATE = _METRICS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY seller_state
                                        ORDER BY monetary DESC, frequency DESC, seller_id ASC) AS rn
           FROM metrics WHERE frequency > 0)
SELECT seller_state, CAST(rn AS INTEGER) AS state_rank, seller_id, frequency AS order_count,
       monetary AS total_revenue
FROM ranked WHERE rn <= 5
"""

STATE_TIER_MIX = _TIERS + f""",
mix AS (SELECT seller_state, seller_tier, count(*) AS n, sum(monetary) AS monetary FROM tiers GROUP BY ALL),
st AS (SELECT seller_state, sum(n) AS n_state FROM mix GROUP BY ALL)
SELECT mix.seller_state, seller_tier, CAST(n AS BIGINT) AS seller_count, CAST(monetary AS DECIMAL(20,2)) AS monetary,
       {round_div('n * 100', 'n_state')} AS state_share
FROM mix JOIN st ON mix.seller_state IS NOT DISTINCT FROM st.seller_state
"""

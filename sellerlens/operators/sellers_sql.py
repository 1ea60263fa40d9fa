"""Reference SQL (DuckDB) for seller master data and service figures, used to test the Spark plans."""

from sellerlens.operators.sqlkit import BASE, round_div


def _tidy(column: str) -> str:
    return rf"trim(regexp_replace({column}, '[\s\pZ]+', ' ', 'g'))"


_CLEAN = rf"""
clean AS (
SELECT seller_id, CASE WHEN regexp_full_match(z, '[0-9]{{1,5}}') THEN lpad(z, 5, '0') END AS seller_zip_code_prefix,
       CASE WHEN length(city) BETWEEN 1 AND 50 THEN city END AS seller_city,
       CASE WHEN regexp_full_match(st, '[A-Z]{{2}}') THEN st END AS seller_state
FROM (SELECT DISTINCT seller_id, {_tidy('seller_zip_code_prefix')} AS z, upper({_tidy('seller_state')}) AS st,
             replace(trim(regexp_replace(lower(strip_accents({_tidy('seller_city')})), '(/|,| - ).*', '')), '´', '''') AS city
      FROM sellers))
"""

# Distinct delivered items of known sellers, with all columns of their order.
_LINES = """
lines AS (SELECT i.seller_id, i.price, i.freight_value, o.*
          FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM order_headers) o USING (order_id)
          WHERE o.order_status = 'delivered' AND i.seller_id IN (SELECT seller_id FROM sellers)),
sold AS (SELECT DISTINCT l.* EXCLUDE (price, freight_value), s.seller_state FROM lines l JOIN sellers s USING (seller_id))
"""

CLEAN_SELLER_TABLE = f"WITH {_CLEAN} SELECT * FROM clean"

MONTHLY_SALES_ROLLUP = f"""
WITH {_CLEAN}, {_LINES},
placed AS (SELECT lines.*, seller_state, seller_city, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS year_month
           FROM lines JOIN clean USING (seller_id))
SELECT year_month, CASE grouping(seller_state, seller_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'platform' END AS level,
       seller_state, seller_city, count(DISTINCT seller_id) AS active_sellers, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS gmv,
       CAST(coalesce(sum(freight_value), 0) AS DECIMAL(20,2)) AS freight
FROM placed
GROUP BY GROUPING SETS ((year_month, seller_state, seller_city), (year_month, seller_state), (year_month))
"""

SELLER_DELIVERY_PERFORMANCE = f"""
WITH {_LINES},
days AS (SELECT *, CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS delay,
                CAST(order_delivered_customer_date AS DATE) - CAST(order_delivered_carrier_date AS DATE) AS transit FROM sold),
own AS (SELECT seller_id, seller_state, count(*) AS n, count(delay) AS dated, count(*) FILTER (delay <= 0) AS good,
               sum(delay) AS delay, sum(transit) AS transit, count(transit) AS moved FROM days GROUP BY ALL),
peers AS (SELECT seller_state, count(delay) AS dated, count(*) FILTER (delay <= 0) AS good, sum(delay) AS delay FROM days GROUP BY ALL)
SELECT seller_id, own.seller_state, n AS delivered_orders, own.dated AS dated_orders,
       {round_div('own.good * 100', 'own.dated')} AS on_time_rate, {round_div('own.delay', 'own.dated')} AS mean_delay_days,
       {round_div('transit', 'moved')} AS mean_transit_days, {round_div('peers.good * 100', 'peers.dated')} AS state_on_time_rate,
       {round_div('peers.delay', 'peers.dated')} AS state_mean_delay_days
FROM own JOIN peers ON own.seller_state IS NOT DISTINCT FROM peers.seller_state
"""

SELLER_REPEAT_CUSTOMERS = f"""
WITH {_LINES},
again AS (SELECT DISTINCT a.seller_id, a.customer_id FROM sold a JOIN sold b
          ON a.seller_id = b.seller_id AND a.customer_id = b.customer_id AND a.order_id <> b.order_id
          AND b.order_purchase_timestamp BETWEEN a.order_purchase_timestamp AND a.order_purchase_timestamp + INTERVAL 2160 HOUR),
per AS (SELECT seller_id, seller_state, count(DISTINCT customer_id) AS customers FROM sold GROUP BY ALL),
rep AS (SELECT seller_id, count(*) AS n FROM again GROUP BY ALL)
SELECT seller_id, seller_state, customers, coalesce(n, 0) AS repeat_customers,
       {round_div('coalesce(n, 0) * 100', 'customers')} AS repeat_rate
FROM per LEFT JOIN rep USING (seller_id)
"""

SELLER_ONBOARDING_FUNNEL = f"""
WITH {_LINES},
ranked AS (SELECT seller_id, order_purchase_timestamp AS ts, row_number() OVER (PARTITION BY seller_id ORDER BY order_purchase_timestamp) AS r
           FROM sold),
started AS (SELECT s.seller_id, min(ts) AS first_ts FROM (SELECT DISTINCT seller_id FROM sellers) s LEFT JOIN ranked USING (seller_id) GROUP BY ALL),
steps AS (SELECT date_trunc('month', first_ts) AS month, milestone, datesub('hour', first_ts, ts) // 24 AS days
          FROM started CROSS JOIN (SELECT unnest([1, 3, 10, 20]) AS milestone)
          LEFT JOIN ranked ON ranked.seller_id = started.seller_id AND r = milestone)
SELECT CAST(month AS DATE) AS cohort_month, milestone, count(*) AS cohort_size, count(days) AS reached,
       {round_div('count(days) * 100', 'count(*)')} AS reach_rate, median(days) AS median_days
FROM steps GROUP BY ALL
"""

RANGE_EXTENSION_SUGGESTIONS = f"""
WITH {BASE},
sold AS (SELECT seller_id, product_id, order_id, seller_state FROM db JOIN s USING (seller_id)),
listed AS (SELECT seller_state, product_id, count(DISTINCT order_id) AS state_orders, count(DISTINCT seller_id) AS state_sellers
           FROM sold GROUP BY ALL)
SELECT t.seller_id, CAST(row_number() OVER (PARTITION BY t.seller_id ORDER BY state_orders DESC, l.product_id) AS INT) AS suggestion_rank,
       l.product_id, state_orders, state_sellers
FROM (SELECT DISTINCT seller_id, seller_state FROM sold) t JOIN listed l ON t.seller_state IS NOT DISTINCT FROM l.seller_state
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.seller_id = t.seller_id AND i.product_id = l.product_id)
QUALIFY suggestion_rank <= 5
"""

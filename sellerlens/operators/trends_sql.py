"""Reference SQL (DuckDB) for survival, the growth bridge and suspicious prices, used to test the Spark plans."""

from sellerlens.operators.sqlkit import BASE

_MONTHS = f"{BASE}, m AS (SELECT seller_id, CAST(date_trunc('month', ts) AS DATE) AS month, coalesce(sum(price), 0) AS r FROM db GROUP BY ALL)"

SURVIVAL_CURVE = f"""
WITH {_MONTHS},
f AS (SELECT min(month) AS a, max(month) AS b FROM m GROUP BY seller_id HAVING min(month) <= DATE '2018-06-01'),
t AS (SELECT CAST(year(a) AS INT) AS cohort_year, b <= DATE '2018-06-01' AS done, datediff('month', a, least(b, DATE '2018-06-01')) AS d FROM f),
g AS (SELECT cohort_year, unnest(range(0, max(d) + 1)) AS month FROM t GROUP BY 1),
r AS (SELECT g.cohort_year, g.month, count(*) AS at_risk, count(*) FILTER (done AND d = g.month) AS ended
      FROM g JOIN t ON t.cohort_year = g.cohort_year AND d >= g.month GROUP BY ALL),
curve AS (SELECT a.cohort_year, a.month, a.at_risk, a.ended, product(1 - b.ended / b.at_risk) AS survival,
             sum(CASE WHEN b.at_risk > b.ended THEN b.ended / (b.at_risk * (b.at_risk - b.ended)) END) AS v
      FROM r a JOIN r b ON a.cohort_year = b.cohort_year AND b.month <= a.month GROUP BY ALL)
SELECT cohort_year, CAST(month AS INT) AS month, at_risk, ended, survival,
       CASE WHEN survival > 0 THEN greatest(0, survival - 1.96 * survival * sqrt(v)) END AS lower,
       CASE WHEN survival > 0 THEN least(1, survival + 1.96 * survival * sqrt(v)) END AS upper FROM curve
"""

GMV_GROWTH_BRIDGE = f"""
WITH {_MONTHS},
every AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS year_month FROM m),
pairs AS (SELECT y.year_month, s.seller_id, s.f, n.r AS now, b.r AS before
          FROM every y CROSS JOIN (SELECT seller_id, min(month) AS f FROM m GROUP BY 1) s
          LEFT JOIN m n ON n.seller_id = s.seller_id AND n.month = y.year_month
          LEFT JOIN m b ON b.seller_id = s.seller_id AND b.month = y.year_month - INTERVAL 1 MONTH)
SELECT year_month, coalesce(sum(before), 0) AS previous_gmv, coalesce(sum(now) FILTER (year_month = f), 0) AS new_gmv,
       coalesce(sum(now) FILTER (year_month > f AND before IS NULL), 0) AS returned_gmv,
       coalesce(sum(now - before) FILTER (now > before), 0) AS growth_gmv, coalesce(sum(now - before) FILTER (now < before), 0) AS decline_gmv,
       coalesce(-sum(before) FILTER (now IS NULL), 0) AS lost_gmv, coalesce(sum(now), 0) AS gmv,
       count(now) FILTER (year_month = f) AS new_sellers, count(now) FILTER (year_month > f AND before IS NULL) AS returned_sellers,
       count(before) FILTER (now IS NULL) AS lost_sellers
FROM pairs GROUP BY year_month
"""

SUSPICIOUS_PRICES = """
WITH i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price FROM order_items),
u AS (SELECT product_id, CAST(list_sum(list_slice(p, (n + 1) // 2, n // 2 + 1)) AS DECIMAL(20,3)) / (2 - n % 2) AS usual
      FROM (SELECT product_id, list(price ORDER BY price) AS p, count(price) AS n FROM i WHERE price IS NOT NULL GROUP BY 1) WHERE n >= 5)
SELECT order_id, order_item_id, product_id, seller_id, price, CAST(usual AS DECIMAL(20,3)) AS usual_price,
       CASE WHEN price > usual THEN 'high' ELSE 'low' END AS problem
FROM i JOIN u USING (product_id) WHERE price > CAST(usual AS DECIMAL(20,3)) * 10 OR price * 10 < CAST(usual AS DECIMAL(20,3))
"""

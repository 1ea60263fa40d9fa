"""Reference SQL (DuckDB) for the alerts of silent sellers, used to test the stream."""

from sellerlens.operators.sqlkit import BASE

SILENT_SELLERS = f"""
WITH {BASE}, t AS (SELECT DISTINCT seller_id, ts FROM db WHERE ts IS NOT NULL),
n AS (SELECT seller_id, ts AS quiet_since, ts + INTERVAL 90 DAY AS alert_at,
             lead(ts) OVER (PARTITION BY seller_id ORDER BY ts) AS resumed_at FROM t)
SELECT * FROM n WHERE alert_at <= (SELECT max(ts) FROM o) AND (resumed_at IS NULL OR resumed_at > alert_at)
"""

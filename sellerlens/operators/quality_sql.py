"""Reference SQL (DuckDB) for the load checks, validation reports and change feed."""


TABLE_ROW_COUNTS = """
SELECT 'sellers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sellers
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_items', count(*) FROM order_items
"""

LOAD_CHECK = """
SELECT s.n AS sellers_count, o.n AS orders_count, i.n AS items_count, s.n > 0 AND o.n > 0 AND i.n > 0 AS passed
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM sellers) s, (SELECT CAST(count(*) AS BIGINT) AS n FROM order_headers) o,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM order_items) i
"""

KEY_VIOLATIONS = """
SELECT 'sellers' AS table_name, seller_id AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM sellers GROUP BY 2 HAVING seller_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_headers', order_id, count(*) FROM order_headers GROUP BY 2 HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, CASE WHEN order_id IS NULL OR order_item_id IS NULL THEN NULL
                           ELSE order_id || '|' || CAST(order_item_id AS VARCHAR) END AS key_value, count(*) AS row_count
FROM order_items GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
"""

_WIDTHS = {
    "sellers": [("seller_id", 32), ("seller_zip_code_prefix", 5), ("seller_city", 50), ("seller_state", 2)],
    "order_headers": [("order_id", 32), ("customer_id", 32), ("order_status", 20)],
    "order_items": [("order_id", 32), ("product_id", 32), ("seller_id", 32)],
}

TYPE_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(CASE WHEN length({c}) > {w} THEN 1 END) AS BIGINT) AS violations FROM {t}"
    for t, cols in _WIDTHS.items() for c, w in cols)

STATUS_VALUE_PROFILE = """
SELECT order_status, CAST(count(*) AS BIGINT) AS row_count,
       CASE WHEN order_status IS NULL THEN NULL
            ELSE order_status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing',
                                  'created', 'approved') END AS canonical
FROM order_headers GROUP BY order_status
"""

_LATEST = """
ev AS (SELECT DISTINCT change_id, order_id, order_status, changed_at, received_at FROM order_changes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, received_at DESC,
                                        change_id DESC) AS rn,
                  count(*) OVER (PARTITION BY order_id) AS n FROM ev),
latest AS (SELECT order_id, order_status, changed_at, n FROM ranked WHERE rn = 1),
snap AS (SELECT DISTINCT order_id, order_status FROM order_headers)
"""

APPLY_ORDER_CHANGES = f"""
WITH {_LATEST}
SELECT snap.order_id, coalesce(latest.order_status, snap.order_status) AS order_status,
       latest.changed_at AS status_changed_at,
       CASE WHEN latest.order_id IS NULL THEN 'snapshot' ELSE 'change' END AS source
FROM snap LEFT JOIN latest USING (order_id)
"""

ORDER_STATUS_HISTORY = """
WITH ev AS (SELECT DISTINCT change_id, order_id, order_status, changed_at, received_at FROM order_changes)
SELECT order_id, change_id, order_status, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(change_id) OVER w IS NULL AS is_current
FROM ev WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, received_at, change_id)
"""

STATUS_RECONCILIATION = f"""
WITH {_LATEST}
SELECT snap.order_id, snap.order_status AS snapshot_status, latest.order_status AS change_status,
       latest.changed_at AS changed_at,
       CASE WHEN lower(trim(snap.order_status)) = lower(trim(latest.order_status)) THEN 'spelling'
            ELSE 'status' END AS kind
FROM snap JOIN latest USING (order_id)
WHERE snap.order_status IS DISTINCT FROM latest.order_status
"""

CURRENT_ORDER_STATUS = f"""
WITH {_LATEST}
SELECT order_id, order_status, changed_at AS status_changed_at, CAST(n AS BIGINT) AS event_count FROM latest
"""

DAILY_STATUS_CHANGES = """
WITH ev AS (SELECT DISTINCT change_id, order_id, order_status, changed_at, received_at FROM order_changes)
SELECT CAST(changed_at AS DATE) AS change_day, order_status, CAST(count(*) AS BIGINT) AS changes FROM ev GROUP BY 1, 2
"""

REFERENTIAL_ORPHANS = """
WITH i AS (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_items),
o AS (SELECT DISTINCT order_id FROM order_headers),
s AS (SELECT DISTINCT seller_id FROM sellers),
ch AS (SELECT DISTINCT change_id, order_id FROM order_changes)
SELECT DISTINCT * FROM (
  SELECT 'item_without_order' AS problem, order_id || '|' || CAST(order_item_id AS VARCHAR) AS key_value
  FROM i WHERE order_id NOT IN (SELECT order_id FROM o)
  UNION ALL SELECT 'item_without_seller', order_id || '|' || CAST(order_item_id AS VARCHAR)
  FROM i WHERE seller_id NOT IN (SELECT seller_id FROM s)
  UNION ALL SELECT 'order_without_items', order_id FROM o WHERE order_id NOT IN (SELECT order_id FROM i)
  UNION ALL SELECT 'change_without_order', CAST(change_id AS VARCHAR) FROM ch
  WHERE order_id NOT IN (SELECT order_id FROM o))
"""

MONTHLY_GMV = """
WITH i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price FROM order_items),
d AS (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM order_headers WHERE order_status = 'delivered'),
b AS (SELECT i.*, d.ts FROM i JOIN d USING (order_id) WHERE seller_id IN (SELECT seller_id FROM sellers))
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, CAST(sum(price) AS DECIMAL(20,2)) AS gmv,
       CAST(count(*) AS BIGINT) AS item_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM b GROUP BY 1
"""

NEW_SELLERS = """
WITH i AS (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_items),
d AS (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM order_headers WHERE order_status = 'delivered'),
f AS (SELECT seller_id, min(ts) AS first_ts FROM i JOIN d USING (order_id)
      WHERE seller_id IN (SELECT seller_id FROM sellers) GROUP BY 1)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS first_month, CAST(count(*) AS BIGINT) AS new_sellers
FROM f GROUP BY 1
"""


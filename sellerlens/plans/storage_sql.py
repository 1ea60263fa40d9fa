"""Reference SQL (DuckDB) for what the storage jobs return, used to test them."""

from sellerlens.sources.tables import TABLES

SELLER_LOOKUP_PROFILE = """
WITH o AS (SELECT order_id, max(order_purchase_timestamp) AS ts FROM order_headers GROUP BY 1)
SELECT seller_id, count(*) AS item_rows, count(DISTINCT i.order_id) AS order_count,
       count(DISTINCT o.order_id) AS found_orders, max(o.ts) AS last_purchase
FROM order_items i LEFT JOIN o USING (order_id) GROUP BY seller_id
"""


def _profile(table: str, column: str, kind: str) -> str:
    value = {"string": f"length({column})", "timestamp_ntz": f"epoch_us({column})"}.get(kind, column)
    empty = f"count(*) FILTER ({column} = '')" if kind == "string" else "0"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count, "
            f"{empty} AS empty_count, count(DISTINCT {column}) AS distinct_count, CAST(sum({value}) AS DECIMAL(38,2)) AS value_sum FROM {table}")


COLUMN_PROFILE = " UNION ALL ".join(
    _profile(table, field.name, field.dataType.typeName())
    for table in ("sellers", "order_headers", "order_items") for field in TABLES[table][0])

"""Helpers for writing exact reference SQL (DuckDB dialect).

DuckDB divides decimals into doubles, so reference queries round ratios
exactly on integers: ``round(n / d, k)`` half away from zero is
``sign(n) * ((2 * |n| * 10^k + d) // (2 * d))`` units of ``10^-k`` for
``d > 0``. Money enters as integer cents.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def round_units(num: str, den: str, places: int) -> str:
    """``num / den`` rounded half away from zero, in units of 10^-places (an integer); NULL when den is 0."""
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * "
            f"((2 * abs({num}) * {scale} + ({den})) // (2 * ({den}))) END)")


def as_decimal(units: str, places: int, precision: int = 20) -> str:
    step = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * {step} AS DECIMAL({precision},{places}))"


def round_div(num: str, den: str, places: int = 2, precision: int = 20) -> str:
    """``num / den`` rounded to ``places`` as ``decimal(precision, places)``."""
    return as_decimal(round_units(num, den, places), places, precision)


# Distinct rows of the three tables, keeping only what the reports use.
BASE = """
s AS (SELECT DISTINCT seller_id, seller_state, seller_city FROM sellers),
i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price,
             CAST(price * 100 AS HUGEINT) AS c FROM order_items),
o AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp AS ts FROM order_headers),
d AS (SELECT * FROM o WHERE order_status = 'delivered'),
db AS (SELECT i.*, d.customer_id, d.ts FROM i JOIN d USING (order_id)
       WHERE i.seller_id IN (SELECT seller_id FROM s))
"""

"""The delivered base: items of delivered orders sold by known sellers.

Items meet their orders first, one shuffle of each on order_id, and repeated rows
are dropped afterwards, where they lie together. Callers that group by seller
aggregate first and meet the sellers table afterwards (one row per seller on each
side); callers that group by anything else keep only items of known sellers with a
semi join, which adaptive execution broadcasts when the sellers table is small and
splits by skew otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.exprs import timestamp
from sellerlens.sources.tables import DELIVERED, Marketplace

TS = "order_purchase_timestamp"


def with_order_mark(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``new_order``: 1 on one line of each seller's order, null on its others.

    Its count is the number of distinct orders of sellers or of their months. The lines of an
    order still lie together after the join to orders, so marking them needs no shuffle.
    """
    rank = F.row_number().over(Window.partitionBy("order_id", "seller_id").orderBy("order_item_id"))
    return lines.withColumn("new_order", F.when(rank == 1, 1))


def item_lines(m: Marketplace) -> DataFrame:
    """Every distinct item with customer and purchase time of its order if that is delivered, written once for many reports."""
    items = m.items.select("order_id", "order_item_id", "seller_id", "product_id", "price")
    delivered = m.orders.filter(F.col("order_status") == DELIVERED).select("order_id", "customer_id", TS, F.lit(True).alias("delivered"))
    return with_order_mark(items.join(delivered, "order_id", "left").distinct())


def delivered_lines(m: Marketplace, item_cols=("seller_id", "product_id", "price"),
                    order_cols=("customer_id", TS), since: str | None = None,
                    until: str | None = None) -> DataFrame:
    """Distinct items joined to their delivered order, optionally ``since <= ts < until``.

    Items of unknown sellers are still present; see :func:`known_seller_lines`.
    The time filter is on the raw timestamp, so it reaches the Parquet scan.
    """
    orders = F.col("order_status") == "delivered"
    if since is not None:
        orders = orders & (F.col(TS) >= timestamp(since))
    if until is not None:
        orders = orders & (F.col(TS) < timestamp(until))
    needed = list(dict.fromkeys(["order_id", "order_item_id", *item_cols, *order_cols]))
    if m.lines is not None and set(needed) <= set(m.lines.columns):
        in_time = [F.col(TS) >= timestamp(since)] * (since is not None) + [F.col(TS) < timestamp(until)] * (until is not None)
        return m.lines.filter(reduce(Column.__and__, in_time, F.col("delivered"))).select(*needed, "new_order")
    items = m.items.select(*dict.fromkeys(["order_id", "order_item_id", *item_cols]))
    delivered = m.orders.filter(orders).select(*dict.fromkeys(["order_id", *order_cols]))
    return with_order_mark(items.join(delivered, "order_id").distinct())


def known_seller_lines(m: Marketplace, lines: DataFrame) -> DataFrame:
    """Keep lines whose seller is in the sellers table."""
    return lines.join(m.seller_ids(), "seller_id", "left_semi")


def with_seller_state(m: Marketplace, per_seller: DataFrame) -> DataFrame:
    """Attach seller_state to per-seller rows, dropping sellers not in the sellers table."""
    return per_seller.join(m.unique_sellers("seller_state"), "seller_id")

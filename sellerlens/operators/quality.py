"""Load checks and validation reports over the stored tables.

These read the tables as stored, repeats included, unless a report says
otherwise. Each is one aggregate pass per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.exprs import timestamp
from sellerlens.sources.tables import Marketplace, distinct_rows

# Canonical order statuses: any other spelling (case, spaces, British "cancelled")
# is a data-entry variant.
CANONICAL_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced",
                      "processing", "created", "approved"]

# Declared text widths of the checked columns, in characters.
TEXT_WIDTHS = {
    "sellers": [("seller_id", 32), ("seller_zip_code_prefix", 5), ("seller_city", 50),
                ("seller_state", 2)],
    "order_headers": [("order_id", 32), ("customer_id", 32), ("order_status", 20)],
    "order_items": [("order_id", 32), ("product_id", 32), ("seller_id", 32)],
}


def _tables(m: Marketplace) -> dict[str, DataFrame]:
    return {"sellers": m.sellers, "order_headers": m.orders, "order_items": m.items}


def table_row_counts(m: Marketplace) -> DataFrame:
    """Rows of each table as stored, repeats included."""
    counts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in _tables(m).items()]
    return reduce(DataFrame.unionByName, counts)


def load_check(m: Marketplace) -> DataFrame:
    """One row: the three counts and whether all are above zero. Never raises."""
    t = _tables(m)
    counts = [df.select(F.count(F.lit(1)).cast("long")).scalar().alias(f"{alias}_count")
              for alias, df in (("sellers", t["sellers"]), ("orders", t["order_headers"]),
                                ("items", t["order_items"]))]
    row = m.sellers.sparkSession.range(1).select(*counts)  # one row of three scalar subqueries
    return row.withColumn("passed", (F.col("sellers_count") > 0) & (F.col("orders_count") > 0)
                          & (F.col("items_count") > 0))


def key_violations(m: Marketplace) -> DataFrame:
    """Key values that are NULL or held by more than one row, per table."""
    keys = {
        "sellers": F.col("seller_id"),
        "order_headers": F.col("order_id"),
        "order_items": F.concat_ws("|", F.col("order_id"), F.col("order_item_id").cast("string")),
    }
    nulls = {
        "sellers": F.col("seller_id").isNull(),
        "order_headers": F.col("order_id").isNull(),
        "order_items": F.col("order_id").isNull() | F.col("order_item_id").isNull(),
    }
    parts = []
    for name, df in _tables(m).items():
        key = F.when(~nulls[name], keys[name])
        parts.append(df.groupBy(key.alias("key_value"))
                     .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
                     .select(F.lit(name).alias("table_name"), "key_value", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def type_violations(m: Marketplace) -> DataFrame:
    """Per checked text column: rows longer than the declared width (NULL never violates)."""
    parts = []
    for name, df in _tables(m).items():
        widths = TEXT_WIDTHS[name]
        counts = df.agg(*[F.count_if(F.char_length(c) > w).alias(c) for c, w in widths])
        stack = ", ".join(f"'{c}', `{c}`" for c, _ in widths)
        parts.append(counts.selectExpr(f"stack({len(widths)}, {stack}) as (column_name, violations)")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("violations").cast("long").alias("violations")))
    return reduce(DataFrame.unionByName, parts)


def preview_rows(m: Marketplace, n: int = 3) -> DataFrame:
    """A few stored rows of each table, tagged with the table name."""
    shown = [
        m.sellers.select(F.lit("sellers").alias("table_name"), F.col("seller_id").alias("id_1"),
                         F.col("seller_state").alias("id_2"), F.lit(None).cast("decimal(10,2)").alias("price")),
        m.orders.select(F.lit("order_headers").alias("table_name"), F.col("order_id").alias("id_1"),
                        F.col("order_status").alias("id_2"), F.lit(None).cast("decimal(10,2)").alias("price")),
        m.items.select(F.lit("order_items").alias("table_name"), F.col("order_id").alias("id_1"),
                       F.col("seller_id").alias("id_2"), F.col("price")),
    ]
    return reduce(DataFrame.unionByName, [df.limit(n) for df in shown])


def status_value_profile(orders: DataFrame) -> DataFrame:
    """Every stored status value (NULL included) with its row count and whether it is canonical."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        "order_status", "row_count",
        F.when(F.col("order_status").isNotNull(), F.col("order_status").isin(CANONICAL_STATUSES))
        .alias("canonical"))


def referential_orphans(m: Marketplace, changes: DataFrame) -> DataFrame:
    """Rows whose references do not resolve across the four order tables.

    Anti joins on distinct keys; adaptive execution splits a skewed seller on
    the item side.
    """
    items = m.unique_items("seller_id")
    item_key = F.concat_ws("|", F.col("order_id"), F.col("order_item_id").cast("string"))
    order_ids = m.unique_orders().select("order_id")
    parts = [
        items.join(order_ids, "order_id", "left_anti")
        .select(F.lit("item_without_order").alias("problem"), item_key.alias("key_value")),
        items.join(m.unique_sellers().select("seller_id"), "seller_id", "left_anti")
        .select(F.lit("item_without_seller").alias("problem"), item_key.alias("key_value")),
        order_ids.join(items.select("order_id"), "order_id", "left_anti")
        .select(F.lit("order_without_items").alias("problem"), F.col("order_id").alias("key_value")),
        distinct_rows(changes, ("change_id",), ["order_id"]).join(order_ids, "order_id", "left_anti")
        .select(F.lit("change_without_order").alias("problem"),
                F.col("change_id").cast("string").alias("key_value")),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()




def column_profile(table: str, df: DataFrame) -> DataFrame:
    """One row per column: row, null, empty and distinct counts, and a sum that changes with any value.

    The sum is of numbers themselves, of texts' lengths in code points and of times'
    microseconds since 1970. Distinct values are counted column by column, each with a
    shuffle of its distinct values only.
    """
    parts = []
    for field in df.schema:
        c, kind = F.col(field.name), field.dataType.typeName()
        value = {"string": F.length(c), "timestamp_ntz": F.timestamp_diff("MICROSECOND", timestamp("1970-01-01 00:00:00"), c)}.get(kind, c)
        empty = (c == "") if kind == "string" else F.lit(False)
        counted = df.groupBy(c.alias("_value")).agg(
            F.count(F.lit(1)).alias("_rows"), F.first(value.cast("decimal(38,2)")).alias("_number"), F.first(empty).alias("_empty"))
        parts.append(counted.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_rows"))), F.lit(0)).alias("null_count"),
            F.coalesce(F.sum(F.when(F.col("_empty"), F.col("_rows"))), F.lit(0)).alias("empty_count"),
            F.count("_value").alias("distinct_count"),
            F.sum((F.col("_number") * F.col("_rows").cast("decimal(18,0)")).cast("decimal(38,2)")).cast("decimal(38,2)").alias("value_sum"))
            .select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def suspicious_prices(items: DataFrame, factor: int = 10, min_prices: int = 5) -> DataFrame:
    """Item rows whose price is more than ``factor`` times, or less than a ``factor``-th of, their product's median.

    The median is exact: prices are counted by value before they meet, so a product
    that sells very often costs no more than its number of different prices.
    """
    rows = distinct_rows(items, ("order_id", "order_item_id"), ["product_id", "seller_id", "price"])
    usual = (rows.filter("price is not null").groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("product_id").agg(F.sum("n").alias("prices"), F.percentile("price", F.lit(0.5), F.col("n")).cast("decimal(20,3)").alias("usual_price"))
             .filter(F.col("prices") >= min_prices))
    high, low = F.col("price") > F.col("usual_price") * factor, F.col("price") * factor < F.col("usual_price")
    return (rows.join(usual, "product_id").filter(high | low)
            .select("order_id", "order_item_id", "product_id", "seller_id", "price", "usual_price", F.when(high, "high").otherwise("low").alias("problem")))

"""The marketplace tables: declared schemas, loading and exact de-duplication.

Schemas are fixed, never inferred. Text stays exactly as stored: ids,
statuses and states are compared byte for byte, so ``'Delivered'`` is not a
delivered order and ``'qp'`` is not the state ``'QP'``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

PRICE = DecimalType(10, 2)

SELLERS_SCHEMA = StructType([
    StructField("seller_id", StringType(), False),
    StructField("seller_zip_code_prefix", StringType()),
    StructField("seller_city", StringType()),
    StructField("seller_state", StringType()),
])

ORDERS_SCHEMA = StructType([
    StructField("order_id", StringType(), False),
    StructField("customer_id", StringType()),
    StructField("order_status", StringType()),
    StructField("order_purchase_timestamp", TimestampNTZType()),
    StructField("order_approved_at", TimestampNTZType()),
    StructField("order_delivered_carrier_date", TimestampNTZType()),
    StructField("order_delivered_customer_date", TimestampNTZType()),
    StructField("order_estimated_delivery_date", TimestampNTZType()),
])

ITEMS_SCHEMA = StructType([
    StructField("order_id", StringType(), False),
    StructField("order_item_id", IntegerType(), False),
    StructField("product_id", StringType()),
    StructField("seller_id", StringType()),
    StructField("shipping_limit_date", TimestampNTZType()),
    StructField("price", PRICE),
    StructField("freight_value", PRICE),
])

CHANGES_SCHEMA = StructType([
    StructField("change_id", LongType(), False),
    StructField("order_id", StringType(), False),
    StructField("order_status", StringType(), False),
    StructField("changed_at", TimestampNTZType(), False),
    StructField("received_at", TimestampNTZType(), False),
])

UPLOAD_LINES_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("line", StringType(), False),
])

# Stored table name -> (schema, primary key). Rows that agree on the key are
# exact copies of one another, which is what lets de-duplication shuffle on
# the key alone.
TABLES = {
    "sellers": (SELLERS_SCHEMA, ("seller_id",)),
    "order_headers": (ORDERS_SCHEMA, ("order_id",)),
    "order_items": (ITEMS_SCHEMA, ("order_id", "order_item_id")),
    "order_changes": (CHANGES_SCHEMA, ("change_id",)),
    "upload_lines": (UPLOAD_LINES_SCHEMA, ("file_name", "line_no")),
}

# Order status as the shop writes it; only this exact text counts as delivered.
DELIVERED = "delivered"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<data_dir>/<name>.parquet``) with its declared schema."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, key: tuple[str, ...] | list[str], columns=None) -> DataFrame:
    """Drop exactly repeated rows, keeping only ``columns`` (the key is always kept).

    Rows equal on the key are copies, so the distinct runs over the key and
    the needed columns only; unused columns are pruned at the scan. Repeats
    are first dropped inside each task and the shuffle hashes whole rows, so
    a key holding a large share of the rows is still spread over many tasks;
    a later join on the key shuffles again, where adaptive execution can split
    a hot key.
    """
    cols = list(dict.fromkeys([*key, *(df.columns if columns is None else columns)]))
    return df.select(*cols).distinct()


@dataclass(frozen=True)
class Marketplace:
    """The three analysed tables as stored (repeats included).

    ``lines``, if given, is what ``operators.bases.item_lines`` makes of them: reports then
    read it and need not join items to orders again.
    """

    sellers: DataFrame
    orders: DataFrame
    items: DataFrame
    lines: DataFrame | None = None

    def unique_sellers(self, *columns: str) -> DataFrame:
        return distinct_rows(self.sellers, ("seller_id",), list(columns) or None)

    def seller_ids(self) -> DataFrame:
        """Known seller ids, repeats included: enough for semi joins, which ignore
        repeats, so no de-duplication shuffle is needed."""
        return self.sellers.select("seller_id")

    def unique_orders(self, *columns: str) -> DataFrame:
        return distinct_rows(self.orders, ("order_id",), list(columns) or None)

    def unique_items(self, *columns: str) -> DataFrame:
        return distinct_rows(self.items, ("order_id", "order_item_id"), list(columns) or None)

    def delivered_orders(self, *columns: str) -> DataFrame:
        """Distinct orders whose status is exactly ``delivered``; the filter reaches the scan."""
        return distinct_rows(self.orders.filter(F.col("order_status") == DELIVERED),
                             ("order_id",), list(columns) or None)


def load_marketplace(spark: SparkSession, data_dir: str) -> Marketplace:
    return Marketplace(
        sellers=read_table(spark, data_dir, "sellers"),
        orders=read_table(spark, data_dir, "order_headers"),
        items=read_table(spark, data_dir, "order_items"),
    )

"""Streaming joins of order items with delivered orders.

Items and orders arrive as two streams, either side first or much later. The
stream-stream inner join keeps both sides in its state store without a
watermark, so a matching row arriving at any time still joins (the state
grows with the orders and items seen; on a cluster use the RocksDB state
store). Each micro-batch persists the pairs it produced, partitioned by
purchase month, and recomputes only the months it touched; repeated rows
are removed in that recomputation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.exprs import month_start
from sellerlens.session import work_path
from sellerlens.sources.sinks import data_tag, path_exists, write_table
from sellerlens.sources.tables import DELIVERED, ITEMS_SCHEMA, ORDERS_SCHEMA, distinct_rows, read_table
from sellerlens.streaming.common import BatchStore, ChangelogTable, file_stream, run_to_end

TS = "order_purchase_timestamp"
GMV_SCHEMA = "month date, gmv decimal(20,2), item_count long, order_count long"
NEW_SELLERS_SCHEMA = "first_month date, new_sellers long"


def delivered_pairs(spark: SparkSession, data_dir: str, items_source: str | None = None,
                    orders_source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of (item, delivered order) pairs of known sellers."""
    items = file_stream(spark, items_source or f"{data_dir}/order_items.parquet", ITEMS_SCHEMA,
                        max_files_per_trigger).select("order_id", "order_item_id", "seller_id", "price")
    orders = (file_stream(spark, orders_source or f"{data_dir}/order_headers.parquet", ORDERS_SCHEMA,
                          max_files_per_trigger)
              .filter(F.col("order_status") == DELIVERED).select("order_id", TS))
    sellers = distinct_rows(read_table(spark, data_dir, "sellers"), ("seller_id",), [])
    return items.join(sellers, "seller_id").join(orders, "order_id")


def monthly_gmv_stream(spark: SparkSession, data_dir: str, items_source: str | None = None,
                       orders_source: str | None = None, target: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered GMV, items and orders per purchase month, kept current as rows arrive."""
    root = target or work_path(spark, "streams", "monthly_gmv", data_tag(data_dir))
    pairs = BatchStore(f"{root}/pairs", partition_by=["month"])
    monthly = ChangelogTable(f"{root}/monthly", ["month"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(month_start(TS).alias("month"), "order_id", "order_item_id", "price")
        pairs.write(rows, batch_id)
        # months touched; asking the batch itself would run the join of the streams again
        months = [date.fromisoformat(month) for month in pairs.written(spark, batch_id, "month")]
        if not months:
            return
        touched = (pairs.read(spark).filter(F.col("month").isin(months))
                   .select("month", "order_id", "order_item_id", "price").distinct())
        monthly.write(touched.groupBy("month").agg(
            F.sum("price").cast("decimal(20,2)").alias("gmv"),
            F.count(F.lit(1)).cast("long").alias("item_count"),
            F.count_distinct("order_id").cast("long").alias("order_count")), batch_id)

    stream = delivered_pairs(spark, data_dir, items_source, orders_source, max_files_per_trigger)
    run_to_end(stream.writeStream.outputMode("append").foreachBatch(apply), f"{root}/_checkpoint")
    return monthly.read(spark, spark.createDataFrame([], GMV_SCHEMA).schema)


def new_sellers_stream(spark: SparkSession, data_dir: str, items_source: str | None = None,
                       orders_source: str | None = None, target: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Sellers making their first delivered sale, counted per month.

    Each micro-batch stores the earliest sale per seller it saw (the per-seller
    state, kept across restarts); the monthly table is rebuilt from the
    per-seller minimum, so a late row that moves a first sale earlier moves
    the count.
    """
    root = target or work_path(spark, "streams", "new_sellers", data_tag(data_dir))
    firsts = BatchStore(f"{root}/first_sales")
    monthly_path = f"{root}/monthly"

    def apply(batch: DataFrame, batch_id: int) -> None:
        firsts.write(batch.groupBy("seller_id").agg(F.min(TS).alias("first_sale")), batch_id)
        per_seller = firsts.read(spark).groupBy("seller_id").agg(F.min("first_sale").alias("first_sale"))
        write_table(per_seller.groupBy(month_start("first_sale").alias("first_month"))
                    .agg(F.count(F.lit(1)).cast("long").alias("new_sellers")), monthly_path)

    stream = delivered_pairs(spark, data_dir, items_source, orders_source, max_files_per_trigger)
    run_to_end(stream.writeStream.outputMode("append").foreachBatch(apply), f"{root}/_checkpoint")
    if not path_exists(spark, monthly_path):
        return spark.createDataFrame([], NEW_SELLERS_SCHEMA)
    return spark.read.parquet(monthly_path)

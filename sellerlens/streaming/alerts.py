"""Alerts for sellers that have fallen silent, withdrawn when late orders disprove them.

What a seller sold within one stretch of ``quiet_days`` calendar days can't hide a longer
silence, so the state of a seller is only its first and last sale in each such stretch. That
state is small, rows may arrive in any order and more than once, and a busy seller is no
larger than others. Silences lie between the last sale of one stretch and the first of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampNTZType

from sellerlens.session import work_path
from sellerlens.sources.buckets import BucketedTables
from sellerlens.sources.sinks import data_tag, write_table
from sellerlens.sources.tables import ORDERS_SCHEMA
from sellerlens.streaming.common import BatchStore, file_stream, run_to_end
from sellerlens.streaming.sales import TS, delivered_pairs

#: Rows without a seller cover all orders, whatever their status: their last time is the clock.
STATE = (StructType().add("seller_id", StringType()).add("stretch", IntegerType())
         .add("first_sale", TimestampNTZType()).add("last_sale", TimestampNTZType()))
#: Fixed for the life of a table: about one for each million sellers serves well.
BUCKETS = 4


def _stretch(time: str, quiet_days: int) -> Column:
    days = F.date_diff(F.col(time).cast("date"), F.lit("1970-01-01").cast("date"))
    return F.floor(days / quiet_days).cast("int")


def _merged(state: DataFrame) -> DataFrame:
    return state.groupBy("seller_id", "stretch").agg(F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"))


def silences(state: DataFrame, quiet_days: int) -> DataFrame:
    """Every silence of ``quiet_days`` or more that the clock has confirmed, with the sale that ended it, if any."""
    clock = state.filter("seller_id is null").agg(F.max("last_sale").cast("string")).first()[0]  # one value
    following = F.lead("first_sale").over(Window.partitionBy("seller_id").orderBy("stretch"))
    alert_at = F.col("quiet_since") + F.expr(f"interval {int(quiet_days)} days")
    return (state.filter("seller_id is not null")
            .select("seller_id", F.col("last_sale").alias("quiet_since"), following.alias("resumed_at"))
            .select("seller_id", "quiet_since", alert_at.alias("alert_at"), "resumed_at")
            .filter((F.col("alert_at") <= F.lit(clock).cast("timestamp_ntz"))
                    & (F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("alert_at")))))


def silent_seller_alerts(spark: SparkSession, data_dir: str, items_source: str | None = None,
                         orders_source: str | None = None, target: str | None = None,
                         max_files_per_trigger: int | None = None, quiet_days: int = 90) -> DataFrame:
    """Bring the alert table up to date with all items and orders that have arrived.

    A micro-batch merges what it brings into the buckets of the sellers concerned, so
    repeating one after a failure changes nothing. ``quiet_days`` is fixed for the life of a table.
    """
    root = target or work_path(spark, "streams", "silent_sellers", data_tag(data_dir))
    arrived = BatchStore(f"{root}/arrived")

    def apply(batch: DataFrame, batch_id: int) -> None:
        times = batch.select("seller_id", _stretch(TS, quiet_days).alias("stretch"),
                             F.col(TS).alias("first_sale"), F.col(TS).alias("last_sale"))
        arrived.write(_merged(times), batch_id)  # the joins behind the batch run once
        new = spark.read.schema(STATE).parquet(f"{arrived.path}/batch_id={batch_id}")
        store = BucketedTables(spark, f"{root}/state", {"sales": STATE}, BUCKETS)
        touched = store.buckets_of(new.select("seller_id"))
        if touched:
            store.write("sales", _merged(store.read("sales", touched).union(new)), "seller_id", touched)
            store.commit()

    sales = delivered_pairs(spark, data_dir, items_source, orders_source, max_files_per_trigger).select("seller_id", TS)
    orders = file_stream(spark, orders_source or f"{data_dir}/order_headers.parquet", ORDERS_SCHEMA, max_files_per_trigger)
    clock = orders.select(F.lit(None).cast("string").alias("seller_id"), TS)
    stream = sales.union(clock).filter(F.col(TS).isNotNull())
    run_to_end(stream.writeStream.outputMode("append").foreachBatch(apply), f"{root}/_checkpoint")
    state = BucketedTables(spark, f"{root}/state", {"sales": STATE}, BUCKETS).read("sales")
    write_table(silences(state, quiet_days), f"{root}/alerts")
    return spark.read.parquet(f"{root}/alerts")

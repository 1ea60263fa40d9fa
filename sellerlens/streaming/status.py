"""Streaming jobs over the order status change feed.

Redelivered events are exact copies; a streaming de-duplication on change_id
drops them. Events may arrive in any order and months late, so no watermark
bounds the state: every change_id seen is remembered, on the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.session import work_path
from sellerlens.sources.sinks import data_tag
from sellerlens.sources.tables import CHANGES_SCHEMA
from sellerlens.streaming.common import ChangelogTable, file_stream, run_to_end

CURRENT_SCHEMA = "order_id string, order_status string, status_changed_at timestamp_ntz, event_count long"
DAILY_SCHEMA = "change_day date, order_status string, changes long"


def unique_event_stream(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["change_id"])


def current_order_status_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                                target: str | None = None, max_files_per_trigger: int | None = None
                                ) -> DataFrame:
    """Keep every order's latest status and event count up to date as events arrive.

    Per-order state lives in the stream's state store (restart-safe through
    the checkpoint); each micro-batch upserts the orders it changed.
    """
    root = target or work_path(spark, "streams", "current_order_status", data_tag(data_dir))
    events = file_stream(spark, source or f"{data_dir}/order_changes.parquet", CHANGES_SCHEMA,
                         max_files_per_trigger)
    latest = F.max(F.struct("changed_at", "received_at", "change_id", "order_status"))
    per_order = (unique_event_stream(events).groupBy("order_id")
                 .agg(latest.alias("_l"), F.count(F.lit(1)).alias("event_count"))
                 .select("order_id", F.col("_l.order_status").alias("order_status"),
                         F.col("_l.changed_at").alias("status_changed_at"),
                         F.col("event_count").cast("long").alias("event_count")))
    table = ChangelogTable(f"{root}/table", ["order_id"])
    run_to_end(per_order.writeStream.outputMode("update").foreachBatch(table.write), f"{root}/_checkpoint")
    return table.read(spark, spark.createDataFrame([], CURRENT_SCHEMA).schema)


def daily_status_changes_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                                target: str | None = None, max_files_per_trigger: int | None = None
                                ) -> DataFrame:
    """Count status changes per day of effect and status, late arrivals included."""
    root = target or work_path(spark, "streams", "daily_status_changes", data_tag(data_dir))
    events = file_stream(spark, source or f"{data_dir}/order_changes.parquet", CHANGES_SCHEMA,
                         max_files_per_trigger)
    daily = (unique_event_stream(events)
             .groupBy(F.to_date("changed_at").alias("change_day"), "order_status")
             .agg(F.count(F.lit(1)).cast("long").alias("changes")))
    table = ChangelogTable(f"{root}/table", ["change_day", "order_status"])
    run_to_end(daily.writeStream.outputMode("update").foreachBatch(table.write), f"{root}/_checkpoint")
    return table.read(spark, spark.createDataFrame([], DAILY_SCHEMA).schema)

"""Incremental, restartable builds as new rows of the three tables arrive.

The three tables are streamed together (one union of tagged rows) so one
micro-batch sees whatever arrived of each. The batch is appended to raw
stores, the sellers it can affect are found (sellers of new items, of items
of new orders, and new sellers), and only their seller-months are recomputed
and upserted. A replayed batch rewrites its own folders, so nothing is
counted twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators.growth import seller_months
from sellerlens.session import work_path
from sellerlens.sources.sinks import data_tag
from sellerlens.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA, SELLERS_SCHEMA, Marketplace
from sellerlens.streaming.common import BatchStore, ChangelogTable, file_stream, run_to_end

SCHEMAS = {"sellers": SELLERS_SCHEMA, "order_headers": ORDERS_SCHEMA, "order_items": ITEMS_SCHEMA}
MONTHS_SCHEMA = ("seller_id string, seller_state string, activity_month date, monthly_orders long, "
                 "monthly_revenue decimal(20,2), unique_products long")


def tagged_union(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None) -> DataFrame:
    streams = [file_stream(spark, sources[t], SCHEMAS[t], max_files_per_trigger)
               .withColumn("_table", F.lit(t)) for t in SCHEMAS]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def seller_months_incremental(spark: SparkSession, data_dir: str, sources: dict[str, str] | None = None,
                              target: str | None = None, max_files_per_trigger: int | None = None
                              ) -> DataFrame:
    """Maintain the seller-month table; the final table equals a full rebuild."""
    root = target or work_path(spark, "streams", "seller_months", data_tag(data_dir))
    sources = sources or {t: f"{data_dir}/{t}.parquet" for t in SCHEMAS}
    stores = {t: BatchStore(f"{root}/raw/{t}") for t in SCHEMAS}
    table = ChangelogTable(f"{root}/seller_months", ["seller_id", "activity_month"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        for t, schema in SCHEMAS.items():
            stores[t].write(batch.filter(F.col("_table") == t).select(*schema.fieldNames()), batch_id)
        raw = {t: stores[t].read(spark).drop("batch_id") for t in SCHEMAS}
        new = {t: batch.filter(F.col("_table") == t) for t in SCHEMAS}
        affected = (new["order_items"].select("seller_id")
                    .unionByName(raw["order_items"].join(new["order_headers"].select("order_id"), "order_id",
                                                         "left_semi").select("seller_id"))
                    .unionByName(new["sellers"].select("seller_id"))
                    .distinct())
        m = Marketplace(sellers=raw["sellers"].join(affected, "seller_id", "left_semi"),
                        orders=raw["order_headers"],
                        items=raw["order_items"].join(affected, "seller_id", "left_semi"))
        table.write(seller_months(m), batch_id)

    stream = tagged_union(spark, sources, max_files_per_trigger)
    run_to_end(stream.writeStream.outputMode("append").foreachBatch(apply), f"{root}/_checkpoint")
    return table.read(spark, spark.createDataFrame([], MONTHS_SCHEMA).schema)

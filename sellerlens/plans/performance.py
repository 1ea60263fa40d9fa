"""The seller performance table, kept current as upload files and status events arrive.

Orders, items and events are stored with the columns that the figures need, and a batch only
adds its rows to them. They carry the file and line that they came from, so the latest row of a
key is found when they are read, and the order in which files arrive doesn't matter. After a
small batch, only the figures of sellers with an item in one of its orders are summed again.
After a large one all are: what belongs to an order then meets in one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from sellerlens.operators.bases import with_order_mark
from sellerlens.operators.changes import EVENT_ORDER
from sellerlens.operators.rfm import activity_of_lines, performance_of, seller_performance
from sellerlens.plans.jobs import latest_of, sent_keys
from sellerlens.session import work_path
from sellerlens.sources import upload
from sellerlens.sources.buckets import BucketedTables
from sellerlens.sources.sinks import data_tag, path_exists, write_table
from sellerlens.sources.tables import (CHANGES_SCHEMA, DELIVERED, ITEMS_SCHEMA, ORDERS_SCHEMA, SELLERS_SCHEMA, Marketplace,
                                       load_marketplace, read_table)

TS = "order_purchase_timestamp"
LOGGED = ["total_orders", "total_revenue", "unique_customers", "last_order_date"]
#: Fixed for the life of a table.
BUCKETS = 4
#: A batch with more rows of orders, items and events has all sellers summed again.
SMALL_BATCH = 10_000
KEYS = {"sellers": "seller_id", "order_headers": "order_id", "order_items": "order_id", "order_changes": "order_id"}


def _with_place(schema: StructType, *columns: str) -> StructType:
    return StructType([schema[c] for c in columns]).add("file_name", StringType()).add("line_no", IntegerType())


class PerformanceTable:
    """seller_performance() over all that has been applied so far."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        empty = Marketplace(*[spark.createDataFrame([], s) for s in (SELLERS_SCHEMA, ORDERS_SCHEMA, ITEMS_SCHEMA)])
        self.spark = spark
        self.store = BucketedTables(spark, root, {
            "sellers": _with_place(SELLERS_SCHEMA, "seller_id", "seller_state", "seller_city"),
            "order_headers": _with_place(ORDERS_SCHEMA, "order_id", "customer_id", "order_status", TS),
            "order_items": _with_place(ITEMS_SCHEMA, "order_id", "order_item_id", "seller_id", "price"),
            "order_changes": CHANGES_SCHEMA, "performance": seller_performance(empty).schema}, buckets)

    def current(self) -> DataFrame:
        return self.store.read("performance")

    def _lines(self, orders: DataFrame | None) -> DataFrame:
        """The latest item lines, of all orders or of some, with customer and purchase time of their order if that is delivered."""
        def rows(table: str) -> DataFrame:
            found = self.store.added(table)
            return found if orders is None else found.join(orders, "order_id", "left_semi")
        items = latest_of(rows("order_items").repartition("order_id"), ["order_id", "order_item_id"])  # they meet their order where they lie
        headers = latest_of(rows("order_headers").repartition("order_id"), ["order_id"])
        latest = F.max(F.struct(*EVENT_ORDER, "order_status"))
        events = rows("order_changes").groupBy("order_id").agg(latest.alias("_latest")).select("order_id", F.col("_latest.order_status").alias("event_status"))
        delivered = (headers.join(events, "order_id", "left").filter(F.coalesce("event_status", "order_status") == DELIVERED)
                     .select("order_id", "customer_id", TS))
        return with_order_mark(items.join(delivered, "order_id", "left").drop("file_name", "line_no"))

    def _touched(self, rows: dict[str, DataFrame]) -> DataFrame | None:
        """The sellers whose figures a small batch may change; None for a large one."""
        orders = reduce(DataFrame.union, [r.select("order_id") for t, r in rows.items() if t != "sellers"], self.spark.createDataFrame([], "order_id string"))
        if orders.limit(SMALL_BATCH + 1).count() > SMALL_BATCH:
            return None
        sold = self.store.added("order_items", self.store.buckets_of(orders)).join(F.broadcast(orders), "order_id", "left_semi").select("seller_id")
        return (sold.union(rows["sellers"].select("seller_id")) if "sellers" in rows else sold).distinct()

    def apply(self, rows: dict[str, DataFrame]) -> None:
        """Merge new rows: those of the three tables with file_name and line_no, and events as order_changes."""
        store = self.store
        for table, new in rows.items():
            store.add(table, new, KEYS[table])
        known, touched = latest_of(store.added("sellers"), ["seller_id"]).drop("file_name", "line_no"), self._touched(rows)
        if touched is None:
            figures, buckets = performance_of(known.join(activity_of_lines(self._lines(None)), "seller_id", "left")), list(range(store.buckets))
        else:
            buckets, sellers = store.buckets_of(touched), sent_keys(touched, ["seller_id"])
            # an item may have left a seller, so all rows of the orders are needed to find the latest
            orders = sent_keys(store.added("order_items").join(sellers, "seller_id", "left_semi"), ["order_id"])
            activity = activity_of_lines(self._lines(orders))
            figures = (performance_of(known.join(sellers, "seller_id", "left_semi").join(activity, "seller_id", "left"))
                       .union(store.read("performance", buckets).join(sellers, "seller_id", "left_anti")))
        store.write("performance", figures, "seller_id", buckets)
        store.commit()


def changed_sellers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sellers of ``after`` that are new, or whose row differs in any column, with old and new figures."""
    values = F.struct(*[c for c in after.columns if c != "seller_id"])
    both = after.select("seller_id", values.alias("new")).join(before.select("seller_id", values.alias("old")), "seller_id", "left")
    return both.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
        "seller_id", F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
        *[F.col(f"{side}.{c}").alias(f"{'old_' if side == 'old' else ''}{c}") for c in LOGGED for side in ("old", "new")])


def seller_performance_updates(spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 2,
                               buckets: int = BUCKETS) -> DataFrame:
    """Keep seller performance current through all upload files and status events, and log who changed.

    Files and events are dealt into ``batches`` by hash. A stopped run goes on after the last
    batch that was committed; a finished one has nothing left to apply.
    """
    root = target or work_path(spark, "performance_updates", data_tag(data_dir))
    table = PerformanceTable(spark, root, buckets)
    placed = lambda df: df.withColumns({"file_name": F.lit(""), "line_no": F.lit(0)})
    if table.store.batch == 0:
        m = load_marketplace(spark, data_dir)
        table.apply({"sellers": placed(m.sellers), "order_headers": placed(m.orders), "order_items": placed(m.items)})
    if table.store.batch == 1 and not path_exists(spark, f"{root}/at_start/_SUCCESS"):
        write_table(table.current(), f"{root}/at_start")
    lines, events = read_table(spark, data_dir, "upload_lines"), read_table(spark, data_dir, "order_changes")
    if table.store.batch <= batches:
        report, uploads = upload.file_report(lines), {}
        for t, name in (("sellers", "sellers"), ("order_headers", "orders"), ("order_items", "order_items")):
            write_table(upload.loaded_rows(lines, name, report, with_source=True), f"{root}/uploads/{t}")  # parsed once, read by every batch
            uploads[t] = spark.read.parquet(f"{root}/uploads/{t}")
    while table.store.batch <= batches:
        mine = lambda key: F.pmod(F.xxhash64(key), F.lit(batches)) == table.store.batch - 1
        table.apply({t: rows.filter(mine("file_name")) for t, rows in uploads.items()} | {"order_changes": events.filter(mine("change_id"))})
    return changed_sellers(spark.read.parquet(f"{root}/at_start"), table.current())

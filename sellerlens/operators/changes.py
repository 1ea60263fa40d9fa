"""The order status change feed: latest status, history and reconciliation.

An event is one distinct change_id (redelivered copies count once). An
order's latest event has the greatest changed_at, then received_at, then
change_id; it is found with a max over a struct per order, a plain grouped
aggregate that combines partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.exprs import month_start, timestamp
from sellerlens.functions.tiles import key_buckets
from sellerlens.session import checkpoint_root
from sellerlens.operators.bases import TS
from sellerlens.sources.tables import DELIVERED, Marketplace, distinct_rows

EVENT_ORDER = ["changed_at", "received_at", "change_id"]


def unique_events(changes: DataFrame) -> DataFrame:
    return distinct_rows(changes, ("change_id",), None)


def latest_events(events: DataFrame) -> DataFrame:
    """One row per order: status and time of its latest event, and its event count."""
    latest = F.max(F.struct(*EVENT_ORDER, "order_status"))
    return (events.groupBy("order_id")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("event_count"))
            .select("order_id", F.col("_latest.order_status").alias("order_status"),
                    F.col("_latest.changed_at").alias("status_changed_at"),
                    F.col("_latest.change_id").alias("change_id"),
                    F.col("event_count").cast("long").alias("event_count")))


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each order's status after applying its latest event ('change'), or as stored ('snapshot')."""
    snapshot = orders.select("order_id", "order_status")  # copies are dropped after the join, where they lie together
    latest = latest_events(changes).select(  # redelivered copies don't change which event is the latest
        "order_id", F.col("order_status").alias("_new"), "status_changed_at")
    merged = snapshot.join(latest, "order_id", "left")
    changed = F.col("_new").isNotNull()
    return merged.select(
        "order_id",
        F.when(changed, F.col("_new")).otherwise(F.col("order_status")).alias("order_status"),
        F.col("status_changed_at"),
        F.when(changed, "change").otherwise("snapshot").alias("source")).distinct()


def unknown_order_events(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Events naming orders that are not in the order table (the quarantine)."""
    return unique_events(changes.join(orders.select("order_id"), "order_id", "left_anti"))


def order_status_history(changes: DataFrame, buckets: int | None = None) -> DataFrame:
    """Validity interval of every status event; the latest one is current.

    Events are cut into key-ordered buckets (order, then event order), so an
    order with a huge number of events is spread over many tasks. Inside a
    bucket the next event comes from ``lead``; the last event of an order in
    a bucket takes the first event of that order in its next bucket, found on
    the small table of (bucket, order) pieces.
    """
    events = unique_events(changes)
    checkpoint_root(events.sparkSession)
    events = events.checkpoint(eager=True)  # sampled, counted and scanned twice below
    bucket = key_buckets(events, ["order_id", *EVENT_ORDER], buckets=buckets)
    pieces = events.withColumn("_bucket", bucket)
    ordered = Window.partitionBy("_bucket", "order_id").orderBy(*EVENT_ORDER)
    local = pieces.select("*", F.lead("changed_at").over(ordered).alias("_next"),
                          F.lead("change_id").over(ordered).isNull().alias("_last_here"))
    firsts = (pieces.groupBy("_bucket", "order_id")
              .agg(F.min(F.struct(*EVENT_ORDER)).alias("_first"))
              .select("_bucket", "order_id", F.lead("_first.changed_at").over(
                  Window.partitionBy("order_id").orderBy("_bucket")).alias("_next_piece"),
                      F.lead("_bucket").over(Window.partitionBy("order_id").orderBy("_bucket")).isNull()
                      .alias("_last_piece")))
    joined = local.join(firsts, ["_bucket", "order_id"])
    return joined.select(
        "order_id", "change_id", "order_status", F.col("changed_at").alias("valid_from"),
        F.when(F.col("_last_here"), F.col("_next_piece")).otherwise(F.col("_next")).alias("valid_to"),
        (F.col("_last_here") & F.col("_last_piece")).alias("is_current"))


def status_reconciliation(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders whose stored status differs from the latest event's status."""
    snapshot = distinct_rows(orders, ("order_id",), ["order_status"])
    latest = latest_events(unique_events(changes))
    joined = snapshot.alias("s").join(latest.alias("l"), "order_id")
    differs = ~F.col("s.order_status").eqNullSafe(F.col("l.order_status"))
    word = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    same_word = word("s.order_status") == word("l.order_status")
    return joined.filter(differs).select(
        "order_id", F.col("s.order_status").alias("snapshot_status"),
        F.col("l.order_status").alias("change_status"),
        F.col("l.status_changed_at").alias("changed_at"),
        F.when(F.coalesce(same_word, F.lit(False)), "spelling").otherwise("status").alias("kind"))


def change_arrival_lag_quantiles(changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay (seconds) per status.

    Quantile sketches merge partially per task, so a dominant status costs no
    more than a small one; the rank error is at most ``events / accuracy``.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at")) / F.lit(1e6)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (unique_events(changes).groupBy("order_status")
            .agg(F.count(F.lit(1)).cast("long").alias("events"), q.alias("_q"))
            .select("order_status", "events", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def monthly_metrics_restated(m: Marketplace, changes: DataFrame, start: str = "2017-01-01 00:00:00",
                             end: str = "2018-09-01 00:00:00") -> DataFrame:
    """Monthly delivered GMV under the stored status against the status after the feed."""
    restated = apply_order_changes(m.orders, changes).select(
        "order_id", F.col("order_status").alias("_restated"))
    orders = (distinct_rows(m.orders.filter((F.col(TS) >= timestamp(start)) & (F.col(TS) < timestamp(end))),
                            ("order_id",), ["order_status", TS])
              .join(restated, "order_id"))
    lines = (m.unique_items("seller_id", "price").join(orders, "order_id")
             .join(m.seller_ids(), "seller_id", "left_semi"))
    snap = F.col("order_status") == DELIVERED
    rest = F.col("_restated") == DELIVERED
    flipped = F.coalesce(snap, F.lit(False)) != F.coalesce(rest, F.lit(False))
    changed = (orders.filter(flipped).groupBy(month_start(TS).alias("year_month"))  # orders without items too
               .agg(F.count_distinct("order_id").alias("orders_changed")))
    return (lines.filter(snap | rest)
            .groupBy(month_start(TS).alias("year_month"))
            .agg(F.coalesce(F.sum(F.when(snap, F.col("price"))), F.lit(0)).cast("decimal(20,2)").alias("gmv_snapshot"),
                 F.coalesce(F.sum(F.when(rest, F.col("price"))), F.lit(0)).cast("decimal(20,2)").alias("gmv_restated"))
            .join(changed, "year_month", "left")
            .select("year_month", "gmv_snapshot", "gmv_restated",
                    (F.col("gmv_restated") - F.col("gmv_snapshot")).cast("decimal(20,2)").alias("difference"),
                    F.coalesce("orders_changed", F.lit(0)).cast("long").alias("orders_changed")))

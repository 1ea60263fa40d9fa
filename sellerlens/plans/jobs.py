"""Jobs that write tables: report runs, the upload load, layouts and merges.

Every job writes below a target folder (by default a folder for the input
under the session's shared ``spark.checkpoint.dir``) and returns what it
wrote, read back. Writes are full refreshes, so a rerun replaces rather than
adds; report runs also resume after a stop, skipping reports already written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.exprs import month_start
from sellerlens.operators import changes, growth, insights, quality, rfm, sellers
from sellerlens.operators.bases import item_lines
from sellerlens.plans import reports
from sellerlens.session import work_path
from sellerlens.sources import upload
from sellerlens.sources.sinks import (ProgressLog, csv_data_rows, data_tag, export_csv, list_dirs,
                                      path_exists, write_table)
from sellerlens.sources.tables import Marketplace, load_marketplace, read_table

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

#: Up to so many uploaded keys go to every executor.
SENT_KEYS = 1_000_000


def _target(spark: SparkSession, job: str, data_dir: str, target: str | None) -> str:
    return target or work_path(spark, job, data_tag(data_dir))


def run_reports(spark: SparkSession, data_dir: str, target: str, reports_to_run: dict[str, Query],
                export: bool = False, parallel: int = 4, shared: dict[str, Query] | None = None) -> DataFrame:
    """Write each report as a Parquet table (and a CSV export), resuming a stopped run.

    ``shared`` tables (several reports read them) are written first, under
    ``<target>/shared/<name>``. Reports are then independent, so up to
    ``parallel`` of them run as concurrent Spark jobs sharing the cluster.
    Returns report_name, row_count (rows written, read back) and, with
    ``export``, csv_rows (data lines read back from the CSV).
    """
    progress = ProgressLog(spark, target).begin()
    for name, query in (shared or {}).items():
        if not progress.is_done(f"shared_{name}"):
            write_table(query(spark, data_dir), f"{target}/shared/{name}")
            progress.mark(f"shared_{name}")

    def build(name: str) -> tuple:
        table = f"{target}/tables/{name}"
        if not progress.is_done(name):
            write_table(reports_to_run[name](spark, data_dir), table)
            if export:
                export_csv(spark.read.parquet(table), f"{target}/csv/{name}")
            progress.mark(name)
        count = spark.read.parquet(table).count()
        return (name, count, csv_data_rows(spark, f"{target}/csv/{name}")) if export else (name, count)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(build, reports_to_run))
    progress.end()
    schema = "report_name string, row_count long" + (", csv_rows long" if export else "")
    return spark.createDataFrame(rows, schema)


# Every seller's RFM tier as of the default date, written once per run: the
# top-seller report and the tier summary both read it instead of each
# re-running the item aggregation and the three quintile passes.
SHARED_TIERS: dict[str, Query] = {"rfm_tiers": reports.rfm_tiers}


def _tiering_reports(target: str) -> dict[str, Query]:
    tiers = f"{target}/shared/rfm_tiers"
    return {
        "rfm_top_sellers": lambda spark, _: rfm.rfm_top_sellers(spark.read.parquet(tiers)),
        "rfm_tier_summary": lambda spark, _: rfm.rfm_tier_summary(spark.read.parquet(tiers)),
    }


def seller_tiering_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """RFM tiering as of 2018-10-01: the top-seller report and the tier summary."""
    target = _target(spark, "seller_tiering", data_dir, target)
    return run_reports(spark, data_dir, target, _tiering_reports(target), shared=SHARED_TIERS)


def growth_analysis_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Monthly trend, lifecycle retention and high-growth sellers."""
    return run_reports(spark, data_dir, _target(spark, "growth_analysis", data_dir, target), {
        "monthly_trend": reports.monthly_trend,
        "lifecycle_retention": reports.lifecycle_retention,
        "high_growth_sellers": reports.high_growth_sellers,
    })


def business_insights_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Regional markets, lifetime-value segment summary and opportunity ranking."""
    return run_reports(spark, data_dir, _target(spark, "business_insights", data_dir, target), {
        "regional_markets": reports.regional_markets,
        "ltv_segment_summary": reports.ltv_segment_summary,
        "opportunity_ranking": reports.opportunity_ranking,
    })


OTHER_REPORTS: dict[str, Callable[[Marketplace], DataFrame]] = {
    "monthly_trend": lambda m: growth.monthly_trend(growth.monthly_growth(m)),
    "lifecycle_retention": lambda m: growth.lifecycle_retention(growth.seller_tenure(growth.seller_months(m))),
    "high_growth_sellers": lambda m: growth.high_growth_sellers(growth.seller_momentum(m)),
    "regional_markets": insights.regional_markets,
    "ltv_segment_summary": lambda m: insights.ltv_segment_summary(insights.ltv_segments(insights.seller_lifetime(m))),
    "opportunity_ranking": lambda m: insights.opportunity_ranking(insights.opportunity_signals(m)),
}


def all_reports_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Check the tables, then write and export all eight seller reports.

    A failed load check is logged and the reports still run. Items are joined to their orders
    once, into a shared table that all reports read.
    """
    check = quality.load_check(load_marketplace(spark, data_dir)).first()
    if not check["passed"]:
        log.warning("load check failed: sellers=%s orders=%s items=%s", check["sellers_count"],
                    check["orders_count"], check["items_count"])
    target = _target(spark, "all_reports", data_dir, target)

    def on_lines(report: Callable[[Marketplace], DataFrame]) -> Query:
        return lambda spark, data_dir: report(replace(load_marketplace(spark, data_dir), lines=spark.read.parquet(f"{target}/shared/item_lines")))

    shared = {"item_lines": lambda spark, data_dir: item_lines(load_marketplace(spark, data_dir)),
              "rfm_tiers": on_lines(lambda m: rfm.rfm_tiers(rfm.rfm_scores(rfm.rfm_metrics(m))))}
    return run_reports(spark, data_dir, target, _tiering_reports(target) | {name: on_lines(r) for name, r in OTHER_REPORTS.items()},
                       export=True, shared=shared)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables and the seller performance view for ad-hoc SQL."""
    m = load_marketplace(spark, data_dir)
    views = {"sellers": m.sellers, "order_headers": m.orders, "order_items": m.items,
             "seller_performance": rfm.seller_performance(m)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [spark.table(name).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_order_layout(spark: SparkSession, data_dir: str, target: str | None = None,
                       files_per_range: int | None = None) -> DataFrame:
    """Write order headers partitioned by purchase month, sorted by purchase time.

    Range partitioning on (month, time, order id) gives every task a
    contiguous, equally sized slice of time, so a busy month (or one busy
    second) is split over several tasks and each month folder gets a few
    sorted files; readers prune by month and skip row groups by time.
    """
    path = f"{_target(spark, 'order_layout', data_dir, target)}/order_headers"
    orders = read_table(spark, data_dir, "order_headers").withColumn(
        "purchase_month", month_start("order_purchase_timestamp"))
    parts = files_per_range or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (orders.repartitionByRange(parts, "purchase_month", "order_purchase_timestamp", "order_id")
                .sortWithinPartitions("purchase_month", "order_purchase_timestamp", "order_id"))
    write_table(laid_out, path, partition_by=["purchase_month"])
    return (spark.read.parquet(path)
            .groupBy(F.col("purchase_month").cast("date").alias("purchase_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("row_count")))


def _dedup(spark: SparkSession, data_dir: str, table: str, target: str | None) -> DataFrame:
    """Write the distinct rows and a quarantine of repeated rows with their extra copies."""
    root = _target(spark, f"dedup_{table}", data_dir, target)
    stored = read_table(spark, data_dir, table)
    counted = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).cast("long").alias("copies"))
    write_table(counted, f"{root}/_counted")  # one pass; both outputs read it back
    counted = spark.read.parquet(f"{root}/_counted")
    write_table(counted.drop("copies"), f"{root}/{table}")
    write_table(counted.filter(F.col("copies") > 1)
                .withColumn("repeat_count", F.col("copies") - 1).drop("copies"), f"{root}/quarantine")
    return spark.read.parquet(f"{root}/{table}")


def dedup_order_headers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _dedup(spark, data_dir, "order_headers", target)


def dedup_order_items(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _dedup(spark, data_dir, "order_items", target)


def clean_seller_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the sellers with standard places, and a quarantine of the values that had none."""
    root = _target(spark, "clean_sellers", data_dir, target)
    stored = read_table(spark, data_dir, "sellers")
    write_table(sellers.clean_sellers(stored), f"{root}/sellers")
    cleaned = spark.read.parquet(f"{root}/sellers")
    write_table(sellers.uncleaned_values(stored, cleaned), f"{root}/quarantine")
    return cleaned


def referential_orphans(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the orphan report."""
    path = f"{_target(spark, 'orphans', data_dir, target)}/referential_orphans"
    report = quality.referential_orphans(load_marketplace(spark, data_dir),
                                         read_table(spark, data_dir, "order_changes"))
    write_table(report, path)
    return spark.read.parquet(path)


def apply_order_changes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the change feed into the order table and quarantine unknown-order events.

    Writes the whole order table with its current statuses, and returns the status
    of every order with its origin.

    The merged table is recomputed from the snapshot and the whole feed, so a
    rerun (or the feed applied in any batches) gives the same table.
    """
    root = _target(spark, "order_changes", data_dir, target)
    _write_changed_orders(spark, read_table(spark, data_dir, "order_headers"),
                          read_table(spark, data_dir, "order_changes"), root, f"{root}/order_headers")
    return spark.read.parquet(f"{root}/order_status")


def _write_changed_orders(spark: SparkSession, orders: DataFrame, feed: DataFrame, root: str, table: str) -> None:
    """Write the statuses and the quarantine below ``root``, and the order table to ``table``."""
    write_table(changes.apply_order_changes(orders, feed), f"{root}/order_status")
    status = spark.read.parquet(f"{root}/order_status").select("order_id", "order_status")
    # joined first: copies of an order then lie together and are dropped without another shuffle
    write_table(orders.drop("order_status").join(status, "order_id").select(*orders.columns).distinct(), table)
    write_table(changes.unknown_order_events(orders, feed), f"{root}/quarantine")


# Upload files

def _parse_uploads(spark: SparkSession, lines: DataFrame, root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Parse every line once: the verdicts, the quarantine and the typed tables read the result. Returns it and the report on each file."""
    checked = {}
    for table, parsed in upload.all_checked(lines).items():
        write_table(parsed, f"{root}/_checked/{table}")
        checked[table] = spark.read.parquet(f"{root}/_checked/{table}")
    write_table(upload.file_report(lines, checked), f"{root}/file_report")
    return checked, spark.read.parquet(f"{root}/file_report")


def load_upload_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parse the upload files into the three typed tables (full refresh), all or nothing per file.

    Writes the per-file report, the bad-line quarantine and the tables; logs
    each table's row count and warns when one is empty.
    """
    root = _target(spark, "upload_load", data_dir, target)
    lines = read_table(spark, data_dir, "upload_lines")
    checked, report = _parse_uploads(spark, lines, root)
    write_table(upload.bad_lines(lines, checked), f"{root}/bad_lines")
    for table in upload.TARGETS:
        write_table(upload.loaded_rows(lines, table, report, checked=checked), f"{root}/{table}")
        rows = spark.read.parquet(f"{root}/{table}").count()
        log.info("loaded %s: %d rows", table, rows)
        if rows == 0:
            log.warning("loaded table %s is empty", table)
    return report


def _loaded(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    root = work_path(spark, "upload_load", data_tag(data_dir))
    load_upload_files(spark, data_dir)  # a full refresh: the upload lines may have changed
    return spark.read.parquet(f"{root}/{table}")


def loaded_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir, "sellers")


def loaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir, "orders")


def loaded_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir, "order_items")


def upload_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded(spark, data_dir, "bad_lines")


def latest_rows(base: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from the latest place (file_name, line_no); both tables have these two columns."""
    return latest_of(base.unionByName(rows.select(*base.columns)), key)


def latest_of(rows: DataFrame, key: list[str]) -> DataFrame:
    other = [c for c in rows.columns if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*other), F.struct("file_name", "line_no")).alias("_row"))
    return latest.select(*key, "_row.*").select(*rows.columns)


def sent_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """The keys of uploaded rows; up to SENT_KEYS of them go to every executor, so that a table joined to them isn't shuffled."""
    keys = rows.select(*key)
    return F.broadcast(keys) if rows.count() <= SENT_KEYS else keys


def merge_rows(base: DataFrame, rows: DataFrame, key: list[str], oldest: bool = False) -> DataFrame:
    """latest_rows() for a base with unique keys: its rows with other keys than ``rows`` stay where they are.

    If the base is the ``oldest`` source, none of its rows can replace an uploaded one, and those touched aren't read.
    """
    keys = sent_keys(rows, key)
    if oldest:
        latest = latest_of(rows.select(*base.columns), key)
    else:
        latest = latest_rows(base.join(keys, key, "left_semi").select(*base.columns), rows, key)
    return base.join(keys, key, "left_anti").select(*base.columns).unionByName(latest)


class KeyedMerge:
    """A table merged by key from accepted upload files, later files winning.

    Each merge writes a new numbered version and then records the files it
    applied. Files already recorded are skipped after a restart; a file
    applied twice (stop between the two writes) gives the same rows again.
    Every row is stored with the file and line that it came from, so a file that
    arrives late changes nothing that a later file has set.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str]):
        self.spark, self.root, self.key = spark, root, key

    def _versions(self) -> list[int]:
        done = [int(d.split("=")[1]) for d in list_dirs(self.spark, self.root) if d.startswith("v=")]
        return sorted(v for v in done if path_exists(self.spark, f"{self.root}/v={v}/_SUCCESS"))

    def _stored(self) -> DataFrame | None:
        versions = self._versions()
        return self.spark.read.parquet(f"{self.root}/v={versions[-1]}") if versions else None

    def current(self) -> DataFrame | None:
        stored = self._stored()
        return None if stored is None else stored.drop("file_name", "line_no")

    def _pending(self, rows: DataFrame) -> DataFrame:
        """Rows of files not applied yet, written once so that the uploads are parsed once."""
        if self._versions() and path_exists(self.spark, f"{self.root}/_applied"):
            applied = self.spark.read.schema("file_name string").parquet(f"{self.root}/_applied")
            rows = rows.join(applied, "file_name", "left_anti")
        write_table(rows, f"{self.root}/_pending")
        return self.spark.read.parquet(f"{self.root}/_pending")

    def merge(self, initial: DataFrame, rows: DataFrame) -> DataFrame:
        """Apply the not-yet-applied files in ``rows`` (with file_name, line_no)."""
        base, pending = self._stored(), self._pending(rows)
        if base is not None and pending.isEmpty():
            return self.current()
        first = base is None
        if first:
            base = initial.withColumns({"file_name": F.lit(""), "line_no": F.lit(0)})
        version = (self._versions() or [0])[-1] + 1
        write_table(merge_rows(base, pending, self.key, oldest=first), f"{self.root}/v={version}")
        (pending.select("file_name").distinct().withColumn("version", F.lit(version))
         .write.mode("append").parquet(f"{self.root}/_applied"))
        return self.current()


def upsert_upload_orders(spark: SparkSession, data_dir: str, target: str | None = None,
                         checked: dict[str, DataFrame] | None = None, report: DataFrame | None = None) -> DataFrame:
    """Merge accepted order upload files into the distinct order table by order_id.

    ``checked`` and ``report`` are the parsed lines and the report on the files, if a job has them already.
    """
    root = _target(spark, "upsert_orders", data_dir, target)
    lines = read_table(spark, data_dir, "upload_lines")
    rows = upload.loaded_rows(lines, "orders", report, with_source=True, checked=checked)
    initial = load_marketplace(spark, data_dir).unique_orders()
    return KeyedMerge(spark, f"{root}/orders", ["order_id"]).merge(initial, rows)


def upsert_upload_items(spark: SparkSession, data_dir: str, target: str | None = None,
                        checked: dict[str, DataFrame] | None = None, report: DataFrame | None = None) -> DataFrame:
    """Merge accepted seller and item upload files into their tables by key; returns the items.

    ``checked`` and ``report`` are as for :func:`upsert_upload_orders`.
    """
    root = _target(spark, "upsert_items", data_dir, target)
    lines = read_table(spark, data_dir, "upload_lines")
    m = load_marketplace(spark, data_dir)
    report = report if report is not None else upload.file_report(lines, checked)
    KeyedMerge(spark, f"{root}/sellers", ["seller_id"]).merge(
        m.unique_sellers(), upload.loaded_rows(lines, "sellers", report, with_source=True, checked=checked))
    return KeyedMerge(spark, f"{root}/order_items", ["order_id", "order_item_id"]).merge(
        m.unique_items(), upload.loaded_rows(lines, "order_items", report, with_source=True, checked=checked))


def nightly_refresh_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bring the three tables up to date, then rebuild the eight reports and the seller performance view.

    Accepted upload files are merged first and status events afterwards, so an order's
    latest event sets its status even where a file gives another. Merges record the
    files they applied, and every other step replaces what it wrote before: a stopped
    job can be run again from the start. Bad upload lines and events of unknown orders
    are kept in quarantine tables. Returns the seller performance view.
    """
    root = _target(spark, "nightly_refresh", data_dir, target)
    tables = f"{root}/tables"
    lines = read_table(spark, data_dir, "upload_lines")
    checked, report = _parse_uploads(spark, lines, root)
    orders = upsert_upload_orders(spark, data_dir, root, checked, report)
    write_table(upsert_upload_items(spark, data_dir, root, checked, report), f"{tables}/order_items.parquet")
    write_table(KeyedMerge(spark, f"{root}/sellers", ["seller_id"]).current(), f"{tables}/sellers.parquet")
    write_table(upload.bad_lines(lines, checked), f"{root}/bad_lines")
    _write_changed_orders(spark, orders, read_table(spark, data_dir, "order_changes"), f"{root}/order_changes",
                          f"{tables}/order_headers.parquet")
    all_reports_job(spark, tables, f"{root}/reports")
    item_rows = spark.read.parquet(f"{root}/reports/shared/item_lines")  # of the tables as they are now
    write_table(rfm.seller_performance(replace(load_marketplace(spark, tables), lines=item_rows)), f"{root}/seller_performance")
    performance = spark.read.parquet(f"{root}/seller_performance")
    performance.createOrReplaceTempView("seller_performance")
    return performance

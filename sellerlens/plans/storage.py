"""Jobs that store the three tables in other forms: for lookups, as CSV, and in versions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators import approx, changes, quality
from sellerlens.plans.jobs import latest_of, sent_keys
from sellerlens.session import work_path
from sellerlens.sources import upload
from sellerlens.sources.csv import read_backup, write_backup
from sellerlens.sources.sinks import data_tag, write_table
from sellerlens.sources.tables import TABLES, distinct_rows, load_marketplace, read_table
from sellerlens.sources.versions import Versions

SHOP_TABLES = ("sellers", "order_headers", "order_items")
TS = "order_purchase_timestamp"
#: Item rows that a bucket of the lookup layout has, about.
BUCKET_ROWS = 2_000_000


# Lookup by order and by seller

def write_bucketed(df: DataFrame, name: str, path: str, buckets: int, by: str, sort: list[str], bloom: list[str]) -> DataFrame:
    """Write ``df`` in buckets of ``by`` as the catalog table ``name``, with Bloom filters on the ``bloom`` columns.

    A lookup by the bucket column reads one bucket. Rows are sorted in their bucket, so a lookup by
    a sort or ``bloom`` column skips the parts of each file that can't hold the value. An earlier table is replaced.
    """
    writer = (df.repartition(buckets, by).write.mode("overwrite").format("parquet").option("path", path)
              .bucketBy(buckets, by).sortBy(*sort))
    for column in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def seller_lookup_profile(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows, distinct orders, those found in ``orders`` and the latest purchase, per seller of ``items``.

    Where both tables are bucketed by order, each bucket is grouped and joined in place; only
    one row per seller and bucket is shuffled.
    """
    per_order = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("rows"))
    known = orders.groupBy("order_id").agg(F.max(TS).alias("purchase"), F.lit(1).alias("found"))
    return per_order.join(known, "order_id", "left").groupBy("seller_id").agg(
        F.sum("rows").alias("item_rows"), F.count(F.lit(1)).alias("order_count"),
        F.count("found").alias("found_orders"), F.max("purchase").alias("last_purchase"))


def write_lookup_layout(spark: SparkSession, data_dir: str, target: str | None = None, buckets: int | None = None) -> DataFrame:
    """Store orders and items so that an order's rows or a seller's items are found without reading the rest.

    Both are bucketed by order, in as many buckets, and so are joined without a shuffle.
    Returns a profile of every seller from the written tables.
    """
    root = target or work_path(spark, "lookup_layout", data_tag(data_dir))
    orders, items = read_table(spark, data_dir, "order_headers"), read_table(spark, data_dir, "order_items")
    buckets = buckets or max(1, -(-items.count() // BUCKET_ROWS))
    tag = data_tag(root)
    return seller_lookup_profile(
        write_bucketed(items, f"order_items_{tag}", f"{root}/order_items", buckets, "order_id", ["seller_id", "order_id"], ["seller_id", "order_id"]),
        write_bucketed(orders, f"order_headers_{tag}", f"{root}/order_headers", buckets, "order_id", ["order_id"], ["order_id"]))


# CSV backup

def restore_backup(spark: SparkSession, backup: str, tables: Versions) -> int:
    """Restore the three tables from their CSV files and publish them together; a bad value leaves the earlier ones."""
    return tables.write({t: read_backup(spark, f"{backup}/{t}", t) for t in SHOP_TABLES})


def csv_backup_restore_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the three tables as CSV, restore them from there and profile every restored column."""
    root = target or work_path(spark, "csv_backup", data_tag(data_dir))
    for table in SHOP_TABLES:
        write_backup(read_table(spark, data_dir, table), f"{root}/csv/{table}")
    restored = Versions(spark, f"{root}/restored")
    restore_backup(spark, f"{root}/csv", restored)
    return reduce(DataFrame.unionByName, [quality.column_profile(t, restored.read(t)) for t in SHOP_TABLES])


# Versioned refresh

@dataclass(frozen=True)
class Refreshed:
    """The next content of a table, and what of it can differ from the version before."""

    rows: DataFrame
    keys: DataFrame | None = None        # only rows with these keys; None: any row
    columns: tuple[str, ...] | None = None  # only these columns; None: any, (): nothing differs


def _as_given(spark: SparkSession, data_dir: str, _: Versions) -> dict[str, Refreshed]:
    m = load_marketplace(spark, data_dir)
    return {"sellers": Refreshed(m.unique_sellers()), "order_headers": Refreshed(m.unique_orders()), "order_items": Refreshed(m.unique_items())}


def _with_uploads(spark: SparkSession, data_dir: str, tables: Versions) -> dict[str, Refreshed]:
    lines = read_table(spark, data_dir, "upload_lines")
    report, merged = upload.file_report(lines), {}
    for table, uploaded in zip(SHOP_TABLES, ("sellers", "orders", "order_items")):
        base, key, path = tables.read(table), list(TABLES[table][1]), f"{tables.root}/_uploads/{table}"
        write_table(latest_of(upload.loaded_rows(lines, uploaded, report, with_source=True), key).select(*base.columns), path)
        rows = spark.read.schema(base.schema).parquet(path)
        keys = sent_keys(rows, key)
        merged[table] = Refreshed(base.join(keys, key, "left_anti").unionByName(rows), keys)
    return merged


def _with_changes(spark: SparkSession, data_dir: str, tables: Versions) -> dict[str, Refreshed]:
    orders = tables.read("order_headers")
    status = changes.apply_order_changes(orders, read_table(spark, data_dir, "order_changes")).select("order_id", "order_status")
    changed = orders.drop("order_status").join(status, "order_id").select(*orders.columns)
    same = {t: Refreshed(tables.read(t), columns=()) for t in ("sellers", "order_items")}
    return same | {"order_headers": Refreshed(changed, columns=("order_status",))}


#: What each step of a refresh makes of the version before.
REFRESH: list[Callable[[SparkSession, str, Versions], dict[str, Refreshed]]] = [_as_given, _with_uploads, _with_changes]


def version_changes(before: DataFrame | None, after: DataFrame, key: list[str], keys: DataFrame | None = None,
                    columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row: row_count of ``after``, and how many of its keys ``before`` lacks or has with other values.

    Only rows with the given ``keys`` and only the given ``columns`` are compared, where these are known
    to hold every difference (see Refreshed).
    """
    if before is None:
        return after.agg(F.count(F.lit(1)).alias("row_count")).select("row_count", F.col("row_count").alias("added_rows"), F.lit(0).cast("long").alias("changed_rows"))
    rows = after.agg(F.count(F.lit(1)).alias("row_count"))
    if columns == ():
        return rows.select("row_count", F.lit(0).cast("long").alias("added_rows"), F.lit(0).cast("long").alias("changed_rows"))
    compared = columns or [c for c in after.columns if c not in key]
    within = lambda df: df if keys is None else df.join(keys, key, "left_semi")
    values = lambda df, name: within(df).select(*key, F.struct(*compared).alias(name))
    both = values(after, "_new").join(values(before, "_old"), key, "left")
    return rows.crossJoin(both.agg(
        F.count_if(F.col("_old").isNull()).alias("added_rows"),
        F.count_if(F.col("_old").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("changed_rows")))


def versioned_refresh_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the tables as given, then with uploads merged, then with status changes applied.

    Each is a version of all three tables that readers switch to at once (see Versions). A
    stopped refresh goes on from the last published version. Returns what each version changed.
    """
    root = target or work_path(spark, "versioned_refresh", data_tag(data_dir))
    tables = Versions(spark, root)
    last = tables.published()[-1][1] if tables.published() else len(REFRESH)
    for step in range(last % len(REFRESH), len(REFRESH)):
        former = tables.published()[-1][0] if step else None
        refreshed = REFRESH[step](spark, data_dir, tables)
        version = tables.write({t: r.rows for t, r in refreshed.items()}, step + 1)
        rows = [version_changes(former and tables.read(t, former), tables.read(t, version), list(TABLES[t][1]), refreshed[t].keys, refreshed[t].columns)
                .select(F.lit(step + 1).alias("version"), F.lit(t).alias("table_name"), "*") for t in SHOP_TABLES]
        write_table(reduce(DataFrame.unionByName, rows).coalesce(1), f"{root}/_changes/step={step + 1}")
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{root}/_changes/step={s + 1}") for s in range(len(REFRESH))])


# Summaries and quarantines

def shared_customers_approx(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write a sketch of customers per month and state, and compare the states of each year from it."""
    root = target or work_path(spark, "shared_customers", data_tag(data_dir))
    write_table(approx.customer_sketches(load_marketplace(spark, data_dir)), f"{root}/customer_sketches")
    return approx.shared_customers(spark.read.parquet(f"{root}/customer_sketches"))


def suspicious_item_prices(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the items whose price is far from what their product usually costs, and return them."""
    root = target or work_path(spark, "suspicious_prices", data_tag(data_dir))
    write_table(quality.suspicious_prices(read_table(spark, data_dir, "order_items")), f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")

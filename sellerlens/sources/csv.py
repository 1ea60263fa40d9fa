"""Typed CSV loading and table declaration for files exported by the shop.

Columns bind by position to the declared schema (the header line is
skipped, never trusted for types), so zip prefixes keep their leading
zeros. A value that does not fit its type fails the read. Quoting follows
the usual convention: doubled quotes stand for one quote, a quoted empty
field is the empty string and a bare empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.sources.sinks import write_table
from sellerlens.sources.tables import TABLES

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}

#: Files that come back exactly as written: a null is an empty field, an empty text a quoted one.
BACKUP_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
#: A field may hold line breaks, so a file is read by one task; this many rows bound it.
BACKUP_ROWS = 1_000_000


def write_backup(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header, replacing an earlier backup."""
    (df.write.mode("overwrite").options(**BACKUP_OPTIONS, nullValue="", emptyValue='""', quoteAll="false",
                                        maxRecordsPerFile=str(BACKUP_ROWS)).csv(path))


def read_backup(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the files of write_backup() with the table's declared types; a value that doesn't fit fails the read."""
    schema, _ = TABLES[table]
    return (spark.read.schema(schema).options(**BACKUP_OPTIONS, nullValue="\u0000", emptyValue="", multiLine="true",
                                              enforceSchema="true", mode="FAILFAST").csv(path))


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files of one table with its declared schema; a bad value fails the read."""
    schema, _ = TABLES[table]
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def validated(df: DataFrame) -> DataFrame:
    """Parse every column of every row (a count alone may skip parsing) and return ``df``."""
    df.write.format("noop").mode("overwrite").save()
    return df


def full_refresh(df: DataFrame, target: str) -> None:
    """Replace the table at ``target`` with ``df``; a rerun adds no duplicates."""
    write_table(df, target)


def create_tables(spark: SparkSession, location: str, database: str | None = None) -> None:
    """Declare the three marketplace tables (Parquet at ``location/<table>``) if absent."""
    prefix = f"{database}." if database else ""
    for name in ("sellers", "order_headers", "order_items"):
        schema, _ = TABLES[name]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}{name} ({cols}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{name}'")

"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.session import work_path

#: A lookup table of at most this many rows is sent to every executor.
BROADCAST_ROWS = 100_000

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost. The shuffle files of the write are released at its end.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join to ``table``, which has one row per key; null keys match each other.

    A table of up to BROADCAST_ROWS rows is broadcast. A larger one is joined by
    a shuffle, in which adaptive execution splits the partitions of hot keys.
    The columns of ``table`` besides the keys must not occur in ``rows``.
    """
    right = table.select(*[F.col(k).alias(f"_right_{k}") for k in keys],
                         *[c for c in table.columns if c not in keys])
    if table.count() <= BROADCAST_ROWS:
        right = F.broadcast(right)
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(right[f"_right_{k}"]) for k in keys])
    return rows.join(right, same, "left").drop(*[f"_right_{k}" for k in keys])

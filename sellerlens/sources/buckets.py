"""Tables that small batches change in place: dealt into buckets by key, of which a batch rewrites only some.

A batch writes the new content of the buckets it changes into folders of its own and is then
committed by one small file. Readers take each bucket from the last committed batch that
has it, so a batch that was stopped counts for nothing and can be repeated. A table that only
grows is written with add() instead: a batch then has its own rows, and readers take all batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerlens.sources.sinks import list_dirs, path_exists


class BucketedTables:
    """Tables below ``root``, each with its schema, in ``buckets`` buckets. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], buckets: int):
        self.spark, self.root, self.schemas, self.buckets = spark, root, schemas, buckets
        self.places: dict[tuple[str, int], int] = {}
        self.batches: dict[tuple[str, int], list[int]] = {}
        done = [int(d.removeprefix("batch=")) for d in list_dirs(spark, f"{root}/_commits")]
        done = sorted(b for b in done if path_exists(spark, f"{root}/_commits/batch={b}/_SUCCESS"))
        self.batch = done[-1] + 1 if done else 0
        if done:
            for r in spark.read.parquet(f"{root}/_commits").orderBy("batch").collect():  # a row per bucket written
                self._place(r["table"], r["bucket"], r["batch"])
        self._written: list[tuple[str, int]] = []

    def _place(self, table: str, bucket: int, batch: int) -> None:
        self.places[table, bucket] = batch
        self.batches.setdefault((table, bucket), []).append(batch)

    def bucket(self, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(self.buckets))

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that the keys (the first column) lie in."""
        return sorted(r[0] for r in keys.select(self.bucket(keys.columns[0])).distinct().collect())

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """The committed rows of a table, or of some of its buckets."""
        paths = [f"{self.root}/{table}/batch={batch}/bucket={b}" for (t, b), batch in self.places.items()
                 if t == table and (buckets is None or b in buckets)]
        paths = [p for p in paths if path_exists(self.spark, p)]  # an emptied bucket has no folder
        return self.spark.read.schema(self.schemas[table]).parquet(*paths) if paths else self.spark.createDataFrame([], self.schemas[table])

    def add(self, table: str, rows: DataFrame, key: str) -> None:
        """Put rows beside those that their buckets have; no row moves. Nothing counts before commit()."""
        path = f"{self.root}/{table}/batch={self.batch}"
        rows.select(*self.schemas[table].fieldNames(), self.bucket(key).alias("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(path)
        self._written += [(table, int(d.removeprefix("bucket="))) for d in list_dirs(self.spark, path) if d.startswith("bucket=")]

    def added(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """All rows that were ever added to a table, or to some of its buckets, with those of the open batch."""
        places = [(b, batch) for (t, b), batches in self.batches.items() if t == table for batch in batches]
        places += [(b, self.batch) for t, b in self._written if t == table]
        paths = [f"{self.root}/{table}/batch={batch}/bucket={b}" for b, batch in places if buckets is None or b in buckets]
        return self.spark.read.schema(self.schemas[table]).parquet(*paths) if paths else self.spark.createDataFrame([], self.schemas[table])

    def write(self, table: str, rows: DataFrame, key: str, buckets: list[int]) -> DataFrame:
        """Give the buckets their new content, ``rows``, and read it back. Nothing counts before commit()."""
        path, schema = f"{self.root}/{table}/batch={self.batch}", self.schemas[table]
        part = F.pmod(F.hash(*schema.fieldNames()), F.lit(2))  # a bucket with a very large key is written by two tasks
        (rows.select(*schema.fieldNames(), self.bucket(key).alias("bucket")).repartition("bucket", part)
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        self._written += [(table, b) for b in buckets]
        return self.spark.read.schema(schema).parquet(f"{path}/*") if list_dirs(self.spark, path) else self.spark.createDataFrame([], schema)

    def commit(self) -> None:
        """Switch to what the batch has written."""
        marks = self.spark.createDataFrame([(t, b) for t, b in self._written] or [("", 0)], "table string, bucket int")
        marks.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_commits/batch={self.batch}")
        for table, bucket in self._written:
            self._place(table, bucket, self.batch)
        self.batch, self._written = self.batch + 1, []

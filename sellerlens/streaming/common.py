"""Stream sources, run-to-end helper and an idempotent keyed result table.

Results that change over time (a status per order, a count per day) are kept
as a merge-on-read table: each micro-batch writes the rows it changed into its
own ``batch_id=N`` folder, replacing that folder if the batch is replayed
after a failure, and readers take each key's row from the latest batch. A
micro-batch therefore costs what it changed, not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerlens.sources.sinks import list_dirs, path_exists

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Partition folder of rows without a value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder (or one Parquet file) in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A single file is given as a one-file glob: the file source treats a
        # plain path as the partition base folder, which a file cannot be.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint.

    State is kept in RocksDB, on the executors' disks, as it may outgrow their memory.
    """
    spark, provider = SparkSession.active(), "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    spark.conf.set(provider, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(provider, before) if before else spark.conf.unset(provider)
    query.awaitTermination()


class ChangelogTable:
    """Rows keyed by ``key``; the row written by the latest micro-batch wins."""

    def __init__(self, path: str, key: list[str]):
        self.path, self.key = path, key

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        if not path_exists(spark, self.path):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema)
        stored = spark.read.parquet(self.path)
        values = [c for c in stored.columns if c not in self.key and c != "batch_id"]
        latest = stored.groupBy(*self.key).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
        out = latest.select(*self.key, "_row.*")
        return out if schema is None else out.select(*[F.col(f.name).cast(f.dataType) for f in schema])


class BatchStore:
    """Append-only rows written per micro-batch (replaying a batch replaces its rows)."""

    def __init__(self, path: str, partition_by: list[str] | None = None):
        self.path, self.partition_by = path, partition_by

    def write(self, rows: DataFrame, batch_id: int) -> None:
        writer = rows.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def written(self, spark: SparkSession, batch_id: int, column: str) -> list[str]:
        """The non-null values of partition ``column`` in a micro-batch, by the names of its folders: no row is read."""
        values = [d.split("=", 1)[1] for d in list_dirs(spark, f"{self.path}/batch_id={batch_id}") if d.startswith(f"{column}=")]
        return [v for v in values if v != NULL_FOLDER]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

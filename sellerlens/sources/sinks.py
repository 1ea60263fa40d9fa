"""Writing results: report tables, CSV exports and small job bookkeeping.

Paths may be on any Hadoop-compatible file system; existence checks and
listings go through the session's Hadoop configuration, never the local disk.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def data_tag(data_dir: str) -> str:
    """A short stable name for an input folder, to keep jobs on different inputs apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh: replace whatever ``path`` held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Hand a report to spreadsheet and BI tools: one UTF-8 CSV file with a header,
    NULL as an empty field. Reports are bounded in size (top-k lists, tiers,
    months, states, segments), so a single output file is appropriate."""
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8").option("nullValue", "")
     .csv(path))


def csv_data_rows(spark: SparkSession, path: str) -> int:
    """Data lines of an exported CSV folder (headers excluded)."""
    return spark.read.option("header", True).csv(path).count()


class ProgressLog:
    """Which steps of a job run have finished, one small marker folder per step.

    A run that stopped part-way is resumed (its finished steps are skipped);
    a run that finished is followed by a fresh run that redoes every step.
    Steps may finish concurrently: each writes only its own marker.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/_progress"
        self.run_id = 0
        self.finished: set[str] = set()

    def begin(self) -> "ProgressLog":
        runs = sorted(int(d.split("=", 1)[1]) for d in list_dirs(self.spark, self.path) if d.startswith("run="))
        if runs:
            last = runs[-1]
            steps = {d.split("=", 1)[1] for d in list_dirs(self.spark, f"{self.path}/run={last}")
                     if d.startswith("step=") and path_exists(self.spark, f"{self.path}/run={last}/{d}/_SUCCESS")}
            if "_done" in steps:
                self.run_id = last + 1
            else:
                self.run_id, self.finished = last, steps
        return self

    def is_done(self, step: str) -> bool:
        return step in self.finished

    def mark(self, step: str) -> None:
        marker = self.spark.createDataFrame([(step,)], "step_name string")
        marker.write.mode("overwrite").parquet(f"{self.path}/run={self.run_id}/step={step}")
        self.finished.add(step)

    def end(self) -> None:
        self.mark("_done")

"""Streaming ingestion of upload files, line by line, in any order.

Each micro-batch appends its lines to a line store, re-judges only the files
it touched (all their lines so far) and writes those files' verdicts, bad
lines and typed rows under its own batch folder. The latest verdict of each
file decides: its typed rows are those written with that verdict, so a file
that grows is replaced, never doubled, and a restart replays a batch onto
the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.session import work_path
from sellerlens.sources import upload
from sellerlens.sources.sinks import data_tag, path_exists
from sellerlens.sources.tables import UPLOAD_LINES_SCHEMA
from sellerlens.streaming.common import BatchStore, file_stream, run_to_end

REPORT_SCHEMA = "file_name string, target_table string, loaded boolean, data_rows long"


class UploadIngest:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.lines = BatchStore(f"{root}/lines")
        self.reports = BatchStore(f"{root}/file_report")
        self.bad = BatchStore(f"{root}/bad_lines")
        self.typed = {t: BatchStore(f"{root}/typed/{t}") for t in upload.TARGETS}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.write(batch, batch_id)
        touched = batch.select("file_name").distinct()
        lines = (self.lines.read(self.spark).drop("batch_id")
                 .join(touched, "file_name", "left_semi").distinct())
        # Parse the touched files' lines once; verdicts, quarantine and rows read the result.
        checked = {}
        for t, parsed in upload.all_checked(lines).items():
            path = f"{self.root}/_checked/batch_id={batch_id}/{t}"
            parsed.write.mode("overwrite").parquet(path)
            checked[t] = self.spark.read.parquet(path)
        self.reports.write(upload.file_report(lines, checked), batch_id)
        report = self.reports.read(self.spark).filter(F.col("batch_id") == batch_id).drop("batch_id")
        self.bad.write(upload.bad_lines(lines, checked), batch_id)
        for t, store in self.typed.items():
            store.write(upload.loaded_rows(lines, t, report, with_source=True, checked=checked), batch_id)

    def latest_report(self) -> DataFrame:
        stored = self.reports.read(self.spark)
        latest = stored.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
        return stored.join(latest, ["file_name", "batch_id"])

    def report(self) -> DataFrame:
        if not path_exists(self.spark, self.reports.path):
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        return self.latest_report().select("file_name", "target_table", "loaded", "data_rows")

    def table(self, target: str) -> DataFrame:
        """Accepted typed rows of one target table, each data line once."""
        accepted = self.latest_report().filter("loaded").select("file_name", "batch_id")
        schema, _ = upload.TARGETS[target]
        return self.typed[target].read(self.spark).join(accepted, ["file_name", "batch_id"], "left_semi") \
            .select(*schema.fieldNames())


def upload_files_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                        target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accept or reject each upload file as its lines arrive; returns the per-file report."""
    root = target or work_path(spark, "streams", "upload_files", data_tag(data_dir))
    ingest = UploadIngest(spark, root)
    stream = file_stream(spark, source or f"{data_dir}/upload_lines.parquet", UPLOAD_LINES_SCHEMA,
                         max_files_per_trigger)
    run_to_end(stream.writeStream.outputMode("append").foreachBatch(ingest.apply), f"{root}/_checkpoint")
    return ingest.report()

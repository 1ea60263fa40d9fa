"""Tables that are published together, in versions.

A version is a folder with one Parquet table for each name. It counts once its marker is
there, which is written last: readers take the latest version with a marker, so they never
see half of one, also while the next is being written or after its writing was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.sources.sinks import delete_folder, list_dirs, write_table


class Versions:
    """The versions below ``root``. One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._made: set[int] = set()

    def published(self) -> list[tuple[int, int]]:
        """(version, step) of all published versions, rising; ``step`` is what publish() was given."""
        marks = [d.removeprefix("version=").split("-step=") for d in list_dirs(self.spark, f"{self.root}/_published")]
        return sorted((int(v), int(s)) for v, s in marks)

    def path(self, version: int, table: str) -> str:
        return f"{self.root}/version={version}/{table}"

    def next_version(self) -> int:
        """The number of the version to write now: that of a stopped one, if there is one."""
        done = self.published()
        return done[-1][0] + 1 if done else 1

    def write(self, tables: dict[str, DataFrame], step: int = 0, keep: int = 2) -> int:
        """Write all tables as the next version, publish it and return its number.

        Of the versions that this object wrote, only the last ``keep`` stay.
        """
        version = self.next_version()
        self._made.add(version)
        for name, df in tables.items():
            write_table(df, self.path(version, name))
        self.publish(version, step)
        for old in sorted(self._made)[:-keep]:
            delete_folder(self.spark, f"{self.root}/_published/version={old}-step={dict(self.published())[old]}")
            delete_folder(self.spark, f"{self.root}/version={old}")
            self._made.remove(old)
        return version

    def publish(self, version: int, step: int = 0) -> None:
        jvm = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_published/version={version}-step={step}")
        jvm.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(jvm)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table of the given version, or of the latest one."""
        if version is None:
            done = self.published()
            if not done:
                raise FileNotFoundError(f"no version is published in {self.root}")
            version = done[-1][0]
        return self.spark.read.parquet(self.path(version, table))

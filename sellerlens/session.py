"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time; timestamps are zone-free shop time, so the
# session zone is pinned to keep date arithmetic independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "sellerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and lineage checkpoints below it, so it must be
    visible to every executor. A local-mode session without the setting gets
    a fresh folder of its own; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="sellerlens-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables written by jobs."""
    return "/".join([checkpoint_root(spark), "sellerlens", *parts])

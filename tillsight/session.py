"""Session construction and the shared working folder for stage tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: naive timestamps are read in UTC, adaptive
# execution re-plans joins and splits skewed partitions at runtime.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Invoice lines pack to about ten bytes each, in files and in shuffles.  At Spark's own sizes a task gets so many of
# them that sorting or grouping them exceeds its memory, and it spills many times what it reads.
PACKED_SIZES = {
    "spark.sql.files.maxPartitionBytes": "24m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(master: str | None = None, app_name: str = "tillsight",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def size_tasks(spark: SparkSession) -> None:
    """Give the session's tasks sizes that suit packed lines, except where it has sizes of its own."""
    for key, size in PACKED_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` (or a directory set on the context) is used as is.
    Only a local-mode session without one gets a fresh folder of its own,
    because in local mode every task runs on this machine.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; stage tables need a shared folder")
        found = tempfile.mkdtemp(prefix="tillsight-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root}/tillsight/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Jobs that run NumPy inside tasks (``mapInPandas``) pickle functions of
    this package by reference, so the workers must be able to import it.
    The package is zipped on the driver and distributed with ``addPyFile``,
    the same mechanism as ``--py-files``.
    """
    import shutil
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tillsight-code-")
    archive = shutil.make_archive(os.path.join(out_dir, "tillsight"), "zip", os.path.dirname(pkg_dir),
                                  os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)

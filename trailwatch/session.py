"""Session construction and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "trailwatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: adaptive execution with skew
    handling, UTC session clock, Arrow transfer for pandas functions, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers (as ``--py-files`` would).

    Pandas UDFs and grouped pandas functions run in executor Python processes that
    import ``trailwatch``; when the package is not installed on the executors, a zip of
    it is added to the session once, and Spark distributes it with the tasks."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="trailwatch-pkg-")
    archive = os.path.join(staging, "trailwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or one set with
    ``SparkContext.setCheckpointDir``). Only a session that runs in a single process may do
    without: it gets a temporary folder. On a cluster a missing setting is an error."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and (sc.master == "local" or sc.master.startswith("local[")):
        root = tempfile.mkdtemp(prefix="trailwatch-")
        sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call setCheckpointDir) "
            "to a location every executor can reach")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/trailwatch/{job}/{uuid.uuid4().hex}"


def read_parquet_if_exists(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise

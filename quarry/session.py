"""Spark session defaults and the shared working folder.

Every job that writes intermediate tables (checkpoints, level-one
predictions, fitted models, CSV exports) writes below the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from
# runtime sizes (broadcast when a side turns out small, split skewed
# partitions otherwise) and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without the setting gets a fresh temporary folder (as in tests); a cluster
    session without it is an error, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; use its parent.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/quarry-runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df):
    """Cut lineage by a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS or object store)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def data_version(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and modification times of all files below the paths, as one string."""
    found = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(sorted(found))


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first ``attempt-*`` subfolder of ``folder`` whose writer finished (has _SUCCESS)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return None
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())
    for name in names:
        if name.startswith("attempt-") and fs.exists(_fs(spark, f"{folder}/{name}/_SUCCESS")[1]):
            return f"{folder}/{name}"
    return None


def new_attempt(folder: str) -> str:
    return f"{folder}/attempt-{uuid.uuid4().hex[:12]}"

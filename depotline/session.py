"""Session settings the jobs rely on, and the shared folder they write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Folders set up for local sessions that had no spark.checkpoint.dir, keyed by application id.
_LOCAL_ROOTS: dict[str, str] = {}
# Locations handed out by fresh_path in this process; only these may be removed by discard.
_MADE_HERE: set[str] = set()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Source wall-clock times are read as UTC instants, and month partitions and
    look-back windows are computed on UTC dates.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Folder for written tables, staging results and stream checkpoints.

    This is the cluster's shared ``spark.checkpoint.dir``. A local session without
    that setting gets a fresh folder of its own; a cluster session without it is
    an error, since a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="depotline-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app] + "/rdd")
    return _LOCAL_ROOTS[app]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work root for one table or staging result."""
    path = f"{work_root(spark)}/depotline/{name}-{uuid.uuid4().hex[:16]}"
    _MADE_HERE.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Remove a staging folder that ``fresh_path`` handed out in this process.

    Any other path is left alone. Uses the Hadoop file system of the path, so it
    works for local and cluster storage alike; returns whether anything was removed.
    """
    if path not in _MADE_HERE:
        return False
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return False
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    removed = bool(fs.delete(hadoop_path, True))
    _MADE_HERE.discard(path)
    return removed

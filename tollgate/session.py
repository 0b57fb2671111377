"""Session helpers: building a session for local runs and finding shared storage.

Jobs never pick a machine-local folder on a cluster. Tables that a job writes
and lineage cuts go under the folder named by ``spark.checkpoint.dir``; only a
local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tollgate") -> SparkSession:
    """A local session with the settings the jobs are written for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "16g")
    )
    return builder.getOrCreate()


@cache
def _local_root(application: str) -> str:
    """One new temporary folder for each local application (the setting can't be changed in a running session)."""
    return tempfile.mkdtemp(prefix="tollgate-")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset, a local session gets
    a new temporary folder; a cluster session must name one, since a folder on
    one machine is invisible to executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for this cluster")
        root = _local_root(spark.conf.get("spark.app.id"))
    root = root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        # A Spark Connect session has no SparkContext; it checkpoints to the configured folder.
        context = None
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/tollgate/{name}-{uuid.uuid4().hex[:12]}"


def warehouse(spark: SparkSession) -> str:
    """The folder of the named tables that jobs replace on every run (such as the fact table)."""
    return f"{storage_root(spark)}/tollgate/warehouse"

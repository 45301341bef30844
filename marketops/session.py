"""Session helpers: building a session and locating shared storage.

Jobs that write tables, reject sets, stream checkpoints or cut lineage need a
folder every executor can reach.  On a cluster that folder is named by
``spark.checkpoint.dir``; the helpers below read it from the session and only
fall back to a folder under the SQL warehouse when it is unset (local runs).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "marketops",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session configured the way the jobs expect.

    The session time zone is pinned to UTC so that zone-free timestamps print
    and group the same everywhere; AQE is on so shuffle partition counts and
    skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    Uses ``spark.checkpoint.dir`` (or a directory already given to the
    SparkContext).  When neither is set, a local session gets a folder under
    the warehouse directory, registered with the SparkContext; on a cluster
    that folder may be one machine's own disk, so this is an error there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = os.path.join(_warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A path below the session's warehouse directory."""
    return os.path.join(_warehouse_dir(spark), *parts)

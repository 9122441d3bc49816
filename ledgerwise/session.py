"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark remove the checkpoint files of this application once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the reports assume.

    Dates are bucketed in UTC and adaptive execution is on, so skewed joins are
    split and small shuffles coalesced at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be set (``spark.checkpoint.dir``); only a local
    session without one gets a private folder so that tests can run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwise-ckpt-"))
    return sc.getCheckpointDir()


def new_run_id() -> str:
    """A sortable, unique id: UTC time then a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for tables a job writes, under the shared work root.

    The root is ``ledgerwise.work.dir`` when set, else a ``ledgerwise`` folder
    beside the session's checkpoints.
    """
    root = spark.conf.get("ledgerwise.work.dir", None)
    if not root:
        root = checkpoint_root(spark).rstrip("/") + "/ledgerwise"
    return "/".join([root.rstrip("/"), *parts, new_run_id()])

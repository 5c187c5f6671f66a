"""Session helpers: building a session, and the shared folders jobs write to.

Lineage is cut with reliable ``checkpoint()`` into the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be set by whoever
runs the job (a shared file system or object store); only a local session
without one gets a fresh private folder, so that tests and local runs work.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "reelhouse.warehouse.dir"


def build_session(app_name: str = "reelhouse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the warehouse expects.

    AQE stays on so that shuffle partitions are coalesced and skewed joins are
    split at run time; the session time zone is pinned to UTC because all
    stored times are zone-free.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, making sure Spark uses it.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset on a
    local session a private folder is created; on a cluster an unset folder
    is an error, since a machine-local folder would not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that every executor can read and write")
        configured = tempfile.mkdtemp(prefix="reelhouse-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs store when no target is given.

    ``reelhouse.warehouse.dir`` wins; otherwise a ``warehouse`` folder beside
    the checkpoints, which is shared storage by the rule above.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "warehouse")

"""Spark session settings and the shared work folder.

Jobs that write (bar loads, broker loads, streams) keep their output and
checkpoints under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  Only a local session built here for tests or
a laptop run picks its own folder when that setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC so dates never shift, ANSI
# casts (we use try_* where input may be dirty), and adaptive execution
# so shuffle partition counts, join strategies and skewed partitions are
# re-planned from runtime sizes.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "bourse") -> SparkSession:
    """A local session for tests and single-machine runs.

    Sets a checkpoint folder of its own only when none is configured.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = (builder
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, choosing a local one only if unset.

    On a cluster the setting must name shared storage; a session without
    it is a local one, where a fresh folder under the system temp
    directory is acceptable.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(local)
    return checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder of the session, or None when it is unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the checkpoint folder.

    A cluster names its shared checkpoint folder; a local session without
    one gets its own (see ``ensure_checkpoint_dir``).
    """
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/bourse/{name}-{uuid.uuid4().hex[:12]}"

"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder.

Jobs that cut lineage or persist state write under ``spark.checkpoint.dir``,
which a cluster points at shared storage. Only a local session without that
setting gets a fresh private folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.pressline.outputDir"
STATE_DIR_CONF = "spark.pressline.stateDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if a local session lacks one."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running this job"
        )
    local = tempfile.mkdtemp(prefix="pressline-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, job: str) -> str:
    """Where a job keeps what its next run goes on from: its folder under ``spark.pressline.stateDir``.

    Without that setting every run starts anew in a fresh folder.
    """
    configured = spark.conf.get(STATE_DIR_CONF, None)
    return f"{configured.rstrip('/')}/{job}" if configured else new_work_dir(spark, job)


def output_root(spark: SparkSession) -> str:
    """Folder for published report output: ``spark.pressline.outputDir`` if set,
    else a fresh folder under the checkpoint root."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return state_dir(spark, "reports")

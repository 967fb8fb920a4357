"""Session helpers: building a local session and locating shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.regexmine.workDir"


def build_session(master: str = "local[*]", app: str = "regexmine",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that joins against small dimension tables
    become broadcasts only once their runtime size is known, and skewed
    partitions are split.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints.

    Uses, in order: ``spark.regexmine.workDir``, the checkpoint folder the
    cluster names in ``spark.checkpoint.dir`` (or one set on the context).
    Only a local-mode session without either gets a fresh folder of its own,
    since a machine-local folder is invisible to other executors.
    """
    conf = spark.conf
    configured = conf.get(WORK_DIR_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.regexmine.workDir) to a shared folder")
        configured = tempfile.mkdtemp(prefix="regexmine-")
        conf.set(WORK_DIR_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(configured, "checkpoints"))
    return configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")

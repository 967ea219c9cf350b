"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

On a cluster the session is created by the platform; the jobs only read two
settings from it: ``spark.checkpoint.dir`` (a shared folder every executor can
reach, used to cut lineage and to store job output) and, optionally,
``spark.bondline.warehouse`` (where curated tables are written; defaults to a
``warehouse`` folder under the checkpoint folder).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "bondline") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none and runs in local mode, a fresh folder under the
    system temp directory is created and registered; on a cluster a missing
    setting is an error, as machine-local folders are not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="bondline-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for curated tables, models and run state.

    ``spark.bondline.warehouse`` when set; otherwise a ``warehouse`` folder
    beside the per-application checkpoint subfolder, inside the shared
    checkpoint folder.
    """
    configured = spark.conf.get("spark.bondline.warehouse", None)
    if configured:
        return configured.rstrip("/")
    checkpoint_dir(spark)
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/").rsplit("/", 1)[0] + "/warehouse"

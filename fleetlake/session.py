"""Session construction and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

from fleetlake.sources.files import list_names

OUTPUT_CONF = "fleetlake.output.dir"
# Session-level record of the folder picked for a local session that was started without one.
_LOCAL_SHARED_CONF = "fleetlake.local.shared.dir"


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "fleetlake", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with the settings every job here assumes (UTC, AQE, Arrow, no UI)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local-mode
    session without one gets a fresh temporary folder, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(_LOCAL_SHARED_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="fleetlake-")
        spark.conf.set(_LOCAL_SHARED_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder where ``job`` writes its tables: ``fleetlake.output.dir`` or the shared folder."""
    base = spark.conf.get(OUTPUT_CONF, None) or (shared_dir(spark) + "/fleetlake")
    return f"{base.rstrip('/')}/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job``, so that no run touches another's tables.

    Names begin with the time in milliseconds, so the latest run comes last by name.
    """
    return f"{output_dir(spark, job)}/{time.time_ns() // 1_000_000:015d}-{uuid.uuid4().hex[:12]}"


def latest_run(spark: SparkSession, job: str) -> str:
    """Folder of the latest run of ``job`` that has written anything."""
    folder = output_dir(spark, job)
    runs = list_names(spark, folder)
    if not runs:
        raise FileNotFoundError(f"no run of {job} in {folder}")
    return f"{folder}/{max(runs)}"

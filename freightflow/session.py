"""Session helpers: a tuned local session and the shared work folder.

Jobs that write (stage, quarantine, marts, histories, models) put their output
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by every executor, so outputs and lineage cuts survive the loss of an
executor. Only a local session without that setting gets a private temporary
folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    app: str = "freightflow",
    cores: str = "*",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session configured the way the jobs expect to run.

    AQE is on so that small dimension sides turn into broadcast joins after
    their real size is known and skewed join partitions are split; the session
    zone is UTC so that date and hour arithmetic never depends on the machine.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Folder chosen for a local session that was started without the setting,
# per application, so every job of that session shares it.
_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master a private temporary folder is
    created once per application; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors "
            "(for example an HDFS or object-store path)"
        )
    folder = tempfile.mkdtemp(prefix="freightflow-")
    _LOCAL_FALLBACK[app] = folder
    return folder


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/freightflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{folder}/rdd-checkpoints")
    return folder

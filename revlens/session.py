"""Session helpers: a local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every revlens session wants: adaptive execution re-plans joins and
# shuffle sizes at runtime, splits skewed join partitions (one restaurant can
# hold a tenth of all reviews) and keeps timestamps in UTC.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "revlens", cores: int | str = "*", shuffle_partitions: int = 8,
                  memory: str = "8g") -> SparkSession:
    """Build (or reuse) a local session with the settings above."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", memory))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a cluster job reading about ``input_bytes`` on ``cores`` executor cores.

    Scan splits and shuffle partitions target ``partition_bytes`` each (so a
    task's data fits executor memory with room for sorting and spilling),
    the initial shuffle partition count covers the input at that size and at
    least three waves of tasks, and adaptive execution merges partitions that
    come out smaller and splits skewed ones five times the median.
    """
    partitions = max(3 * cores, -(-input_bytes // partition_bytes))
    return {
        **SESSION_SETTINGS,
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each runtime SQL setting that the session does not already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None and not key.startswith("spark.ui."):
            spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, saved models and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh temporary folder, which is then registered as its
    checkpoint folder; a cluster session without the setting is an error,
    because a machine-local folder is not visible to every executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="revlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the work folder, for one run's output."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"

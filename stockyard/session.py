"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def cluster_conf(total_cores: int, partition_mb: int = 256) -> dict:
    """Settings for a large cluster: many initial shuffle partitions that AQE coalesces.

    Shuffles start with about four partitions per core (at least 2,000) so that a very
    large stage never has partitions bigger than executor memory; AQE then merges small
    ones towards ``partition_mb`` and splits skewed join partitions above it. Scans split
    files at the same size.
    """
    size = f"{partition_mb}m"
    return {
        "spark.sql.shuffle.partitions": str(max(2000, 4 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(master: str = "local[*]", app_name: str = "stockyard",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC is pinned so date keys never shift with the host time zone, AQE is on so
    shuffle partitions coalesce and skewed joins split at run time.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, creating a scratch one only for a local session.

    On a cluster ``spark.checkpoint.dir`` names a shared file system folder and is used
    as is; without it the jobs refuse to run, since a folder local to one machine would
    not survive losing that machine. A local session without it gets a fresh
    temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on a shared file system")
        configured = tempfile.mkdtemp(prefix="stockyard-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def checkpoint_subdir(spark: SparkSession, name: str) -> str:
    """A named folder under the shared checkpoint folder, for streaming progress or lineage cuts."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


def write_once(df: DataFrame) -> DataFrame:
    """The rows as one fixed copy in the shared checkpoint folder.

    For rows that would differ if their plan ran twice (partition numbers, positions) or
    that several later steps read. The copy survives losing an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()

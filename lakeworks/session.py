"""Session helpers: UTC time, the shared work folder, and a local session for tools and tests.

Every job in this library computes calendar parts in UTC, so `use_utc` pins the session time
zone. Jobs that write tables (loads, merges, streams) write them under the shared folder that the
cluster names in `spark.checkpoint.dir`; `work_dir` reads that setting from the session and never
falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates, hours and weekdays are all UTC here."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (conf or SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lakeworks/{job}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "lakeworks", cores: int = 8, checkpoint_dir: str | None = None):
    """A local session with the settings this library expects (UTC, AQE, no UI).

    `checkpoint_dir` is applied only when the session does not already name one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def cluster_settings(input_terabytes: float = 100.0, executors: int = 1000) -> dict[str, str]:
    """Suggested settings for large inputs (pass to the session builder or spark-submit).

    Adaptive execution coalesces the initial shuffle partitions to ~256 MB each and splits skewed
    ones, so the initial count only has to be large enough for the biggest shuffle (the reading
    dedup shuffles roughly the landed volume). Static broadcasting is left to Spark's size
    check; adaptive execution re-plans joins from measured sizes.
    """
    shuffle_partitions = max(200, int(input_terabytes * 1024 * 1024 / 256))  # ~256 MB per partition
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(min(shuffle_partitions, executors * 400)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }

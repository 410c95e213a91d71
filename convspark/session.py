"""Session helpers: a configured local session and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "convspark", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for.

    AQE is on so that joins against small lookup tables become broadcast joins
    only after their measured size is known, and skewed join partitions (a hot
    shop or item) are split at run time.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local session without one gets a fresh private folder; a cluster session
    must name a shared folder, because executors on other machines read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="convspark-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the scratch folder for one job run."""
    return f"{scratch_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under the shared checkpoint
    folder and reads it back.

    Used where one input feeds several branches of a plan, so that the scan and
    the deduplicating shuffle run once, and so that lost executors recompute
    from the written copy instead of the whole lineage. Parquet keeps the copy
    columnar: each branch reads only its own columns.
    """
    path = run_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Ingest of made-up clicks: one row per id over both logs, with no second copy of the table."""

from pathlib import Path

from pyspark.sql import functions as F

from convspark.session import scratch_dir
from convspark.sources.tables import CLICK_SCHEMA
from convspark.streaming import jobs


def test_plain_stream_keeps_no_second_copy(spark, tmp_path):
    """Clicks that only go to the store are written there and nowhere else."""
    rows = spark.range(5).select(*[F.col("id").cast(t).alias(c) for c, t in CLICK_SCHEMA], F.lit(0).alias("is_trade"))
    rows.union(rows).write.parquet(f"{tmp_path}/click_log.parquet")
    kept = Path(scratch_dir(spark).removeprefix("file:"))
    before = set(kept.rglob("rdd-*")) | set(kept.glob("stage-*"))
    assert jobs.stream_clicks(spark, f"{tmp_path}/click_log.parquet", f"{tmp_path}/store").count() == 5
    assert set(kept.rglob("rdd-*")) | set(kept.glob("stage-*")) == before

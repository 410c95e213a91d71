"""Row numbering, seeded sampling and folds of the labelled clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.operators import ranking
from convspark.sources.tables import TRAIN, all_clicks, labelled_clicks

DEFAULT_SEED = 520
DEFAULT_RATE = 0.75


def dense_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """0..N-1 over all distinct clicks: labelled first, then by time, then id."""
    df = all_clicks(spark, data_dir).select(
        "instance_id", "context_timestamp", (F.col("split") != F.lit(TRAIN)).alias("_test"))
    order = [F.col("_test"), F.col("context_timestamp"), F.col("instance_id")]
    return ranking.dense_row_index(df, order).select("instance_id", "row_index")


def sample_negatives(spark: SparkSession, data_dir: str, rate: float = DEFAULT_RATE,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    return ranking.sample_negatives(labelled_clicks(spark, data_dir), rate, seed)


def rebalance(spark: SparkSession, data_dir: str, rate: float = DEFAULT_RATE,
              seed: int = DEFAULT_SEED) -> DataFrame:
    return ranking.rebalance(labelled_clicks(spark, data_dir), rate, seed)


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    return ranking.assign_folds(labelled_clicks(spark, data_dir), k, seed)


# Reference SQL (DuckDB, over views named like the tables).

DENSE_ROW_INDEX_SQL = """
WITH b AS (SELECT instance_id, context_timestamp, 0 AS t FROM (SELECT DISTINCT * FROM click_log)
           UNION ALL SELECT instance_id, context_timestamp, 1 FROM test_clicks)
SELECT instance_id, row_number() OVER (ORDER BY t, context_timestamp, instance_id) - 1 AS row_index
FROM b
"""

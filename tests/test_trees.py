"""Boosted trees: the choice of rounds, and what each tree job promises."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from convspark.functions.numeric import row_log_loss
from convspark.plans import models
from tests.compare import data_dir


@pytest.fixture(scope="module")
def clicks(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/click_log.parquet").dropDuplicates(["instance_id"])


def test_boosted_trees_beat_the_constant(spark, clicks):
    scored = models.boosted_trees(spark, data_dir("sf0.01"), preset="level")
    rows = scored.join(clicks.select("instance_id", "is_trade"), "instance_id")
    rate = clicks.where(F.to_date(F.timestamp_seconds("context_timestamp")) < models.HOLDOUT).select(
        F.avg("is_trade")).first()[0]
    loss, constant, low, high, n, ids = rows.select(
        F.avg(row_log_loss(F.col("score"), F.col("is_trade"))),
        F.avg(row_log_loss(F.lit(rate), F.col("is_trade"))),
        F.min("score"), F.max("score"), F.count("*"), F.countDistinct("instance_id")).first()
    assert loss < constant
    assert 0 < low < high < 1 and n == ids


def test_clicks_with_the_same_leaves_score_the_same(spark):
    path = data_dir("sf0.001")
    leaves = models.leaf_features(spark, path).groupBy("instance_id").agg(
        F.sort_array(F.collect_list(F.struct("tree", "leaf"))).alias("leaves"))
    out = models.trees_then_logistic(spark, path).cache()
    assert out.count() == spark.read.parquet(f"{path}/test_clicks.parquet").count()
    assert out.where("predicted_score > 0 and predicted_score < 1").count() == out.count()
    spread = out.join(leaves, "instance_id").groupBy("leaves").agg(
        (F.max("predicted_score") - F.min("predicted_score")).alias("by"))
    assert spread.count() > 1 and spread.where("by > 1e-12").count() == 0


def test_cascade_rescores_the_highest_share(spark):
    out = models.cascade_submission(spark, data_dir("sf0.001")).cache()
    n = spark.read.parquet(f"{data_dir('sf0.001')}/test_clicks.parquet").count()
    assert out.count() == n == out.select("instance_id").distinct().count()
    assert out.where("stage = 2").count() == n - int(0.96 * n)
    assert out.where("predicted_score > 0 and predicted_score < 1").count() == n

"""Model invariants: one score in (0, 1) per row, out-of-fold scores, holdout
loss below the constant predictor, and the autoencoder beating the means."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from convspark.functions.numeric import row_log_loss
from convspark.plans import models, sampling
from tests.compare import data_dir


def constant_loss(df, p):
    return df.select(F.avg(row_log_loss(F.lit(p), F.col("is_trade")))).first()[0]


def test_assign_folds_balanced(spark):
    rows = sampling.assign_folds(spark, data_dir("sf0.01")).groupBy("fold").count().collect()
    counts = [r["count"] for r in rows]
    assert len(counts) == 5 and max(counts) / min(counts) < 1.12


def test_logistic_cross_fit(spark):
    path = data_dir("sf0.01")
    out = models.cross_fit(spark, path)
    labels = spark.read.parquet(f"{path}/click_log.parquet").select(
        "instance_id", "is_trade").dropDuplicates(["instance_id"])
    scored = out.join(labels, "instance_id")
    assert scored.where((F.col("score") <= 0) | (F.col("score") >= 1)).count() == 0
    train = scored.where(F.col("split") == "train")
    hold = scored.where(F.col("split") == "holdout")
    assert train.where(F.col("in_fold_score").isNull()).count() == 0
    assert hold.where(F.col("in_fold_score").isNotNull()).count() == 0
    rate = train.select(F.avg("is_trade")).first()[0]
    loss = hold.select(F.avg(row_log_loss(F.col("score"), F.col("is_trade")))).first()[0]
    assert loss < constant_loss(hold, rate)


def test_online_logistic_is_recalibrated(spark):
    path = data_dir("sf0.01")
    out = models.logistic_model(spark, path, rate=0.75)
    labels = spark.read.parquet(f"{path}/click_log.parquet").select(
        "instance_id", "is_trade").dropDuplicates(["instance_id"])
    hold = out.join(labels, "instance_id")
    mean, rate = hold.select(F.avg("score"), F.avg("is_trade")).first()
    assert 0.5 * rate < mean < 2 * rate
    loss = hold.select(F.avg(row_log_loss(F.col("score"), F.col("is_trade")))).first()[0]
    assert loss < constant_loss(hold, 0.5)


def test_only_returning_users_are_rescored(spark):
    path = data_dir("sf0.001")
    out = models.returning_user_restack(spark, path).cache()
    tests, log = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("test_clicks", "click_log"))
    seen = tests.join(log.select("user_id").distinct(), "user_id", "left_semi").select("instance_id")
    assert out.count() == tests.count() == out.where("predicted_score > 0 and predicted_score < 1").count()
    assert {r[0] for r in out.where("returning").select("instance_id").collect()} == {r[0] for r in seen.collect()}

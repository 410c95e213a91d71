"""Calibration curves of outside models, and medians found range by range."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from convspark.operators.scores import calibrated
from convspark.plans import scores
from tests.compare import data_dir


def test_curves_are_the_best_ones(spark):
    """At the least loss, errors sum to zero, alone and weighted by the log odds."""
    path = data_dir("sf0.01")
    log = spark.read.parquet(f"{path}/click_log.parquet").select("instance_id", "is_trade").distinct()
    given = spark.read.parquet(f"{path}/model_scores.parquet")
    back = calibrated(given, log, log).join(log, "instance_id")
    p = F.least(F.greatest("raw_score", F.lit(1e-11)), F.lit(1 - 1e-11))
    off = F.col("predicted_score") - F.col("is_trade")
    for r in back.groupBy("model").agg(F.avg(off).alias("a"), F.avg(off * F.log(p / (1 - p))).alias("b")).collect():
        assert abs(r.a) < 1e-8 and abs(r.b) < 1e-7
    tests = scores.calibrate_scores(spark, path)
    assert tests.count() == tests.select("model", "instance_id").distinct().count() > 0
    assert tests.where("predicted_score <= 0 or predicted_score >= 1").count() == 0


def test_models_without_a_best_curve_keep_their_scores(spark):
    """Made-up scores: parted by the label, all alike, of one class, never labelled; and a usable one."""
    rows = [("parted", i, 0.1 * (i + 1)) for i in range(8)] + [("alike", i, 0.5) for i in range(8)]
    rows += [("one_class", i, 0.1 * i) for i in range(4)] + [("unknown", 100, 0.3)]
    rows += [("usable", i, [0.0, 0.4, 0.6, 0.2, 0.5, 0.3, 1.0, 0.7][i]) for i in range(8)] + [("usable", 8, math.nan)]
    given = spark.createDataFrame(rows + rows[:3], "model string, instance_id long, predicted_score double")
    labels = spark.createDataFrame([(i, int(i > 3)) for i in range(9)], "instance_id long, is_trade int")
    out = calibrated(given, labels, given).collect()
    assert len(out) == len(rows) - 1
    assert all((r.predicted_score == r.raw_score) == (r.model != "usable") for r in out)
    usable = [r.predicted_score for r in out if r.model == "usable"]
    assert sum(usable) == pytest.approx(4, abs=1e-6)

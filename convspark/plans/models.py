"""Conversion models: cross-fitted logistic regression and boosted trees,
leaf encodings, cascades, returning-user restacking and a learned fusion of
the history rates."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.functions.numeric import row_log_loss
from convspark.models import autoencoder
from convspark.models.crossfit import array_median, calibrate, positive_probability
from convspark.models.crossfit import cross_fit as run_cross_fit
from convspark.models.design import (SOURCE_NUMERIC, linear_design, missing_as_null,
                                     tree_design)
from convspark.models.estimators import boosted, label_cast, logistic
from convspark.models.trees import leaf_numbers, split_counts, with_leaves
from convspark.operators import encoders
from convspark.operators.ranking import first_share, sample_negatives, seeded_hash
from convspark.operators.scores import hard_examples
from convspark.plans import history
from convspark.plans.common import click_frame, history_base, materialize
from convspark.plans.table import build_feature_table, model_features
from convspark.session import run_folder
from convspark.sources.predictions import read_predictions, write_predictions
from convspark.sources.tables import TEST, TRAIN

log = logging.getLogger(__name__)

HOLDOUT = "2025-06-20"
SEED = 520
K = 5


def _labelled_design(spark: SparkSession, data_dir: str, holdout: str,
                     columns: Sequence[str], k: int, seed: int, linear: bool) -> DataFrame:
    """Distinct labelled clicks up to the holdout day with folds and features."""
    clicks = click_frame(spark, data_dir, labelled_only=True)
    hday = F.to_date(F.lit(holdout))
    df = (clicks.where(F.col("day") <= hday)
          .withColumn("split", F.when(F.col("day") < hday, F.lit(TRAIN)).otherwise(F.lit("holdout")))
          .withColumn("fold", F.pmod(seeded_hash(seed, "instance_id"), F.lit(k)).cast("int")))
    df = label_cast(missing_as_null(df, columns))
    if linear:
        return linear_design(df.where(F.col("split") == TRAIN), columns).transform(df)
    return tree_design(df, columns)


def _with_fewer_negatives(design: DataFrame, rate: float, seed: int) -> DataFrame:
    """The design with exactly ``rate`` of the training rows that did not convert."""
    design = materialize(design)
    negatives = sample_negatives(design.where(F.col("split") == TRAIN), rate, seed).withColumn("_kept", F.lit(True))
    return design.join(negatives, "instance_id", "left").where(
        (F.col("split") != TRAIN) | (F.col("is_trade") == 1) | F.col("_kept")).drop("_kept")


def cross_fit(spark: SparkSession, data_dir: str, holdout: str = HOLDOUT, k: int = K,
              seed: int = SEED, columns: Sequence[str] = SOURCE_NUMERIC, estimator=None,
              linear: bool = True, rate: float = 1.0) -> DataFrame:
    """Out-of-fold and in-fold scores of training rows and median fold scores
    of holdout rows (L2 logistic regression unless another fitter is given).

    With a ``rate`` below 1 only that share of the negatives is trained on, and
    holdout scores are recalibrated to the true share of purchases."""
    design = _labelled_design(spark, data_dir, holdout, columns, k, seed, linear)
    if rate < 1:
        design = _with_fewer_negatives(design, rate, seed)
    scored, _ = run_cross_fit(design, estimator or logistic(), k, rate=rate)
    return scored.select("instance_id", "split", "score", "in_fold_score")


def logistic_model(spark: SparkSession, data_dir: str, holdout: str = HOLDOUT,
                   c: float = 1.2, rate: float = 1.0) -> DataFrame:
    """Cross-fitted L2 logistic regression (C 1.2); scores of the holdout day.

    ``rate`` 0.75 is the online form: negatives are sampled before training."""
    df = cross_fit(spark, data_dir, holdout, estimator=logistic(c), rate=rate)
    return df.where(F.col("split") == "holdout").select("instance_id", "score")


def logistic_submission(spark: SparkSession, data_dir: str, c: float = 1.2, rate: float = 0.75,
                        folder: str | None = None) -> DataFrame:
    """Cross-fitted logistic regression on all purchases and a share of the other
    labelled clicks; the test clicks' scores, as given by the median of the fold
    models and corrected for the sampling, which is written as a submission.

    The out-of-fold log loss (on the sampled clicks) is logged."""
    df = label_cast(missing_as_null(click_frame(spark, data_dir), SOURCE_NUMERIC)).withColumn(
        "fold", F.pmod(seeded_hash(SEED, "instance_id"), F.lit(K)).cast("int"))
    design = linear_design(df.where(F.col("split") == TRAIN), SOURCE_NUMERIC).transform(df).select(
        "instance_id", "split", "is_trade", "fold", "features")
    scored, _ = run_cross_fit(_with_fewer_negatives(design, rate, SEED), logistic(c), K, rate=rate)
    scored = materialize(scored.select("instance_id", "split", "is_trade", "score",
                                       array_median(F.col("fold_scores"), K).alias("raw_score")))
    loss = scored.where(F.col("split") == TRAIN).agg(F.avg(row_log_loss(F.col("score"), F.col("is_trade"))))
    log.info("out-of-fold log loss: %.6f", loss.first()[0])
    tests = scored.where(F.col("split") == TEST).select(
        "instance_id", "raw_score", F.col("score").alias("predicted_score"))
    write_predictions(tests.select("instance_id", "predicted_score"), folder or run_folder(spark, "submission"))
    return tests


def boosted_trees(spark: SparkSession, data_dir: str, holdout: str = HOLDOUT,
                  preset: str = "leaf") -> DataFrame:
    """Cross-fitted boosted trees stopped early on each held-out fold; calibrated median
    fold score of the holdout day and the rounds kept by the last fold."""
    design = _labelled_design(spark, data_dir, holdout, SOURCE_NUMERIC, K, SEED, linear=False)
    scored, models = run_cross_fit(design, boosted(preset), K)
    rounds = len(models[-1].trees)
    scored = calibrate(scored.select("instance_id", "split", "fold", "is_trade", "score"), K)
    return (scored.where(F.col("split") == "holdout")
            .select("instance_id", "score", F.lit(rounds).cast("int").alias("rounds")))


def feature_importance(spark: SparkSession, data_dir: str, holdout: str = HOLDOUT,
                       preset: str = "leaf") -> DataFrame:
    """Splits per feature in the last fold's boosted-tree model, raw and as a share."""
    design = materialize(_labelled_design(spark, data_dir, holdout, SOURCE_NUMERIC, K, SEED, linear=False))
    train = design.where(F.col("split") == TRAIN)
    last = K - 1
    model = boosted(preset)(train.where(F.col("fold") != last), last,
                            train.where(F.col("fold") == last))
    return split_counts(spark, model, SOURCE_NUMERIC)


def _leaf_model(design: DataFrame, trees: int = 27, depth: int = 6, step: float = 0.1):
    from pyspark.ml.classification import GBTClassifier
    gbt = GBTClassifier(featuresCol="features", labelCol="is_trade", maxDepth=depth,
                        stepSize=step, maxIter=trees, seed=SEED)
    return gbt.fit(design.where(F.col("split") == TRAIN))


def _all_design(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = click_frame(spark, data_dir)
    df = label_cast(missing_as_null(clicks, SOURCE_NUMERIC))
    return materialize(tree_design(df, SOURCE_NUMERIC).select(
        "instance_id", "split", "is_trade", "features"))


def _leaves(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[dict[int, int]]]:
    """All clicks with the leaves they reach in a 27-tree model, and each tree's leaf numbers."""
    design = _all_design(spark, data_dir)
    model = _leaf_model(design)
    numbers = leaf_numbers(model, design.where(F.col("split") == TRAIN))
    return with_leaves(model, design, numbers), numbers


def leaf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click and tree of a 27-tree model: the leaf reached, numbered among
    the leaves that labelled clicks reach; NULL for any other leaf."""
    clicks, _ = _leaves(spark, data_dir)
    return clicks.select("instance_id", F.posexplode("leaves").alias("tree", "leaf"))


def trees_then_logistic(spark: SparkSession, data_dir: str, c: float = 0.8) -> DataFrame:
    """Logistic regression (C 0.8) on one-hot leaf indicators of a 27-tree
    model; scores of the test clicks. A leaf that no labelled click reaches has
    no indicator."""
    clicks, numbers = _leaves(spark, data_dir)
    names = [f"leaf_{t}" for t in range(len(numbers))]
    # One past the last leaf is the encoder's place for values it has not seen.
    rows = clicks.select("instance_id", "split", "is_trade", *[
        F.coalesce(F.get("leaves", t), F.lit(len(own))).alias(names[t]) for t, own in enumerate(numbers)])
    train = rows.where(F.col("split") == TRAIN)
    encode = Pipeline(stages=[
        OneHotEncoder(inputCols=names, outputCols=[f"{n}_hot" for n in names], dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{n}_hot" for n in names], outputCol="features")]).fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="is_trade",
                            regParam=2.0 / (c * max(train.count(), 1)), standardization=False,
                            maxIter=200).fit(encode.transform(train))
    tests = encode.transform(rows.where(F.col("split") == TEST))
    return lr.transform(tests).select("instance_id",
                                      positive_probability("probability").alias("predicted_score"))


def _history_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with labels, written once."""
    return materialize(build_feature_table(spark, data_dir))


def offline_validation_run(spark: SparkSession, data_dir: str, holdout: str = HOLDOUT,
                           preset: str = "leaf") -> DataFrame:
    """Cross-fitted boosted trees on the feature table of the days before the
    holdout day; mean out-of-fold log loss and holdout log loss of the calibrated
    median fold scores."""
    table = _history_design(spark, data_dir)
    hday = F.unix_date(F.to_date(F.lit(holdout)))
    cols = model_features(table)
    df = (table.where((F.col("split") == TRAIN) & (F.col("day_index") <= hday))
          .withColumn("split", F.when(F.col("day_index") < hday, F.lit(TRAIN))
                      .otherwise(F.lit("holdout")))
          .withColumn("fold", F.pmod(seeded_hash(SEED, "instance_id"), F.lit(K)).cast("int")))
    design = tree_design(label_cast(df), cols)
    scored, _ = run_cross_fit(design, boosted(preset), K)
    scored = calibrate(scored.select("split", "fold", "is_trade", "score"), K)
    loss = row_log_loss(F.col("score"), F.col("is_trade"))
    return (scored.select(F.when(F.col("split") == TRAIN, F.lit("train"))
                          .otherwise(F.lit("validation")).alias("split"), loss.alias("loss"))
            .groupBy("split").agg(F.count("*").alias("rows"), F.avg("loss").alias("log_loss")))


def online_submission(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Boosted trees trained on all labelled days of the feature table; one
    probability per test click, written as a submission and read back."""
    table = _history_design(spark, data_dir)
    design = tree_design(label_cast(table), model_features(table))
    model = boosted()(design.where(F.col("split") == TRAIN), 0, None)
    scored = model.transform(design.where(F.col("split") == TEST)).select(
        "instance_id", positive_probability("probability").alias("predicted_score"))
    path = write_predictions(scored, folder or run_folder(spark, "submission"))
    return read_predictions(spark, path)


def cascade_submission(spark: SparkSession, data_dir: str, c: float = 0.5, q: float = 0.96,
                       share: float = 0.65, folder: str | None = None) -> DataFrame:
    """Logistic regression scores every click; boosted trees trained on the
    labelled clicks minus the easy negatives rescore the top share of test
    clicks."""
    clicks = click_frame(spark, data_dir)
    df = label_cast(missing_as_null(clicks, SOURCE_NUMERIC))
    labelled = df.where(F.col("split") == TRAIN)
    lin = linear_design(labelled, SOURCE_NUMERIC)
    x = materialize(tree_design(lin.transform(df), SOURCE_NUMERIC, out="tree_features")
                    .select("instance_id", "split", "is_trade", "features", "tree_features"))
    stage1 = logistic(c)(x.where(F.col("split") == TRAIN), 0, None)
    s1 = stage1.transform(x).withColumn("s1", positive_probability("probability")) \
        .drop("probability", "rawPrediction", "prediction")
    train1 = s1.where(F.col("split") == TRAIN)
    hard = materialize(hard_examples(train1, share, score="s1"))
    stage2 = boosted("level")(
        hard.drop("features").withColumnRenamed("tree_features", "features"), 0, None)
    tests = s1.where(F.col("split") == TEST)
    routed = first_share(tests, [F.col("s1").asc_nulls_last(), F.col("instance_id")], q, "keep1")
    s2 = stage2.transform(routed.drop("features").withColumnRenamed("tree_features", "features"))
    out = s2.select("instance_id",
                    F.when(F.col("keep1"), F.col("s1"))
                    .otherwise(positive_probability("probability")).alias("predicted_score"),
                    F.when(F.col("keep1"), F.lit(1)).otherwise(F.lit(2)).alias("stage"))
    write_predictions(out.select("instance_id", "predicted_score"),
                      folder or run_folder(spark, "cascade"))
    return out


def returning_user_restack(spark: SparkSession, data_dir: str, c: float = 12.0) -> DataFrame:
    """Clicks of users with earlier clicks are rescored by logistic regression
    on the user's smoothed rate, purchase count and the first model's score;
    other clicks keep the first score."""
    base = history_base(spark, data_dir, keys=["user_id"])
    states = history.expanding_rates(base, keys=["user_id"])
    user = history.per_click(base, states, {"{k}_cvr_smooth": "rate", "{k}_I": "n_prev",
                                            "{k}_buy_count": "c_prev"})
    clicks = click_frame(spark, data_dir)
    df = label_cast(missing_as_null(clicks, SOURCE_NUMERIC)).withColumn(
        "fold", F.pmod(seeded_hash(SEED, "instance_id"), F.lit(K)).cast("int"))
    design = linear_design(df.where(F.col("split") == TRAIN), SOURCE_NUMERIC).transform(df)
    first, _ = run_cross_fit(design.select("instance_id", "split", "is_trade", "fold", "features"),
                             logistic(1.2), K)
    joined = (first.select("instance_id", "split", "is_trade", F.col("score").alias("first"))
              .join(user, "instance_id")
              .withColumn("returning", F.col("user_id_I") > 0))
    second_in = VectorAssembler(inputCols=["user_id_cvr_smooth", "user_id_buy_count", "first"],
                                outputCol="features")
    train = second_in.transform(joined.where((F.col("split") == TRAIN) & F.col("returning")))
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="is_trade",
                            regParam=2.0 / (c * max(n, 1)), standardization=True,
                            maxIter=200).fit(train)
    tests = second_in.transform(joined.where(F.col("split") == TEST))
    scored = lr.transform(tests).withColumn("second", positive_probability("probability"))
    return scored.select("instance_id",
                         F.when(F.col("returning"), F.col("second")).otherwise(F.col("first"))
                         .alias("predicted_score"), "returning")


RATE_COLUMNS = [f"{k}_cvr_smooth" for k in history.HISTORY_KEYS]


def _fusion_input(spark: SparkSession, data_dir: str) -> DataFrame:
    base = history_base(spark, data_dir)
    rates = history.expanding_rates_per_click(base)
    stats = encoders.min_max_fit(rates, RATE_COLUMNS)
    scaled = encoders.min_max_apply(rates, stats, RATE_COLUMNS)
    labels = base.select("instance_id", "split", "is_trade")
    return materialize(scaled.join(labels, "instance_id"))


def _fit_fusion(data: DataFrame):
    return autoencoder.fit(data, RATE_COLUMNS)


def fuse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five expanding rates of each click, min-max scaled, compressed to
    one value ``cvr_fusion`` by a 5-16-8-4-1 sigmoid autoencoder."""
    data = _fusion_input(spark, data_dir)
    params = _fit_fusion(data)
    depth = len(autoencoder.ENCODER) - 1
    return data.select("instance_id", autoencoder.code_column(params, RATE_COLUMNS, depth)
                       .alias("cvr_fusion"))


def latent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-8 sigmoid network on the frozen autoencoder code, trained on
    labelled clicks; purchase probability of each test click."""
    data = _fusion_input(spark, data_dir)
    params = _fit_fusion(data)
    depth = len(autoencoder.ENCODER) - 1
    coded = materialize(data.withColumn("code", autoencoder.code_column(params, RATE_COLUMNS, depth)))
    x = VectorAssembler(inputCols=["code"], outputCol="features").transform(coded) \
        .withColumn("is_trade", F.col("is_trade").cast("double"))
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="is_trade",
                                         layers=[1, 16, 8, 2], maxIter=200, seed=SEED)
    model = mlp.fit(x.where(F.col("split") == TRAIN))
    return model.transform(x.where(F.col("split") == TEST)).select(
        "instance_id", positive_probability("probability").alias("score"))

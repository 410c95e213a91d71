"""A conversion model in service: stored with the history it needs, applied to clicks
as they arrive, and retrained day by day.

The model is a logistic regression on a click's own levels and the smoothed conversion
rates of its five history keys. In training each click sees only the rates of the days
before its own; clicks to come see those of the whole labelled history, which is stored
beside the model.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.functions.numeric import row_log_loss
from convspark.models.crossfit import positive_probability
from convspark.models.design import SOURCE_NUMERIC, linear_design, missing_as_null
from convspark.models.estimators import ROWS_PER_TASK, label_cast, logistic
from convspark.operators.history import DAY, long_keys
from convspark.operators.prior import fit_priors, smoothed_rate
from convspark.plans import history
from convspark.plans.common import click_frame, history_base
from convspark.session import materialize, run_folder
from convspark.sources.tables import HISTORY_KEYS, LABEL, table_path, with_levels
from convspark.streaming.store import EpochStore, typed_stream

RATES = [f"{k}_rate" for k in HISTORY_KEYS]
KNOWN = [f"{k}_known" for k in HISTORY_KEYS]
FEATURES = [*SOURCE_NUMERIC, *RATES, *KNOWN]
DAY_SCHEMA = ("day date, rows bigint, new_loss double, serving_loss double, replaced boolean, "
              "serving_day date, serving_model string")


def with_features(clicks: DataFrame) -> DataFrame:
    """Prepares a click's levels and its ``<key>_rate`` columns, -1 or NULL for a key without
    history, for the model: such a key gets the rate 0 and ``<key>_known`` 0."""
    out = missing_as_null(clicks, [*SOURCE_NUMERIC, *RATES])
    known = {k: F.col(r).isNotNull().cast("double") for k, r in zip(KNOWN, RATES)}
    return out.withColumns(known).withColumns({r: F.coalesce(r, F.lit(0.0)) for r in RATES})


def training_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled clicks with their day, label and features as of the days before."""
    base = history_base(spark, data_dir, extra=SOURCE_NUMERIC, labelled_only=True)
    rates = history.per_click(base, history.expanding_rates(base), {"{k}_rate": "rate"})
    return materialize(label_cast(with_features(base.join(rates, "instance_id"))).select(
        "instance_id", DAY, LABEL, *FEATURES))


def fit_model(train: DataFrame, c: float = 1.2) -> PipelineModel:
    """Imputation, scaling and logistic regression in one; columns without any value are left out.

    Each step of the fit is a short job, so rows are read in as few tasks as hold
    ``ROWS_PER_TASK`` each."""
    values = train.agg(F.count("*").alias("rows"), *[F.count(f).alias(f) for f in FEATURES]).first()
    train = train.coalesce(-(-values["rows"] // ROWS_PER_TASK) or 1)
    design = linear_design(train, [f for f in FEATURES if values[f]])
    return PipelineModel([*design.stages, logistic(c)(design.transform(train), 0, None)])


def apply_model(model: PipelineModel, clicks: DataFrame, name: str = "predicted_score") -> DataFrame:
    """The clicks' columns and their purchase probability."""
    return model.transform(clicks).select(*clicks.columns, positive_probability("probability").alias(name))


def frozen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key_column, key, rate``: every key's smoothed rate over the whole labelled history."""
    clicks = history_base(spark, data_dir, labelled_only=True)
    counts = materialize(long_keys(clicks, HISTORY_KEYS).groupBy("key_column", "key").agg(
        F.count("*").alias("n"), F.sum(LABEL).cast("bigint").alias("c")))
    # One row per key column.
    priors = F.broadcast(fit_priors(counts, ["key_column"]).select("key_column", "alpha", "beta"))
    return counts.join(priors, "key_column").select("key_column", "key", smoothed_rate(
        F.col("n"), F.col("c"), F.col("alpha"), F.col("beta")).alias("rate"))


def store_model(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Fits the model on all labelled clicks and stores it with their rates in ``folder``.

    A model whose writing was stopped is never read; the next call writes another."""
    path = f"{folder}/{uuid.uuid4().hex}"
    fit_model(training_clicks(spark, data_dir)).write().save(f"{path}/model")
    frozen_rates(spark, data_dir).write.partitionBy("key_column").parquet(f"{path}/rates")
    store = EpochStore(spark, folder)
    store.write_epoch(spark.createDataFrame([(path,)], "path string"), "models", 0)
    store.commit(0)


def stored_model(spark: SparkSession, folder: str) -> Callable[[DataFrame], DataFrame] | None:
    """A function from clicks to ``instance_id`` and ``predicted_score``, by the model in
    ``folder``; None if it holds none.

    It treats each click alone, so it works on tables and on streams alike."""
    found = EpochStore(spark, folder).read("models", "path string").first()
    if found is None:
        return None
    model = PipelineModel.load(f"{found['path']}/model")
    rates = spark.read.schema("key bigint, rate double, key_column string").parquet(f"{found['path']}/rates")

    def score(clicks: DataFrame) -> DataFrame:
        out = with_levels(clicks)
        for k, name in zip(HISTORY_KEYS, RATES):
            own = rates.where(F.col("key_column") == k).select(F.col("key").alias(k), F.col("rate").alias(name))
            out = out.join(own, k, "left")
        return apply_model(model, with_features(out)).select("instance_id", "predicted_score")

    return score


def score_stream(spark: SparkSession, source: str, model_folder: str, root: str,
                 max_files: int | None = None) -> DataFrame:
    """Scores the clicks that have arrived in ``source`` since the last call and appends them
    to the table in ``root``, which is returned. Each click counts once, also after a stop."""
    scored = stored_model(spark, model_folder)(typed_stream(spark, source, max_files))
    (scored.writeStream.format("parquet").option("path", f"{root}/scores")
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema("instance_id bigint, predicted_score double").parquet(f"{root}/scores")


def stream_score_clicks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Test clicks, read as a stream and scored by a model stored beforehand.

    With a ``root`` from an earlier run its model is used again, and only new clicks are scored."""
    root = root or run_folder(spark, "stream-scores")
    if stored_model(spark, f"{root}/model") is None:
        store_model(spark, data_dir, f"{root}/model")
    return score_stream(spark, table_path(data_dir, "test_clicks"), f"{root}/model", root)


def daily_retraining(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per day: log loss of a model fitted on all earlier days and of the one in
    service, which the new one replaces if it is better.

    Models and days are kept in ``root``; a later run goes on after the last day done."""
    root = root or run_folder(spark, "retraining")
    store, clicks = EpochStore(spark, root), training_clicks(spark, data_dir)
    # One row per day.
    days = clicks.groupBy(DAY).agg(F.min(LABEL).alias("low"), F.max(LABEL).alias("high")).orderBy(DAY).collect()
    last = store.read("days", DAY_SCHEMA).orderBy(F.col("epoch").desc()).first()
    serving = PipelineModel.load(last["serving_model"]) if last else None
    low, high = 1.0, 0.0
    for d in days:
        number, day = d[DAY], date(1970, 1, 1) + timedelta(days=d[DAY])
        if low < high and (last is None or number > last["epoch"]):
            new, path = fit_model(clicks.where(F.col(DAY) < number)), f"{root}/models/{day}-{uuid.uuid4().hex}"
            new.write().save(path)
            scored = apply_model(new, clicks.where(F.col(DAY) == number), "new")
            scored = apply_model(serving, scored, "old") if serving else scored.withColumn("old", F.lit(None))
            rows, new_loss, old_loss = scored.agg(F.count("*"), *[
                F.avg(row_log_loss(F.col(s).cast("double"), F.col(LABEL))) for s in ("new", "old")]).first()
            old_loss = old_loss if serving else None
            better = old_loss is None or new_loss < old_loss
            if better:
                serving = new
            row = (day, rows, new_loss, old_loss, better, day if better else last["serving_day"],
                   path if better else last["serving_model"])
            store.write_epoch(spark.createDataFrame([row], DAY_SCHEMA), "days", number)
            store.commit(number)
            last = dict(zip(("serving_day", "serving_model", "epoch"), (*row[-2:], number)))
        low, high = min(low, d["low"]), max(high, d["high"])
    return store.read("days", DAY_SCHEMA).drop("serving_model", "epoch")

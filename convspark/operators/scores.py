"""Handling of model scores: dedup, routing, blending, losses and calibration.

Scores always meet labels and other scores by ``instance_id`` through joins,
never by row position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convspark.functions.numeric import LOSS_CEIL, LOSS_FLOOR, recalibrate, row_log_loss
from convspark.operators.ranking import first_share
from convspark.session import materialize


def distinct_scores(scores: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """One row per (instance_id, model); repeated rows are exact copies."""
    df = scores.select(F.col("instance_id").cast("bigint"), F.col("model").cast("string"),
                       F.col("predicted_score").cast("double"))
    if models is not None:
        df = df.where(F.col("model").isin(list(models)))
    return df.dropDuplicates(["instance_id", "model"])


def model_scores(scores: DataFrame, model: str) -> DataFrame:
    return distinct_scores(scores, [model]).select("instance_id", "predicted_score")


def recalibrated(scores: DataFrame, model: str, rate: float) -> DataFrame:
    return model_scores(scores, model).select(
        "instance_id", recalibrate(F.col("predicted_score"), rate).alias("score"))


def score_order(score: str = "predicted_score"):
    """Ascending score, NULL last, then id: a total order."""
    return [F.col(score).asc_nulls_last(), F.col("instance_id").asc()]


def route_by_score(scored: DataFrame, q: float, score: str = "predicted_score") -> DataFrame:
    """Route 1 for the lowest ``floor(n q)`` rows, route 2 for the others."""
    marked = first_share(scored, score_order(score), q)
    return marked.withColumn("route", F.when(F.col("in_share"), 1).otherwise(2)).drop(
        "in_share", "_rank")


def hard_examples(scored: DataFrame, share: float, label: str = "is_trade",
                  score: str = "predicted_score") -> DataFrame:
    """Drops the negatives among the lowest-scoring ``floor(n share)`` rows."""
    marked = first_share(scored, score_order(score), share)
    return marked.where(~F.col("in_share") | (F.col(label) == 1)).drop("in_share", "_rank")


def merge_routed(routes: DataFrame, stage1: DataFrame, stage2: DataFrame) -> DataFrame:
    """Stage-1 score on route 1, stage-2 score on route 2; ``stage`` is the route."""
    s1 = stage1.select("instance_id", F.col("predicted_score").alias("_s1"))
    s2 = stage2.select("instance_id", F.col("predicted_score").alias("_s2"))
    joined = routes.select("instance_id", "route").join(s1, "instance_id", "left").join(
        s2, "instance_id", "left")
    return joined.select("instance_id",
                         F.when(F.col("route") == 1, F.col("_s1")).otherwise(F.col("_s2"))
                         .alias("predicted_score"),
                         F.col("route").cast("int").alias("stage"))


def median_blend(scores: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Per id: the median of its non-null scores (mean of the middle two for an
    even count) and how many models gave one. A click has one score per model,
    so each group is bounded by the number of models."""
    df = distinct_scores(scores, models).where(F.col("predicted_score").isNotNull())
    return df.groupBy("instance_id").agg(
        F.median("predicted_score").alias("predicted_score"),
        F.count("*").cast("int").alias("models"))


def labelled_losses(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """(instance_id, model, loss) for scored clicks that have a label."""
    df = distinct_scores(scores).join(labels.select("instance_id", "is_trade"), "instance_id")
    return df.select("instance_id", "model", row_log_loss(F.col("predicted_score"),
                                                          F.col("is_trade")).alias("loss"),
                     "predicted_score", "is_trade")


def positive_share(scores: DataFrame) -> DataFrame:
    df = distinct_scores(scores).where(F.col("predicted_score").isNotNull())
    return df.groupBy("model").agg(F.count("*").alias("rows"),
                                   F.avg((F.col("predicted_score") >= 0.5).cast("double"))
                                   .alias("share"))


def calibration_bands(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Per model and equal-width band: rows, mean score and observed purchase share."""
    band = F.least(F.floor(F.col("predicted_score") * bands), F.lit(bands - 1)).cast("int")
    return (scored.where(F.col("predicted_score").isNotNull()).withColumn("band", band)
            .groupBy("model", "band")
            .agg(F.count("*").alias("rows"), F.avg("predicted_score").alias("mean_score"),
                 F.avg((F.col("is_trade") == 1).cast("double")).alias("observed")))


def _median(values):
    s, n = F.sort_array(values), F.size(values)
    return (F.get(s, F.floor((n - 1) / 2).cast("int")) + F.get(s, F.floor(n / 2).cast("int"))) / 2


def blend_contribution(scores: DataFrame, labels: DataFrame, label: str = "is_trade") -> DataFrame:
    """Mean log loss of each model alone, of the median blend of all, and of the blend
    without it, over the clicks that every model scored."""
    scored = distinct_scores(scores).where(F.col("predicted_score").isNotNull()).join(labels, "instance_id")
    by_click = scored.groupBy("instance_id", label).agg(
        F.collect_list(F.struct("model", "predicted_score")).alias("s"))
    models = scored.select("model").distinct()
    count = models.count()  # a handful
    one = by_click.where(F.size("s") == count).select(
        label, "s", F.explode("s").alias("one"), _median(F.col("s.predicted_score")).alias("blend"))
    others = F.filter("s", lambda x: x["model"] != F.col("one.model"))
    without = F.when(F.size(others) > 0, _median(F.transform(others, lambda x: x["predicted_score"])))
    losses = one.select(F.col("one.model").alias("model"),
                        row_log_loss(F.col("one.predicted_score"), F.col(label)).alias("own"),
                        row_log_loss(F.col("blend"), F.col(label)).alias("blend"), without.alias("without"), label)
    found = losses.groupBy("model").agg(
        F.count("*").alias("rows"), F.avg("own").alias("own_loss"), F.avg("blend").alias("blend_loss"),
        F.avg(F.when(F.col("without").isNotNull(), row_log_loss(F.col("without"), F.col(label)))).alias("loss_without"))
    return models.join(found, "model", "left").fillna(0, ["rows"])


def fit_curves(known: DataFrame, label: str = "is_trade", steps: int = 100) -> dict[str, tuple[float, float]]:
    """For each ``model``, the ``(a, b)`` with which ``1 / (1 + exp(-(a + b odds)))`` has the
    least log loss on the labels of its rows, ``odds`` being a column of ``known``.

    Newton's method, for all models at once: each step is one aggregation, and the
    driver sees a few sums for each model. A model whose purchases and other rows
    can be parted by their odds, or whose odds are all the same, has no single best
    curve and is left out.
    """
    y = F.col(label)
    counts = materialize(known.groupBy("model", "odds").agg(
        F.count("*").alias("n"), F.sum(y).cast("bigint").alias("y")))
    yes, no = F.col("y") > 0, F.col("y") < F.col("n")
    shares = {r["model"]: r["y"] / r["n"] for r in counts.groupBy("model").agg(
        F.sum("y").alias("y"), F.sum("n").alias("n"),
        F.min(F.when(yes, F.col("odds"))).alias("y0"), F.max(F.when(yes, F.col("odds"))).alias("y1"),
        F.min(F.when(no, F.col("odds"))).alias("n0"), F.max(F.when(no, F.col("odds"))).alias("n1"),
    ).where("n1 > y0 and y1 > n0").collect()}
    best: dict[str, tuple[float, float]] = {}
    trial = {m: (math.log(p / (1 - p)), 0.0) for m, p in shares.items()}
    loss = dict.fromkeys(trial, math.inf)
    move = dict.fromkeys(trial, (0.0, 0.0))
    for _ in range(steps):
        if not trial:
            break
        for m, s in _curve_sums(counts, trial).items():
            if s["loss"] > loss[m] + 1e-12 * abs(loss[m]):  # too far: go half as far
                move[m] = (move[m][0] / 2, move[m][1] / 2)
            else:
                best[m], loss[m] = trial[m], s["loss"]
                det = s["h00"] * s["h11"] - s["h01"] ** 2
                move[m] = ((s["h01"] * s["g1"] - s["h11"] * s["g0"]) / det,
                           (s["h01"] * s["g0"] - s["h00"] * s["g1"]) / det) if det > 0 else (0.0, 0.0)
            trial[m] = (best[m][0] + move[m][0], best[m][1] + move[m][1])
            if max(map(abs, move[m])) < 1e-10:
                del trial[m]
    return best


def _curve_sums(counts: DataFrame, curves: dict[str, tuple[float, float]]) -> dict:
    """Log loss, its slope and its curvature at each model's curve."""
    a, b = _of_model(curves)
    z, x, n, y = a + b * F.col("odds"), F.col("odds"), F.col("n"), F.col("y")
    rows = counts.where(F.col("model").isin(list(curves))).select("model", x, n, y, z.alias("z")).withColumn(
        "q", 1 / (1 + F.exp(-F.col("z"))))
    off, bend = n * F.col("q") - y, n * F.col("q") * (1 - F.col("q"))
    loss = n * (F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z")))) - y * F.col("z")
    sums = {"loss": loss, "g0": off, "g1": off * x, "h00": bend, "h01": bend * x, "h11": bend * x * x}
    return {r["model"]: r for r in rows.groupBy("model").agg(
        *[F.sum(v).alias(k) for k, v in sums.items()]).collect()}


def _of_model(curves: dict[str, tuple[float, float]]) -> tuple[Column, Column]:
    """Each model's two numbers as columns; NULL for a model without."""
    known = F.create_map(*[v for m, ab in curves.items() for v in (F.lit(m), F.array(*map(F.lit, ab)))])
    found = F.element_at(known, F.col("model"))
    return found[0], found[1]


def calibrated(scores: DataFrame, labels: DataFrame, wanted: DataFrame, label: str = "is_trade") -> DataFrame:
    """``raw_score`` and ``predicted_score`` of every model for the ids in ``wanted``: the
    score as given, and corrected by the model's curve (``fit_curves``) over the ids in
    ``labels``. Scores of a model without a curve stay as they are."""
    p = F.col("predicted_score")
    near = F.when(p <= 0, F.lit(LOSS_FLOOR)).when(p >= 1, F.lit(LOSS_CEIL)).otherwise(p)
    scored = distinct_scores(scores).where(p.isNotNull() & ~F.isnan(p)).withColumn("odds", F.log(near / (1 - near)))
    curves = fit_curves(scored.join(labels.select("instance_id", label), "instance_id"), label)
    out = scored.join(wanted.select("instance_id").distinct(), "instance_id", "left_semi")
    if curves:
        a, b = _of_model(curves)
        p = F.coalesce(1 / (1 + F.exp(-(a + b * F.col("odds")))), p)
    return out.select("model", "instance_id", F.col("predicted_score").alias("raw_score"), p.alias("predicted_score"))

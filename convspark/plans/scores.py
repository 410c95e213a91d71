"""Jobs over the scores that models wrote for labelled and test clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.operators import scores as S
from convspark.plans.common import click_frame
from convspark.session import run_folder
from convspark.sources.predictions import read_predictions, write_predictions as write_file
from convspark.sources.tables import labelled_clicks, raw_test_clicks, read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_clicks(spark, data_dir).select("instance_id", "is_trade")


def recalibrate(spark: SparkSession, data_dir: str, model: str = "lr_sampled",
                rate: float = 0.75) -> DataFrame:
    """Scores of a model trained on negatives sampled at ``rate``, mapped back
    to the full population."""
    return S.recalibrated(_scores(spark, data_dir), model, rate)


def route_by_score(spark: SparkSession, data_dir: str, model: str = "lr_sampled",
                   q: float = 0.96) -> DataFrame:
    scored = S.model_scores(_scores(spark, data_dir), model)
    return S.route_by_score(scored, q).select("instance_id", "route")


def hard_examples(spark: SparkSession, data_dir: str, model: str = "lr_sampled",
                  share: float = 0.65) -> DataFrame:
    scored = S.model_scores(_scores(spark, data_dir), model).join(_labels(spark, data_dir),
                                                                  "instance_id")
    return S.hard_examples(scored, share).select("instance_id", "is_trade")


def merge_routed_scores(spark: SparkSession, data_dir: str, stage1: str = "lr_sampled",
                        stage2: str = "gbdt_folds", q: float = 0.96) -> DataFrame:
    scores = _scores(spark, data_dir)
    s1 = S.model_scores(scores, stage1)
    routes = S.route_by_score(s1, q)
    return S.merge_routed(routes, s1, S.model_scores(scores, stage2))


def median_blend(spark: SparkSession, data_dir: str,
                 models: Sequence[str] | None = None) -> DataFrame:
    return S.median_blend(_scores(spark, data_dir), models)


def blend_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which outside models are worth blending: the blend's log loss with and without each."""
    return S.blend_contribution(_scores(spark, data_dir), _labels(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outside models' scores of the test clicks, corrected by what their labelled clicks
    show, so that they can be read as purchase probabilities."""
    return S.calibrated(_scores(spark, data_dir), _labels(spark, data_dir), raw_test_clicks(spark, data_dir))


def row_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.labelled_losses(_scores(spark, data_dir), _labels(spark, data_dir)).select(
        "instance_id", "model", "loss")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss per model, overall and for new and returning users (a user
    is returning when it clicked on an earlier UTC day)."""
    clicks = click_frame(spark, data_dir, labelled_only=True)
    first = clicks.groupBy("user_id").agg(F.min("day_index").alias("_first"))
    returning = (clicks.join(first, "user_id")
                 .select("instance_id", (F.col("day_index") > F.col("_first")).alias("returning")))
    losses = (S.labelled_losses(_scores(spark, data_dir), _labels(spark, data_dir))
              .where(F.col("predicted_score").isNotNull())
              .join(returning, "instance_id"))
    segment = F.when(F.col("returning"), F.lit("returning")).otherwise(F.lit("new"))
    tagged = losses.select("model", "loss", F.inline(F.array(
        F.struct(F.lit("all").alias("segment")), F.struct(segment.alias("segment")))))
    return tagged.groupBy("model", "segment").agg(F.count("*").alias("rows"),
                                                  F.avg("loss").alias("log_loss"))


def predicted_positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.positive_share(_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = S.labelled_losses(_scores(spark, data_dir), _labels(spark, data_dir))
    return S.calibration_bands(scored)


def write_predictions(spark: SparkSession, data_dir: str, model: str = "gbdt_folds",
                      folder: str | None = None) -> DataFrame:
    """Writes one model's test-click scores as a submission and returns the file read back."""
    tests = raw_test_clicks(spark, data_dir).select("instance_id")
    scored = (S.model_scores(_scores(spark, data_dir), model)
              .where(F.col("predicted_score").isNotNull())
              .join(tests, "instance_id", "left_semi"))
    path = write_file(scored, folder or run_folder(spark, "predictions"))
    return read_predictions(spark, path)


def blend_submission(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per test click the median of the outside models' scores (NULL if none),
    written as a submission and returned as read back."""
    tests = raw_test_clicks(spark, data_dir).select("instance_id")
    blended = S.median_blend(_scores(spark, data_dir)).select("instance_id", "predicted_score")
    result = tests.join(blended, "instance_id", "left")
    path = write_file(result, folder or run_folder(spark, "blend"))
    return read_predictions(spark, path)


# Reference SQL (DuckDB, over views named like the tables) for the jobs above.

_SCORES = "s AS (SELECT DISTINCT instance_id, model, predicted_score FROM model_scores)"
_LABELS = "l AS (SELECT DISTINCT instance_id, is_trade FROM click_log)"
_LOSS = ("-(is_trade * ln(CASE WHEN predicted_score <= 0 THEN 1e-11 WHEN predicted_score >= 1 "
         "THEN 1 - 1e-11 ELSE predicted_score END) + (1 - is_trade) * ln(1 - CASE WHEN "
         "predicted_score <= 0 THEN 1e-11 WHEN predicted_score >= 1 THEN 1 - 1e-11 "
         "ELSE predicted_score END))")

RECALIBRATE_SQL = f"""
WITH {_SCORES}
SELECT instance_id, predicted_score / (predicted_score + (1 - predicted_score) / 0.75) AS score
FROM s WHERE model = 'lr_sampled'
"""

ROUTE_BY_SCORE_SQL = f"""
WITH {_SCORES}, m AS (SELECT * FROM s WHERE model = 'lr_sampled'),
r AS (SELECT instance_id, row_number() OVER (ORDER BY predicted_score ASC NULLS LAST, instance_id)
             AS rn, count(*) OVER () AS n FROM m)
SELECT instance_id, CASE WHEN rn <= floor(n * 0.96) THEN 1 ELSE 2 END AS route FROM r
"""

HARD_EXAMPLES_SQL = f"""
WITH {_SCORES}, {_LABELS},
m AS (SELECT s.instance_id, predicted_score, is_trade FROM s JOIN l USING (instance_id)
      WHERE model = 'lr_sampled'),
r AS (SELECT *, row_number() OVER (ORDER BY predicted_score ASC NULLS LAST, instance_id) AS rn,
             count(*) OVER () AS n FROM m)
SELECT instance_id, is_trade FROM r WHERE rn > floor(n * 0.65) OR is_trade = 1
"""

MERGE_ROUTED_SCORES_SQL = f"""
WITH {_SCORES}, m AS (SELECT * FROM s WHERE model = 'lr_sampled'),
r AS (SELECT instance_id, predicted_score,
             row_number() OVER (ORDER BY predicted_score ASC NULLS LAST, instance_id) AS rn,
             count(*) OVER () AS n FROM m)
SELECT r.instance_id,
       CASE WHEN rn <= floor(n * 0.96) THEN r.predicted_score ELSE g.predicted_score END
           AS predicted_score,
       CASE WHEN rn <= floor(n * 0.96) THEN 1 ELSE 2 END AS stage
FROM r LEFT JOIN (SELECT * FROM s WHERE model = 'gbdt_folds') g USING (instance_id)
"""

MEDIAN_BLEND_SQL = f"""
WITH {_SCORES}
SELECT instance_id, median(predicted_score) AS predicted_score, CAST(count(*) AS INT) AS models
FROM s WHERE predicted_score IS NOT NULL GROUP BY instance_id
"""

ROW_LOG_LOSS_SQL = f"""
WITH {_SCORES}, {_LABELS}
SELECT instance_id, model, {_LOSS} AS loss FROM s JOIN l USING (instance_id)
"""

LOG_LOSS_SQL = f"""
WITH {_SCORES},
c AS (SELECT DISTINCT instance_id, user_id, is_trade, context_timestamp // 86400 AS dd
      FROM click_log),
f AS (SELECT user_id, min(dd) AS first_dd FROM c GROUP BY 1),
x AS (SELECT model, {_LOSS} AS loss, c.dd > f.first_dd AS is_returning
      FROM s JOIN c USING (instance_id) JOIN f USING (user_id)
      WHERE predicted_score IS NOT NULL)
SELECT model, 'all' AS segment, count(*) AS rows, avg(loss) AS log_loss FROM x GROUP BY model
UNION ALL
SELECT model, CASE WHEN is_returning THEN 'returning' ELSE 'new' END, count(*), avg(loss)
FROM x GROUP BY model, is_returning
"""

PREDICTED_POSITIVE_SHARE_SQL = f"""
WITH {_SCORES}
SELECT model, count(*) AS rows, avg(CASE WHEN predicted_score >= 0.5 THEN 1.0 ELSE 0.0 END) AS share
FROM s WHERE predicted_score IS NOT NULL GROUP BY model
"""

SCORE_CALIBRATION_SQL = f"""
WITH {_SCORES}, {_LABELS}
SELECT model, CAST(least(floor(predicted_score * 10), 9) AS INT) AS band, count(*) AS rows,
       avg(predicted_score) AS mean_score,
       avg(CASE WHEN is_trade = 1 THEN 1.0 ELSE 0.0 END) AS observed
FROM s JOIN l USING (instance_id) WHERE predicted_score IS NOT NULL
GROUP BY 1, 2
"""

WRITE_PREDICTIONS_SQL = f"""
WITH {_SCORES}
SELECT instance_id, predicted_score FROM s
WHERE model = 'gbdt_folds' AND predicted_score IS NOT NULL
  AND instance_id IN (SELECT instance_id FROM test_clicks)
"""

BLEND_SUBMISSION_SQL = f"""
WITH {_SCORES}
SELECT t.instance_id,
       (SELECT median(predicted_score) FROM s WHERE s.instance_id = t.instance_id
        AND predicted_score IS NOT NULL) AS predicted_score
FROM test_clicks t
"""


def _loss_sql(p: str) -> str:
    p = f"(CASE WHEN {p} <= 0 THEN 1e-11 WHEN {p} >= 1 THEN 1 - 1e-11 ELSE {p} END)"
    return f"avg(-(is_trade * ln({p}) + (1 - is_trade) * ln(1 - {p})))"


BLEND_CONTRIBUTION_SQL = f"""
WITH j AS (SELECT * FROM (SELECT DISTINCT * FROM model_scores)
           JOIN (SELECT DISTINCT instance_id, is_trade FROM click_log) USING (instance_id)
           WHERE predicted_score IS NOT NULL),
m AS (SELECT DISTINCT model FROM j),
k AS (SELECT * FROM j WHERE instance_id IN (
        SELECT instance_id FROM j GROUP BY 1 HAVING count(*) = (SELECT count(*) FROM m))),
w AS (SELECT m.model, k.instance_id, any_value(k.is_trade) AS is_trade,
             max(k.predicted_score) FILTER (k.model = m.model) AS own, median(k.predicted_score) AS every,
             median(k.predicted_score) FILTER (k.model <> m.model) AS others
      FROM m CROSS JOIN k GROUP BY ALL)
SELECT model, count(*) AS rows, {_loss_sql("own")} AS own_loss, {_loss_sql("every")} AS blend_loss,
       {_loss_sql("others")} AS loss_without
FROM w GROUP BY model
"""

"""Point-in-time history of keys: counts and smoothed conversion rates as of
earlier days.

Every history feature is computed on *daily aggregates*, never by a window over
click rows: a hot key (a shop with a tenth of all clicks, the ``-1`` brand) is
one row per day there, so no task ever holds a hot key's clicks. The pieces:

* ``daily_counts``: per (cohort, key, day) the labelled clicks ``n_day`` and
  purchases ``c_day``; unlabelled clicks add a row with zeros so that they can be
  looked up.
* ``expanding_state``: per daily row the key's clicks and purchases on all earlier
  days, by a window partitioned by key over at most one row per day.
* ``expanding_priors``: the Beta prior per (cohort, target day), fitted on every
  key that has history before that day, whether or not it is active that day.
  A key's running totals after an active day hold until its next active day,
  so keys are grouped by (span, value) and spread over the target days of
  their span before the histograms are summed. No keys x days table is built.
* ``trailing_state`` and ``trailing_priors``: the same over windows of the N
  previous calendar days.

Priors are tiny (one row per cohort and day), so they are broadcast to the
lookup rows: their size is bounded by cohorts x days, not by the click count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convspark.operators.prior import (DEFAULT_EPS, DEFAULT_STEPS, count_histograms,
                                       fit_histograms, smoothed_rate)

DAY = "day_index"


def long_keys(clicks: DataFrame, key_cols: Sequence[str], cohort: str = "key_column",
              key: str = "key") -> DataFrame:
    """Unpivots key columns into (cohort, key) rows, keeping day, split and label."""
    entries = F.array(*[F.struct(F.lit(k).alias(cohort), F.col(k).cast("bigint").alias(key))
                        for k in key_cols])
    return clicks.select(DAY, "split", "is_trade", F.inline(entries))


def daily_counts(long: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per (group, day): labelled clicks ``n_day`` and purchases ``c_day``.

    Unlabelled rows produce (0, 0) rows so that their keys can be looked up;
    they never add to history. Map-side partial aggregation collapses hot keys
    before the shuffle.
    """
    labelled = F.col("split") == F.lit("train")
    return (long.groupBy(*group_cols, DAY)
            .agg(F.sum(F.when(labelled, 1).otherwise(0)).cast("bigint").alias("n_day"),
                 F.sum(F.when(labelled, F.col("is_trade")).otherwise(0)).cast("bigint").alias("c_day")))


def expanding_state(daily: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Adds ``n_prev``/``c_prev`` (earlier days' sums) and ``next_day`` (the key's next labelled day)."""
    w = Window.partitionBy(*group_cols).orderBy(DAY)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    return daily.withColumns({
        "n_prev": F.coalesce(F.sum("n_day").over(before), F.lit(0)).cast("bigint"),
        "c_prev": F.coalesce(F.sum("c_day").over(before), F.lit(0)).cast("bigint"),
        "next_day": F.min(F.when(F.col("n_day") > 0, F.col(DAY))).over(after),
    })


def expanding_spans(state: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per labelled daily row: the key's totals through that day and the target
    days (``from_day`` .. ``to_day``, open-ended when NULL) on which they are
    the key's history."""
    return state.where(F.col("n_day") > 0).select(
        *group_cols,
        (F.col(DAY) + 1).alias("from_day"),
        F.col("next_day").alias("to_day"),
        (F.col("n_prev") + F.col("n_day")).alias("n_total"),
        (F.col("c_prev") + F.col("c_day")).alias("c_total"))


def _in_span(day: Column) -> Column:
    return (day >= F.col("from_day")) & (F.col("to_day").isNull() | (day <= F.col("to_day")))


def expanding_priors(state: DataFrame, cohort_cols: Sequence[str], key_cols: Sequence[str],
                     target_days: DataFrame, steps: int = DEFAULT_STEPS,
                     eps: float = DEFAULT_EPS) -> DataFrame:
    """Prior per (cohort, target day) over all keys with history before that day.

    ``target_days`` has one row per day to fit (column ``day_index``); it is
    bounded by the calendar, so it is broadcast into the span expansion.
    """
    spans = expanding_spans(state, [*cohort_cols, *key_cols])
    hist = count_histograms(spans, [*cohort_cols, "from_day", "to_day"], n="n_total", c="c_total")
    days = F.broadcast(target_days.select(F.col(DAY).alias("target_day")).distinct())
    per_day = (hist.join(days, _in_span(F.col("target_day")))
               .groupBy(*cohort_cols, F.col("target_day").alias(DAY), "kind", "value")
               .agg(F.sum("weight").alias("weight")))
    return fit_histograms(per_day, [*cohort_cols, DAY], steps, eps)


def expanding_table(state: DataFrame, cohort_cols: Sequence[str], key_cols: Sequence[str],
                    target_days: DataFrame) -> DataFrame:
    """(cohort, key, target day, I, C) for every key with history before each
    target day: the explicit keys x days table, for outputs that need one row
    per key and day."""
    spans = expanding_spans(state, [*cohort_cols, *key_cols])
    days = F.broadcast(target_days.select(F.col(DAY).alias("target_day")).distinct())
    return (spans.join(days, _in_span(F.col("target_day")))
            .select(*cohort_cols, *key_cols, F.col("target_day").alias(DAY),
                    F.col("n_total").alias("n_prev"), F.col("c_total").alias("c_prev")))


def with_rates(counts: DataFrame, priors: DataFrame, cohort_cols: Sequence[str],
               rate_col: str = "rate", on_day: bool = True) -> DataFrame:
    """Joins priors (broadcast: one row per cohort and day) and adds the smoothed
    rate, -1 where the key has no history."""
    keys = [*cohort_cols, DAY] if on_day else list(cohort_cols)
    p = F.broadcast(priors.select(*keys, "alpha", "beta"))
    out = counts.join(p, keys, "left")
    rate = smoothed_rate(F.col("n_prev"), F.col("c_prev"), F.col("alpha"), F.col("beta"))
    return out.withColumn(rate_col, F.when(F.col("n_prev") > 0, rate).otherwise(F.lit(-1.0)))


def trailing_state(daily: DataFrame, group_cols: Sequence[str], spans: Sequence[int]) -> DataFrame:
    """Per (group, span N, target day t): ``n_prev``/``c_prev`` over days t-N .. t-1.

    Each labelled daily row is spread onto the N following days of every span
    (1 + 2 + 3 + 4 = 10 rows for spans 1..4), then summed. Only windows with
    at least one click exist.
    """
    offsets = F.array(*[F.struct(F.lit(n).alias("span"), F.lit(o).alias("offset"))
                        for n in spans for o in range(1, n + 1)])
    spread = (daily.where(F.col("n_day") > 0)
              .select(*group_cols, DAY, "n_day", "c_day", F.inline(offsets))
              .withColumn(DAY, F.col(DAY) + F.col("offset")))
    return (spread.groupBy(*group_cols, "span", DAY)
            .agg(F.sum("n_day").cast("bigint").alias("n_prev"),
                 F.sum("c_day").cast("bigint").alias("c_prev")))


def trailing_priors(state: DataFrame, cohort_cols: Sequence[str], target_days: DataFrame,
                    steps: int = DEFAULT_STEPS, eps: float = DEFAULT_EPS) -> DataFrame:
    """Prior per (cohort, span, target day) over keys with clicks in the window."""
    days = F.broadcast(target_days.select(DAY).distinct())
    scoped = state.join(days, DAY, "left_semi")
    hist = count_histograms(scoped, [*cohort_cols, "span", DAY], n="n_prev", c="c_prev")
    return fit_histograms(hist, [*cohort_cols, "span", DAY], steps, eps)


def day_table(clicks: DataFrame) -> DataFrame:
    """One row per day of the clicks with ``labelled`` (any labelled click that day).

    Bounded by the calendar span, so it is safe to broadcast.
    """
    return clicks.groupBy(DAY).agg(
        F.max((F.col("split") == F.lit("train")).cast("int")).cast("boolean").alias("labelled"))

"""History features: prior counts and smoothed conversion rates of the five
keys (user, item, brand, second-level category, shop) as of earlier days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.functions.categories import property_tokens
from convspark.operators.history import (DAY, daily_counts, day_table, expanding_priors,
                                         expanding_state, expanding_table, long_keys,
                                         trailing_priors, trailing_state, with_rates)
from convspark.operators.prior import DEFAULT_EPS, DEFAULT_STEPS, fit_priors, smoothed_rate
from convspark.plans.common import click_frame, history_base, materialize
from convspark.session import run_folder
from convspark.sources.snapshot import merge_all
from convspark.sources.tables import HISTORY_KEYS, TRAIN, read_table

COHORT = ["key_column"]
KEY = ["key"]


def key_states(base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Daily rows of every key column with earlier-day totals ``n_prev``/``c_prev``.

    All key columns go through one aggregation and one window. The result is
    written once: the priors and each key's lookup read it.
    """
    daily = daily_counts(long_keys(base, keys), [*COHORT, *KEY])
    return materialize(expanding_state(daily, [*COHORT, *KEY]))


def of_key(states: DataFrame, key: str) -> DataFrame:
    return states.where(F.col("key_column") == key)


def key_priors(states: DataFrame, target_days: DataFrame,
               steps: int = DEFAULT_STEPS, eps: float = DEFAULT_EPS) -> DataFrame:
    """Priors of every key column and target day, fitted in one job."""
    return expanding_priors(states, COHORT, KEY, target_days, steps, eps)


def per_click(base: DataFrame, tables: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Attaches per-key columns to every click by joining on (key value, day).

    ``columns`` maps an output name template (``{k}`` is the key column) to a
    column of the key tables. Each join is left to Spark's planner; AQE turns
    it into a broadcast join when the key table is small at run time and splits
    skewed partitions of hot keys otherwise.
    """
    out = base.select("instance_id", DAY, *tables.keys())
    names = []
    for k, table in tables.items():
        picked = table.select(F.col("key").alias(k), DAY,
                              *[F.col(src).alias(tpl.format(k=k)) for tpl, src in columns.items()])
        out = out.join(picked, [k, DAY], "left")
        names += [tpl.format(k=k) for tpl in columns]
    return out.select("instance_id", *names)


def prior_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click and key: purchases of the key on earlier days; -1 if the key
    has no earlier click, 0 if it has clicks but no purchase."""
    return prior_counts(history_base(spark, data_dir), clicks=False)


def prior_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click and key: clicks of the key on earlier days, or -1 when none."""
    return prior_counts(history_base(spark, data_dir), purchases=False)


def prior_counts(base: DataFrame, clicks: bool = True, purchases: bool = True) -> DataFrame:
    """``<k>_I`` and/or ``<k>_buy_count`` of the five keys over a click frame."""
    seen = F.col("n_prev") > 0
    every = key_states(base, HISTORY_KEYS).withColumns(
        {"i_out": F.when(seen, F.col("n_prev")).otherwise(F.lit(-1)),
         "c_out": F.when(seen, F.col("c_prev")).otherwise(F.lit(-1))})
    states = {k: of_key(every, k) for k in HISTORY_KEYS}
    cols = {}
    if clicks:
        cols["{k}_I"] = "i_out"
    if purchases:
        cols["{k}_buy_count"] = "c_out"
    return per_click(base, states, cols)


def expanding_rates(base: DataFrame, keys: Sequence[str] = HISTORY_KEYS,
                    steps: int = DEFAULT_STEPS, eps: float = DEFAULT_EPS,
                    targets: DataFrame | None = None) -> dict[str, DataFrame]:
    """Per key column: daily rows with ``n_prev``, ``c_prev`` and the smoothed ``rate`` as of that day.

    Priors are fitted for the days of ``targets`` (all days of ``base`` by default)."""
    states = key_states(base, keys)
    # Tiny (key columns x days) and read by every key's join: written once.
    days = day_table(base if targets is None else targets)
    priors = materialize(key_priors(states, days, steps, eps))
    return {k: with_rates(of_key(states, k), priors, COHORT) for k in keys}


def expanding_smoothed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click and key: (C + alpha) / (I + alpha + beta) over all earlier
    days, with the prior fitted per key column and day; -1 without history."""
    base = history_base(spark, data_dir)
    return per_click(base, expanding_rates(base), {"{k}_cvr_smooth": "rate"})


def frozen_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test clicks get the counts and smoothed rates of the whole labelled
    history; -1 in all three for keys never seen."""
    base = history_base(spark, data_dir)
    tables = {}
    for k, t in expanding_rates(base).items():
        seen = F.col("n_prev") > 0
        tables[k] = t.withColumns({"i_out": F.when(seen, F.col("n_prev")).otherwise(F.lit(-1)),
                                   "c_out": F.when(seen, F.col("c_prev")).otherwise(F.lit(-1))})
    tests = base.where(F.col("split") == "test")
    return per_click(tests, tables, {"{k}_I": "i_out", "{k}_C": "c_out", "{k}_cvr_smooth": "rate"})


def fit_daily_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta prior of every key column for every labelled day after the first,
    over keys with clicks on earlier days, in one job."""
    base = history_base(spark, data_dir, labelled_only=True)
    states = key_states(base, HISTORY_KEYS)
    priors = key_priors(states, day_table(base))
    return priors.select("key_column", F.date_from_unix_date(DAY).alias("day"), "keys",
                         "alpha", "beta", "iterations", "converged")


def fit_beta_prior(spark: SparkSession, data_dir: str, steps: int = DEFAULT_STEPS,
                   eps: float = DEFAULT_EPS) -> DataFrame:
    """Beta prior of each cohort of the per-key count table ``rate_counts``."""
    counts = read_table(spark, data_dir, "rate_counts").select(
        F.col("cohort").cast("string"), F.col("n").cast("bigint"), F.col("c").cast("bigint"))
    return fit_priors(counts, ["cohort"], steps=steps, eps=eps).select(
        "cohort", "alpha", "beta", "iterations", "converged")


def smoothed_rate_table(spark: SparkSession, data_dir: str, column: str = "item_brand_id",
                        cutoff: str = "2025-06-20") -> DataFrame:
    """Per key of ``column`` over days before ``cutoff``: clicks, purchases and
    the smoothed rate under the prior fitted on all those keys."""
    clicks = click_frame(spark, data_dir, labelled_only=True).where(
        F.col("day") < F.to_date(F.lit(cutoff)))
    counts = (clicks.groupBy(F.col(column).cast("bigint").alias("key"))
              .agg(F.count("*").alias("clicks"),
                   F.sum(F.col("is_trade")).cast("bigint").alias("purchases"))
              .withColumn("cohort", F.lit(column)))
    prior = fit_priors(counts, ["cohort"], n="clicks", c="purchases")
    # A single row: the one cohort's prior.
    out = counts.join(F.broadcast(prior.select("cohort", "alpha", "beta")), "cohort", "left")
    return out.select("key", "clicks", "purchases", "alpha", "beta",
                      smoothed_rate(F.col("clicks"), F.col("purchases"), F.col("alpha"),
                                    F.col("beta")).alias("rate"))


# Hour bands of the item rate: (label, first hour, last hour), UTC, inclusive.
HOUR_BANDS = [("0-7", 0, 7), ("8-11", 8, 11), ("12-13", 12, 13), ("14-17", 14, 17),
              ("18-19", 18, 19), ("20-23", 20, 23)]


def hour_band(hour) -> F.Column:
    expr = None
    for label, lo, hi in HOUR_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def hour_band_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed rate of the clicked item within the click's hour band over
    earlier days, with a prior per band and day; -1 without history."""
    return hour_band_rates(history_base(spark, data_dir, keys=["item_id"], extra=["hour"]))


def hour_band_rate_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed rate of the clicked item within the click's hour band over all
    labelled days, with a prior per band; -1 without a labelled click.

    The click's own label is part of its rate, so this describes items; as a
    model feature use ``hour_band_rate``."""
    base = history_base(spark, data_dir, keys=["item_id"], extra=["hour"]).withColumn(
        "hour_band", hour_band(F.col("hour")))
    counts = materialize(base.where(F.col("split") == TRAIN).groupBy("hour_band", "item_id").agg(
        F.count("*").alias("n"), F.sum("is_trade").cast("bigint").alias("c")))
    # One row per band.
    priors = F.broadcast(fit_priors(counts, ["hour_band"]).select("hour_band", "alpha", "beta"))
    rates = counts.join(priors, "hour_band").select("hour_band", "item_id", smoothed_rate(
        F.col("n"), F.col("c"), F.col("alpha"), F.col("beta")).alias("rate"))
    return base.join(rates, ["hour_band", "item_id"], "left").select(
        "instance_id", "hour_band", F.coalesce("rate", F.lit(-1.0)).alias("item_id_hour_cvr"))


def hour_band_rates(base: DataFrame) -> DataFrame:
    """``hour_band_rate`` over a click frame with ``hour``."""
    base = base.withColumn("hour_band", hour_band(F.col("hour")))
    group = ["hour_band", "item_id"]
    state = expanding_state(daily_counts(base, group), group)
    priors = expanding_priors(state, ["hour_band"], ["item_id"], day_table(base))
    rates = with_rates(state, priors, ["hour_band"], "item_id_hour_cvr")
    return (base.select("instance_id", "hour_band", "item_id", DAY)
            .join(rates.select(*group, DAY, "item_id_hour_cvr"), [*group, DAY], "left")
            .select("instance_id", "hour_band", "item_id_hour_cvr"))


def _pair_rows(base: DataFrame) -> DataFrame:
    """One row per (click, item property token), repeats kept."""
    return base.select("instance_id", "split", "is_trade", DAY, "second_cate",
                       F.explode(property_tokens(F.col("item_property_list"))).alias("property"))


PAIR = ["second_cate", "property"]


def pair_conversions(spark: SparkSession, data_dir: str, cutoff: str = "2025-06-20") -> DataFrame:
    """Per (second_cate, property) pair: clicks and purchases before ``cutoff``,
    one per property token of each click."""
    clicks = click_frame(spark, data_dir, labelled_only=True).where(
        F.col("day") < F.to_date(F.lit(cutoff)))
    pairs = _pair_rows(clicks)
    return pairs.groupBy(*PAIR).agg(F.count("*").alias("clicks"),
                                    F.sum(F.col("is_trade")).cast("bigint").alias("purchases"))


def pair_smoothed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed rate of every pair with history, for every labelled day after
    the first, with a prior per day."""
    base = history_base(spark, data_dir, keys=["second_cate"], extra=["item_property_list"],
                        labelled_only=True)
    state = expanding_state(daily_counts(_pair_rows(base), PAIR), PAIR)
    days = day_table(base)
    priors = expanding_priors(state, [], PAIR, days)
    table = expanding_table(state, [], PAIR, days)
    rates = with_rates(table, priors, [])
    return rates.select(F.date_from_unix_date(DAY).alias("day"), *PAIR, "rate")


def pair_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min and mean smoothed rate of a click's (category, property) pairs
    that have history before its day; -1 for all three without any."""
    return pair_stats(history_base(spark, data_dir, keys=["second_cate"],
                                   extra=["item_property_list"]))


def property_lists(base: DataFrame) -> DataFrame:
    """Per category, property list and day: labelled clicks ``n_day`` and purchases ``c_day``."""
    return daily_counts(base.where(F.col("item_property_list").isNotNull()), ["second_cate", "item_property_list"])


def pair_stats(base: DataFrame) -> DataFrame:
    """``pair_rate_stats`` over a click frame.

    A day's clicks on items with the same category and properties have the same pairs,
    so these are taken apart and looked up once for all of them.
    """
    # Clicks are matched by the digest of their property list, which is much shorter.
    digest = F.md5("item_property_list").alias("list")
    pairs = materialize(property_lists(base)).select(
        "second_cate", digest, DAY, "n_day", "c_day",
        F.explode(property_tokens(F.col("item_property_list"))).alias("property"))
    daily = pairs.groupBy(*PAIR, DAY).agg(F.sum("n_day").alias("n_day"), F.sum("c_day").alias("c_day"))
    state = materialize(expanding_state(daily, PAIR))
    priors = expanding_priors(state, [], PAIR, day_table(base))
    rates = with_rates(state, priors, []).where(F.col("n_prev") > 0).select(*PAIR, DAY, "rate")
    stats = pairs.join(rates, [*PAIR, DAY]).groupBy("second_cate", "list", DAY).agg(
        F.max("rate").alias("mx"), F.min("rate").alias("mn"), F.avg("rate").alias("av"))
    out = base.select("instance_id", "second_cate", digest, DAY).join(stats, ["second_cate", "list", DAY], "left")
    return out.select("instance_id", *[F.coalesce(F.col(s), F.lit(-1.0)).alias(n) for s, n in
                                       [("mx", "max_cp_cvr"), ("mn", "min_cp_cvr"),
                                        ("av", "mean_cp_cvr")]])


TRAILING_KEYS = ["user_id", "item_id", "shop_id", "second_cate"]
TRAILING_SPANS = [1, 2, 3, 4]


def trailing_smoothed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click: smoothed rates of user, item, shop and category over the
    previous 1 to 4 calendar days, with a prior per key column, span and day;
    -1 without clicks in the window and on the log's first N days."""
    return trailing_rates(history_base(spark, data_dir, keys=TRAILING_KEYS))


def trailing_rates(base: DataFrame) -> DataFrame:
    """``trailing_smoothed_rate`` over a click frame."""
    days = day_table(base)
    daily = daily_counts(long_keys(base, TRAILING_KEYS), [*COHORT, *KEY])
    # Written once for all keys: the priors and the rates read it.
    states = materialize(trailing_state(daily, [*COHORT, *KEY], TRAILING_SPANS))
    # Tiny (key columns x spans x days).
    priors = materialize(trailing_priors(states, COHORT, days))
    # The first labelled day: one value, read on the driver.
    first = days.where("labelled").agg(F.min(DAY)).first()[0]
    rates = materialize(with_rates(states, priors, [*COHORT, "span"]).groupBy(*COHORT, *KEY, DAY).agg(
        *[F.max(F.when(F.col("span") == n, F.col("rate"))).alias(str(n)) for n in TRAILING_SPANS]))
    tables = {k: of_key(rates, k) for k in TRAILING_KEYS}
    out = base.select("instance_id", DAY, *TRAILING_KEYS)
    for k, table in tables.items():
        picked = table.select(F.col("key").alias(k), DAY,
                              *[F.col(str(n)).alias(f"{k}_{n}day_cvr") for n in TRAILING_SPANS])
        out = out.join(picked, [k, DAY], "left")
        for n in TRAILING_SPANS:
            name = f"{k}_{n}day_cvr"
            early = F.lit(first is None) | (F.col(DAY) < F.lit(first) + F.lit(n))
            out = out.withColumn(name, F.when(early | F.col(name).isNull(), F.lit(-1.0))
                                 .otherwise(F.col(name)))
    order = [f"{k}_{n}day_cvr" for k in TRAILING_KEYS for n in TRAILING_SPANS]
    return out.select("instance_id", *order)


def daily_rate_snapshot(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merges each labelled day into a stored per-key snapshot of clicks and
    purchases (resuming after the last merged day), then adds each key
    column's prior and the smoothed rate."""
    clicks = click_frame(spark, data_dir, labelled_only=True)
    snapshot = merge_all(spark, store or run_folder(spark, "snapshot"), clicks, HISTORY_KEYS)
    priors = fit_priors(snapshot, ["key_column"], n="clicks", c="purchases")
    # One row per key column.
    out = snapshot.join(F.broadcast(priors.select("key_column", "alpha", "beta")), "key_column")
    return out.select("key_column", "key", "clicks", "purchases", "alpha", "beta",
                      smoothed_rate(F.col("clicks"), F.col("purchases"), F.col("alpha"),
                                    F.col("beta")).alias("rate"))


def expanding_rates_per_click(base: DataFrame) -> DataFrame:
    """``<k>_cvr_smooth`` of the five keys for every click of a frame."""
    return per_click(base, expanding_rates(base), {"{k}_cvr_smooth": "rate"})


def counts_and_rates_per_click(base: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """``<k>_I``, ``<k>_buy_count`` (as in ``prior_counts``) and
    ``<k>_cvr_smooth`` of the five keys for every click of a frame, or for
    those of its clicks that are ``targets``.

    All three come from the same per-(key, day) table, so the daily
    aggregation and the join back to the clicks run once per key.
    """
    seen = F.col("n_prev") > 0
    tables = {k: t.withColumns({"i_out": F.when(seen, F.col("n_prev")).otherwise(F.lit(-1)),
                                "c_out": F.when(seen, F.col("c_prev")).otherwise(F.lit(-1))})
              for k, t in expanding_rates(base, targets=targets).items()}
    clicks = base if targets is None else targets
    out = per_click(clicks, tables, {"{k}_I": "i_out", "{k}_buy_count": "c_out",
                                     "{k}_cvr_smooth": "rate"})
    return out.select("instance_id",
                      *[c for k in HISTORY_KEYS for c in (f"{k}_I", f"{k}_buy_count")],
                      *[f"{k}_cvr_smooth" for k in HISTORY_KEYS])


USER_ITEM = ["user_id", "item_id"]


def user_item_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click of both files: how many times its user clicked the same item on
    earlier days, how many of those clicks converted, and their ratio (NULL
    without earlier clicks). Only labelled clicks count as history.

    The (user, item) pair is a key like any other: clicks are counted per
    (pair, day) with map-side partial aggregation, earlier days are summed by a
    window over at most one row per day, and the totals are joined back to
    the clicks, so a pair clicked many times is one row per day.
    """
    base = history_base(spark, data_dir, keys=USER_ITEM)
    state = expanding_state(daily_counts(base, USER_ITEM), USER_ITEM)
    joined = base.join(state.select(*USER_ITEM, DAY, "n_prev", "c_prev"), [*USER_ITEM, DAY], "left")
    # A click without a user or item has no earlier click of the same pair.
    n, c = F.coalesce(F.col("n_prev"), F.lit(0)), F.coalesce(F.col("c_prev"), F.lit(0))
    return joined.select("instance_id",
                         n.cast("bigint").alias("user_item_prior_clicks"),
                         c.cast("bigint").alias("user_item_prior_buys"),
                         F.when(n > 0, c / n).alias("user_item_repeat_rate"))


# Reference SQL (DuckDB, over views named like the tables) for the count jobs,
# written as correlated subqueries over labelled clicks.

def _prior_sql(kind: str) -> str:
    keys = {"user_id": "user_id", "item_id": "item_id", "item_brand_id": "item_brand_id",
            "second_cate": "sc", "shop_id": "shop_id"}
    cols = []
    for name, col in keys.items():
        if kind == "buy":
            cols.append(f"CASE WHEN (SELECT count(*) FROM h WHERE h.{col} = x.{col} AND h.dd < x.dd) = 0"
                        f" THEN -1 ELSE (SELECT count(*) FILTER (WHERE h.is_trade = 1) FROM h "
                        f"WHERE h.{col} = x.{col} AND h.dd < x.dd) END AS {name}_buy_count")
        else:
            cols.append(f"coalesce(nullif((SELECT count(*) FROM h WHERE h.{col} = x.{col} "
                        f"AND h.dd < x.dd), 0), -1) AS {name}_I")
    return """
WITH b AS (SELECT *, 'train' AS split FROM (SELECT DISTINCT * FROM click_log)
           UNION ALL BY NAME
           SELECT *, 'test' AS split, CAST(NULL AS INT) AS is_trade FROM test_clicks),
x AS (SELECT *, context_timestamp // 86400 AS dd,
             coalesce(try_cast(string_split(item_category_list, ';')[2] AS BIGINT), -1) AS sc
      FROM b),
h AS (SELECT * FROM x WHERE split = 'train')
SELECT instance_id, """ + ",\n       ".join(cols) + " FROM x"


PRIOR_CONVERSIONS_SQL = _prior_sql("buy")
PRIOR_CLICKS_SQL = _prior_sql("clicks")

PAIR_CONVERSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_log
           WHERE DATE '1970-01-01' + CAST(context_timestamp // 86400 AS INT) < DATE '2025-06-20'),
p AS (SELECT coalesce(try_cast(string_split(item_category_list, ';')[2] AS BIGINT), -1)
             AS second_cate, is_trade,
             unnest(string_split(item_property_list, ';')) AS property FROM c)
SELECT second_cate, property, count(*) AS clicks, count(*) FILTER (WHERE is_trade = 1) AS purchases
FROM p WHERE property <> '' GROUP BY 1, 2
"""

USER_ITEM_REPEAT_RATE_SQL = """
WITH b AS (SELECT *, 'train' AS split FROM (SELECT DISTINCT * FROM click_log)
           UNION ALL BY NAME
           SELECT *, 'test' AS split, CAST(NULL AS INT) AS is_trade FROM test_clicks),
x AS (SELECT *, context_timestamp // 86400 AS dd FROM b),
h AS (SELECT * FROM x WHERE split = 'train'),
r AS (SELECT instance_id,
             (SELECT count(*) FROM h WHERE h.user_id = x.user_id AND h.item_id = x.item_id
                                       AND h.dd < x.dd) AS user_item_prior_clicks,
             (SELECT count(*) FILTER (WHERE h.is_trade = 1) FROM h
              WHERE h.user_id = x.user_id AND h.item_id = x.item_id
                AND h.dd < x.dd) AS user_item_prior_buys
      FROM x)
SELECT instance_id, user_item_prior_clicks, user_item_prior_buys,
       user_item_prior_buys / nullif(user_item_prior_clicks, 0) AS user_item_repeat_rate
FROM r
"""

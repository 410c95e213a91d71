"""Feature blocks that are computed once per day and reused by later runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.operators import activity
from convspark.plans import history
from convspark.plans.common import click_frame, materialize, parse_date
from convspark.session import run_folder
from convspark.sources.feature_store import read_block, stored_parts, write_parts
from convspark.sources.tables import HISTORY_KEYS


def _activity(clicks: DataFrame, targets: DataFrame) -> DataFrame:
    """Counts within a day, so only the clicks of the days asked for are read."""
    days = F.broadcast(targets.select("day").distinct())  # bounded by the calendar
    return activity.activity_counts(clicks.join(days, "day", "left_semi"))


def _history(clicks: DataFrame, targets: DataFrame) -> DataFrame:
    """Purchases and smoothed rates as of the days before."""
    rates = history.counts_and_rates_per_click(clicks, targets)
    return rates.select("instance_id", *[f"{k}_buy_count" for k in HISTORY_KEYS],
                        *[f"{k}_cvr_smooth" for k in HISTORY_KEYS])


#: Name -> the block's columns for some clicks (``targets``) out of all (``clicks``).
BLOCKS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {"activity": _activity, "history": _history}


def update_features(spark: SparkSession, store: str, clicks: DataFrame) -> int:
    """Computes and stores every block's missing days; returns how many parts were stored.

    ``clicks`` are distinct clicks with time parts and levels. Days that are
    stored stay as they are, even if ``clicks`` now holds more of them.
    """
    base = materialize(clicks.select("instance_id", "split", "day", "day_index", "hour", "is_trade", *HISTORY_KEYS))
    present = {(r["split"], r["day"]) for r in base.select("split", "day").distinct().collect()}
    stored = {block: stored_parts(spark, store, block) for block in BLOCKS}
    run = 1 + max((run for parts in stored.values() for run, _ in parts.values()), default=0)
    written = 0
    for block, compute in BLOCKS.items():
        missing = sorted(present - set(stored[block]))
        if not missing:
            continue
        parts = F.broadcast(spark.createDataFrame(missing, "split string, day date"))
        targets = base.join(parts, ["split", "day"], "left_semi")
        rows = targets.select("instance_id", "split", "day").join(compute(base, targets), "instance_id")
        write_parts(spark, store, block, rows, missing, run)
        written += len(missing)
    return written


def read_features(spark: SparkSession, store: str) -> DataFrame:
    """All stored blocks side by side: one row per click, with the last ``run`` that added to it."""
    first, *others = BLOCKS
    out = read_block(spark, store, first).drop("split", "day")
    for block in others:
        more = read_block(spark, store, block).drop("split", "day").withColumnRenamed("run", "_run")
        out = out.join(more, "instance_id").withColumn("run", F.greatest("run", "_run")).drop("_run")
    return out.select("instance_id", "run", *[c for c in out.columns if c not in ("instance_id", "run")])


def feature_store(spark: SparkSession, data_dir: str, until: str = "2025-06-20",
                  store: str | None = None) -> DataFrame:
    """Stores the activity and history blocks of all clicks before a day, then those
    of the days that are missing, and reads both back from the store."""
    store = store or run_folder(spark, "features")
    clicks = click_frame(spark, data_dir)
    update_features(spark, store, clicks.where(F.col("day") < parse_date(until)))
    update_features(spark, store, clicks)
    return read_features(spark, store)

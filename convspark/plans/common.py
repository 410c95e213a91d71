"""Shared inputs of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.session import materialize
from convspark.sources.tables import (HISTORY_KEYS, all_clicks, labelled_clicks, with_levels,
                                      with_time)


def click_frame(spark: SparkSession, data_dir: str, labelled_only: bool = False) -> DataFrame:
    """Distinct clicks (labelled, or labelled and test) with UTC time parts and category levels."""
    clicks = labelled_clicks(spark, data_dir) if labelled_only else all_clicks(spark, data_dir)
    return with_levels(with_time(clicks))


def history_base(spark: SparkSession, data_dir: str, keys: Sequence[str] = HISTORY_KEYS,
                 extra: Sequence[str] = (), labelled_only: bool = False) -> DataFrame:
    """The narrow click table the history jobs share, written once."""
    cols = ["instance_id", "split", "is_trade", "day_index", *keys, *extra]
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return materialize(click_frame(spark, data_dir, labelled_only).select(*seen))


def parse_date(value: str):
    return F.to_date(F.lit(value))

"""Stored feature blocks: the values of the separate jobs, and what later runs leave alone."""

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import functions as F

from convspark.plans import activity, history, stored_features
from convspark.plans.common import click_frame
from convspark.sources.feature_store import read_block, stored_parts
from tests.compare import _norm, data_dir


def rows(df):
    return sorted(tuple(_norm(v) for v in row) for row in df.collect())


def files(store):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(store) for name in names}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("store"))
    return store, rows(stored_features.feature_store(spark, data_dir("sf0.001"), store=store))


def test_values_are_those_of_the_separate_jobs(spark, stored):
    path = data_dir("sf0.001")
    clicks = click_frame(spark, path).select(
        "instance_id", F.when(F.col("day") < "2025-06-20", 1).otherwise(2).alias("run"))
    jobs = [activity.activity_counts, history.prior_conversions, history.expanding_smoothed_rate]
    want = reduce(lambda a, b: a.join(b, "instance_id"), [clicks, *[job(spark, path) for job in jobs]])
    assert stored[1] == rows(want)


def test_a_third_run_changes_nothing(spark, stored):
    before = files(stored[0])
    assert stored_features.update_features(spark, stored[0], click_frame(spark, data_dir("sf0.001"))) == 0
    assert files(stored[0]) == before


def test_a_block_is_served_alone(spark, stored):
    day = ("train", dt.date(2025, 6, 16))
    block = read_block(spark, stored[0], "activity", [day])
    assert block.select("split", "day", "run").distinct().collect() == [(*day, 1)]
    assert "user_id_cvr_smooth" not in block.columns
    with pytest.raises(LookupError):
        read_block(spark, stored[0], "activity", [("train", dt.date(2024, 1, 1))])


def test_a_stopped_run_leaves_no_half_day(spark, stored, tmp_path, monkeypatch):
    """The run stops after the history block's files were written, before its mark."""
    store, clicks = str(tmp_path), click_frame(spark, data_dir("sf0.001"))
    session = type(spark)

    def stop(self, data, schema=None, *args, **kwargs):
        if isinstance(schema, str) and schema.startswith("write") and os.path.exists(f"{store}/data/history"):
            raise KeyboardInterrupt
        return create(self, data, schema, *args, **kwargs)

    create = session.createDataFrame
    monkeypatch.setattr(session, "createDataFrame", stop)
    with pytest.raises(KeyboardInterrupt):
        stored_features.update_features(spark, store, clicks)
    monkeypatch.undo()
    assert os.listdir(f"{store}/data/history") and not stored_parts(spark, store, "history")
    activity_files = files(f"{store}/data/activity")
    assert stored_features.update_features(spark, store, clicks) == 8
    assert files(f"{store}/data/activity") == activity_files
    again = stored_features.read_features(spark, store)
    assert [(r[0], *r[2:]) for r in rows(again)] == [(r[0], *r[2:]) for r in stored[1]]

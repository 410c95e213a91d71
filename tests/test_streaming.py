"""Streaming jobs: a stop and restart gives the same tables as one run, and a
replayed micro-batch changes nothing."""

import tempfile

import pandas as pd
import pytest

from convspark.streaming import jobs
from convspark.streaming.store import EpochStore, clean_batch
from tests.compare import data_dir


@pytest.fixture(scope="module")
def parts():
    """The labelled log split into six files in file order (late rows last)."""
    log = pd.read_parquet(f"{data_dir('sf0.001')}/click_log.parquet")
    return [log.iloc[j * len(log) // 6:(j + 1) * len(log) // 6] for j in range(6)]


def write_parts(folder, chunks, start=0):
    for j, chunk in enumerate(chunks, start):
        chunk.to_parquet(f"{folder}/part-{j:03d}.parquet", index=False)


def rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_restart_equals_one_run(spark, parts):
    whole_src, split_src = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_parts(whole_src, parts)
    once = jobs.stream_hourly(spark, whole_src, tempfile.mkdtemp(), max_files=1)
    root = tempfile.mkdtemp()
    write_parts(split_src, parts[:3])
    jobs.stream_hourly(spark, split_src, root, max_files=1)
    write_parts(split_src, parts[3:], start=3)
    resumed = jobs.stream_hourly(spark, split_src, root, max_files=1)
    assert rows(once, "hour_start") == rows(resumed, "hour_start")
    total = sum(r["clicks"] for r in resumed.collect())
    log = pd.concat(parts)
    assert total == log.instance_id.nunique()


def test_resent_copies_add_nothing(spark, parts):
    src = tempfile.mkdtemp()
    write_parts(src, parts)
    # The whole log again as a late file: every row is a re-sent copy.
    pd.concat(parts).to_parquet(f"{src}/part-999.parquet", index=False)
    shops = jobs.stream_shop_counts(spark, src, tempfile.mkdtemp(), max_files=2)
    log = pd.concat(parts).drop_duplicates("instance_id")
    want = log.groupby("shop_id").size()
    got = {r["shop_id"]: r["clicks"] for r in shops.collect()}
    assert got == want.to_dict()


def test_replayed_batch_is_ignored(spark, parts):
    root = tempfile.mkdtemp()
    store = EpochStore(spark, root)
    handler = jobs._handler(store, jobs._shop_update)
    batch = spark.createDataFrame(parts[0])
    handler(batch, 0)
    first = rows(store.latest("shops", jobs.SHOP_SCHEMA), "shop_id")
    handler(batch, 0)
    assert rows(store.latest("shops", jobs.SHOP_SCHEMA), "shop_id") == first
    # The same rows in a new epoch are copies and change nothing either.
    handler(batch, 1)
    assert rows(store.latest("shops", jobs.SHOP_SCHEMA), "shop_id") == first
    assert clean_batch(batch).count() == parts[0].instance_id.nunique()


def test_latest_visits_are_read_without_a_shuffle(spark, parts):
    src = tempfile.mkdtemp()
    write_parts(src, parts[:2])
    streamed = jobs.stream_visits(spark, src, tempfile.mkdtemp(), max_files=1)
    assert "Exchange hashpartitioning" not in streamed._jdf.queryExecution().executedPlan().toString()
    assert streamed.count() == pd.concat(parts[:2]).instance_id.nunique()

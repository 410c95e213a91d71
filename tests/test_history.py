"""History features against single-machine oracles, and the point-in-time law:
labels of day d or later never change features of day d."""

import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from convspark.plans import history
from tests import brute
from tests.compare import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def frame(small):
    return brute.load(small)


def test_expanding_rates_match_oracle(spark, small, frame):
    got = {r["instance_id"]: r for r in history.expanding_smoothed_rate(spark, small).collect()}
    assert len(got) == len(frame)
    for key in brute.KEYS:
        want = brute.expanding(frame, key)
        for iid, v in want.items():
            assert got[iid][f"{key}_cvr_smooth"] == pytest.approx(v, rel=1e-9, abs=1e-12), key


def test_trailing_rates_match_oracle(spark, small, frame):
    got = {r["instance_id"]: r for r in history.trailing_smoothed_rate(spark, small).collect()}
    for key in ["user_id", "shop_id", "second_cate"]:
        for span in (1, 3):
            want = brute.trailing(frame, key, span)
            for iid, v in want.items():
                assert got[iid][f"{key}_{span}day_cvr"] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_frozen_lookup_uses_all_labelled_days(spark, small, frame):
    got = {r["instance_id"]: r for r in history.frozen_history_lookup(spark, small).collect()}
    tests = frame[frame.split == "test"]
    assert set(got) == set(tests.instance_id)
    lab = frame[frame.split == "train"]
    counts = lab.groupby("shop_id")["is_trade"].agg(["size", "sum"])
    for iid, shop in zip(tests.instance_id, tests.shop_id):
        if shop in counts.index:
            assert got[iid]["shop_id_I"] == counts.loc[shop, "size"]
            assert got[iid]["shop_id_C"] == counts.loc[shop, "sum"]
        else:
            assert got[iid]["shop_id_I"] == -1 and got[iid]["shop_id_cvr_smooth"] == -1.0


def test_daily_priors_keys_never_decrease(spark, small):
    rows = history.fit_daily_priors(spark, small).collect()
    by_key = {}
    for r in sorted(rows, key=lambda r: r["day"]):
        by_key.setdefault(r["key_column"], []).append(r["keys"])
    assert set(by_key) == set(brute.KEYS)
    for keys in by_key.values():
        assert keys == sorted(keys)


def test_labels_of_later_days_do_not_leak(spark, small, frame):
    folder = tempfile.mkdtemp(prefix="leak-")
    try:
        log = pd.read_parquet(f"{small}/click_log.parquet")
        cut = sorted((log.context_timestamp // 86400).unique())[3]
        later = (log.context_timestamp // 86400) >= cut
        log.loc[later, "is_trade"] = 1 - log.loc[later, "is_trade"]
        log.to_parquet(f"{folder}/click_log.parquet", index=False)
        shutil.copy(f"{small}/test_clicks.parquet", f"{folder}/test_clicks.parquet")
        before = frame[(frame.split == "train") & (frame.dd <= cut)].instance_id
        ids = spark.createDataFrame([(int(i),) for i in before], "instance_id long")
        for job in (history.expanding_smoothed_rate, history.trailing_smoothed_rate,
                    history.hour_band_rate, history.pair_rate_stats, history.prior_conversions):
            a = job(spark, small).join(ids, "instance_id").orderBy("instance_id").collect()
            b = job(spark, folder).join(ids, "instance_id").orderBy("instance_id").collect()
            assert [tuple(r) for r in a] == [tuple(r) for r in b], job.__name__
    finally:
        shutil.rmtree(folder)


def test_smoothed_rate_lies_between_raw_rate_and_prior_mean(spark, small):
    for r in history.smoothed_rate_table(spark, small, "shop_id").collect():
        raw = r["purchases"] / r["clicks"]
        mean = r["alpha"] / (r["alpha"] + r["beta"])
        assert min(raw, mean) - 1e-12 <= r["rate"] <= max(raw, mean) + 1e-12


def test_pair_rate_stats_law(spark, small):
    rows = history.pair_rate_stats(spark, small).collect()
    for r in rows:
        if r["max_cp_cvr"] == -1:
            assert r["min_cp_cvr"] == -1 and r["mean_cp_cvr"] == -1
        else:
            assert r["min_cp_cvr"] <= r["mean_cp_cvr"] + 1e-12 <= r["max_cp_cvr"] + 2e-12


def test_snapshot_merge_is_idempotent(spark, small):
    store = tempfile.mkdtemp(prefix="snap-")
    first = history.daily_rate_snapshot(spark, small, store).orderBy("key_column", "key").collect()
    again = history.daily_rate_snapshot(spark, small, store).orderBy("key_column", "key").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    lab = brute.load(small)
    lab = lab[lab.split == "train"]
    shops = {r["key"]: r for r in first if r["key_column"] == "shop_id"}
    counts = lab.groupby("shop_id")["is_trade"].agg(["size", "sum"])
    assert set(shops) == set(counts.index)
    for k, r in shops.items():
        assert (r["clicks"], r["purchases"]) == (counts.loc[k, "size"], counts.loc[k, "sum"])
    assert os.path.isdir(store)


def test_combined_history_block_matches_separate_jobs(spark):
    from convspark.plans.common import history_base
    from tests.compare import assert_same
    base = history_base(spark, data_dir("odd"))
    combined = history.counts_and_rates_per_click(base)
    separate = history.prior_counts(base).join(history.expanding_rates_per_click(base),
                                                "instance_id")
    assert combined.columns == separate.columns
    assert_same(combined, (separate.columns, [tuple(r) for r in separate.collect()]))


def test_snapshot_merges_a_late_day(spark, small, tmp_path):
    from convspark.plans.common import click_frame
    from convspark.sources.snapshot import merge_all
    clicks = click_frame(spark, small, labelled_only=True)
    days = sorted(r["day"] for r in clicks.select("day").distinct().collect())
    keys = ["shop_id", "item_id"]
    late = str(tmp_path / "late")
    merge_all(spark, late, clicks.where(F.col("day") != days[1]), keys)
    got = merge_all(spark, late, clicks, keys)
    want = merge_all(spark, str(tmp_path / "whole"), clicks, keys)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_hour_band_rates_of_all_days_match_oracle(spark, small, frame):
    bands = {h: label for label, first, last in history.HOUR_BANDS for h in range(first, last + 1)}
    frame = frame.assign(band=frame.hour.map(bands))
    counts = frame[frame.split == "train"].groupby(["band", "item_id"])["is_trade"].agg(["size", "sum"])
    priors = {band: brute.exact_fit(list(zip(own["size"], own["sum"]))) for band, own in counts.groupby("band")}
    got = history.hour_band_rate_all_days(spark, small).collect()
    assert len(got) == len(frame)
    rows = frame.set_index("instance_id")
    for r in got:
        band, item = rows.loc[r.instance_id, ["band", "item_id"]]
        assert r.hour_band == band
        if (band, item) in counts.index:
            n, c = counts.loc[(band, item)]
            assert r.item_id_hour_cvr == pytest.approx((c + priors[band][0]) / (n + sum(priors[band][:2])), abs=1e-6)
        else:
            assert r.item_id_hour_cvr == -1 and rows.loc[r.instance_id, "split"] == "test"


def test_equal_property_lists_of_a_day_are_taken_apart_once(spark):
    """Made-up clicks: 50 on one item in one day, and one on the next."""
    clicks = spark.range(51).selectExpr(
        "id as instance_id", "'train' as split", "int(id % 2) as is_trade", "int(id div 50) as day_index",
        "7L as second_cate", "'a;b;a' as item_property_list")
    found = history.property_lists(clicks).orderBy("day_index").collect()
    assert [(r.n_day, r.c_day) for r in found] == [(50, 25), (1, 0)]
    rates = history.pair_stats(clicks).where("instance_id = 50").first()
    assert rates.max_cp_cvr == rates.min_cp_cvr == pytest.approx(0.5, abs=0.01)

"""Hand-worked values of the row, window and history features on six clicks."""

import tempfile

import pytest

from convspark.plans import activity, features, history, reports
from tests.six_rows import ROWS, write_folder


@pytest.fixture(scope="module")
def folder(spark):
    return write_folder(spark, tempfile.mkdtemp(prefix="six-"))


def by_id(df, col):
    return [r[col] for r in df.orderBy("instance_id").collect()]


def test_daypart(spark, folder):
    df = features.daypart_flags(spark, folder).orderBy("instance_id").collect()
    names = ["is_before_dawn", "is_morning", "is_afternoon", "is_evening"]
    parts = [next(n for n in names if r[n]) for r in df]
    assert parts == ["is_before_dawn", "is_morning", "is_morning", "is_afternoon", "is_evening",
                     "is_evening"]


def test_activity_counts(spark, folder):
    df = activity.activity_counts(spark, folder)
    assert by_id(df, "user_day_search") == [2, 2, 1, 1, 1, 1]
    assert by_id(df, "user_hour_search") == [1, 1, 1, 1, 1, 1]


def test_first_last_gaps(spark, folder):
    df = activity.first_last_gaps(spark, folder)
    assert by_id(df, "sub_mintime_item_id") == [0, 1, 0, 0, 0, 0]
    assert by_id(df, "sub_maxtime_item_id") == [-1, 0, 0, 0, 0, 0]


def test_group_relative(spark, folder):
    df = activity.group_relative(spark, folder)
    assert by_id(df, "cate_relative_price") == pytest.approx([-0.75, -0.75, 0, 0, 2.25, -0.75])
    assert by_id(df, "brand_relative_sales") == pytest.approx([-1.5, -1.5, 0, 0, 4.5, -1.5])


def test_prior_counts(spark, folder):
    assert by_id(history.prior_conversions(spark, folder), "user_id_buy_count") == \
        [-1, -1, -1, 1, -1, 0]
    assert by_id(history.prior_clicks(spark, folder), "user_id_I") == [-1, -1, -1, 2, -1, 1]


def test_query_match(spark, folder):
    assert by_id(features.category_match_rank(spark, folder), "query_item_second_cate_sim") == \
        [0, 1, 0, -1, 0, -1]
    assert by_id(features.property_overlap(spark, folder), "query_item_prop_sim") == \
        [1, 2, 1, -1, 0, -1]


# A seventh made-up click: user 1 returns to item 10 on the 21st, after two
# clicks on the 18th of which one converted.
SEVEN = ROWS + [(7, "2024-01-21 10:00:00", 1, 10, 100, 5, "1;11", "7;8", "11:7", 2, 4, 0)]


@pytest.fixture(scope="module")
def seven(spark):
    return write_folder(spark, tempfile.mkdtemp(prefix="seven-"), SEVEN)


def test_user_item_repeat_rate(spark, seven):
    df = history.user_item_repeat_rate(spark, seven)
    assert by_id(df, "user_item_prior_clicks") == [0, 0, 0, 0, 0, 0, 2]
    assert by_id(df, "user_item_prior_buys") == [0, 0, 0, 0, 0, 0, 1]
    assert by_id(df, "user_item_repeat_rate") == [None] * 6 + [0.5]


def test_shop_daily_skew_report(spark, seven):
    got = {(str(r["day"]), r["entity"]): (r["top_key"], r["top_clicks"], r["clicks"], r["share"])
           for r in reports.shop_daily_skew_report(spark, seven).collect()}
    assert got[("2024-01-18", "shop_id")] == (100, 2, 3, pytest.approx(2 / 3))
    assert got[("2024-01-18", "item_brand_id")] == (5, 2, 3, pytest.approx(2 / 3))
    # One click each: the smallest key wins the tie.
    assert got[("2024-01-19", "shop_id")] == (100, 1, 2, 0.5)
    assert got[("2024-01-19", "item_id")] == (20, 1, 2, 0.5)
    assert got[("2024-01-19", "item_brand_id")] == (-1, 1, 2, 0.5)
    assert got[("2024-01-21", "item_id")] == (10, 2, 2, 1.0)
    assert len(got) == 9

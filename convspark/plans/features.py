"""Row-level click features: profiles, time parts, category and query parsing,
cleaning and encodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.functions import categories as cat
from convspark.functions.hashing import feature_hash as hash_token
from convspark.functions.hashing import value_token
from convspark.functions.numeric import log1p_level, log_square_bucket as bucket
from convspark.functions.time import daypart_flags as flags
from convspark.functions.time import event_time, utc_day_index, utc_hour, wall_clock
from convspark.operators import activity, encoders
from convspark.plans.common import click_frame
from convspark.sources.tables import (CLICK_COLUMNS, LABEL, TEST, TRAIN, all_clicks,
                                      labelled_clicks, raw_click_log, raw_test_clicks)

USER_PROFILE = ["user_gender_id", "user_age_level", "user_occupation_id", "user_star_level"]
ITEM_PROFILE = ["item_id", "item_category_list", "item_property_list", "item_brand_id",
                "item_city_id", "item_price_level", "item_sales_level", "item_collected_level",
                "item_pv_level"]
SHOP_PROFILE = ["shop_id", "shop_review_num_level", "shop_review_positive_rate", "shop_star_level",
                "shop_score_service", "shop_score_delivery", "shop_score_description"]

# Columns where -1 marks a missing value, for linear models and tree inputs.
SENTINEL_COLUMNS = ["user_gender_id", "user_age_level", "user_occupation_id", "user_star_level",
                    "item_brand_id", "item_city_id", "item_sales_level", "shop_star_level",
                    "shop_review_positive_rate", "shop_score_service", "shop_score_delivery",
                    "shop_score_description"]
SHOP_SCORES = ["shop_review_positive_rate", "shop_score_service", "shop_score_delivery",
               "shop_score_description"]
ONE_HOT_COLUMNS = ["second_cate", "item_price_level", "item_city_id", "context_page_id",
                   "shop_review_num_level"]
SCALED_COLUMNS = ["item_price_level", "item_sales_level", "item_collected_level", "item_pv_level",
                  "shop_review_positive_rate"]
HASHED_COLUMNS = ["item_id", "user_id", "shop_id", "item_brand_id", "context_page_id"]


def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, item and shop profile columns of each click, unchanged."""
    return all_clicks(spark, data_dir).select("instance_id", *ITEM_PROFILE, *USER_PROFILE,
                                              *SHOP_PROFILE)


def daypart_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour and one true flag among before dawn (0-7), morning (8-12),
    afternoon (13-17) and evening (18-23)."""
    hour = utc_hour(F.col("context_timestamp"))
    df = all_clicks(spark, data_dir).select("instance_id", hour.alias("hour"))
    return df.withColumns(flags(F.col("hour")))


def temporal_split(spark: SparkSession, data_dir: str, cutoff: str = "2025-06-20") -> DataFrame:
    """``train`` before the cutoff day, ``validation`` from it on, ``test`` for test clicks."""
    day = F.date_from_unix_date(utc_day_index(F.col("context_timestamp")))
    split = (F.when(F.col("split") == TEST, F.lit("test"))
             .when(day < F.to_date(F.lit(cutoff)), F.lit("train"))
             .otherwise(F.lit("validation")))
    return all_clicks(spark, data_dir).select("instance_id", split.alias("split"), LABEL)


def replace_sentinel(spark: SparkSession, data_dir: str,
                     columns: Sequence[str] = SENTINEL_COLUMNS, value=None) -> DataFrame:
    """-1 becomes ``value`` (NULL, or 0 for linear models) in the listed columns only."""
    df = labelled_clicks(spark, data_dir).select("instance_id", *columns)
    return encoders.replace_sentinel(df, columns, value)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """-1 in the four shop scores becomes that file's median (with the -1s in it)."""
    files = F.when(F.col("split") == TRAIN, F.lit("click_log")).otherwise(F.lit("test_clicks"))
    df = all_clicks(spark, data_dir).select("instance_id", files.alias("file"), *SHOP_SCORES)
    return encoders.median_impute(df, SHOP_SCORES, by=["file"])


def dedup_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled clicks equal in every column but the id, collapsed to the smallest id."""
    df = labelled_clicks(spark, data_dir).select("instance_id", LABEL,
                                                 *[c for c in CLICK_COLUMNS if c != "instance_id"])
    return encoders.dedup_examples(df)


def stack_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of both files by column name, with ``split``; repeats kept."""
    train = raw_click_log(spark, data_dir).withColumn("split", F.lit(TRAIN))
    test = raw_test_clicks(spark, data_dir).withColumn("split", F.lit(TEST))
    return train.unionByName(test).select(*CLICK_COLUMNS, "split", LABEL)


def event_time_parts(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Event time, day of month, day index and hour in ``tz``, and an hour
    counter from the first day of both files."""
    ts = F.col("context_timestamp")
    local = wall_clock(ts, tz)
    df = all_clicks(spark, data_dir).select(
        "instance_id", event_time(ts).alias("event_time"),
        F.dayofmonth(local).alias("day"),
        F.unix_date(F.to_date(local)).alias("day_index"),
        F.hour(local).alias("hour"))
    # The first day of both files: one value, read on the driver.
    first = df.agg(F.min("day_index")).first()[0]
    return df.withColumn("day_hour", ((F.col("day_index") - F.lit(first)) * 24 + F.col("hour"))
                         .cast("int"))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    path = F.col("item_category_list")
    return all_clicks(spark, data_dir).select("instance_id", cat.category_level(path, 2).alias(
        "second_cate"), cat.category_level(path, 3).alias("third_cate"))


def query_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_clicks(spark, data_dir).select(
        "instance_id", cat.query_pairs(F.col("predict_category_property")).alias("pairs"))


def category_match_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    df = click_frame(spark, data_dir)
    return df.select("instance_id", cat.category_match_rank(
        F.col("predict_category_property"), F.col("second_cate"), F.col("third_cate"))
        .alias("query_item_second_cate_sim"))


def property_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    df = click_frame(spark, data_dir)
    return df.select("instance_id", cat.property_overlap(
        F.col("predict_category_property"), F.col("second_cate"), F.col("third_cate"),
        F.col("item_property_list")).alias("query_item_prop_sim"))


def log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_clicks(spark, data_dir).select(
        "instance_id",
        log1p_level(F.col("item_sales_level"), missing_to_zero=True).alias("item_sales_level_log"),
        log1p_level(F.col("item_collected_level")).alias("item_collected_level_log"),
        log1p_level(F.col("item_pv_level")).alias("item_pv_level_log"))


def log_square_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """floor(ln(1 + |gap|)^2) of the eight first/last-click gaps."""
    gaps = activity.first_last_gaps(click_frame(spark, data_dir))
    cols = [f"sub_{side}_{k}" for k in activity.GAP_KEYS for side in ("mintime", "maxtime")]
    return gaps.select("instance_id", *[bucket(F.col(c)).alias(f"{c}_bucket") for c in cols])


def min_max_scale(spark: SparkSession, data_dir: str, fit: DataFrame | None = None) -> DataFrame:
    """Scales five numeric columns to [0, 1] by min and max of the fitting frame
    (both files by default)."""
    df = all_clicks(spark, data_dir).select("instance_id", *SCALED_COLUMNS)
    stats = encoders.min_max_fit(fit if fit is not None else df, SCALED_COLUMNS)
    return encoders.min_max_apply(df, stats, SCALED_COLUMNS).select("instance_id", *SCALED_COLUMNS)


def one_hot(spark: SparkSession, data_dir: str, fit: DataFrame | None = None) -> DataFrame:
    """Slot of each click's level in five categorical columns, levels fitted on
    both files unless ``fit`` is given."""
    df = click_frame(spark, data_dir).select("instance_id", *ONE_HOT_COLUMNS)
    levels = encoders.one_hot_fit(fit if fit is not None else df, ONE_HOT_COLUMNS)
    return encoders.one_hot_apply(df, levels, ONE_HOT_COLUMNS)


def equal_width_bins(spark: SparkSession, data_dir: str, column: str = "shop_score_delivery",
                     bin_num: int = 5) -> DataFrame:
    df = labelled_clicks(spark, data_dir).select("instance_id", column)
    return encoders.equal_width_bins(df, column, bin_num).select("instance_id", "bin")


def feature_hash(spark: SparkSession, data_dir: str,
                 columns: Sequence[str] = HASHED_COLUMNS) -> DataFrame:
    """``<column>-<value>`` tokens and their MD5 buckets, one row per click and column."""
    df = labelled_clicks(spark, data_dir)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), value_token(c, F.col(c)).alias("token"))
                        for c in columns])
    long = df.select("instance_id", F.inline(entries))
    return long.withColumn("hash", hash_token(F.col("token")))


# Reference SQL (DuckDB, over views named like the tables) for the jobs above.

_BOTH = """
b AS (SELECT *, 'train' AS split FROM (SELECT DISTINCT * FROM click_log)
      UNION ALL BY NAME
      SELECT *, 'test' AS split, CAST(NULL AS INT) AS is_trade FROM test_clicks),
x AS (SELECT *, context_timestamp // 86400 AS dd, (context_timestamp % 86400) // 3600 AS hh,
             coalesce(try_cast(string_split(item_category_list, ';')[2] AS BIGINT), -1) AS sc,
             coalesce(try_cast(string_split(item_category_list, ';')[3] AS BIGINT), -1) AS tc
      FROM b)
"""

ENTITY_PROFILES_SQL = "WITH" + _BOTH + """
SELECT instance_id, item_id, item_category_list, item_property_list, item_brand_id, item_city_id,
       item_price_level, item_sales_level, item_collected_level, item_pv_level, user_gender_id,
       user_age_level, user_occupation_id, user_star_level, shop_id, shop_review_num_level,
       shop_review_positive_rate, shop_star_level, shop_score_service, shop_score_delivery,
       shop_score_description
FROM x
"""

DAYPART_FLAGS_SQL = "WITH" + _BOTH + """
SELECT instance_id, CAST(hh AS INT) AS hour, hh <= 7 AS is_before_dawn,
       hh BETWEEN 8 AND 12 AS is_morning, hh BETWEEN 13 AND 17 AS is_afternoon,
       hh >= 18 AS is_evening
FROM x
"""

TEMPORAL_SPLIT_SQL = "WITH" + _BOTH + """
SELECT instance_id,
       CASE WHEN split = 'test' THEN 'test'
            WHEN DATE '1970-01-01' + CAST(dd AS INT) < DATE '2025-06-20' THEN 'train'
            ELSE 'validation' END AS split,
       is_trade
FROM x
"""

REPLACE_SENTINEL_SQL = """
SELECT instance_id,
       nullif(user_gender_id, -1) AS user_gender_id, nullif(user_age_level, -1) AS user_age_level,
       nullif(user_occupation_id, -1) AS user_occupation_id,
       nullif(user_star_level, -1) AS user_star_level, nullif(item_brand_id, -1) AS item_brand_id,
       nullif(item_city_id, -1) AS item_city_id, nullif(item_sales_level, -1) AS item_sales_level,
       nullif(shop_star_level, -1) AS shop_star_level,
       nullif(shop_review_positive_rate, -1) AS shop_review_positive_rate,
       nullif(shop_score_service, -1) AS shop_score_service,
       nullif(shop_score_delivery, -1) AS shop_score_delivery,
       nullif(shop_score_description, -1) AS shop_score_description
FROM (SELECT DISTINCT * FROM click_log)
"""

MEDIAN_IMPUTE_SQL = "WITH" + _BOTH + """,
f AS (SELECT *, CASE WHEN split = 'train' THEN 'click_log' ELSE 'test_clicks' END AS file FROM x),
m AS (SELECT file, median(shop_review_positive_rate) AS m1, median(shop_score_service) AS m2,
             median(shop_score_delivery) AS m3, median(shop_score_description) AS m4
      FROM f GROUP BY file)
SELECT instance_id, file,
       CASE WHEN shop_review_positive_rate = -1 THEN m1 ELSE shop_review_positive_rate END
           AS shop_review_positive_rate,
       CASE WHEN shop_score_service = -1 THEN m2 ELSE shop_score_service END AS shop_score_service,
       CASE WHEN shop_score_delivery = -1 THEN m3 ELSE shop_score_delivery END
           AS shop_score_delivery,
       CASE WHEN shop_score_description = -1 THEN m4 ELSE shop_score_description END
           AS shop_score_description
FROM f JOIN m USING (file)
"""

DEDUP_EXAMPLES_SQL = """
SELECT min(instance_id) AS kept_id, count(*) AS copies
FROM (SELECT DISTINCT * FROM click_log)
GROUP BY is_trade, item_id, item_category_list, item_property_list, item_brand_id, item_city_id,
         item_price_level, item_sales_level, item_collected_level, item_pv_level, user_id,
         user_gender_id, user_age_level, user_occupation_id, user_star_level, context_timestamp,
         context_page_id, predict_category_property, shop_id, shop_review_num_level,
         shop_review_positive_rate, shop_star_level, shop_score_service, shop_score_delivery,
         shop_score_description
"""

STACK_SPLITS_SQL = """
SELECT * EXCLUDE (is_trade), 'train' AS split, is_trade FROM click_log
UNION ALL BY NAME
SELECT *, 'test' AS split, CAST(NULL AS INT) AS is_trade FROM test_clicks
"""

EVENT_TIME_PARTS_SQL = "WITH" + _BOTH + """
SELECT instance_id, make_timestamp(context_timestamp * 1000000) AS event_time,
       CAST(dayofmonth(DATE '1970-01-01' + CAST(dd AS INT)) AS INT) AS "day",
       CAST(dd AS INT) AS day_index, CAST(hh AS INT) AS hour,
       CAST((dd - min(dd) OVER ()) * 24 + hh AS INT) AS day_hour
FROM x
"""

CATEGORY_LEVELS_SQL = "WITH" + _BOTH + """
SELECT instance_id, sc AS second_cate, tc AS third_cate FROM x
"""

QUERY_PAIRS_SQL = "WITH" + _BOTH + """
SELECT instance_id,
       CASE WHEN predict_category_property IS NULL THEN NULL
            WHEN predict_category_property = '-1' THEN []::VARCHAR[]
            ELSE flatten(list_transform(
                list_filter(string_split(predict_category_property, ';'),
                            lambda s: strpos(s, ':') > 0),
                lambda s: list_transform(string_split(substr(s, strpos(s, ':') + 1), ','),
                                         lambda p: substr(s, 1, strpos(s, ':') - 1) || '_' || p)))
       END AS pairs
FROM x
"""

CATEGORY_MATCH_RANK_SQL = "WITH" + _BOTH + """
SELECT instance_id,
       CAST(coalesce(list_position(list_transform(
           string_split(predict_category_property, ';'),
           lambda s: split_part(s, ':', 1) IN (CASE WHEN sc <> -1 THEN CAST(sc AS VARCHAR) END,
                                               CASE WHEN tc <> -1 THEN CAST(tc AS VARCHAR) END)),
           true) - 1, -1) AS INT) AS query_item_second_cate_sim
FROM x
"""

PROPERTY_OVERLAP_SQL = "WITH" + _BOTH + """,
m AS (SELECT instance_id, item_property_list,
             coalesce(
               list_filter(string_split(predict_category_property, ';'),
                           lambda s: split_part(s, ':', 1) = CASE WHEN sc <> -1
                                                                  THEN CAST(sc AS VARCHAR) END)[-1],
               list_filter(string_split(predict_category_property, ';'),
                           lambda s: split_part(s, ':', 1) = CASE WHEN tc <> -1
                                                                  THEN CAST(tc AS VARCHAR) END)[-1])
             AS seg
      FROM x)
SELECT instance_id,
       CAST(CASE WHEN seg IS NULL THEN -1
            ELSE len(list_intersect(
                CASE WHEN strpos(seg, ':') > 0 THEN string_split(substr(seg, strpos(seg, ':') + 1), ',')
                     ELSE []::VARCHAR[] END,
                coalesce(list_filter(string_split(item_property_list, ';'), lambda t: t <> ''),
                         []::VARCHAR[]))) END AS INT) AS query_item_prop_sim
FROM m
"""

LOG_SCALE_SQL = "WITH" + _BOTH + """
SELECT instance_id,
       ln(1 + CASE WHEN item_sales_level = -1 THEN 0 ELSE item_sales_level END)
           AS item_sales_level_log,
       CASE WHEN item_collected_level <> -1 THEN ln(1 + item_collected_level) END
           AS item_collected_level_log,
       CASE WHEN item_pv_level <> -1 THEN ln(1 + item_pv_level) END AS item_pv_level_log
FROM x
"""

LOG_SQUARE_BUCKET_SQL = "WITH" + _BOTH + """,
g AS (SELECT instance_id,
        context_timestamp - min(context_timestamp) OVER (PARTITION BY user_id, dd, item_id) AS a1,
        context_timestamp - max(context_timestamp) OVER (PARTITION BY user_id, dd, item_id) AS a2,
        context_timestamp - min(context_timestamp) OVER (PARTITION BY user_id, dd, shop_id) AS b1,
        context_timestamp - max(context_timestamp) OVER (PARTITION BY user_id, dd, shop_id) AS b2,
        context_timestamp - min(context_timestamp) OVER (PARTITION BY user_id, dd, item_brand_id)
            AS c1,
        context_timestamp - max(context_timestamp) OVER (PARTITION BY user_id, dd, item_brand_id)
            AS c2,
        context_timestamp - min(context_timestamp) OVER (PARTITION BY user_id, dd, sc) AS d1,
        context_timestamp - max(context_timestamp) OVER (PARTITION BY user_id, dd, sc) AS d2
      FROM x)
SELECT instance_id,
       CAST(floor(pow(ln(1 + abs(a1)), 2)) AS INT) AS sub_mintime_item_id_bucket,
       CAST(floor(pow(ln(1 + abs(a2)), 2)) AS INT) AS sub_maxtime_item_id_bucket,
       CAST(floor(pow(ln(1 + abs(b1)), 2)) AS INT) AS sub_mintime_shop_id_bucket,
       CAST(floor(pow(ln(1 + abs(b2)), 2)) AS INT) AS sub_maxtime_shop_id_bucket,
       CAST(floor(pow(ln(1 + abs(c1)), 2)) AS INT) AS sub_mintime_item_brand_id_bucket,
       CAST(floor(pow(ln(1 + abs(c2)), 2)) AS INT) AS sub_maxtime_item_brand_id_bucket,
       CAST(floor(pow(ln(1 + abs(d1)), 2)) AS INT) AS sub_mintime_second_cate_bucket,
       CAST(floor(pow(ln(1 + abs(d2)), 2)) AS INT) AS sub_maxtime_second_cate_bucket
FROM g
"""

EQUAL_WIDTH_BINS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_log),
s AS (SELECT min(shop_score_delivery) AS lo, max(shop_score_delivery) AS hi FROM c)
SELECT instance_id,
       CAST(CASE WHEN shop_score_delivery IS NULL OR hi = lo OR shop_score_delivery <= lo THEN NULL
                 ELSE least(ceil((shop_score_delivery - lo) / ((hi - lo) / 4)) - 1, 3) END AS INT)
           AS bin
FROM c, s
"""

ONE_HOT_SQL = "WITH" + _BOTH + """,
l AS (SELECT instance_id, 'second_cate' AS "column", sc AS v FROM x
      UNION ALL SELECT instance_id, 'item_price_level', item_price_level FROM x
      UNION ALL SELECT instance_id, 'item_city_id', item_city_id FROM x
      UNION ALL SELECT instance_id, 'context_page_id', context_page_id FROM x
      UNION ALL SELECT instance_id, 'shop_review_num_level', shop_review_num_level FROM x),
lv AS (SELECT "column", v, CAST(row_number() OVER (PARTITION BY "column" ORDER BY v) - 1 AS INT)
              AS slot, CAST(count(*) OVER (PARTITION BY "column") AS INT) AS width
       FROM (SELECT DISTINCT "column", v FROM l))
SELECT instance_id, "column", CAST(v AS VARCHAR) AS level, slot, width
FROM l JOIN lv USING ("column", v)
"""

MIN_MAX_SCALE_SQL = "WITH" + _BOTH + """,
s AS (SELECT min(item_price_level) a0, max(item_price_level) a1, min(item_sales_level) b0,
             max(item_sales_level) b1, min(item_collected_level) c0, max(item_collected_level) c1,
             min(item_pv_level) d0, max(item_pv_level) d1, min(shop_review_positive_rate) e0,
             max(shop_review_positive_rate) e1 FROM x)
SELECT instance_id,
  CASE WHEN a1 = a0 THEN 0.0 ELSE (item_price_level - a0) / (a1 - a0) END AS item_price_level,
  CASE WHEN b1 = b0 THEN 0.0 ELSE (item_sales_level - b0) / (b1 - b0) END AS item_sales_level,
  CASE WHEN c1 = c0 THEN 0.0 ELSE (item_collected_level - c0) / (c1 - c0) END
      AS item_collected_level,
  CASE WHEN d1 = d0 THEN 0.0 ELSE (item_pv_level - d0) / (d1 - d0) END AS item_pv_level,
  CASE WHEN shop_review_positive_rate IS NULL THEN NULL WHEN e1 = e0 THEN 0.0
       ELSE (shop_review_positive_rate - e0) / (e1 - e0) END AS shop_review_positive_rate
FROM x, s
"""

FEATURE_HASH_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_log),
t AS (SELECT instance_id, 'item_id' AS "column", 'item_id-' || item_id AS token FROM c
      UNION ALL SELECT instance_id, 'user_id', 'user_id-' || user_id FROM c
      UNION ALL SELECT instance_id, 'shop_id', 'shop_id-' || shop_id FROM c
      UNION ALL SELECT instance_id, 'item_brand_id', 'item_brand_id-' || item_brand_id FROM c
      UNION ALL SELECT instance_id, 'context_page_id', 'context_page_id-' || context_page_id FROM c)
SELECT instance_id, "column", token,
       CAST((('0x' || md5(token))::UHUGEINT % 99999) + 1 AS INT) AS hash
FROM t
"""

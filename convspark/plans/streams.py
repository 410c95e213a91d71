"""Streaming jobs run over the click log of a folder until it is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convspark.session import run_folder
from convspark.sources.tables import table_path
from convspark.streaming import jobs


def stream_click_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_clicks(spark, table_path(data_dir, "click_log"),
                              root or run_folder(spark, "stream-ingest"))


def stream_hourly_conversions(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    return jobs.stream_hourly(spark, table_path(data_dir, "click_log"),
                              root or run_folder(spark, "stream-hourly"))


def stream_trailing_visits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return jobs.stream_visits(spark, table_path(data_dir, "click_log"),
                              root or run_folder(spark, "stream-visits"))


def stream_key_count_upsert(spark: SparkSession, data_dir: str,
                            root: str | None = None) -> DataFrame:
    return jobs.stream_shop_counts(spark, table_path(data_dir, "click_log"),
                                   root or run_folder(spark, "stream-shops"))


# Reference SQL (DuckDB, over views named like the tables) for the final
# state of each stream.

STREAM_CLICK_INGEST_SQL = """
SELECT instance_id, item_id, item_category_list, item_property_list, item_brand_id, item_city_id,
       item_price_level, item_sales_level, item_collected_level, item_pv_level, user_id,
       user_gender_id, user_age_level, user_occupation_id, user_star_level, context_timestamp,
       context_page_id, predict_category_property, shop_id, shop_review_num_level,
       shop_review_positive_rate, shop_star_level, shop_score_service, shop_score_delivery,
       shop_score_description, is_trade,
       make_timestamp(context_timestamp * 1000000) AS event_time,
       DATE '1970-01-01' + CAST(context_timestamp // 86400 AS INT) AS "day"
FROM (SELECT DISTINCT * FROM click_log)
"""

STREAM_HOURLY_CONVERSIONS_SQL = """
SELECT make_timestamp((context_timestamp // 3600) * 3600 * 1000000) AS hour_start,
       count(*) AS clicks, count(*) FILTER (WHERE is_trade = 1) AS purchases,
       count(*) FILTER (WHERE is_trade = 1) / count(*) AS rate
FROM (SELECT DISTINCT * FROM click_log) GROUP BY 1
"""

STREAM_KEY_COUNT_UPSERT_SQL = """
SELECT shop_id, count(*) AS clicks, count(*) FILTER (WHERE is_trade = 1) AS purchases,
       make_timestamp(max(context_timestamp) * 1000000) AS last_click_time
FROM (SELECT DISTINCT * FROM click_log) GROUP BY 1
"""


def _stream_visit_sql() -> str:
    cols = []
    for k in ("user_id", "item_id", "shop_id"):
        for name, w in (("30m", 1800), ("1h", 3600), ("24h", 86400)):
            cols.append(f"count(*) OVER (PARTITION BY {k} ORDER BY context_timestamp RANGE BETWEEN "
                        f"{w} PRECEDING AND 1 PRECEDING) AS {k}_visit_{name}")
    return ("SELECT instance_id, " + ",\n  ".join(cols) +
            " FROM (SELECT DISTINCT * FROM click_log)")


STREAM_TRAILING_VISITS_SQL = _stream_visit_sql()

"""Per-click activity jobs over both click files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convspark.operators import activity
from convspark.plans.common import click_frame


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user's clicks in the click's UTC day and hour, overall and on the
    same item, shop or category (end-of-period counts)."""
    return activity.activity_counts(click_frame(spark, data_dir))


def first_last_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the user's first and until the last click on the same
    item, shop, brand or category that day."""
    return activity.first_last_gaps(click_frame(spark, data_dir))


def group_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, sales and collected levels minus their mean within the category
    and within the brand, per file."""
    return activity.group_relative(click_frame(spark, data_dir), by=["split"])


def trailing_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of the user, item and shop in the 30 minutes to 24 hours before
    each click, and ratios of adjacent windows."""
    return activity.trailing_visits(click_frame(spark, data_dir))


# Reference SQL (DuckDB, over views named like the tables) for the jobs above,
# written as window functions over click rows.

_BOTH = """
b AS (SELECT *, 'train' AS split FROM (SELECT DISTINCT * FROM click_log)
      UNION ALL BY NAME
      SELECT *, 'test' AS split, CAST(NULL AS INT) AS is_trade FROM test_clicks),
x AS (SELECT *, context_timestamp // 86400 AS dd, (context_timestamp % 86400) // 3600 AS hh,
             coalesce(try_cast(string_split(item_category_list, ';')[2] AS BIGINT), -1) AS sc
      FROM b)
"""

ACTIVITY_COUNTS_SQL = "WITH" + _BOTH + """
SELECT instance_id,
  count(*) OVER (PARTITION BY user_id, dd) AS user_day_search,
  count(*) OVER (PARTITION BY user_id, dd, item_id) AS user_day_item_search,
  count(*) OVER (PARTITION BY user_id, dd, shop_id) AS user_day_shop_search,
  count(*) OVER (PARTITION BY user_id, dd, sc) AS user_day_cate_search,
  count(*) OVER (PARTITION BY user_id, dd, hh) AS user_hour_search,
  count(*) OVER (PARTITION BY user_id, dd, hh, item_id) AS user_hour_item_search,
  count(*) OVER (PARTITION BY user_id, dd, hh, shop_id) AS user_hour_shop_search,
  count(*) OVER (PARTITION BY user_id, dd, hh, sc) AS user_hour_cate_search
FROM x
"""

FIRST_LAST_GAPS_SQL = "WITH" + _BOTH + """
SELECT instance_id,
  context_timestamp - min(context_timestamp) OVER (PARTITION BY user_id, dd, item_id)
      AS sub_mintime_item_id,
  context_timestamp - max(context_timestamp) OVER (PARTITION BY user_id, dd, item_id)
      AS sub_maxtime_item_id,
  context_timestamp - min(context_timestamp) OVER (PARTITION BY user_id, dd, shop_id)
      AS sub_mintime_shop_id,
  context_timestamp - max(context_timestamp) OVER (PARTITION BY user_id, dd, shop_id)
      AS sub_maxtime_shop_id,
  context_timestamp - min(context_timestamp) OVER (PARTITION BY user_id, dd, item_brand_id)
      AS sub_mintime_item_brand_id,
  context_timestamp - max(context_timestamp) OVER (PARTITION BY user_id, dd, item_brand_id)
      AS sub_maxtime_item_brand_id,
  context_timestamp - min(context_timestamp) OVER (PARTITION BY user_id, dd, sc)
      AS sub_mintime_second_cate,
  context_timestamp - max(context_timestamp) OVER (PARTITION BY user_id, dd, sc)
      AS sub_maxtime_second_cate
FROM x
"""

GROUP_RELATIVE_SQL = "WITH" + _BOTH + """
SELECT instance_id,
  item_price_level - avg(item_price_level) OVER (PARTITION BY split, sc) AS cate_relative_price,
  item_sales_level - avg(item_sales_level) OVER (PARTITION BY split, sc) AS cate_relative_sales,
  item_collected_level - avg(item_collected_level) OVER (PARTITION BY split, sc)
      AS cate_relative_collected,
  item_price_level - avg(item_price_level) OVER (PARTITION BY split, item_brand_id)
      AS brand_relative_price,
  item_sales_level - avg(item_sales_level) OVER (PARTITION BY split, item_brand_id)
      AS brand_relative_sales,
  item_collected_level - avg(item_collected_level) OVER (PARTITION BY split, item_brand_id)
      AS brand_relative_collected
FROM x
"""


def _visit_sql() -> str:
    windows = [("30m", 1800), ("1h", 3600), ("4h", 14400), ("12h", 43200), ("24h", 86400)]
    cols = []
    for k in ("user_id", "item_id", "shop_id"):
        for name, w in windows:
            cols.append(f"count(*) OVER (PARTITION BY {k} ORDER BY context_timestamp RANGE BETWEEN "
                        f"{w} PRECEDING AND 1 PRECEDING) AS {k}_visit_{name}")
    ratios = []
    for k in ("user_id", "item_id", "shop_id"):
        ratios += [f"{k}_visit_{name}" for name, _ in windows]
        for (a, _), (b, _) in zip(windows, windows[1:]):
            ratios.append(f"CAST({k}_visit_{a} AS DOUBLE) / nullif({k}_visit_{b}, 0) "
                          f"AS {k}_visit_{a}_{b}")
    return ("WITH" + _BOTH + ", v AS (SELECT instance_id, " + ",\n  ".join(cols) + " FROM x)\n"
            "SELECT instance_id, " + ",\n  ".join(ratios) + " FROM v")


TRAILING_VISITS_SQL = _visit_sql()

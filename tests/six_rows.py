"""A six-click log with hand-worked expected features (made up for the tests).

Times are UTC; there is no click on 20 January.
"""

import calendar
import datetime as dt

from convspark.sources.tables import CLICK_SCHEMA


def epoch(text: str) -> int:
    return calendar.timegm(dt.datetime.fromisoformat(text).timetuple())


# id, time, user, item, shop, brand, categories, properties, query, price, sales, label
ROWS = [
    (1, "2024-01-18 07:59:59", 1, 10, 100, 5, "1;11", "7;8", "11:7,9;12:-1", 2, 4, 0),
    (2, "2024-01-18 08:00:00", 1, 10, 100, 5, "1;11", "7;8", "12:7;11:7,8", 2, 4, 1),
    (3, "2024-01-18 12:30:00", 2, 20, 200, -1, "1;12;121", "8;8;9", "121:8,9;12:9", 6, -1, 0),
    (4, "2024-01-19 13:00:00", 1, 20, 200, -1, "1;12;121", "8;8;9", "-1", 6, -1, 1),
    (5, "2024-01-19 18:00:00", 3, 30, 100, 5, "1;11", "6", "11:6;11:7", 5, 10, 0),
    (6, "2024-01-21 23:59:59", 2, 10, 100, 5, "1;11", "7;8", "13:7", 2, 4, 0),
]


def write_folder(spark, folder: str, rows=ROWS) -> str:
    """Writes the rows as ``click_log`` and an empty ``test_clicks`` under ``folder``."""
    schema = ", ".join(f"{c} {t}" for c, t in CLICK_SCHEMA) + ", is_trade int"
    records = []
    for (i, t, u, item, shop, brand, cats, props, query, price, sales, label) in rows:
        values = dict(instance_id=i, item_id=item, item_category_list=cats, item_property_list=props,
                      item_brand_id=brand, item_city_id=1, item_price_level=price,
                      item_sales_level=sales, item_collected_level=3, item_pv_level=4, user_id=u,
                      user_gender_id=0, user_age_level=1, user_occupation_id=2, user_star_level=3,
                      context_timestamp=epoch(t), context_page_id=1, predict_category_property=query,
                      shop_id=shop, shop_review_num_level=1, shop_review_positive_rate=0.9,
                      shop_star_level=1, shop_score_service=0.9, shop_score_delivery=0.9,
                      shop_score_description=0.9, is_trade=label)
        records.append(tuple(values[c] for c, _ in CLICK_SCHEMA) + (label,))
    df = spark.createDataFrame(records, schema)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/click_log.parquet")
    df.drop("is_trade").limit(0).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/test_clicks.parquet")
    return folder

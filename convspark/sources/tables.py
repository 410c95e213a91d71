"""Typed access to the click tables.

A click log may carry more columns than the jobs read, and its column order is
not fixed, so every reader binds columns by name and casts them to the types
below. ``-1`` is the source's marker for "missing" in id, level and score
columns and is kept as a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.functions.categories import category_level
from convspark.functions.time import utc_day, utc_day_index, utc_hour
from convspark.session import materialize

# Click columns in their usual order, with their Spark types.
CLICK_SCHEMA: list[tuple[str, str]] = [
    ("instance_id", "bigint"),
    ("item_id", "bigint"),
    ("item_category_list", "string"),
    ("item_property_list", "string"),
    ("item_brand_id", "bigint"),
    ("item_city_id", "bigint"),
    ("item_price_level", "int"),
    ("item_sales_level", "int"),
    ("item_collected_level", "int"),
    ("item_pv_level", "int"),
    ("user_id", "bigint"),
    ("user_gender_id", "int"),
    ("user_age_level", "int"),
    ("user_occupation_id", "int"),
    ("user_star_level", "int"),
    ("context_timestamp", "bigint"),
    ("context_page_id", "int"),
    ("predict_category_property", "string"),
    ("shop_id", "bigint"),
    ("shop_review_num_level", "int"),
    ("shop_review_positive_rate", "double"),
    ("shop_star_level", "int"),
    ("shop_score_service", "double"),
    ("shop_score_delivery", "double"),
    ("shop_score_description", "double"),
]
CLICK_COLUMNS = [name for name, _ in CLICK_SCHEMA]
LABEL = "is_trade"

# The five history keys of the rate features.
HISTORY_KEYS = ["user_id", "item_id", "item_brand_id", "second_cate", "shop_id"]

TRAIN, TEST = "train", "test"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _typed(df: DataFrame, with_label: bool) -> DataFrame:
    cols = [F.col(c).cast(t).alias(c) for c, t in CLICK_SCHEMA]
    if with_label:
        cols.append(F.col(LABEL).cast("int").alias(LABEL))
    return df.select(*cols)


def raw_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled click file as stored, typed, repeats included."""
    return _typed(read_table(spark, data_dir, "click_log"), with_label=True)


def raw_test_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled test file, typed, with a NULL label column."""
    df = _typed(read_table(spark, data_dir, "test_clicks"), with_label=False)
    return df.withColumn(LABEL, F.lit(None).cast("int"))


def distinct_clicks(df: DataFrame) -> DataFrame:
    """One row per instance_id.

    Rows that repeat an instance_id are re-sent exact copies, so keeping any one
    of them is exact. The ids that repeat are found first, from the ids alone; only
    their rows are deduplicated. The others are neither shuffled nor sorted, as long
    as the repeated ids, which are written so that their size is known, can be broadcast.
    """
    repeated = materialize(df.groupBy("instance_id").count().where(F.col("count") > 1).select("instance_id"))
    return df.join(repeated, "instance_id", "left_anti").unionByName(
        df.join(repeated, "instance_id", "left_semi").dropDuplicates(["instance_id"]))


def labelled_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled clicks with ``split = 'train'``."""
    return distinct_clicks(raw_click_log(spark, data_dir)).withColumn("split", F.lit(TRAIN))


def test_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test clicks with ``split = 'test'``; their ids are unique by construction."""
    return raw_test_clicks(spark, data_dir).withColumn("split", F.lit(TEST))


def all_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled clicks and test clicks in one frame, marked by ``split``."""
    return labelled_clicks(spark, data_dir).unionByName(test_clicks(spark, data_dir))


def with_time(df: DataFrame, ts: str = "context_timestamp") -> DataFrame:
    """Adds UTC ``day_index`` (days since 1970-01-01), ``day`` (date) and ``hour``."""
    return df.withColumns({
        "day_index": utc_day_index(F.col(ts)),
        "day": utc_day(F.col(ts)),
        "hour": utc_hour(F.col(ts)),
    })


def with_levels(df: DataFrame) -> DataFrame:
    """Adds ``second_cate`` and ``third_cate`` from ``item_category_list``."""
    path = F.col("item_category_list")
    return df.withColumns({"second_cate": category_level(path, 2),
                           "third_cate": category_level(path, 3)})


def is_labelled(split: Column | None = None) -> Column:
    return (split if split is not None else F.col("split")) == F.lit(TRAIN)

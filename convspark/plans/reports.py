"""Reports over the click log: daily and per-level conversion, new entities,
and approximate counts and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convspark.operators.scores import distinct_scores
from convspark.plans.common import click_frame, materialize
from convspark.sources.tables import read_table

ENTITY_COLUMNS = ["user_id", "shop_id", "item_id"]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def daily_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and result page: clicks, purchases, distinct users and rate."""
    df = click_frame(spark, data_dir, labelled_only=True)
    return (df.groupBy("day", "context_page_id")
            .agg(F.count("*").alias("clicks"),
                 F.sum((F.col("is_trade") == 1).cast("bigint")).alias("purchases"),
                 F.countDistinct("user_id").alias("users"))
            .withColumn("rate", F.col("purchases") / F.col("clicks")))


def conversion_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    df = click_frame(spark, data_dir, labelled_only=True)
    return (df.groupBy("item_price_level", "user_age_level")
            .agg(F.count("*").alias("clicks"),
                 F.sum((F.col("is_trade") == 1).cast("bigint")).alias("purchases"))
            .withColumn("rate", F.col("purchases") / F.col("clicks")))


def new_entity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day after the first and entity column: distinct keys, keys never seen
    on an earlier day, and their share."""
    df = click_frame(spark, data_dir)
    entries = F.array(*[F.struct(F.lit(c).alias("entity"), F.col(c).cast("bigint").alias("key"))
                        for c in ENTITY_COLUMNS])
    seen = df.select("day_index", F.inline(entries)).distinct()
    first = seen.groupBy("entity", "key").agg(F.min("day_index").alias("first_day"))
    marked = seen.join(first, ["entity", "key"])
    per_day = marked.groupBy("day_index", "entity").agg(
        F.count("*").alias("distinct_keys"),
        F.sum((F.col("first_day") == F.col("day_index")).cast("bigint")).alias("new_keys"))
    # The first day of the log has no earlier day to compare with.
    first_day = per_day.agg(F.min("day_index")).first()[0]
    return (per_day.where(F.col("day_index") > F.lit(first_day))
            .select(F.date_from_unix_date("day_index").alias("day"), "entity", "distinct_keys",
                    "new_keys", (F.col("new_keys") / F.col("distinct_keys")).alias("share")))


def approx_daily_users(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct users and the exact number
    of distinct clicks."""
    df = click_frame(spark, data_dir)
    return df.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("users"),
                                 F.count("*").alias("clicks"))


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Deciles of each model's scores from a bounded-memory quantile sketch."""
    df = distinct_scores(read_table(spark, data_dir, "model_scores")).where(
        F.col("predicted_score").isNotNull())
    q = df.groupBy("model").agg(F.percentile_approx("predicted_score", DECILES, accuracy)
                                .alias("values"))
    return q.select("model", F.inline(F.arrays_zip(
        F.array(*[F.lit(x) for x in DECILES]).alias("q"), F.col("values").alias("value"))))


def approx_heavy_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of all clicks.

    Counts are exact (a partial aggregation whose memory is bounded by the keys
    of each task), which is within any approximation tolerance; the output
    holds at most 1 / share rows.
    """
    df = click_frame(spark, data_dir, labelled_only=True)
    counts = df.groupBy("item_id").agg(F.count("*").alias("clicks"))
    total = df.count()
    return (counts.where(F.col("clicks") >= F.lit(total * share))
            .select("item_id", "clicks"))



SKEW_COLUMNS = ["shop_id", "item_id", "item_brand_id"]


def shop_daily_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and key column (shop, item, brand) over the clicks of both
    files: the key with the most clicks (ties to the smallest key), its clicks,
    the day's clicks and its share. A share near one third or more marks a key
    whose joins and groupings need splitting.

    Clicks are counted per (day, column, key) with map-side partial
    aggregation; the top key per (day, column) is a second partial
    aggregation, so no task holds a day's clicks or a key's rows.
    """
    df = click_frame(spark, data_dir)
    entries = F.array(*[F.struct(F.lit(c).alias("entity"), F.col(c).cast("bigint").alias("key"))
                        for c in SKEW_COLUMNS])
    counts = (df.select("day", F.inline(entries))
              .groupBy("day", "entity", "key").agg(F.count("*").alias("n")))
    # Most clicks first, then the smallest key, NULL keys last.
    order = F.struct(-F.col("n"), F.col("key").isNull(), F.col("key"))
    top = counts.groupBy("day", "entity").agg(
        F.min_by("key", order).alias("top_key"),
        F.max("n").alias("top_clicks"),
        F.sum("n").alias("clicks"))
    return top.withColumn("share", F.col("top_clicks") / F.col("clicks"))


# Reference SQL (DuckDB, over views named like the tables) for the jobs above.

NEW_ENTITY_RATE_SQL = """
WITH b AS (SELECT instance_id, user_id, shop_id, item_id, context_timestamp // 86400 AS dd
           FROM (SELECT DISTINCT * FROM click_log)
           UNION ALL SELECT instance_id, user_id, shop_id, item_id, context_timestamp // 86400
           FROM test_clicks),
u AS (SELECT DISTINCT dd, 'user_id' AS entity, user_id AS key FROM b
      UNION SELECT DISTINCT dd, 'shop_id', shop_id FROM b
      UNION SELECT DISTINCT dd, 'item_id', item_id FROM b),
f AS (SELECT entity, key, min(dd) AS first_dd FROM u GROUP BY 1, 2)
SELECT DATE '1970-01-01' + CAST(u.dd AS INT) AS "day", u.entity, count(*) AS distinct_keys,
       count(*) FILTER (WHERE f.first_dd = u.dd) AS new_keys,
       count(*) FILTER (WHERE f.first_dd = u.dd) / count(*) AS share
FROM u JOIN f USING (entity, key)
WHERE u.dd > (SELECT min(dd) FROM b)
GROUP BY u.dd, u.entity
"""

DAILY_CONVERSION_REPORT_SQL = """
SELECT DATE '1970-01-01' + CAST(context_timestamp // 86400 AS INT) AS "day", context_page_id,
       count(*) AS clicks, count(*) FILTER (WHERE is_trade = 1) AS purchases,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE is_trade = 1) / count(*) AS rate
FROM (SELECT DISTINCT * FROM click_log)
GROUP BY 1, 2
"""

CONVERSION_BY_LEVEL_SQL = """
SELECT item_price_level, user_age_level, count(*) AS clicks,
       count(*) FILTER (WHERE is_trade = 1) AS purchases,
       count(*) FILTER (WHERE is_trade = 1) / count(*) AS rate
FROM (SELECT DISTINCT * FROM click_log)
GROUP BY 1, 2
"""

SHOP_DAILY_SKEW_REPORT_SQL = """
WITH b AS (SELECT * FROM (SELECT DISTINCT * FROM click_log)
           UNION ALL BY NAME SELECT * FROM test_clicks),
u AS (SELECT context_timestamp // 86400 AS dd, 'shop_id' AS entity, shop_id AS key FROM b
      UNION ALL SELECT context_timestamp // 86400, 'item_id', item_id FROM b
      UNION ALL SELECT context_timestamp // 86400, 'item_brand_id', item_brand_id FROM b),
n AS (SELECT dd, entity, key, count(*) AS n FROM u GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dd, entity
                                   ORDER BY n DESC, key ASC NULLS LAST) AS rk,
             sum(n) OVER (PARTITION BY dd, entity) AS clicks FROM n)
SELECT DATE '1970-01-01' + CAST(dd AS INT) AS "day", entity, key AS top_key, n AS top_clicks,
       clicks, n / clicks AS share
FROM r WHERE rk = 1
"""


DRIFT_FEATURES = ["second_cate", "hour", "context_page_id", "item_price_level", "item_sales_level",
                  "item_collected_level", "item_pv_level", "user_gender_id", "user_age_level",
                  "user_occupation_id", "user_star_level", "shop_review_num_level", "shop_star_level"]


def feature_drift(spark: SparkSession, data_dir: str, features: Sequence[str] = DRIFT_FEATURES) -> DataFrame:
    """How far each day's clicks differ from all earlier ones: per coded feature the
    population stability index and the number of values never seen before.

    Clicks are counted per day and value first; everything after that is as large
    as the code lists times the calendar."""
    clicks = click_frame(spark, data_dir)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("bigint").alias("value"))
                        for f in features])
    counts = materialize(clicks.select("day", F.inline(entries)).groupBy("feature", "value", "day").count())
    days = F.broadcast(counts.select(F.col("day").alias("at")).distinct())  # bounded by the calendar
    # Each value on its first day and on every later one, with its clicks then and before.
    seen = (counts.join(days, F.col("at") >= F.col("day")).groupBy("feature", "value", "at").agg(
        F.sum(F.when(F.col("day") == F.col("at"), F.col("count")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("day") < F.col("at"), F.col("count")).otherwise(0)).alias("b")))
    every = Window.partitionBy("feature", "at")

    def share(n):
        return (F.col(n) + 0.5) / (F.sum(n).over(every) + 0.5 * F.count(F.lit(1)).over(every))

    shares = seen.select("feature", "at", "a", "b", share("a").alias("p"), share("b").alias("q"))
    return (shares.groupBy(F.col("at").alias("day"), "feature")
            .agg(F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("psi"),
                 F.sum(((F.col("a") > 0) & (F.col("b") == 0)).cast("bigint")).alias("new_values"),
                 F.sum("b").alias("before"))
            .where("before > 0").drop("before"))


FEATURE_DRIFT_SQL = """
WITH b AS (SELECT DISTINCT * EXCLUDE (is_trade) FROM click_log UNION ALL BY NAME SELECT * FROM test_clicks),
x AS (SELECT CAST(to_timestamp(context_timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
             coalesce(try_cast(string_split(item_category_list, ';')[2] AS BIGINT), -1) AS second_cate,
             (context_timestamp % 86400) // 3600 AS hour, context_page_id::BIGINT AS context_page_id,
             """ + ", ".join(f"{f}::BIGINT AS {f}" for f in DRIFT_FEATURES[3:]) + """ FROM b),
u AS (UNPIVOT x ON """ + ", ".join(DRIFT_FEATURES) + """ INTO NAME feature VALUE value),
d AS (SELECT DISTINCT day AS until FROM x),
g AS (SELECT until, feature, value, count(*) FILTER (day = until) AS a, count(*) FILTER (day < until) AS b
      FROM u JOIN d ON day <= until GROUP BY ALL),
s AS (SELECT *, (a + 0.5) / (sum(a) OVER w + 0.5 * count(*) OVER w) AS p,
             (b + 0.5) / (sum(b) OVER w + 0.5 * count(*) OVER w) AS q
      FROM g WINDOW w AS (PARTITION BY until, feature))
SELECT until AS day, feature, sum((p - q) * ln(p / q)) AS psi, count(*) FILTER (a > 0 AND b = 0) AS new_values
FROM s GROUP BY ALL HAVING sum(b) > 0
"""

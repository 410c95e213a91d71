"""A stored per-key snapshot of cumulative clicks and purchases, merged one day
at a time.

Layout under the store folder:
    state/<id>/        full snapshot after a merge (parquet)
    merged/day=<d>/    marker of day d: the number of its merge and the id of its state

A day counts as merged only when its marker exists, and the marker is written
after the snapshot, so a job stopped in between re-merges that day from the
previous snapshot. Merging a day that has a marker is skipped, which makes a
repeated merge a no-op; a restart takes up the days without a marker, whatever
days were merged since.
Each snapshot is a new folder; nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.session import run_folder

SNAPSHOT_SCHEMA = "key_column string, key bigint, clicks bigint, purchases bigint"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def merged_days(spark: SparkSession, store: str) -> list[_dt.date]:
    """Days whose merge completed, ascending (a calendar-bounded list)."""
    p, fs = _hadoop_path(spark, f"{store}/merged")
    if not fs.exists(p):
        return []
    days = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("day="):
            days.append(_dt.date.fromisoformat(name[4:]))
    return sorted(days)


def _last_merge(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """Number and state folder of the last completed merge."""
    if not merged_days(spark, store):
        return None
    marks = spark.read.schema("step int, state string").parquet(f"{store}/merged")
    return tuple(marks.orderBy(F.desc("step")).select("step", "state").first())


def read_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """The snapshot after the last merge (empty before any)."""
    last = _last_merge(spark, store)
    if last is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{store}/state/{last[1]}")


def day_counts(clicks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(key_column, key, clicks, purchases) of a set of labelled clicks."""
    entries = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("bigint").alias("key"))
                        for k in keys])
    return (clicks.select("is_trade", F.inline(entries))
            .groupBy("key_column", "key")
            .agg(F.count("*").alias("clicks"), F.sum("is_trade").cast("bigint").alias("purchases")))


def merge_day(spark: SparkSession, store: str, day: _dt.date, clicks: DataFrame,
              keys: Sequence[str]) -> bool:
    """Upserts one day's counts into the snapshot; returns False if already merged."""
    if day in merged_days(spark, store):
        return False
    previous = read_snapshot(spark, store)
    todays = day_counts(clicks.where(F.col("day") == F.lit(day)), keys)
    merged = (previous.unionByName(todays).groupBy("key_column", "key")
              .agg(F.sum("clicks").alias("clicks"), F.sum("purchases").alias("purchases")))
    # A merge that stopped before its mark leaves a folder that nothing reads.
    last, state = _last_merge(spark, store), uuid.uuid4().hex
    merged.write.parquet(f"{store}/state/{state}")
    mark = spark.createDataFrame([(last[0] + 1 if last else 0, state)], "step int, state string")
    mark.write.parquet(f"{store}/merged/day={day.isoformat()}")
    return True


def merge_all(spark: SparkSession, store: str, clicks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merges every labelled day not yet merged, also those that arrive late, and
    returns the snapshot.

    The list of days is collected to the driver; it is bounded by the calendar.
    """
    # Partitioned by day, so that a merge reads its own day alone.
    path = run_folder(spark, "clicks-by-day")
    clicks.select("day", "is_trade", *keys).write.partitionBy("day").parquet(path)
    by_day = spark.read.parquet(path)
    done = set(merged_days(spark, store))
    for day in sorted(r["day"] for r in by_day.select("day").distinct().collect()):
        if day not in done:
            merge_day(spark, store, day, by_day, keys)
    return read_snapshot(spark, store)

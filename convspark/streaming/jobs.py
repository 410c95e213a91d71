"""Streaming jobs over the click log: deduplicating ingest, hourly conversion
counts, trailing visit counts with late-row corrections, and a per-shop
upserted count table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.operators.activity import trailing_visits as visit_counts
from convspark.session import materialize
from convspark.streaming.store import (EpochStore, clean_batch, new_clicks, run_available,
                                       stored_clicks, typed_stream)

HOURLY_SCHEMA = "hour_start timestamp, clicks bigint, purchases bigint"
SHOP_SCHEMA = "shop_id bigint, clicks bigint, purchases bigint, last_click_time timestamp"
STREAM_WINDOWS = [("30m", 1800), ("1h", 3600), ("24h", 86400)]
STREAM_KEYS = ["user_id", "item_id", "shop_id"]
VISIT_COLUMNS = [f"{k}_visit_{w}" for k in STREAM_KEYS for w, _ in STREAM_WINDOWS]


def _handler(store: EpochStore, derive):
    """A foreachBatch handler: skip committed epochs, store new clicks, update
    derived tables, then commit."""

    def handle(batch: DataFrame, epoch: int) -> None:
        if store.is_committed(epoch):
            return
        store.write_epoch(new_clicks(store, clean_batch(batch)), "clicks", epoch, ["day"])
        if derive is not None:
            # The derived updates read what was just written, not the batch again.
            derive(store, stored_clicks(store, [epoch]), epoch)
        store.commit(epoch)

    return handle


def ingest_stream(spark: SparkSession, source: str, root: str, derive=None,
                  max_files: int | None = None) -> EpochStore:
    """Runs the click stream from ``source`` into the store at ``root``."""
    store = EpochStore(spark, root)
    run_available(typed_stream(spark, source, max_files), _handler(store, derive),
                  f"{root}/_checkpoint")
    return store


def stream_clicks(spark: SparkSession, source: str, root: str,
                  max_files: int | None = None) -> DataFrame:
    """Deduplicated clicks with event time and day, appended per day partition."""
    return stored_clicks(ingest_stream(spark, source, root, None, max_files))


def _hourly_update(store: EpochStore, fresh: DataFrame, epoch: int) -> None:
    # From epoch seconds, so the hour is the UTC hour whatever the session zone.
    hour = F.timestamp_seconds(F.floor(F.col("context_timestamp") / 3600) * 3600).alias("hour_start")
    delta = fresh.groupBy(hour).agg(F.count("*").alias("clicks"),
                                    F.sum((F.col("is_trade") == 1).cast("bigint")).alias("purchases"))
    merged = (store.latest("hourly", HOURLY_SCHEMA).unionByName(delta)
              .groupBy("hour_start").agg(F.sum("clicks").alias("clicks"),
                                         F.sum("purchases").alias("purchases")))
    store.write_epoch(merged, "hourly", epoch)


def stream_hourly(spark: SparkSession, source: str, root: str,
                  max_files: int | None = None) -> DataFrame:
    """Clicks, purchases and rate per UTC hour; late rows update their hour."""
    store = ingest_stream(spark, source, root, _hourly_update, max_files)
    return store.latest("hourly", HOURLY_SCHEMA).withColumn(
        "rate", F.col("purchases") / F.col("clicks"))


def _shop_update(store: EpochStore, fresh: DataFrame, epoch: int) -> None:
    delta = fresh.groupBy("shop_id").agg(
        F.count("*").alias("clicks"),
        F.sum((F.col("is_trade") == 1).cast("bigint")).alias("purchases"),
        F.max("event_time").alias("last_click_time"))
    merged = (store.latest("shops", SHOP_SCHEMA).unionByName(delta)
              .groupBy("shop_id").agg(F.sum("clicks").alias("clicks"),
                                      F.sum("purchases").alias("purchases"),
                                      F.max("last_click_time").alias("last_click_time")))
    store.write_epoch(merged, "shops", epoch)


def stream_shop_counts(spark: SparkSession, source: str, root: str,
                       max_files: int | None = None) -> DataFrame:
    """Per shop: clicks, purchases and latest click time, merged per micro-batch."""
    store = ingest_stream(spark, source, root, _shop_update, max_files)
    return store.latest("shops", SHOP_SCHEMA)


def _visit_update(store: EpochStore, fresh: DataFrame, epoch: int) -> None:
    """Recounts every stored click of the days the batch touches and the day
    after (a new row changes counts up to 24 hours later); the previous day is
    read as context."""
    days = [r["day"] for r in fresh.select("day").distinct().collect()]
    if not days:
        return
    lo, hi = min(days), max(days)
    # New clicks are in no earlier epoch.
    window = stored_clicks(store).unionByName(fresh).where(
        (F.col("day") >= F.date_sub(F.lit(lo), 1)) & (F.col("day") <= F.date_add(F.lit(hi), 1)))
    counts = visit_counts(window, STREAM_KEYS, STREAM_WINDOWS, keep=["day"])
    touched = F.col("day").isin(days + [d + timedelta(days=1) for d in days])
    store.write_epoch(counts.where(touched).select("instance_id", "day", *VISIT_COLUMNS), "visits", epoch)


def stream_visits(spark: SparkSession, source: str, root: str,
                  max_files: int | None = None) -> DataFrame:
    """Trailing 30 minute, 1 hour and 24 hour clicks per user, item and shop;
    each batch emits corrected rows for the clicks its rows precede, and the
    latest row per click wins.

    A batch recounts whole days, so the latest rows are those of each day's last epoch."""
    store = ingest_stream(spark, source, root, _visit_update, max_files)
    schema = "instance_id bigint, day date, " + ", ".join(f"{c} bigint" for c in VISIT_COLUMNS)
    rows = store.read("visits", schema)
    # One row per day.
    latest = materialize(rows.groupBy("day").agg(F.max("epoch").alias("epoch")))
    return rows.join(F.broadcast(latest), ["day", "epoch"]).select("instance_id", *VISIT_COLUMNS)

"""Epoch-versioned stores for ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.functions.time import event_time, utc_day
from convspark.sources.tables import CLICK_COLUMNS, CLICK_SCHEMA, LABEL

STREAM_SCHEMA = ", ".join([f"{c} {t}" for c, t in CLICK_SCHEMA] + [f"{LABEL} int"])
STORED_COLUMNS = CLICK_COLUMNS + [LABEL, "event_time", "day"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class EpochStore:
    """Tables under ``root`` written per epoch, visible once the epoch commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def committed(self) -> list[int]:
        p, fs = _fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(p):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(p)
                      if s.getPath().getName().isdigit())

    def is_committed(self, epoch: int) -> bool:
        p, fs = _fs(self.spark, f"{self.root}/_commits/{epoch}")
        return bool(fs.exists(p))

    def commit(self, epoch: int) -> None:
        p, fs = _fs(self.spark, f"{self.root}/_commits/{epoch}")
        fs.create(p, True).close()

    def write_epoch(self, df: DataFrame, table: str, epoch: int,
                    partition_by: list[str] | None = None) -> None:
        """Writes (or rewrites) one epoch's part of ``table``."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/epoch={epoch}")

    def read(self, table: str, schema: str, epochs: list[int] | None = None) -> DataFrame:
        """Union of the committed epochs of ``table`` (with an ``epoch`` column)."""
        epochs = self.committed() if epochs is None else epochs
        if not epochs:
            return self.spark.createDataFrame([], schema + ", epoch int")
        paths = [p for p in (f"{self.path(table)}/epoch={e}" for e in epochs) if self._exists(p)]
        if not paths:
            return self.spark.createDataFrame([], schema + ", epoch int")
        return (self.spark.read.option("basePath", self.path(table))
                .schema(schema + ", epoch int").parquet(*paths))

    def latest(self, table: str, schema: str) -> DataFrame:
        """The version of ``table`` written by the last committed epoch that wrote one."""
        for e in reversed(self.committed()):
            if self._exists(f"{self.path(table)}/epoch={e}"):
                return self.spark.read.schema(schema).parquet(f"{self.path(table)}/epoch={e}")
        return self.spark.createDataFrame([], schema)

    def _exists(self, path: str) -> bool:
        p, fs = _fs(self.spark, path)
        return bool(fs.exists(p))


def typed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The click log as a stream, columns bound by name.

    The file source watches a folder or a glob; a single file is watched
    through a glob that matches only that file.
    """
    if path.endswith(".parquet") and _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(STREAM_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def clean_batch(batch: DataFrame) -> DataFrame:
    """Typed rows of one micro-batch with event time and UTC day, one per id."""
    ts = F.col("context_timestamp")
    return (batch.select(*[F.col(c) for c in CLICK_COLUMNS], F.col(LABEL).cast("int"))
            .withColumns({"event_time": event_time(ts), "day": utc_day(ts)})
            .dropDuplicates(["instance_id"]))


def new_clicks(store: EpochStore, batch: DataFrame) -> DataFrame:
    """Rows of the batch whose id is not yet stored.

    Copies of a click share its timestamp, so only the stored days present in
    the batch are read (a bounded, calendar-sized list of days).
    """
    if not store.committed():
        return batch
    days = [r["day"] for r in batch.select("day").distinct().collect()]
    stored = store.read("clicks", "instance_id bigint, day date")
    if days:
        stored = stored.where(F.col("day").isin(days))
    return batch.join(stored.select("instance_id", "day"), ["instance_id", "day"], "left_anti")


def stored_clicks(store: EpochStore, epochs: list[int] | None = None) -> DataFrame:
    """Clicks of the given epochs, or of all committed ones."""
    schema = ", ".join([f"{c} {t}" for c, t in CLICK_SCHEMA] +
                       [f"{LABEL} int", "event_time timestamp", "day date"])
    return store.read("clicks", schema, epochs).select(*STORED_COLUMNS)


def run_available(df: DataFrame, handler, checkpoint: str) -> None:
    """Runs the stream over everything available now and waits for it."""
    q = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


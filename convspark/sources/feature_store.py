"""Stored feature blocks, by name, split and day.

Layout under the store folder:
    data/<block>/write=<w>/split=<s>/day=<d>/    the block's columns (parquet)
    marks/<block>/<w>/                           which parts (split and day) write w holds, and its run

A part is stored once a mark names it. Marks follow their data, so a run that
stops in between leaves files that nothing reads, and the next run computes those
days again. Stored parts are never written again; if two runs store the same
part at once, the earlier run's counts. Nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Part = tuple[str, _dt.date]
MARK_SCHEMA = "write string, run int, split string, day date"


def stored_parts(spark: SparkSession, store: str, block: str) -> dict[Part, tuple[int, str]]:
    """Run and write of every stored part of a block: two per day of the calendar at most."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/marks/{block}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return {}
    marks = (spark.read.schema(MARK_SCHEMA).option("recursiveFileLookup", "true").parquet(path.toString())
             .groupBy("split", "day").agg(F.min(F.struct("run", "write")).alias("first")))
    return {(r["split"], r["day"]): (r["first"]["run"], r["first"]["write"]) for r in marks.collect()}


def write_parts(spark: SparkSession, store: str, block: str, rows: DataFrame, parts: Iterable[Part],
                run: int) -> None:
    """Stores ``parts`` of a block; ``rows`` holds them with the columns ``split`` and ``day``.

    Long days are spread over several files and short ones share a task.
    """
    write = f"w{uuid.uuid4().hex}"
    (rows.hint("rebalance", "split", "day").write.partitionBy("split", "day")
     .parquet(f"{store}/data/{block}/write={write}"))
    marks = spark.createDataFrame([(write, run, split, day) for split, day in sorted(parts)], MARK_SCHEMA)
    marks.coalesce(1).write.parquet(f"{store}/marks/{block}/{write}")


def read_block(spark: SparkSession, store: str, block: str, parts: Iterable[Part] | None = None) -> DataFrame:
    """The stored rows of a block, or of some of its parts, with ``split``, ``day`` and ``run``.

    Nothing is computed: only the folders of the parts asked for are read.
    """
    stored = stored_parts(spark, store, block)
    wanted = sorted(stored if parts is None else set(parts) & set(stored))
    if not wanted:
        raise LookupError(f"no such part of the block {block!r} is stored in {store}")
    base = f"{store}/data/{block}"
    paths = [f"{base}/write={stored[part][1]}/split={part[0]}/day={part[1].isoformat()}" for part in wanted]
    runs = {stored[part][1]: stored[part][0] for part in wanted}
    number = F.create_map(*[F.lit(x) for pair in runs.items() for x in pair])
    return (spark.read.option("basePath", base).parquet(*paths)
            .withColumn("run", number[F.col("write")]).drop("write"))

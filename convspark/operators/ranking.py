"""Exact global ranks, seeded samples and fold assignment.

A global rank by an unpartitioned window runs in a single task. Instead the
rows are range-partitioned on the order keys and sorted within partitions,
written once (range bounds are sampled, so they must not change between
evaluations), numbered locally by ``monotonically_increasing_id`` (partition
id in the upper bits, position in the lower 33), and shifted by the sizes of
all earlier partitions, a table with one row per partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convspark.session import materialize, scratch_dir

_LOW_BITS = 33
#: Rows that one task sorts at most, unless the caller sets the partitions.
ROWS_PER_PARTITION = 5_000_000


def dense_row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index",
                    partitions: int | None = None) -> DataFrame:
    """Adds a 0-based position in a total ``order`` (ties must be broken by the caller).

    Unless ``partitions`` is given, ``df`` is written first: its files then tell the
    number of rows, and it is not computed again for counting or for range bounds.
    """
    spark = df.sparkSession
    scratch_dir(spark)
    if partitions is None:
        df = materialize(df)
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                         math.ceil(df.count() / ROWS_PER_PARTITION))
    n = partitions
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    # The id is taken once per row; both parts are derived from that one value.
    local = (ranged.withColumn("_mid", F.monotonically_increasing_id())
             .withColumns({"_part": F.shiftright("_mid", _LOW_BITS),
                           "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))})
             .drop("_mid"))
    sizes = local.groupBy("_part").agg((F.max("_pos") + 1).alias("_size"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_offset"))


def seeded_hash(seed: int, *cols: str) -> Column:
    """A 64-bit hash of the columns that depends only on the seed and the values."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def first_share(df: DataFrame, order: Sequence[Column], share: float, name: str = "in_share",
                count: Column | None = None) -> DataFrame:
    """Marks the first ``floor(n * share)`` rows of ``order`` (n = row count).

    Only the row count reaches the driver.
    """
    ranked = dense_row_index(df, order, "_rank")
    cut = math.floor(ranked.count() * float(share))
    return ranked.withColumn(name, F.col("_rank") < F.lit(cut))


def sample_negatives(clicks: DataFrame, rate: float, seed: int, label: str = "is_trade") -> DataFrame:
    """Exactly ``floor(N * rate)`` of the N negatives: those first in a seeded
    hash order. Membership depends only on the seed and the ids."""
    negs = clicks.where(F.col(label) == 0).select("instance_id")
    marked = first_share(negs.withColumn("_h", seeded_hash(seed, "instance_id")),
                         [F.col("_h"), F.col("instance_id")], rate)
    return marked.where("in_share").select("instance_id")


def rebalance(clicks: DataFrame, rate: float, seed: int, label: str = "is_trade") -> DataFrame:
    """All positives plus ``sample_negatives``, with ``position``, a seeded
    permutation of 0..rows-1."""
    pos = clicks.where(F.col(label) == 1).select("instance_id", F.col(label).cast("int"))
    neg = sample_negatives(clicks, rate, seed, label).withColumn(label, F.lit(0))
    both = pos.unionByName(neg).withColumn("_h", seeded_hash(seed + 1, "instance_id"))
    return dense_row_index(both, [F.col("_h"), F.col("instance_id")], "position").drop("_h")


def assign_folds(clicks: DataFrame, k: int = 5, seed: int = 520) -> DataFrame:
    """Fold 0..k-1 from a seeded hash of the id; not stratified."""
    return clicks.select("instance_id", F.pmod(seeded_hash(seed, "instance_id"), F.lit(k))
                         .cast("int").alias("fold"))

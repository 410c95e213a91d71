"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a hash of their text. The keys between shards are
found without sorting: each round sums the bytes between candidate keys over
all partitions and narrows every boundary to the stretch that holds its target,
until it is met within the tolerance. Only then are the documents exchanged,
once. Equal texts have equal keys, so they share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convspark.session import materialize

KEY_BITS = 62


def text_key(text: Column) -> Column:
    """A hash of the text in [0, 2^62)."""
    return F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS)


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.001,
                   probes: int = 1024) -> list[int]:
    """The first key of each shard but the first. ``keys`` holds ``key`` and ``size``.

    A boundary may miss its target by ``tolerance`` of a shard's size, or by more
    where a single key holds more than that. The driver sees at most
    ``shards * probes`` sums in a round, whatever the number of rows.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    found: dict[int, int] = {}
    # Of each open boundary: its stretch of keys and the bytes below it.
    open_ = {i: (0, (1 << KEY_BITS) - 1, 0) for i in range(shards - 1)} if total else {}
    while open_:
        stretches = sorted(set(open_.values()))
        part = F.lit(None)
        for n, (low, high, _) in enumerate(stretches):
            step = -(-(high - low + 1) // probes)
            inside = (F.col("key") >= low) & (F.col("key") <= high)
            part = F.when(inside, F.struct(F.lit(n).alias("n"), F.floor(
                F.expr(f"(key - {low}L) div {step}L")).alias("bin"))).otherwise(part)
        sums: dict[int, list] = {n: [] for n in range(len(stretches))}
        rows = (keys.groupBy(part.alias("part")).agg(F.sum("size").alias("size"))
                .where("part is not null").select("part.n", "part.bin", "size").collect())
        for r in sorted(rows):
            sums[r["n"]].append((r["bin"], r["size"]))
        for i, (low, high, below) in list(open_.items()):
            step = -(-(high - low + 1) // probes)
            for bin_, size in sums[stretches.index((low, high, below))]:
                first, after = low + bin_ * step, min(low + (bin_ + 1) * step, high + 1)
                if below + size >= targets[i]:
                    break
                below += size
            near = tolerance * total / shards
            if targets[i] - below <= near or step == 1:
                closer = targets[i] - below <= below + size - targets[i]
                found[i] = first if closer else after
                del open_[i]
            elif below + size - targets[i] <= near:
                found[i] = after
                del open_[i]
            else:
                open_[i] = (first, after - 1, below)
    return [found[i] for i in sorted(found)]


def shard_by_bytes(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text",
                   tolerance: float = 0.001, cells: int | None = None) -> DataFrame:
    """Adds ``size`` (UTF-8 bytes and 1 for the separator), ``shard`` and ``slot``.

    Slots run from 0 without gaps in each shard, in the order of the text keys.
    They are numbered within ``cells`` (default: one for about 50,000 rows, at
    most 65,536), and a cell that one text fills is numbered in several parts,
    so no task sorts a whole shard. Null texts count as empty. Every row gets a
    slot, repeated ones too; an empty table gives an empty one. Columns of these
    names are replaced.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    keyed = docs.withColumns({"size": size, "_key": text_key(F.coalesce(F.col(text), F.lit(""))),
                              "_tie": F.xxhash64(key)})
    keys = materialize(keyed.select(F.col("_key").alias("key"), "size", F.col("_tie").alias("tie")))
    splitters = find_splitters(keys, shards, tolerance)
    rows = keys.count()
    if cells is None:
        cells = min(max(rows // 50_000, int(docs.sparkSession.conf.get(
            "spark.sql.shuffle.partitions"))), 1 << 16)
    bits = max(cells - 1, 1).bit_length()

    def shard(k: Column) -> Column:
        return sum(((k >= s).cast("int") for s in splitters), F.lit(0))

    def cell(k: Column) -> Column:
        return F.shiftright(k, KEY_BITS - bits).cast("int")

    # Both tables have one row for each cell, or part of one: 2^17 and a few at most.
    most = max(2 * rows // (1 << bits), 1000)
    parts = keys.groupBy(cell(F.col("key")).alias("_cell")).agg(
        F.ceil(F.count(F.lit(1)) / most).cast("int").alias("_parts"))
    counts = (keys.withColumn("_cell", cell(F.col("key"))).join(F.broadcast(parts), "_cell")
              .groupBy(shard(F.col("key")).alias("shard"), "_cell",
                       F.pmod("tie", "_parts").cast("int").alias("_part"))
              .agg(F.count(F.lit(1)).alias("_rows")))
    before = Window.partitionBy("shard").orderBy("_cell", "_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_first", F.coalesce(F.sum("_rows").over(before), F.lit(0))) \
        .drop("_rows")
    placed = (keyed.withColumns({"shard": shard(F.col("_key")), "_cell": cell(F.col("_key"))})
              .join(F.broadcast(parts), "_cell")
              .withColumn("_part", F.pmod("_tie", "_parts").cast("int"))
              .join(F.broadcast(offsets), ["shard", "_cell", "_part"]))
    own = Window.partitionBy("shard", "_cell", "_part").orderBy("_key", key)
    return (placed.withColumn("slot", F.col("_first") + F.row_number().over(own) - 1)
            .drop("_key", "_tie", "_cell", "_parts", "_part", "_first"))

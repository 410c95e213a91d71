"""Exact deduplication by deterministic naming of blocks.

A text is cut into blocks of a fixed size. Every different block gets an integer
name, then every different pair of adjacent names, and so on until one name is
left for the whole text. Two texts of one length have the same last name
exactly when they are equal.

Names are fingerprints whose last bits hold a rank: the different blocks of one
fingerprint are sorted and numbered. Fingerprints are shared by few blocks if
any (about n^2 / 2^61 of n), so only those are looked up, and the name of any
other block follows from its own bytes. That some are shared is found by
grouping the blocks themselves, never assumed away.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convspark.session import materialize

BLOCK_BYTES = 4096
RANK_BITS = 4
#: With more fingerprints shared by blocks than this, wider ones are taken.
MOST_SHARED = 1000

Naming = Callable[[Column], Column]


def _fingerprint(bits: int) -> Naming:
    mask = (-1 if bits >= 64 else (1 << bits) - 1) & ~((1 << RANK_BITS) - 1)
    return lambda item: F.xxhash64(F.lit(0), item).bitwiseAND(F.lit(mask))


def _wide_fingerprint(salt: int) -> Naming:
    """Integers of 120 bits, taken from SHA-256."""

    def name(item: Column) -> Column:
        digest = F.sha2(F.concat(F.lit(str(salt)).cast("binary"), item.cast("binary")), 256)
        high, low = (F.conv(F.substring(digest, i, 15), 16, 10).cast("decimal(19,0)") for i in (1, 16))
        return (high * F.lit(1 << 60).cast("decimal(19,0)") + low).cast("decimal(38,0)")

    return name


def _ranked(fingerprint: Naming, ranks: dict[int, list]) -> Naming:
    """Adds the rank to the fingerprints of the items listed in ``ranks``."""

    def name(item: Column) -> Column:
        out = fingerprint(item)
        for first, own in ranks.items():
            for rank, value in enumerate(sorted(own)[1:], 1):
                out = F.when(item == F.lit(value), F.lit(first | rank)).otherwise(out)
        return out

    return name


def name_items(items: DataFrame, bits: int = 64) -> Naming:
    """A function from the column ``item`` to its integer name; different items of
    ``items`` get different names.

    ``bits`` is the width of the first fingerprint tried. Where too many items share
    theirs, as happens among some 10^10 different items, wider ones are taken, of
    which none is shared by chance; that is counted as well.
    """
    fingerprint = _fingerprint(bits)
    different, shared = _shared(items, fingerprint)
    if len(shared) <= MOST_SHARED and all(r["count"] <= 1 << RANK_BITS for r in shared):
        if not shared:
            return fingerprint
        ranks: dict[int, list] = {r["print"]: [] for r in shared}
        for row in different.where(F.col("print").isin(list(ranks))).collect():
            ranks[row["print"]].append(row["item"])
        return _ranked(fingerprint, ranks)
    for salt in count():
        fingerprint = _wide_fingerprint(salt)
        if not _shared(items, fingerprint)[1]:
            return fingerprint


def _shared(items: DataFrame, fingerprint: Naming) -> tuple[DataFrame, list]:
    """The different items with their fingerprints, and those that several share (not all, if many)."""
    # Map-side distinct: a block that fills a third of the corpus is sent once per task.
    different = items.select("item", fingerprint(F.col("item")).alias("print")).distinct()
    return different, different.groupBy("print").count().where("count > 1").limit(MOST_SHARED + 1).collect()


def _cut(text: Column, size: int) -> Column:
    """The blocks of a text's bytes; an empty text is one empty block."""
    raw = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    last = F.greatest(F.floor((F.octet_length(raw) - 1) / size), F.lit(0)).cast("int")
    return F.transform(F.array(raw), lambda r: F.transform(
        F.sequence(F.lit(0), last), lambda i: F.substring(r, i * size + 1, F.lit(size))))[0]


def _pairs(names: Column) -> Column:
    """Adjacent names two by two; an odd last one stays alone."""
    last = F.floor((F.size(names) - 1) / 2).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.concat_ws(
        ":", F.get(names, i * 2).cast("string"), F.get(names, i * 2 + 1).cast("string")))


def _next(names: Column, naming: Naming) -> Column:
    # The one-element array binds ``names`` once, so levels do not multiply the expression.
    return F.transform(F.array(names), lambda a: F.when(F.size(a) == 1, a).otherwise(
        F.transform(_pairs(a), naming)))[0]


def name_texts(docs: DataFrame, text: str = "text", name: str = "identity",
               block_bytes: int = BLOCK_BYTES, bits: int = 64) -> DataFrame:
    """Adds ``name``: a struct of ``bytes`` and ``name`` that two rows share exactly when
    their texts are equal. Null counts as empty."""
    blocks = _cut(F.col(text), block_bytes)
    first = name_items(docs.select(F.explode(blocks).alias("item")), bits)
    names = F.transform(blocks, first)
    longer = materialize(docs.where(F.octet_length(text) > block_bytes)
                         .select(names.alias("names")))
    while (longer.agg(F.max(F.size("names"))).first()[0] or 1) > 1:
        level = name_items(longer.where(F.size("names") > 1)
                           .select(F.explode(_pairs(F.col("names"))).alias("item")), bits)
        names = _next(names, level)
        longer = materialize(longer.where(F.size("names") > 1)
                             .select(_next(F.col("names"), level).alias("names")))
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return docs.withColumn(name, F.struct(size.alias("bytes"), names[0].alias("name")))


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                block_bytes: int = BLOCK_BYTES, bits: int = 64) -> DataFrame:
    """Adds ``keep_id``, ``keep_rows``, ``group_size`` and ``kept`` to every row.

    Of the rows with equal texts that with the largest id stays. Null texts
    count as empty; a null id is the smallest. ``keep_rows`` counts the rows that
    hold the kept id: with repeated rows it is over 1 and all of them are marked
    as kept. Columns of these names are replaced.
    """
    named = name_texts(docs.drop("keep_id", "keep_rows", "group_size", "kept"), text, "_identity",
                       block_bytes, bits)
    named = named.withColumns({"_bytes": F.col("_identity.bytes"), "_name": F.col("_identity.name")}
                              ).drop("_identity")
    # Written, so that the rows of a large group can be split among tasks in the join.
    groups = materialize(named.groupBy("_bytes", "_name", F.col(key).alias("_key")).count()
              .groupBy("_bytes", "_name")
              .agg(F.max(F.struct("_key", "count")).alias("_keep"), F.sum("count").alias("group_size"))
              .select("_bytes", "_name", F.col("_keep._key").alias("keep_id"),
                      F.col("_keep.count").alias("keep_rows"), "group_size"))
    return (named.join(groups, ["_bytes", "_name"])
            .withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id"))).drop("_bytes", "_name"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``, whatever their names."""
    others = [c for c in docs.columns if c not in (key, text)]
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"),
                       (F.struct(*others) if others else F.lit(None)).alias("_others"))
    columns = [F.col({key: "_id", text: "_text"}.get(c, f"_others.`{c}`")).alias(c) for c in docs.columns]
    kept = mark_copies(rows, "_id", "_text").where("kept")
    once = kept.where("keep_rows = 1").select(columns)
    repeated = docs.groupBy(key).count().where("count > 1").limit(1).collect()
    if not repeated:
        return once
    return once.unionByName(kept.where("keep_rows > 1").dropDuplicates(["_id", "_text"]).select(columns))

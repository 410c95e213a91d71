"""Near-duplicate groups by an n-gram Jaccard join with prefix filtering.

Two sets whose Jaccard similarity reaches the threshold share an n-gram among
the first few of each, in any order that all sets follow. Here rare n-grams
come first, so most texts have nothing but n-grams of their own there and drop
out at once. What remains:

1. Equal sets are one node.
2. How many texts hold an n-gram is counted for a fixed share of all hashes.
   These come first in the order, rare ones before common ones, and the rest
   follow by hash. The share is a few prefixes long, so the others are seldom
   needed and never travel.
3. Nodes that share a prefix n-gram form families, which are joined on the
   prefix n-grams through connected components, not as pairs.
4. In a family, nodes are compared in order of size. The length filter, a
   positional filter (n-grams before the first shared one match nothing) and a
   suffix filter (counts of hashes by range bound the overlap) leave few pairs
   to verify. Each of them is verified and counted for both nodes; where only
   the groups are asked for, nodes that are linked already are not compared
   again. Only the links that join two groups are returned, so a group of any
   size gives fewer links than it has nodes.

A family too large for one task is cut into blocks, and each pair of blocks is
compared in a task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convspark.llm.components import components
from convspark.llm.ngrams import ngram_sets
from convspark.llm.text import broadcast_if_small
from convspark.session import materialize

#: N-grams that a task compares at once, about 8 bytes each.
BLOCK_NGRAMS = 4_000_000
_RANGES = 128


def prefix_length(size: int, permille: int) -> int:
    """How many n-grams of a set can't all be missing from a similar one."""
    return size + permille * -size // 1000 + 1 if size else 0


def _signatures(docs: DataFrame, n: int, permille: int) -> DataFrame:
    """Of each text: the size and a digest of its set, the hashes whose texts are
    counted (``ngrams``) and, if they are fewer than the prefix, the next ones (``rest``)."""
    share = min(1.0, 2.5 * (1 - permille / 1000))
    limit = np.uint64(int(share * ((1 << 64) - 1)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, counted, rest = [], [], [], []
            for grams in ngram_sets(batch.column(2), n):
                cut = int(np.searchsorted(grams, limit, "right"))
                sizes.append(len(grams))
                prints.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                counted.append(grams[:cut].view(np.int64))
                rest.append(grams[cut:max(cut, prefix_length(len(grams), permille))].view(np.int64))
            lists = [pa.ListArray.from_arrays(
                np.cumsum([0] + [len(x) for x in parts]).astype(np.int32), np.concatenate(parts))
                for parts in (counted, rest)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int32()),
                 pa.array(prints, pa.binary()), *lists],
                names=["id", "text_hash", "size", "print", "ngrams", "rest"])

    rows = docs.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        read, "id long, text_hash long, size int, print binary, ngrams array<long>, rest array<long>")
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()))


def _families(signatures: DataFrame, nodes: DataFrame, permille: int) -> DataFrame:
    """``node``, ``family`` and ``alone``, the n-grams before its first shared one."""
    held = signatures.select("row", F.explode("ngrams").alias("ngram"))
    # Written, so that a common n-gram's rows can be split among tasks in the join.
    common = materialize(held.groupBy("ngram").count().where("count > 1"))
    shared = held.join(common, "ngram").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("count", "ngram")))["ngram"].alias("shared"))
    length = F.expr(f"size - int(ceil(size * {permille}L / 1000.0BD)) + 1")
    first = (signatures.select("row", "size", F.size("ngrams").alias("counted"), "rest")
             .join(nodes.select(F.col("node").alias("row")), "row").join(shared, "row", "left")
             .withColumn("shared", F.coalesce("shared", F.array().cast("array<long>")))
             .withColumn("alone", F.col("counted") - F.size("shared"))
             .withColumn("prefix", F.concat(F.slice("shared", 1, F.greatest(
                 length - F.col("alone"), F.lit(0))), "rest")))
    lists = materialize(first.select(F.col("row").alias("node"), "alone", F.explode("prefix").alias("ngram")))
    heads = materialize(lists.groupBy("ngram").agg(F.min("node").alias("head"),
                                                   F.count(F.lit(1)).alias("count")).where("count > 1"))
    edges = lists.join(heads, "ngram").select(F.col("node").alias("a"), F.col("head").alias("b"))
    stars = components(edges)
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("family")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("family")).distinct())
    return members.join(lists.select("node", "alone").distinct(), "node")


def _candidates(sets: list[np.ndarray], alone: np.ndarray, block: np.ndarray, across: bool,
                permille: int, group: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Each position with those of smaller or equal sets that may be similar.

    ``across`` leaves out pairs within one block: another task has them.
    ``group`` leaves out pairs of one group, as it stands when they are asked for.
    """
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    counts = np.array([np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=_RANGES)
                       for s in sets], np.int32).reshape(-1, _RANGES)
    sizes = size[order]
    for at, x in enumerate(order):
        near = order[np.searchsorted(sizes, -(-permille * size[x] // 1000)):at]  # length filter
        if group is not None:
            near = near[group[near] != group[x]]
        if across:
            near = near[block[near] != block[x]]
        least = -(-permille * (size[near] + size[x]) // (1000 + permille))
        keep = np.minimum(size[near] - alone[near], size[x] - alone[x]) >= least  # positional filter
        near, least = near[keep], least[keep]
        near = near[np.minimum(counts[near], counts[x]).sum(axis=1) >= least]  # suffix filter
        if len(near):
            yield int(x), near


def link_sets(sets: list[np.ndarray], alone: np.ndarray, block: np.ndarray, across: bool,
              permille: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets, as pairs of positions."""
    group, links = np.arange(len(sets)), []
    for x, near in _candidates(sets, alone, block, across, permille, group):
        for y in near[::-1]:
            if group[y] != group[x]:
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 1000 * both >= permille * (len(sets[x]) + len(sets[y]) - both):
                    links.append((x, int(y)))
                    group[group == group[y]] = group[x]
    return links


def count_links(sets: list[np.ndarray], alone: np.ndarray, block: np.ndarray, across: bool,
                permille: int, copies: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all similar sets, and how many texts each set is similar
    to, where ``copies`` texts have a set. Every candidate pair is verified."""
    size = np.array([len(s) for s in sets])
    names, number = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(number.astype(np.int32), np.cumsum(size)[:-1])
    held = np.zeros(len(names), bool)
    group, links, total = np.arange(len(sets)), [], np.zeros(len(sets), np.int64)
    for x, near in _candidates(sets, alone, block, across, permille):
        held[numbered[x]] = True
        starts = np.cumsum(size[near]) - size[near]
        both = np.add.reduceat(held[np.concatenate([numbered[y] for y in near])], starts, dtype=np.int64)
        held[numbered[x]] = False
        similar = near[1000 * both >= permille * (size[x] + size[near] - both)]
        total[x] += copies[similar].sum()
        total[similar] += copies[x]
        for y in similar[group[similar] != group[x]]:
            if group[y] != group[x]:
                links.append((x, int(y)))
                group[group == group[y]] = group[x]
    return links, total


def _links(docs: DataFrame, members: DataFrame, n: int, permille: int, count: bool) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar nodes. ``members`` names each node's text.

    With ``count``, rows with ``a`` = ``b`` hold in ``similar`` how many texts of other
    nodes a task found similar to the node.
    """
    sizes = members.groupBy("family").agg(
        F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    placed = members.join(sizes, "family").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = materialize(placed.withColumnsRenamed({"id": "_id", "text_hash": "_hash"}))
    texts = docs.withColumn("text_hash", F.xxhash64("text")).join(
        broadcast_if_small(placed),
        F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).select(
        "family", "blocks", "block", "node", "alone", "copies", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in ngram_sets(batch.column("text"), n)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], sets],
                                             names=[*batch.schema.names[:6], "ngrams"])

    sets = texts.mapInArrow(read, "family long, blocks int, block int, node long, alone int, "
                                  "copies long, ngrams binary")
    # Block i meets every block j; the cell of two blocks is named by the smaller and the larger.
    cells = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        node = rows["node"].to_numpy()
        sets = ([np.frombuffer(b, np.uint64) for b in rows["ngrams"]], rows["alone"].to_numpy(),
                rows["block"].to_numpy(), bool((rows["low"] != rows["high"]).any()), permille)
        if count:
            links, total = count_links(*sets, rows["copies"].to_numpy())
        else:
            links, total = link_sets(*sets), np.zeros(len(node), np.int64)
        found = [(node[a], node[b], 0) for a, b in links]
        found += [(node[i], node[i], total[i]) for i in np.flatnonzero(total)]
        return pd.DataFrame(found, columns=["a", "b", "similar"]).astype("int64")

    return cells.select("family", "low", "high", "block", "node", "alone", "copies", "ngrams").groupBy(
        "family", "low", "high").applyInPandas(compare, "a long, b long, similar long")


def _grouped(docs: DataFrame, n: int, permille: int, count: bool = False) -> DataFrame:
    """``id``, ``text_hash``, ``size``, ``component_id`` and, with ``count``, ``n_links``
    of each row of ``id`` and ``text``."""
    signatures = _signatures(docs, n, permille)
    nodes = materialize(signatures.where("size > 0").groupBy("print").agg(
        F.min("row").alias("node"), F.count(F.lit(1)).alias("copies")))
    members = _families(signatures, nodes, permille).join(
        signatures.select(F.col("row").alias("node"), "id", "text_hash", "size"), "node").join(
        nodes.select("node", "copies"), "node")
    links = materialize(_links(docs, materialize(members), n, permille, count))
    linked = components(links.select("a", "b"))
    similar = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("similar").alias("similar"))
    grouped = materialize(nodes.join(similar, "node", "left").join(
        linked, F.col("node") == linked.a, "left").select(
        "print", F.coalesce("b", "node").alias("group"),
        (F.col("copies") - 1 + F.coalesce("similar", F.lit(0))).alias("n_links")))
    # A text without words is a group of its own, below all others.
    rows = materialize(signatures.select("row", "id", "text_hash", "size", "print")
                       .join(grouped, "print", "left")
                       .withColumn("group", F.coalesce("group", -F.col("row") - 1)))
    least = materialize(rows.groupBy("group").agg(F.min("id").alias("component_id")))
    return rows.join(least, "group").select(
        "id", "text_hash", "size", "component_id",
        *([F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")] if count else []))


def _columns(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))


def near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_ngrams``, ``component_id`` and ``n_links``.

    Documents are linked when the Jaccard similarity of their sets of word
    n-grams is at least ``similarity`` (to three places). ``component_id`` is the
    smallest id that links lead to, ``n_links`` the number of other rows that a
    row is linked with itself. Texts without words, and null texts, are
    linked with nothing; rows with a null id take part, and have the smallest
    other id of their group, or null. Repeated rows stay and share a component.
    """
    return _grouped(_columns(docs, key, text), n, round(similarity * 1000), count=True).select(
        F.col("id").alias(key), F.col("size").cast("long").alias("n_ngrams"), "component_id", "n_links")


def drop_near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The documents without those that are linked with one of a smaller id.

    Rows alike in id and text stay or go together, and a row without an id goes
    only if its group has one with an id. The columns are those of ``docs``.
    """
    grouped = _grouped(_columns(docs, key, text), n, round(similarity * 1000))
    gone = materialize(grouped.where(~F.col("id").eqNullSafe(F.col("component_id")))
                       .select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    return docs.join(broadcast_if_small(gone), F.col(key).cast("long").eqNullSafe(F.col("_id"))
                     & (F.xxhash64(text) == F.col("_hash")), "left_anti")

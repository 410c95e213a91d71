"""Approximate nearest neighbours by a permutation index.

A vector is described by the pivots nearest to it, in order: near vectors see
the pivots in nearly the same order. Blocks of vectors keep an inverted file of
which vectors have each pivot among their first, and at which place. A query
adds up, over its own pivots' lists, how far the places agree (which orders
vectors as the footrule distance of the two lists does), and the most alike are
compared exactly. Index and queries are both cut into blocks, and every pair of
blocks is a unit of work of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convspark.session import materialize

BLOCK_ROWS = 8192
QUERY_ROWS = 1024


def usable(vector: Column) -> Column:
    """False for null, empty and zero vectors and for null or non-finite components."""
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame, count: int = 128, seed: int = 0,
                  vector: str = "embedding") -> np.ndarray:
    """At most ``count`` different vectors as unit rows, all of the length that most have.

    Of eight times as many, picked by a seeded hash, each next pivot is the one
    farthest from those before, so a dense group of vectors gets few of them.
    """
    rows = (vectors.select(F.col(vector).cast("array<double>").alias("v"))
            .groupBy(F.xxhash64(F.lit(seed), "v").alias("h")).agg(F.min("v").alias("v"))
            .orderBy("h").limit(8 * count).collect())
    if not rows:
        return np.zeros((0, 0))
    lengths = [len(r["v"]) for r in rows]
    usual = max(sorted(set(lengths)), key=lengths.count)
    unit = np.array([r["v"] for r in rows if len(r["v"]) == usual], float).reshape(-1, usual)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    chosen, nearest_chosen = [], np.full(len(unit), -np.inf)
    for _ in range(min(count, len(unit))):
        chosen.append(int(np.argmin(nearest_chosen)))
        nearest_chosen = np.maximum(nearest_chosen, unit @ unit[chosen[-1]])
        nearest_chosen[chosen[-1]] = np.inf
    return unit[chosen]


def _blocks(rows: int, width: int, key: str, vector: str):
    """A function that packs a partition's ids and vectors into blocks of ``rows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, data, held = [], [], 0

        def block():
            i, x = np.concatenate(ids), np.concatenate(data)
            for a in range(0, len(i), rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i[a:a + rows].tobytes()]), pa.array([x[a:a + rows].tobytes()])],
                    names=["ids", "vectors"])

        for batch in batches:
            lists = batch.column(1)
            values = np.asarray(lists.flatten(), np.float64).reshape(-1, width)
            ids.append(np.asarray(batch.column(0), np.int64))
            data.append(values)
            held += len(values)
            if held >= rows:
                yield from block()
                ids, data, held = [], [], 0
        if held:
            yield from block()

    return pack


def places(unit: np.ndarray, pivots: np.ndarray, first: int) -> np.ndarray:
    """The place of each pivot in a vector's order of nearness; ``first`` if not before that."""
    near = np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :first]
    out = np.full((len(unit), len(pivots)), first, np.int16)
    np.put_along_axis(out, near, np.arange(near.shape[1], dtype=np.int16)[None, :], axis=1)
    return out


def search_block(ids, vectors, query_ids, queries, pivots, k, first, share, least):
    """Each query's ``k`` nearest of one block: arrays of query id, id, cosine."""
    vectors, same = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, same.ravel()))
    ids, starts = ids[order], np.searchsorted(same.ravel()[order], np.arange(len(vectors) + 1))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    here, there = places(unit, pivots, first), places(asked, pivots, first)
    alike = np.zeros((len(queries), len(vectors)), np.int32)
    for p in range(len(pivots)):  # the posting list of pivot p, and the queries that read it
        rows, readers = np.flatnonzero(here[:, p] < first), np.flatnonzero(there[:, p] < first)
        if len(rows) and len(readers):
            later = np.maximum(there[readers, p][:, None], here[rows, p][None, :])
            alike[np.ix_(readers, rows)] += first - later
    count = min(len(vectors), max(least, int(np.ceil(share * len(vectors)))))
    best = np.argpartition(-alike, count - 1, axis=1)[:, :count]
    out = []
    for q, own in enumerate(best):
        score = unit[own] @ asked[q]
        top = min(k + 1, count)
        own = own[score >= np.partition(score, count - top)[count - top]]
        # Copies of one vector tie, so the k + 1 smallest ids of each are enough.
        members = [(s, i) for j, s in zip(own, unit[own] @ asked[q])
                   for i in np.unique(ids[starts[j]:starts[j + 1]])[:k + 1] if i != query_ids[q]]
        seen = {}
        for s, i in sorted(members, key=lambda m: (-m[0], m[1])):
            seen.setdefault(i, s)
        out += [(query_ids[q], i, s) for i, s in list(seen.items())[:k]]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 128, first: int = 32,
            share: float = 0.3, least: int = 1024, seed: int = 0, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine: ``query_id``, ``rank`` (from 1), ``key``,
    ``score``. Ties go to the smaller id.

    ``share`` of each block (``least`` at least) is compared exactly; the more,
    the higher the recall. A query is never its own neighbour, by id. Vectors
    that are null, zero, of another length than most, or hold null or non-finite
    components take no part, nor do null ids. Repeated ids count once, by their
    best score; of a repeated query id the smallest vector asks. Without usable
    vectors, or without queries, the result is empty.
    """
    good = vectors.where(F.col(key).isNotNull() & usable(F.col(vector)))
    centre = choose_pivots(good, pivots, seed, vector)
    width = centre.shape[1]
    if not len(centre):
        return vectors.select(F.col(key).cast("long").alias("query_id"), F.lit(1).alias("rank"),
                              F.col(key).cast("long"), F.lit(0.0).alias("score")).limit(0)
    cast = [F.col(key).cast("long"), F.col(vector).cast("array<double>")]
    packed = "ids binary, vectors binary"
    index = materialize(good.select(*cast).where(F.size(vector) == width)
                        .mapInArrow(_blocks(BLOCK_ROWS, width, key, vector), packed))
    asking = (queries.where(F.col(key).isNotNull() & usable(F.col(vector))).select(*cast)
              .where(F.size(vector) == width).groupBy(key).agg(F.min(vector).alias(vector)))
    parts = max(1, -(-asking.count() // QUERY_ROWS))
    asked = materialize(asking.repartition(parts)
                        .mapInArrow(_blocks(QUERY_ROWS, width, key, vector), packed))
    # Every block of queries meets every block of the index, each pair under a key of its own.
    blocks = max(1, index.count())
    left = index.withColumn("_cell", F.pmod(F.xxhash64("ids"), F.lit(blocks)))
    right = asked.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                         F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("_cell"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = search_block(
                    np.frombuffer(row["ids"], np.int64),
                    np.frombuffer(row["vectors"], np.float64).reshape(-1, width),
                    np.frombuffer(row["query_ids"], np.int64),
                    np.frombuffer(row["query_vectors"], np.float64).reshape(-1, width),
                    centre, k, min(first, len(centre)), share, least)
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(columns[0], np.int64)), pa.array(np.array(columns[1], np.int64)),
                     pa.array(np.array(columns[2], np.float64))], names=["query_id", "id", "score"])

    # Spark takes the repeated query blocks for as small as one copy of them, and would broadcast all.
    found = (left.join(right.hint("merge"), "_cell").select("ids", "vectors", "query_ids", "query_vectors")
             .mapInArrow(search, "query_id long, id long, score double")
             .groupBy("query_id", "id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))

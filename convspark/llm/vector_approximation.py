"""Exact search for the largest inner products by vector approximation.

Vectors of integers are stored in blocks, and each block has a second, small
copy: per dimension the values are cut into 64 cells of about equal numbers, and
a component is kept as the number of its cell. Cells bound every inner product
from both sides. A search has two steps:

1. All cells are scanned, and no exact vectors. A query's kth largest lower
   bound over all blocks is a score that k vectors are sure to reach.
2. In each block a query reads exact vectors in the order of their upper bounds,
   until no later one can reach that score, or the kth best one found there.

So the result is exact, each block gives k rows a query at most, and a dense
group of vectors costs more reading but no more rows. Queries are cut into
blocks as well, and a pair of blocks is a unit of work of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convspark.session import materialize

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
CELLS = 64
#: Larger components could make sums that a double can't hold exactly.
MOST = 1 << 22


def in_units(vector: Column, units: int) -> Column:
    """The components in whole ``1 / units``, rounded down; null if any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * units)))


def approximate(vectors: np.ndarray, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each component, and the least and greatest value of each cell by dimension."""
    ordered = np.sort(vectors, axis=0)
    cuts = ordered[np.arange(cells) * len(vectors) // cells]
    codes, limits = np.empty(vectors.shape, np.uint8), np.empty((2, vectors.shape[1], cells))
    for d in range(vectors.shape[1]):
        codes[:, d] = np.searchsorted(cuts[:, d], vectors[:, d], "right") - 1
        after = np.append(np.searchsorted(ordered[:, d], cuts[1:, d]), len(vectors))
        limits[:, d] = cuts[:, d], ordered[np.maximum(after - 1, 0), d]
    return codes, limits


def _bounds(codes: np.ndarray, limits: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every query (row) and vector (column) the least and the greatest inner product."""
    low, high = limits[:, np.arange(codes.shape[1]), codes]
    middle = queries @ ((low + high) / 2).T
    spread = np.abs(queries) @ ((high - low) / 2).T
    return middle - spread, middle + spread


def sure_scores(ids, codes, limits, query_ids, queries, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``k`` largest lower bounds in one block, its own vector left out."""
    lower, _ = _bounds(codes, limits, queries)
    lower[query_ids[:, None] == ids[None, :]] = -np.inf
    count = min(k, len(ids))
    best = np.partition(lower, len(ids) - count, axis=1)[:, len(ids) - count:]
    query, place = np.nonzero(best > -np.inf)
    return query_ids[query], best[query, place]


def read_best(ids, codes, limits, exact, query_ids, queries, sure, k: int) -> tuple[list[tuple], int]:
    """Each query's ``k`` best of one block, as query id, id and score, without those below
    the score that it is ``sure`` to reach, and the number of exact vectors read."""
    _, upper = _bounds(codes, limits, queries)
    found, read = [], 0
    for q, own in enumerate(query_ids):
        near = np.flatnonzero((upper[q] >= sure[q]) & (ids != own))
        near = near[np.argsort(-upper[q, near], kind="stable")]
        best_ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        least, start, step = sure[q], 0, 4 * k
        while start < len(near) and upper[q, near[start]] >= least:
            some = near[start:start + step]
            best_ids = np.concatenate([best_ids, ids[some]])
            scores = np.concatenate([scores, exact[some] @ queries[q].astype(np.int64)])
            best = np.lexsort((best_ids, -scores))[:k]
            best_ids, scores = best_ids[best], scores[best]
            if len(best) == k:
                least = max(least, scores[-1])
            read, start, step = read + len(some), start + step, 2 * step
        found += [(own, i, s) for i, s in zip(best_ids, scores) if s >= sure[q]]
    return found, read


def _arrays(batches: Iterator[pa.RecordBatch], most: int, width: int) -> Iterator[dict[str, np.ndarray]]:
    """The rows of a partition in blocks of ``most``, by column."""
    def block(held):
        out = {name: np.concatenate([np.asarray(b[name]) for b in held]) for name in held[0] if name != "vector"}
        return out | {"vector": np.concatenate([b["vector"] for b in held])}

    held, count = [], 0
    for batch in batches:
        whole = {name: batch.column(name) for name in batch.schema.names}
        whole["vector"] = np.asarray(whole["vector"].flatten(), np.int64).reshape(-1, width)
        if len(whole["vector"]) and np.abs(whole["vector"]).max() >= MOST:
            raise ValueError(f"components must be below {MOST} units; use fewer units")
        for at in range(0, batch.num_rows, most):
            part = {name: values[at:at + most] for name, values in whole.items()}
            if count + len(part["vector"]) > most:
                yield block(held)
                held, count = [], 0
            held.append(part)
            count += len(part["vector"])
    if count:
        yield block(held)


def _pack(most: int, width: int, columns: Callable[[dict], dict]):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _arrays(batches, most, width):
            out = columns(block)
            yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(a).tobytes()]) for a in out.values()],
                                             names=list(out))
    return pack


def _index_columns(block: dict) -> dict:
    codes, limits = approximate(block["vector"])
    return {"ids": block["id"], "codes": codes, "limits": limits, "exact": block["vector"].astype(np.int32)}


def _in_pairs(index: DataFrame, queries: DataFrame, width: int, work: Callable, schema: str) -> DataFrame:
    """Every block of ``queries`` with every block of ``index``, each pair under a key of its own."""
    blocks = max(1, index.count())
    left = index.withColumn("_pair", F.pmod(F.xxhash64("ids"), F.lit(blocks)))
    right = queries.withColumn("_pair", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    kinds = {"ids": np.int64, "query_ids": np.int64, "codes": np.uint8, "exact": np.int32}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = {name: np.frombuffer(data, kinds.get(name, np.float64)) for name, data in row.items()}
                for name in ("codes", "queries", "exact"):
                    if name in parts:
                        parts[name] = parts[name].reshape(-1, width)
                parts["limits"] = parts["limits"].reshape(2, width, CELLS)
                yield work(parts)

    # Spark takes the repeated query blocks for as small as one copy of them, and would broadcast all.
    return left.join(right.hint("merge"), "_pair").drop("_pair").mapInArrow(search, schema)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, units: int = 256, key: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id``, ``rank`` (from 1), ``key``, ``score``.

    Components count in whole ``1 / units``, rounded down, so scores are integers
    and the same on every machine. Ties go to the smaller id; a query is never
    its own result, by id. A query with fewer than ``k`` candidates returns all.

    Vectors that are null or empty, hold null or non-finite components, or have
    another length than most take no part, nor do null ids. Of a repeated id
    the smallest vector counts. Without usable vectors or queries the result is
    empty. Components of 2^22 units or more are refused with an error, as
    their products could not be summed exactly.
    """
    def usable(rows):
        return (rows.where(F.col(key).isNotNull())
                .select(F.col(key).cast("long").alias("id"), in_units(F.col(vector), units).alias("vector"))
                .where(F.size("vector") > 0))

    good = usable(vectors)
    widths = good.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 1

    def one_each(rows):
        return rows.where(F.size("vector") == width).groupBy("id").agg(F.min("vector").alias("vector"))

    index = materialize(one_each(good).mapInArrow(
        _pack(BLOCK_ROWS, width, _index_columns), "ids binary, codes binary, limits binary, exact binary"))
    asked = materialize(one_each(usable(queries)))

    def packed(rows, columns):
        parts = max(1, -(-asked.count() // QUERY_ROWS))
        return materialize(rows.repartition(parts).mapInArrow(_pack(QUERY_ROWS, width, columns), ", ".join(
            f"{name} binary" for name in columns({"id": 0, "vector": np.zeros(1), "sure": 0}))))

    def sure(p):
        found = sure_scores(p["ids"], p["codes"], p["limits"], p["query_ids"], p["queries"], k)
        return pa.RecordBatch.from_arrays([pa.array(a) for a in found], names=["query_id", "sure"])

    plain = packed(asked, lambda b: {"query_ids": b["id"], "queries": b["vector"].astype(float)})
    order = Window.partitionBy("query_id").orderBy(F.desc("sure"))
    reached = (_in_pairs(index.drop("exact"), plain, width, sure, "query_id long, sure double")
               .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
               .where(F.col("_rank") == k).select(F.col("query_id").alias("id"), "sure"))

    def best(p):
        rows, _ = read_best(p["ids"], p["codes"], p["limits"], p["exact"], p["query_ids"], p["queries"], p["sure"], k)
        return pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in zip(*rows)] if rows else
                                          [pa.array([], pa.int64())] * 3, names=["query_id", "id", "score"])

    ready = asked.join(reached, "id", "left").fillna(float("-inf"), "sure")
    bounded = packed(ready, lambda b: {"query_ids": b["id"], "queries": b["vector"].astype(float), "sure": b["sure"]})
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (_in_pairs(index, bounded, width, best, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))

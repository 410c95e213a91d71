"""Largest inner products against a comparison with every vector."""

import os

import duckdb
import numpy as np
import pytest

from convspark.llm import jobs
from convspark.llm.vector_approximation import approximate, largest_products, read_best, sure_scores


def every_product(rows, asked, k):
    ids = np.array([i for i, _ in rows])
    data = np.array([np.floor(256 * np.array(v, float)) for _, v in rows]).astype(np.int64)
    out = []
    for q, v in rows:
        if asked(q):
            scores = data @ np.floor(256 * np.array(v, float)).astype(np.int64)
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
            out += [(q, n, int(ids[j]), int(scores[j])) for n, j in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", ["sf0.001", "odd", "sf0.1"])
def test_products_of_the_table(spark, data_root, size):
    folder = os.path.join(data_root, size)
    rows = duckdb.sql(f"select vec_id, embedding from '{folder}/embeddings.parquet'").fetchall()
    good = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    got = sorted(tuple(r) for r in jobs.largest_products(spark, folder).collect())
    assert got == every_product(good, lambda i: i % 50 == 0, 5)


def test_copies_and_a_dense_group(spark):
    """Made-up vectors: a third alike, a third around one point."""
    rng = np.random.default_rng(0)
    data = rng.normal(size=(20_000, 16))
    data[::3] = data[0]
    data[1::3] = data[1] + 0.01 * rng.normal(size=data[1::3].shape)
    rows = list(enumerate(data.tolist()))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = largest_products(vectors, vectors.where("vec_id % 1000 < 3"), k=7).collect()
    assert sorted(tuple(r) for r in got) == every_product(rows, lambda i: i % 1000 < 3, 7)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [0.0, 0.0], "a"), (3, None, "a"), (4, [None, 1.0], "a"), (None, [9.0, 9.0], "a"),
            (5, [float("nan"), 1.0], "a"), (6, [float("inf"), 1.0], "a"), (7, [], "a"), (8, [1.0, 2.0, 3.0], "a"),
            (9, [-0.001, 0.0], "a"), (9, [3.0, 0.0], "b"), (1, [1.0, 0.0], "c")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = sorted(tuple(r) for r in largest_products(vectors, vectors).collect())
    assert got == [(1, 1, 2, 0), (1, 2, 9, -256), (2, 1, 1, 0), (2, 2, 9, 0), (9, 1, 2, 0), (9, 2, 1, -256)]
    assert largest_products(vectors.limit(0), vectors).count() == 0
    assert largest_products(vectors, vectors.where("vec_id = 3")).count() == 0


def test_repeated_query_blocks_are_not_broadcast(spark):
    """Every block of vectors gets its own copy of all queries: too many to broadcast."""
    vectors = spark.range(100).selectExpr("id as vec_id", "array(double(id), 1d) as embedding")
    plan = largest_products(vectors, vectors)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_few_exact_vectors_are_read():
    rng = np.random.default_rng(0)
    data = np.floor(256 * rng.normal(scale=1 / 8, size=(8192, 64))).astype(np.int64)
    ids, asked = np.arange(len(data)), np.arange(0, len(data), 100)
    codes, limits = approximate(data)
    query, sure = sure_scores(ids, codes, limits, asked, data[asked].astype(float), 5)
    least = np.array([sure[query == q].min() for q in asked])
    rows, read = read_best(ids, codes, limits, data, asked, data[asked].astype(float), least, 5)
    assert len(rows) == 5 * len(asked) and read < 0.03 * len(data) * len(asked)

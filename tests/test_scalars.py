"""Scalar cases of the column functions and small-frame operators."""

import pytest
from pyspark.sql import functions as F
from convspark.functions.numeric import log_square_bucket, recalibrate, row_log_loss
from convspark.operators import ranking, scores


def col_values(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_log_square_bucket(spark):
    assert col_values(spark, [0, -60, 3600], log_square_bucket, "long") == [0, 16, 67]


def test_recalibrate(spark):
    assert col_values(spark, [0.5], lambda c: recalibrate(c, 0.75))[0] == pytest.approx(0.428571, abs=1e-6)
    assert col_values(spark, [0.3], lambda c: recalibrate(c, 1.0))[0] == pytest.approx(0.3)


def test_row_log_loss(spark):
    df = spark.createDataFrame([(0.0, 1), (1e-15, 1), (0.9, 1), (0.2, 0)], "p double, y int")
    got = [r[0] for r in df.select(row_log_loss(F.col("p"), F.col("y"))).collect()]
    assert got[0] == pytest.approx(25.328436, abs=1e-6)
    assert got[1] == pytest.approx(34.538776, abs=1e-6)
    assert (got[0] + got[2] + got[3]) / 3 == pytest.approx(8.552313, abs=1e-6)


def test_sample_negatives_exact_count(spark):
    df = spark.createDataFrame([(i, 0) for i in range(10)] + [(10, 1), (11, 1)],
                               "instance_id long, is_trade int")
    out = ranking.rebalance(df, 0.75, 7).collect()
    assert sum(1 for r in out if r["is_trade"] == 0) == 7
    assert sum(1 for r in out if r["is_trade"] == 1) == 2
    assert sorted(r["position"] for r in out) == list(range(9))


def test_route_and_hard_examples(spark):
    df = spark.createDataFrame([(i, i / 100) for i in range(30)],
                               "instance_id long, predicted_score double")
    routes = [r["route"] for r in scores.route_by_score(df, 0.96).collect()]
    assert routes.count(1) == 28 and routes.count(2) == 2
    labelled = spark.createDataFrame([(i, i / 10, y) for i, y in enumerate([0, 1, 0, 0, 1])],
                                     "instance_id long, predicted_score double, is_trade int")
    kept = sorted(r["instance_id"] for r in scores.hard_examples(labelled, 0.65).collect())
    assert kept == [1, 3, 4]


def test_median_blend(spark):
    df = spark.createDataFrame([(1, "a", 0.1), (1, "b", 0.9), (1, "c", 0.2), (1, "c", 0.2)],
                               "instance_id long, model string, predicted_score double")
    row = scores.median_blend(df).first()
    assert row["predicted_score"] == pytest.approx(0.2) and row["models"] == 3


def test_dense_row_index_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000)
    a = ranking.dense_row_index(df.repartition(3), [F.col("k")], partitions=4)
    b = ranking.dense_row_index(df.repartition(11), [F.col("k")], partitions=9)
    ra = {r["id"]: r["row_index"] for r in a.collect()}
    rb = {r["id"]: r["row_index"] for r in b.collect()}
    assert ra == rb and sorted(ra.values()) == list(range(5000))

"""Odd rows and hand-made cases of the text operators."""

import collections
import math
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from convspark.llm import byte_bpe, exact_dedup, jobs, mixing, permutation_index, secret_scan, toxicity, url_filter


def test_tokens_round_trip(spark):
    model = byte_bpe.load_model(spark, f"file://{os.environ['TOKENIZER_DIR']}/{jobs.RANK_FILE}")
    texts = [None, "", " ", "a  b\n\n c\t", "<|endoftext|> naïve 😀", "x" * 5000, "\x1c a \x00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, model), model).orderBy("doc_id").collect()
    assert [bytes(r.decoded) for r in rows] == [(t or "").encode() for t in texts]
    assert rows[0].ids == rows[1].ids == []


@pytest.mark.parametrize("most_shared", [1000, 3])
def test_names_stay_apart_when_fingerprints_are_shared(spark, monkeypatch, most_shared):
    """With 8-bit fingerprints most blocks share theirs and need a rank, or wider fingerprints."""
    monkeypatch.setattr(exact_dedup, "MOST_SHARED", most_shared)
    texts = [f"{i:04d}" * n for i in range(20) for n in (1, 2, 3, 5)] * 2 + [None, "", ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    named = exact_dedup.name_texts(docs, block_bytes=4, bits=8)
    groups = named.groupBy("identity").agg(F.countDistinct(F.coalesce("text", F.lit(""))).alias("n"))
    assert groups.where("n > 1").count() == 0 and groups.count() == 81


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.when(F.col("id") < 4500, "a").otherwise("b").alias("source"))
    counts = dict(mixing.mix_sources(docs, {"a": 1, "b": 3}, total=2).groupBy("source").count().collect())
    assert abs(counts["a"] - 3000) < 300 and abs(counts["b"] - 9000) < 500
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs, {"a": 1}).where("source = 'b'").count() == 0


def test_documents_are_repeated_as_often_as_their_draw_says(spark):
    """Against the distribution summed one by one, in a source of rate 1.5 and one without a name."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"),
                                   F.when(F.col("id") % 4 > 0, "a").alias("source"), F.lit(7).alias("copy_number"))
    rates = {"a": 1.5, None: 0.5}
    draws = docs.select("doc_id", "source", mixing.uniform(3, "doc_id", "text").alias("u")).collect()
    want = {}
    for r in draws:
        n, term = 0, math.exp(-rates[r.source])
        total = term
        while total < r.u:
            n += 1
            term *= rates[r.source] / n
            total += term
        want[r.doc_id] = n
    out = mixing.mix_sources(docs, {"a": 300 * 1.5, "": 100 * 0.5}, total=500 / 400, seed=3).collect()
    found = collections.defaultdict(list)
    for r in out:
        found[r.doc_id].append(r.copy_number)
    assert {d: sorted(c) for d, c in found.items()} == {d: list(range(1, n + 1)) for d, n in want.items() if n}


@pytest.mark.parametrize("url,verdict", [
    ("http://a.net/xxx/1", "block"), ("http://essex.net/sextant", "allow"),
    ("http://a.net/casino", "allow"), ("http://a.net/casino-poker", "block"),
    ("http://a.net/casino/casino", "allow"), (None, "allow"), ("", "allow"),
    ("http://XXX.example.org/en/2", "allow"), ("http://example.org/es/", "block")])
def test_url_verdicts(spark, url, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    assert url_filter.judge_urls(pages, jobs.URL_RULES).first().verdict == verdict


def test_toxic_sentences_are_found(spark):
    """Made-up documents; one word gives offence."""
    rng = np.random.default_rng(0)
    labels = [i % 2 for i in range(200)]
    texts = [" ".join(f"w{j}" for j in rng.integers(0, 50, 8)) + "." + " Such zorgling!" * y + " End."
             for y in labels]
    model = toxicity.fit(texts, labels)
    docs = spark.createDataFrame([("Fine day. You zorgling! Bye.",), ("Fine day.",), (None,)], "text string")
    bad, good, none = toxicity.score_documents(docs, model).collect()
    assert bad.toxicity.score > 0.7 > 0.3 > max(good.toxicity.score, none.toxicity.score)
    assert [bad.text[s.start:s.end].strip() for s in bad.toxicity.sentences] == ["You zorgling!"]


def test_long_clean_texts_are_not_toxic(spark, data_root):
    """Clean texts whose labels were not learnt, joined to texts of up to a million characters."""
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
                    for name in ("documents", "labels"))
    scorer = toxicity.Scorer(jobs.fit_toxicity(docs, labels))
    held = docs.join(labels.where(jobs.is_held_out()), "doc_id").where("text is not null").orderBy("doc_id")
    texts = {c: [r.text for r in held.where(F.col("toxic") == c).collect()] for c in (0, 1)}
    whole = "\n".join(texts[0])
    for size in (200_000, 1_000_000):
        parts = [whole[i:i + size] for i in range(0, len(whole) - size + 1, size)]
        assert parts and all(scorer.score(t)[0] < 0.7 for t in parts)
    assert np.mean([scorer.score(t)[0] >= 0.7 for t in texts[1]]) > 0.8
    assert np.mean([scorer.score(t)[0] >= 0.7 for t in texts[0]]) < 0.01


def test_long_texts_are_learnt_from(spark):
    """Made-up texts; the sample is bounded by its total size."""
    docs = spark.createDataFrame([(i, "word " * 20_000) for i in range(8)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    texts, known = toxicity.training_sample(docs, labels)
    assert sorted(known) == [0] * 4 + [1] * 4 and {len(t) for t in texts} == {100_000}
    texts, known = toxicity.training_sample(docs, labels, most_chars=300_000)
    assert sorted(zip(known, map(len, texts))) == [(0, 100_000), (1, 100_000)]  # no text is cut


def test_neighbours_beside_a_dense_group(spark):
    """Made-up vectors, a third of them around one point; the others are asked for."""
    rng = np.random.default_rng(0)
    data = rng.normal(size=(16_384, 64))
    dense = np.arange(len(data)) % 3 == 0
    data[dense] = data[0] + 0.3 * rng.normal(size=(dense.sum(), 64))
    vectors = spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<double>")
    found = permutation_index.nearest(vectors, vectors.where("vec_id % 150 = 1"), k=5).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    asked = range(1, len(data), 150)
    true = {(q, i) for q in asked for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(found) == len(true) and len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(true)


@pytest.mark.parametrize("rows", [[], [(0, [0.0, 0.0]), (50, None), (100, [1.0, None])]])
def test_no_usable_vectors(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert permutation_index.nearest(vectors, vectors).count() == 0


def test_repeated_query_blocks_are_not_broadcast(spark):
    """Every block of vectors gets its own copy of all queries: too many to broadcast."""
    vectors = spark.range(1, 100).selectExpr("id as vec_id", "array(double(id), 1d) as embedding")
    plan = permutation_index.nearest(vectors, vectors)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_long_texts_are_scanned_in_linear_time(spark):
    """Made-up texts: starts of a web token without its end, then a whole one (not a real credential)."""
    token = "eyJhbGciOiJub25l.eyJzdWIiOiIxMjM0.c2lnbmF0dXJl"
    docs = spark.createDataFrame([("eyJ" * 300_000 + " " + token,), (None,), ("",)], "text string")
    start = time.monotonic()
    long, *others = secret_scan.find_secrets(docs.coalesce(1)).collect()
    assert [(s.kind, s.start, s.end) for s in long.secrets] == [("jwt", 900_001, 900_001 + len(token))]
    assert all(not r.secrets for r in others) and time.monotonic() - start < 60

"""Stages of the corpus pipeline against plain versions, on made-up documents."""

import hashlib

import corpus_pipeline
from convspark.llm import exact_dedup, ngram_join

COLUMNS = "doc_id long, text string, lang string, source string, kept string"


def documents(spark):
    base = " ".join(f"w{i}" for i in range(60))
    near = base.replace("w59", "other")
    texts = [base, base, near, "short", "short", None, "", " ".join(f"x{i}" for i in range(60)), base + " end"]
    # Row 3 is there twice; one column has the name of a mark that the library makes.
    rows = [(i, t, "en", "web", "no") for i, t in enumerate(texts)] + [(3, "short", "en", "web", "no")]
    return spark.createDataFrame(rows, COLUMNS)


def test_one_row_of_each_text_stays(spark):
    docs = documents(spark)
    want = {}
    for r in docs.collect():
        text = hashlib.sha1((r.text or "").encode()).digest()
        want[text] = max(want.get(text, r), r, key=lambda x: x.doc_id)
    out = exact_dedup.drop_copies(docs)
    assert sorted(out.collect()) == sorted(want.values()) and out.columns == docs.columns
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_one_document_of_each_near_group_stays(spark):
    docs = exact_dedup.drop_copies(documents(spark))
    out = ngram_join.drop_near_duplicates(docs, n=5, similarity=0.8)
    left = {r.doc_id for r in out.collect()}
    assert len(left & {1, 2, 8}) == 1 and left - {1, 2, 8} == {4, 6, 7} and out.columns == docs.columns


def test_stages_are_run_in_order(spark, data_root):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "exact_copies", "near_copies", "mixing", "tokens"]
    docs = corpus_pipeline.table(spark, f"{data_root}/sf0.001", "documents")
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, corpus_pipeline.materialize(stage(spark, docs, f"{data_root}/sf0.001"))
        assert docs.columns == before.columns and docs.count() > 0
        if name != "mixing":
            assert docs.join(before.select("doc_id"), "doc_id", "left_semi").count() == docs.count() <= before.count()
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    assert tokens.count() == docs.count() and tokens.where("not intact").count() == 0

"""Jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each reads whole tables from ``data_dir``, applies one operator and returns a
narrow result: ids, counts and digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.llm import (byte_bpe, exact_dedup, mixing, ngram_join, permutation_index, secret_scan, sharding,
                           toxicity, url_filter, vector_approximation, warc)
from convspark.llm.text import table
from convspark.session import materialize, run_folder

# Sites that are allowed or blocked whatever their words.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    vectors = table(spark, data_dir, "embeddings")
    return permutation_index.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, in whole 1/256."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_approximation.largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, units=256)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may be used, and by which rule."""
    return url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES) \
        .drop("url")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials; the counts and the digest cover the base rules."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter(
        "secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated or left out so that small sources gain weight by bytes."""
    return mixing.mix_sources(table(spark, data_dir, "documents"),
                              size=F.coalesce(F.octet_length("text"), F.lit(0)))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes and each document's place in them."""
    placed = sharding.shard_by_bytes(table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
                         .alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as web archives and reads the captures back."""
    path = run_folder(spark, "warc")
    warc.write_warc(table(spark, data_dir, "pages"), path)
    captures = materialize(warc.read_captures(spark, path).select(
        F.col("metadata")["page_id"].cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", "record_id", F.col("refers_to").alias("_response")))
    # Written, so that the many revisits of one response can be split among tasks in the join.
    holders = materialize(captures.where("record_type = 'response'").select(
        F.col("record_id").alias("_response"), F.col("page_id").alias("refers_to")).distinct())
    return captures.join(holders, "_response", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of each document the one that stays for its text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_copies(docs.withColumn(
        "text_sha256", F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the documents, by a checksum of the id, whose labels are never learnt."""
    return F.crc32(F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")) % 3 == 1


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    return toxicity.fit(*toxicity.training_sample(docs, labels.where(~is_held_out())))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a model that is fitted without the held-out labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, fit_toxicity(docs, table(spark, data_dir, "labels")))
    score = F.col("toxicity.score")
    return scored.select("doc_id", is_held_out().alias("held_out"), score.alias("score"),
                         (score >= 0.7).cast("int").alias("predicted"),
                         F.size("toxicity.sentences").alias("n_toxic_sentences"))


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Adds the token ``ids`` of each text and the bytes ``decoded`` from them.

    ``folder`` holds the rank file; it defaults to the environment's TOKENIZER_DIR.
    """
    path = f"file://{folder or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    model = byte_bpe.load_model(docs.sparkSession, path)
    return byte_bpe.encode_and_decode(docs, model)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of tokens, and digests of the ids and of the text decoded from them."""
    coded = encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          byte_bpe.ids_digest("ids").alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences, and each one's links."""
    found = ngram_join.near_duplicates(table(spark, data_dir, "documents"), n=3, similarity=0.9)
    return found.withColumnRenamed("n_ngrams", "n_shingles")

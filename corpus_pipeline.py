"""From raw documents to token ids: clean, deduplicate, mix and tokenize.

Each stage takes the documents that the one before left and returns documents
again; the last returns token ids. Stages are written as Parquet in between, so
a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.llm import exact_dedup, jobs, mixing, ngram_join, toxicity
from convspark.llm.text import table
from convspark.session import materialize

#: Documents with this toxicity or more are left out.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out toxic documents, by a model fitted on the labelled ones."""
    model = jobs.fit_toxicity(docs, table(spark, data_dir, "labels"))
    scored = toxicity.score_documents(docs, model, name="_toxicity")
    return scored.where(F.col("_toxicity.score") < TOXIC).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word sequences."""
    return ngram_join.drop_near_duplicates(docs, n=5, similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents so that small sources gain weight; the total stays about the same."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return mixing.mix_sources(docs, size=size, copy="_copy").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    return jobs.encode_documents(docs).select(
        "doc_id", "source", "ids", F.size("ids").alias("n_tokens"),
        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("intact"))


STAGES = [("toxicity", drop_toxic), ("exact_copies", drop_exact_copies),
          ("near_copies", drop_near_copies), ("mixing", mix), ("tokens", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs

"""Near-duplicate groups against all pairs compared one by one."""

import os
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from convspark.llm import ngram_join
from convspark.llm.ngrams import ngram_sets


def grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    """(id, set size, smallest linked id, similar rows) by union of all similar pairs."""
    sets = [grams(t, n) for _, t in rows]
    holders, group, links = {}, list(range(len(rows))), [0] * len(rows)
    for i, s in enumerate(sets):
        for g in s:
            holders.setdefault(g, []).append(i)
    for i, s in enumerate(sets):
        shared = {}
        for g in s:
            for j in holders[g]:
                shared[j] = shared.get(j, 0) + 1
        for j, both in shared.items():
            if j < i and 100 * both >= percent * (len(s) + len(sets[j]) - both):
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = group[i], group[j]
                group = [new if x == old else x for x in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min((x for x in (i, least.get(g)) if x is not None), default=None)
    return sorted([(i, len(s), least[g], k) for (i, _), s, g, k in zip(rows, sets, group, links)], key=str)


def found(df):
    return sorted([tuple(r) for r in df.collect()], key=str)


def test_sets_are_those_of_the_words():
    texts = ["A b  c\td", "a B c d", "a b", "ab", "", None, "  \n", "é a b c é a b c", "a b a b a b"]
    for n in (1, 3, 5):
        sets = [s.tolist() for s in ngram_sets(pa.array(texts), n)]
        plain = [grams(t, n) for t in texts]
        assert [len(s) for s in sets] == [len(p) for p in plain]
        assert all((sets[i] == sets[j]) == (plain[i] == plain[j])
                   for i in range(len(texts)) for j in range(len(texts)))


@pytest.mark.parametrize("folder,n,percent", [("sf0.01", 3, 90), ("odd", 3, 90), ("odd", 5, 80)])
def test_tables(spark, data_root, folder, n, percent):
    path = os.path.join(data_root, folder)
    rows = duckdb.sql(f"select doc_id, text from '{path}/documents.parquet'").fetchall()
    docs = spark.read.parquet(f"{path}/documents.parquet")
    assert found(ngram_join.near_duplicates(docs, n, percent / 100)) == expected(rows, n, percent)


def test_one_large_family_in_blocks(spark, monkeypatch):
    """Made-up copies of one text with random edits, compared in several blocks."""
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in rng.integers(0, 500, 60)]
    rows = [(0, None), (1, ""), (2, "two words"), (3, "Two  words"), (None, "two words")]
    for i in range(4, 120):
        words = list(base)
        for at in rng.integers(0, 60, rng.integers(0, 4)):
            words[at] = f"x{rng.integers(0, 9)}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 1500)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(ngram_join.near_duplicates(docs, 3, 0.8)) == expected(rows, 3, 80)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicates(docs).collect() == []

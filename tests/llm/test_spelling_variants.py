"""Spelling variants against plain Python versions."""

import os
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from convspark.llm.spelling_variants import group_variants, neighbours


def one_edit_apart(words):
    """All pairs, by comparing words that agree with one place masked or left out."""
    near, masked = defaultdict(set), defaultdict(list)
    for w in words:
        for i in range(len(w)):
            masked[w[:i] + "*" + w[i + 1:]].append(w)
            shorter = w[:i] + w[i + 1:]
            if shorter in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in masked.values():
        for w in group:
            near[w].update(x for x in group if x != w)
    return near


def grouped(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = one_edit_apart(counts)
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * n:
            forms[w] = best

    def root(w):
        while w in forms:
            w = forms[w]
        return w

    return sorted((w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items())


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_words_of_the_documents(spark, data_root, size):
    path = os.path.join(data_root, size, "documents.parquet")
    want = grouped(t for t, in duckdb.sql(f"select text from '{path}'").fetchall())
    got = group_variants(spark.read.parquet(path))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == want and sum(w[1] is not None for w in want) > 20


@pytest.mark.parametrize("longest", [4, 64])
def test_every_pair_is_found(spark, longest):
    """Made-up words of few letters, so that many are alike, by the trie and by hashes."""
    rng = np.random.default_rng(longest)
    words = {"".join(rng.choice(list("abÿ"), rng.integers(1, 9))) for _ in range(600)}
    words |= {"ab" * 40, "ab" * 40 + "b", "ba" * 40, "ab" * 20 + "c" + "ab" * 19 + "b", "ab" * 32, "ab" * 31 + "a"}
    rows = spark.createDataFrame([(w,) for w in sorted(words)], "word string")
    found = [tuple(r) for r in neighbours(rows, longest).select("word", "near").collect()]
    assert sorted(found) == sorted((w, x) for w, near in one_edit_apart(words).items() for x in near)


def test_odd_texts(spark):
    """Made-up texts: forms lead on to a more frequent word, ties go to the first word."""
    texts = [None, "", "12 !", "Tests " * 40 + "tests", "texts " * 12 + "téxts " * 4, "bexts " * 12 + "a" * 5000,
             "abcd " * 9, "a" * 5000 + "-" + "a" * 5000 + " " + ("a" * 4999 + "b ") * 6]
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, word string")
    got = sorted(map(tuple, group_variants(docs).collect()))
    assert got == grouped(texts)
    assert ("téxts", "texts", "tests", 4, 1, 12) in got and ("bexts", None, "bexts", 12, 1, None) in got
    assert group_variants(docs.limit(3)).count() == 0

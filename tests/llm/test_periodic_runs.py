"""Runs of repeated words against a search by every period."""

import hashlib

import numpy as np
import pytest

from convspark.llm.periodic_runs import describe_runs, find_in_sequence, find_runs


def every_run(text, least=24):
    found = {}
    for period in range(1, len(text) // 3 + 1):
        start = 0
        for i in range(len(text) - period + 1):
            if i == len(text) - period or text[i] != text[i + period]:
                if i - start + period >= max(least, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted(((a, b, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(8))
def test_all_runs_are_found(seed):
    rng = np.random.default_rng(seed)
    count = 0
    for _ in range(60):
        parts = []
        for _ in range(rng.integers(1, 5)):
            root = rng.integers(0, rng.integers(2, 6), rng.integers(1, 60))
            if rng.random() < 0.3:  # nearly all of a period has a smaller one
                root = np.append(np.zeros(rng.integers(1, 50), int), 1)
            parts += [np.resize(root, int(len(root) * rng.uniform(0.5, 6))), rng.integers(0, 9, rng.integers(0, 20))]
        text = np.concatenate(parts)
        want = every_run(text)
        assert find_in_sequence(text) == want
        count += len(want)
    assert count > 60


def test_odd_texts(spark):
    """Made-up texts, searched together."""
    texts = [None, "", " \n\t ", "a " * 23, "a " * 24, "x  y\n" * 8 + "x", "one two", "a " * 24,
             "b " + "c d e f g h i j k " * 40_000 + "l"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, repeats string")
    rows = find_runs(docs.coalesce(1)).orderBy("doc_id").collect()
    runs = [[tuple(run) for run in r.repeats.runs] for r in rows]
    assert runs == [[], [], [], [], [(0, 24, 1)], [], [], [(0, 24, 1)], [(1, 360_000, 9)]]
    assert [r.repeats.collapsed for r in rows] == [
        "", "", "", "a " * 22 + "a", "a", " ".join(["x  y"] * 8 + ["x"]), "one two", "a",
        "b c d e f g h i j k l"]
    assert find_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_is_described(spark):
    texts = ["a b " * 12 + "c " + "d e " * 12 + "f " + "g " * 23, "a", "p q r s t u v w x " * 3 + "y " + "z " * 24]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, none, last = describe_runs(find_runs(docs)).orderBy("doc_id").collect()
    assert first[1:6] == (2, 0, 24, 2, 12_000) and last[1:6] == (2, 28, 24, 1, 24_000)
    assert none[1:6] == (0, None, None, None, None) and none.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert first.runs_sha256 == hashlib.sha256(b"0,24,2\n25,24,2\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(("a b c d e f " + " ".join("g" * 23)).encode()).hexdigest()

"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's probability is a logistic function of the weights of its different
words; a document is toxic if any sentence is, so its score is the noisy-or of its
sentences. In a long text many slight suspicions would add up to certainty, so
sentences that aren't clearly toxic count only as far as there are more of them
than in clean text of that length. Only document labels are needed to fit the
weights, and the fitted model still says which sentences gave offence. A word
counts by itself and by its first letters, which catches inflected and compounded
forms. Few words end up with a weight, so a text is searched for those alone.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from convspark.session import materialize

PREFIXES = (4, 5, 6)
#: Sentences less likely toxic than the first don't add to a document's score;
#: those from the second up always do.
FLOOR, SURE = 0.01, 0.9
_FLOOR, _SURE = (float(np.log(p / (1 - p))) for p in (FLOOR, SURE))
_WORD = re.compile(r"[^\W_]+")
_END = re.compile(r"[.!?\n]+\s*")


def word_features(word: str) -> list[str]:
    return [word] + [word[:n] + "*" for n in PREFIXES if len(word) > n]


@dataclass(frozen=True)
class Model:
    """``bias`` of a sentence and the weight of each feature; what a sentence of clean
    text adds by weak signs (see ``weak_signs``), and the square of it, on average."""

    bias: float
    weights: tuple[tuple[str, float], ...]
    noise: float = 0.0
    noise_square: float = 0.0


def weak_signs(margins: np.ndarray) -> np.ndarray:
    """What sentences of a probability from ``FLOOR`` to ``SURE`` add to the noisy-or's
    exponent; 0 for all others."""
    return np.where((margins >= _FLOOR) & (margins < _SURE), np.logaddexp(0.0, margins), 0.0)


def sentence_ends(text: str) -> list[int]:
    """Where each sentence ends; an empty text is one empty sentence."""
    ends = [m.end() for m in _END.finditer(text)]
    return ends if ends and ends[-1] == len(text) else ends + [len(text)]


class Scorer:
    """Finds the weighted words of a text; a worker keeps it between batches."""

    def __init__(self, model: Model):
        self.model, self.bias, self.weights = model, model.bias, dict(model.weights)
        self.stems = ahocorasick.Automaton()
        for feature in self.weights:
            stem = feature.rstrip("*")
            self.stems.add_word(stem, len(stem))
        if self.weights:
            self.stems.make_automaton()

    def word(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))

    def score(self, text: str) -> tuple[float, dict[int, float], list[int]]:
        """The noisy-or of the sentences, weak signs less what clean text of as many
        sentences holds (three standard deviations above the mean); the margins of
        those that hold weighted words, by their number; where the sentences end."""
        ends, low = sentence_ends(text), text.lower()
        starts = set()
        if self.weights:
            starts = {last - n + 1 for last, n in self.stems.iter(low)}
        words: dict[int, set[str]] = defaultdict(set)
        if starts:
            low_ends = ends if len(low) == len(text) else sentence_ends(low)
            for i in starts:
                if i == 0 or not low[i - 1].isalnum():
                    found = _WORD.match(low, i)
                    if found:
                        words[bisect_right(low_ends, i)].add(found[0])
        margins = {i: self.bias + sum(map(self.word, sorted(own))) for i, own in words.items()}
        held, n = np.array([*margins.values(), self.bias]), len(ends)
        times = np.append(np.ones(len(margins)), n - len(margins))
        weak = times @ weak_signs(held) - n * self.model.noise - 3 * np.sqrt(n * self.model.noise_square)
        none = times @ np.where(held >= _SURE, np.logaddexp(0.0, held), 0.0) + max(weak, 0.0)
        return float(-np.expm1(-none)), margins, ends


@lru_cache(maxsize=2)
def _scorer(model: Model) -> Scorer:
    return Scorer(model)


def fit(texts: list[str], labels: list[int], steps: int = 100, rate: float = 3.0,
        shrink: float = 1.0, least_documents: int = 3,
        clean_weight: float = 3.0) -> Model:
    """Fits the weights by proximal AdaGrad on the documents' log loss, a clean
    document weighing ``clean_weight`` times its share. A weight stays zero unless it gains more than ``shrink``
    misjudged toxic documents, so the many neutral words weigh nothing, however
    long a sentence is, and none is negative: no word excuses another. The words
    that are left are then fitted again without this pull. Features of fewer than ``least_documents`` documents are left out.
    Without documents of both classes the model scores everything near 0 or 1."""
    y = np.asarray(labels, float)
    if not 0 < y.sum() < len(y):
        return Model(40.0 if len(y) and y.all() else -40.0, ())
    number: dict[str, int] = {}
    words, sentences, first = array("i"), array("i", [0]), [0]
    for text in texts:
        start = 0
        for end in sentence_ends(text):
            found = dict.fromkeys(_WORD.findall(text[start:end].lower())) or [""]
            words.extend([number.setdefault(t, len(number)) for t in found])
            sentences.append(len(words))
            start = end
        first.append(len(sentences) - 1)
    word, first = np.array(words), np.array(first)
    starts = np.array(sentences[:-1])
    of_document = np.repeat(np.arange(len(y)), np.diff(first))
    of_sentence = np.repeat(np.arange(len(starts)), np.diff(sentences))

    # Only words and prefixes of enough documents become features.
    held = np.unique(of_document[of_sentence] * len(number) + word) % len(number)
    in_documents = np.bincount(held, minlength=len(number)).tolist()
    total: dict[str, int] = defaultdict(int)
    for w, i in number.items():
        for f in word_features(w):
            total[f] += in_documents[i]
    names = {f: i for i, f in enumerate(f for f, n in total.items() if n >= least_documents)}
    del total, held
    pairs = np.array([x for w, i in number.items() for f in word_features(w) if f in names
                      for x in (i, names[f])], np.int32).reshape(-1, 2)

    w, bias = np.zeros(len(names)), -6.0
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 * clean_weight / (len(y) - y.sum()))
    least_pull = shrink * 0.5 / y.sum()
    for step in range(2 * steps):
        if step % steps == 0:
            squares = np.full(len(w) + 1, 1e-8)
        if step == steps:  # the words are chosen: now their weights may grow freely
            pairs, least_pull = pairs[w[pairs[:, 1]] > 0], 0.0
        value = np.bincount(pairs[:, 0], w[pairs[:, 1]], minlength=len(number))
        margin = np.clip(bias + np.add.reduceat(value[word], starts), -40, 40)
        none = np.add.reduceat(np.logaddexp(0.0, margin), first[:-1])
        # Toxic: -(1 - P) / P; clean: 1; times the sentence's own probability.
        pull = share * np.where(y == 1, -1.0 / np.expm1(np.clip(none, 1e-9, 500)), 1.0)
        slope = pull[of_document] / (1.0 + np.exp(-margin))
        by_word = np.bincount(word, slope[of_sentence], minlength=len(number))
        g = np.append(np.bincount(pairs[:, 1], by_word[pairs[:, 0]], minlength=len(w)),
                      slope.sum())
        squares += g * g
        pace = rate / np.sqrt(squares)
        w, bias = w - pace[:-1] * g[:-1], bias - pace[-1] * g[-1]
        w = np.maximum(w - pace[:-1] * least_pull, 0.0)
    used = [(name, round(float(w[i]), 4)) for name, i in names.items() if w[i]]
    value = np.bincount(pairs[:, 0], w[pairs[:, 1]], minlength=len(number))
    weak = weak_signs(bias + np.add.reduceat(value[word], starts))[y[of_document] == 0]
    return Model(float(bias), tuple(sorted(used)), float(weak.mean()), float((weak * weak).mean()))


def training_sample(docs: DataFrame, labels: DataFrame, each: int = 1500,
                    most_chars: int = 20_000_000, seed: int = 0, key: str = "doc_id",
                    text: str = "text", label: str = "toxic") -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``each`` documents of either class.

    They are picked by a seeded hash of the id among the labelled ids, long texts
    like short ones. Each class ends before its texts exceed half of ``most_chars``
    (a text longer than that is passed over), so the sample fits on one machine
    whatever the size of the corpus. Texts are taken whole. Ids labelled both ways count as toxic; null ids, labels and
    texts are left out.
    """
    known = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("_label"))
             .withColumn("_order", F.xxhash64(F.lit(seed), "_key")))
    picked = [known.where(F.col("_label") == c).orderBy("_order", "_key").limit(each)
              for c in (0, 1)]
    ids = picked[0].unionByName(picked[1])
    found = materialize(
        docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
        .where(F.col("_text").isNotNull())
        .join(F.broadcast(ids), "_key")  # 2 * each rows at most
        .dropDuplicates(["_key"]))
    room, size = most_chars // 2, F.length("_text").alias("_size")
    upto = F.sum("_size").over(Window.partitionBy("_label").orderBy("_order", "_key")
                               .rowsBetween(Window.unboundedPreceding, 0))
    fitting = (found.select("_key", "_label", "_order", size).where(F.col("_size") <= room)
               .select("_key", upto.alias("_upto")).where(F.col("_upto") <= room).select("_key"))
    rows = found.join(F.broadcast(fitting), "_key").orderBy("_key").select("_label", "_text").collect()
    return [r["_text"] for r in rows], [r["_label"] for r in rows]


def score_documents(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity",
                    sentence_limit: float = 0.5) -> DataFrame:
    """Adds ``name``: a struct of ``score`` (0 to 1) and ``sentences``, the (start, end,
    score) of each sentence with a probability of ``sentence_limit`` or more, in
    code points. Whole texts are read; a null text counts as empty. Rows are
    never dropped or merged; a column ``name`` is replaced.
    """
    place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(place))])
    limit = float(np.log(sentence_limit / (1 - sentence_limit)))

    @arrow_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def score(texts: pa.Array) -> pa.Array:
        scorer, rows = _scorer(model), []
        for t in texts.to_pylist():
            value, margins, ends = scorer.score(t or "")
            places = [{"start": ends[i - 1] if i else 0, "end": ends[i],
                       "score": float(1 / (1 + np.exp(-m)))}
                      for i, m in sorted(margins.items()) if m >= limit]
            rows.append({"score": value, "sentences": places})
        return pa.array(rows, kind)

    return docs.withColumn(name, score(F.col(text)))

"""Groups of spellings: each frequent word, the words one edit away, and its usual form.

The words make up a trie, kept as a table with one row per node and its next
letters. Every word walks the trie as a row (word, node, rest, edits). All rows
move one level per round, by a join with the nodes they have reached: along the
next letter or, with no edit made yet, along another letter or past a deleted
one. A row that has made one edit and ends on a word has found a neighbour.

An edit lies in a word's first half or in its second. The second half is edited
in the trie of the words, the first half in that of the words read backwards. So
a walk starts in the middle of its word, where few others are left, and each
round needs only the nodes that lie as deep as its rows.

Words over ``LONGEST`` letters, which are hardly ever words, would make as many
rounds and nodes with ever longer names. They meet by hashes of the word with
one letter left out, and each meeting is verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from convspark.llm.text import lower_ascii
from convspark.session import materialize

LETTER = "[A-Za-zÀ-ÿ]"
LONGEST = 64


def count_words(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences over all texts, A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTER}{{{least_length},}}"), F.lit(0))
    # An inner explode would first test whether there are runs, and so search each text twice.
    spelled = docs.select(F.explode_outer(runs).alias("word")).where("word is not null").groupBy("word").count()
    return (spelled.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("count").alias("n"))
            .where(F.col("n") >= least_count))


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word after ``>`` and, backwards, after ``<``, with its number of letters."""
    return words.select("word", F.char_length("word").alias("length"), F.explode(F.array(
        F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("path"))


def _nodes(words: DataFrame) -> DataFrame:
    """``round``, ``node``, the letters ``next`` to it, how many ``words`` pass and whether one ends.

    A walk of a word with m letters reaches depth m / 2 + r in round r, and looks
    for words of m and m - 1 letters.
    """
    depths = F.explode(F.sequence(F.floor(F.col("length") / 2).cast("int"), F.col("length"))).alias("depth")
    passed = _both_ways(words).select("path", "length", depths).select(
        F.expr("substring(path, 1, depth + 1)").alias("node"), F.expr("substring(path, depth + 2, 1)").alias("letter"),
        F.explode(F.array_distinct(F.array(F.col("depth") - F.floor(F.col("length") / 2),
                                           F.col("depth") - F.floor((F.col("length") + 1) / 2)))).alias("round"))
    return passed.where("round >= 0").groupBy("round", "node").agg(
        F.collect_set(F.when(F.col("letter") != "", F.col("letter"))).alias("next"),
        F.count(F.lit(1)).alias("words"), F.max(F.col("letter") == "").alias("ends"))


#: Letters that a row may go along; an empty one stands for the end of a word that it has found.
_LETTERS = """
    concat(if(ends and (edits = 1 and rest = '' or edits = 0 and char_length(rest) = 1), array(''), array()),
           case when rest = '' or edits = 0 and words = 1 then array()
                when edits = 0 then next
                when array_contains(next, left(rest, 1)) then array(left(rest, 1)) else array() end)"""
#: Up to three moves along one letter: as the word has it, instead of the word's, or after a
#: deleted one. A found word has two edits.
_MOVES = """
    array(if(letter = '', struct(node, '' as rest, 2 as edits), null),
          if(letter = left(rest, 1) and letter != '', struct(node || letter as node, substring(rest, 2) as rest, edits), null),
          if(edits = 0 and letter > left(rest, 1), struct(node || letter as node, substring(rest, 2) as rest, 1 as edits), null),
          if(edits = 0 and letter = substring(rest, 2, 1) and letter != '',
             struct(node || letter as node, substring(rest, 3) as rest, 1 as edits), null))"""


def _walk(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of words one edit apart, each in one order at least.

    Of two words with different letters in one place, that with the smaller letter
    finds the other; of two of different length, the longer one.
    """
    nodes = materialize(_nodes(words))
    middle = "if(path like '>%', length div 2, length - length div 2)"
    states = _both_ways(words).select(
        "word", F.expr(f"substring(path, 1, 1 + {middle})").alias("node"),
        F.expr(f"substring(path, 2 + {middle})").alias("rest"), F.lit(0).alias("edits"),
        F.expr(f"{middle} - length div 2").alias("round"))
    later = states.where("round = 1").drop("round")
    states, found, level = states.where("round = 0").drop("round"), [], 0
    while True:
        here = nodes.where(F.col("round") == level).drop("round")
        # Plain projections and generators, which are compiled, as most of the work is here.
        moved = materialize(states.join(here, "node").withColumn("letter", F.explode(F.expr(_LETTERS)))
                            .select("word", F.inline(F.expr(_MOVES))).where("node is not null"))
        found.append(moved.where("edits = 2").select("word", F.col("node").alias("near")))
        states = moved.where("edits < 2")
        if level == 0:
            states = states.unionByName(later)
        elif moved.isEmpty():
            break
        level += 1
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    path = F.expr("substring(near, 2)")
    return pairs.select("word", F.when(F.col("near").startswith(">"), path).otherwise(F.reverse(path)).alias("near"))


def _hashes(words: pa.Array) -> pa.Array:
    """A hash of each word, and of the word without each of its letters in turn."""
    odd = 0xD1342543DE82EF95
    out = []
    for word in words.to_pylist():
        letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
        powers = np.cumprod(np.append(np.uint64(1), np.full(len(letters) - 1, odd, np.uint64)))
        sums = np.append(np.uint64(0), np.cumsum(letters * powers))
        without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(odd, -1, 1 << 64))
        out.append({"whole": int(sums[-1].view(np.int64)), "without": without.view(np.int64)})
    return pa.array(out, pa.struct([("whole", pa.int64()), ("without", pa.list_(pa.int64()))]))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of long words one edit apart, each in one order.

    At most as many words as there are letters differ in the same place, so no
    group of equal hashes grows with the number of words.
    """
    hashes = arrow_udf(_hashes, "struct<whole: bigint, without: array<bigint>>")
    hashed = materialize(words.select("word", hashes("word").alias("hash")).select("word", "hash.*"))
    without = hashed.select("word", F.posexplode("without").alias("place", "hash"))
    other = without.select(F.col("word").alias("near"), "place", "hash")
    replaced = without.join(other, ["place", "hash"]).where("word < near").select("word", "near")
    deleted = without.join(hashed.select(F.col("word").alias("near"), F.col("whole").alias("hash")), "hash")
    return (replaced.unionByName(deleted.select("word", "near")).distinct()
            .where(F.levenshtein("word", "near", 1) == 1))


def neighbours(words: DataFrame, longest: int = LONGEST) -> DataFrame:
    """All pairs ``word``, ``near`` of different ``words`` one edit apart, in both orders.

    An edit inserts, deletes or replaces one code point. ``words`` holds each ``word`` once.
    """
    words = words.select("word")
    pairs = _walk(words.where(F.char_length("word") <= longest))
    long = materialize(words.where(F.char_length("word") >= longest))
    if not long.isEmpty():
        pairs = pairs.unionByName(_long_neighbours(long))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` that forms lead to. Each round doubles the way that is
    followed; a form is twice as frequent as its word, so there are few."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_variants(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3,
                   times: int = 2) -> DataFrame:
    """Each frequent word with its usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are unbroken runs of A-Z, a-z and U+00C0 to U+00FF with A-Z in lower
    case, ``least_length`` code points and ``least_count`` occurrences (``n``) at
    least. ``n_near`` counts the words one edit away. The most frequent of them
    (of equals the first in code-point order) is the word's ``form`` if it
    occurs ``times`` as often at least; ``root`` is the last word that forms lead
    to, or the word itself. Repeated rows count again; null and empty texts
    have no words, and without words the result is empty.
    """
    words = materialize(count_words(docs, text, least_length, least_count))
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    has_form = F.coalesce(-F.col("best.n") >= times * F.col("n"), F.lit(False))
    formed = materialize(words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, -F.col("best.n")).alias("form_n")))
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

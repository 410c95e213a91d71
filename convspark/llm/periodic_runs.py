"""Stretches of a text that repeat one sequence of words three times or more.

A run of period q is found from two places q apart with the same words after
them. Few places need to be looked at, if the words alone decide which:

* For each width 4, 8, 16, ... every sequence of that many words has a hash. A
  place is chosen if its own hash, or the one a width further on, is the least
  of all in between. Equal words thus give equal choices, and every stretch of a
  width holds a chosen place.
* Chosen places are grouped by the words after them, over three and over four
  widths. Neighbours in a group propose their distance as a period, from two to
  four widths. In a run of such a period, a chosen place and its next repetition
  always meet in this way.
* Periods under eight words lie below all widths. Regions with such a period are
  detected on their own, by comparing the text with itself moved on by a few words.

Each proposal is then extended word by word, so hashes only save work and never
decide. The texts of a batch are searched together, kept apart by marks that
occur once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from convspark.llm.text import in_parts

BYTES_AT_ONCE = 2 << 20
#: Periods from here on are found through chosen places, smaller ones directly.
FIRST_PERIOD = 8
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in this order."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(31)))
    both = (both ^ (both >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return both ^ (both >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:len(values) - width + 1], after[width - 1:len(values)])


def _proposals(text: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that each run of ``FIRST_PERIOD`` or more has one inside.

    ``reach`` is the length of the text that each place belongs to.
    """
    width, place = 1, np.arange(len(text))
    names = _join(text.astype(np.uint64), np.uint64(1))
    while True:
        if 2 * width >= FIRST_PERIOD:
            stay = reach[place] >= 6 * width  # a shorter text has no run of this width's periods
            if not stay.all():
                names, place = names[stay], place[stay]
        if len(names) <= 4 * width:
            return
        double = _join(names[:-width], names[width:])
        if 2 * width >= FIRST_PERIOD:
            least = _least(names, width + 1)
            chosen = np.flatnonzero((least == names[:-width]) | (least == names[width:]))
            for low, rest in ((2 * width, names), (3 * width, double)):
                at = chosen[chosen < len(rest) - 2 * width]
                after = _join(double[at], rest[at + 2 * width])
                order = np.argsort(after, kind="stable")
                at, after = at[order], after[order]
                period = np.diff(at)
                hit = (after[1:] == after[:-1]) & (period >= low) & (period < low + width)
                at, period = at[:-1][hit], period[hit]
                # Of proposals that overlap by a period the first leads to the run of all.
                order = np.lexsort((at, period))
                at, period = at[order], period[order]
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(period) != 0) | (np.diff(at) > low + width)
                yield place[at[new]], period[new]
        names, place, width = double, place[:len(double)], 2 * width


def _same(left: np.ndarray, right: np.ndarray) -> int:
    """How many values are equal before the first difference."""
    start, step, most = 0, 64, min(len(left), len(right))
    while start < most:
        stop = min(start + step, most)
        differ = left[start:stop] != right[start:stop]
        if differ.any():
            return start + int(differ.argmax())
        start, step = stop, 4 * step
    return most


def find_in_sequence(text: np.ndarray, reach: np.ndarray | None = None,
                     least: int = 24) -> list[tuple[int, int, int]]:
    """``start``, ``end`` and ``period`` of each run of ``least`` values and three periods at
    least, by start and period. ``text`` holds integers of 64 bits."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(FIRST_PERIOD, len(text))):
        same = np.concatenate([[False], text[period:] == text[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] + period >= max(least, 3 * period)].tolist():
            found.setdefault((start, end + period), period)  # its multiples are periods too
    reach = np.full(len(text), len(text)) if reach is None else reach
    for places, periods in _proposals(text, reach):
        for at, period in zip(places.tolist(), periods.tolist()):
            start = at - _same(text[:at][::-1], text[:at + period][::-1])
            end = at + period + _same(text[at:], text[at + period:])
            if end - start >= max(least, 3 * period):
                found[start, end] = min(period, found.get((start, end), period))
    return sorted(((start, end, period) for (start, end), period in found.items()),
                  key=lambda run: (run[0], run[2]))


def _read(texts: pa.Array, least: int) -> pa.StructArray:
    """``runs`` and ``collapsed`` of each text of one part of a batch."""
    words = [text.split() if text else [] for text in texts.cast(pa.binary()).to_pylist()]
    every = [word for own in words for word in own]
    number = {word: i for i, word in enumerate(dict.fromkeys(every))}
    sizes = np.array([len(own) for own in words], np.int64)
    ids = np.fromiter(map(number.__getitem__, every), np.int64, len(every))
    ids = np.insert(ids, np.cumsum(sizes), -1 - np.arange(len(words)))  # a mark after each text
    starts = np.cumsum(sizes + 1) - sizes - 1
    runs = np.array(find_in_sequence(ids, np.repeat(sizes, sizes + 1), least), np.int64).reshape(-1, 3)
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    first = runs[:, 0] - starts[owner]
    collapsed = []
    ends = np.searchsorted(owner, np.arange(len(words) + 1))
    for i, own in enumerate(words):
        if ends[i] < ends[i + 1]:
            kept = np.ones(len(own), bool)
            for k in range(ends[i], ends[i + 1]):
                kept[first[k] + runs[k, 2]:runs[k, 1] - starts[i]] = False
            own = compress(own, kept)
        collapsed.append(b" ".join(own))
    parts = pa.StructArray.from_arrays(
        [pa.array(first), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(ends.astype(np.int32), parts), pa.array(collapsed, pa.binary()).view(pa.string())],
        ["runs", "collapsed"])


def find_runs(docs: DataFrame, text: str = "text", least: int = 24, name: str = "repeats") -> DataFrame:
    """Adds ``name``, a struct of ``runs`` and ``collapsed``, to every row.

    Words are what white space (space and 0x09 to 0x0D) parts, numbered from 0.
    A run is a stretch of ``least`` words and three periods at least that keeps
    its smallest ``period`` and can't be extended; runs are sorted by ``start``
    and ``period`` and may overlap. ``collapsed`` holds the words, joined by one
    space, without those that lie in a run after its first period.

    A null or empty text, or one of white space only, has no runs and collapses
    to an empty text. Repeated rows each get their own result; a column ``name``
    is replaced. A text is searched whole, whatever its length, in one task.
    """

    @arrow_udf(f"runs array<{RUN}>, collapsed string")
    def read(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in in_parts(texts, BYTES_AT_ONCE):
            yield _read(part, least)

    # So marked, the search is planned once however often its result is used.
    return docs.withColumn(name, read.asNondeterministic()(F.col(text)))


def strongest(runs: Column) -> Column:
    """The run with the most repetitions (length by period, exactly), the first of equals; null if none."""
    return F.reduce(runs, F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def describe_runs(found: DataFrame, key: str = "doc_id", name: str = "repeats") -> DataFrame:
    """One narrow row per document: the number of runs, the strongest one, and digests
    of all runs and of the collapsed text, by which two results can be compared."""
    lines = F.transform(f"{name}.runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = F.col("_best")
    return found.withColumn("_best", strongest(F.col(f"{name}.runs"))).select(
        key, F.size(f"{name}.runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col(f"{name}.collapsed"), 256).alias("collapsed_sha256"))

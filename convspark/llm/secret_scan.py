"""Finding credentials with a trigram index and regular expressions.

Each rule's regular expression is turned into a Boolean query over the trigrams
that any match must hold. Every block of texts (a slice of an Arrow batch) gets
an inverted index of those trigrams, built from its bytes with NumPy. A rule's
query intersects and unites the postings, and only the texts that remain are
searched with the expression itself. A rule without mandatory trigrams searches
every text. Blocks are independent, so nothing is shuffled and no common
trigram gathers the postings of the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from convspark.llm.text import slices, utf8_buffer

BLOCK_BYTES = 4 << 20
#: The most strings that a part of an expression is expanded into.
_MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched from left to right without overlaps; a match whose
    ``group`` is shorter than ``least`` characters is dropped afterwards."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", least=6, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
# Published formats of access tokens and keys.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    # Only at the start of a token: else one of many "eyJ" would be searched from each of them.
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _strings(item) -> set[str] | None:
    """All strings that a part of an expression matches, or None if they are many."""
    kind, arg = item
    if kind is op.LITERAL:
        return {chr(arg).lower()}
    if kind is op.AT:
        return {""}
    if kind is op.IN:
        chars = set()
        for what, value in arg:
            if what is op.LITERAL:
                chars.add(chr(value).lower())
            elif what is op.RANGE and value[1] - value[0] < 8:
                chars |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
            else:
                return None
        return chars
    if kind is op.SUBPATTERN:
        return _joined(arg[-1])
    if kind is op.BRANCH:
        parts = [_joined(branch) for branch in arg[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and arg[1] <= 3:
        inner = _joined(arg[2])
        return None if inner is None else {
            s for n in range(arg[0], arg[1] + 1) for s in _product([inner] * n) or ()} or None
    return None


def _product(sets: Sequence[set[str]]) -> set[str] | None:
    out = {""}
    for s in sets:
        out = {a + b for a in out for b in s}
        if len(out) > _MOST_STRINGS:
            return None
    return out


def _joined(items) -> set[str] | None:
    sets = [_strings(item) for item in items]
    return None if None in sets else _product(sets)


def trigram_query(pattern: str) -> list[list[tuple[bytes, ...]]]:
    """What every match must hold: all clauses, of each clause one alternative,
    of that alternative all trigrams. Letters are in lower case. An empty query
    holds for every text."""
    clauses, run = [], {""}

    def close():
        folded = [s.encode() for s in run]
        if min(map(len, folded)) >= 3:
            clauses.append([tuple({s[i:i + 3] for i in range(len(s) - 2)}) for s in folded])

    for item in parser.parse(pattern):
        own = _strings(item)
        longer = _product([run, own]) if own is not None else None
        if longer is None:
            close()
            run = own if own is not None else {""}
        else:
            run = longer
    close()
    return clauses


@lru_cache(maxsize=4)
def _plan(rules: tuple[Rule, ...]):
    """Of each rule its expression and query; a table of the trigrams in use."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    known = sorted({t for query in queries for clause in query for way in clause for t in way})
    number = {t: i for i, t in enumerate(known)}
    used = np.zeros(1 << 24, np.int16)
    for t, i in number.items():
        used[int.from_bytes(t, "big")] = i + 1
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    return [(r, r.compiled(), q) for r, q in zip(rules, queries)], number, used, fold


def postings(data: np.ndarray, offsets: np.ndarray, used: np.ndarray,
             fold: np.ndarray, count: int) -> np.ndarray:
    """The inverted index of a block: for each trigram in use, which texts hold it."""
    holds = np.zeros((count, len(offsets) - 1), bool)
    if len(data) < 3 or not count:
        return holds
    low = fold[data]
    name = used[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
    at = np.flatnonzero(name)
    row = np.searchsorted(offsets, at, "right") - 1
    inside = at + 3 <= offsets[row + 1]
    holds[name[at[inside]] - 1, row[inside]] = True
    return holds


def candidates(query, holds: np.ndarray, number: dict[bytes, int]) -> np.ndarray:
    """The texts of a block that a query leaves, in order."""
    left = np.ones(holds.shape[1], bool)
    for clause in query:
        either = np.zeros_like(left)
        for way in clause:
            either |= holds[[number[t] for t in way]].all(axis=0)
        left &= either
    return np.flatnonzero(left)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES,
                 text: str = "text", name: str = "secrets") -> DataFrame:
    """Adds ``name``: an array of (kind, start, end), by start and then in the order of
    the rules. Positions count code points; ``end`` is exclusive. A null or
    empty text has an empty array; a column of that name is replaced. Rows are
    never dropped or merged.
    """
    rules = tuple(rules)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        plan, number, used, fold = _plan(rules)
        data, offsets = utf8_buffer(texts)
        found: list[list] = [[] for _ in range(len(texts))]
        for a, b in slices(offsets, BLOCK_BYTES):
            own = offsets[a:b + 1] - offsets[a]
            holds = postings(data[offsets[a]:offsets[b]], own, used, fold, len(number))
            block = texts.slice(a, b - a).to_pylist()
            for order, (rule, expression, query) in enumerate(plan):
                for i in candidates(query, holds, number):
                    for m in expression.finditer(block[i] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[a + i].append((m.start(), order, m.end()))
        return pa.array([[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(x)]
                         for x in found], pa.list_(span))

    return docs.withColumn(name, scan(F.col(text)))

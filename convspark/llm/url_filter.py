"""URL filtering by host and path rules and a weighted vocabulary.

A url is first held against rules (``org/``, ``example.org/es/``); the longest
rule that fits decides. Other urls are scanned once with an Aho-Corasick
automaton of strict and soft terms. A term counts only where no letter or digit
touches it, so ``essex`` holds no ``sex``. One strict term rejects a url, and so
do ``soft_limit`` different soft ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from convspark.llm.text import lower_ascii

STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "sexcam", "nsfw", "warez", "keygen")
SOFT_TERMS = ("adult", "sex", "nude", "erotic", "escort", "casino", "poker", "betting", "slots",
              "viagra", "cialis", "payday", "torrent", "crack", "replica")

# (?s): a url may hold line breaks. Groups: host, path.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    found = ahocorasick.Automaton()
    for kind, terms in (("soft", soft), ("strict", strict)):
        for term in terms:
            found.add_word(term, (kind, term))
    found.make_automaton()
    return found


def _word_char(c: str) -> bool:
    return c.isascii() and c.isalnum()


def count_terms(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many different strict and soft terms stand alone in a lower-case url."""
    if not strict and not soft:
        return 0, 0
    seen = set()
    for last, (kind, term) in _automaton(strict, soft).iter(url):
        first = last - len(term) + 1
        if (first == 0 or not _word_char(url[first - 1])) and \
                (last + 1 == len(url) or not _word_char(url[last + 1])):
            seen.add((kind, term))
    n_strict = sum(kind == "strict" for kind, _ in seen)
    return n_strict, len(seen) - n_strict


def longest_rule(host: str, path: str, rules: Mapping[str, Sequence[str]]) -> str | None:
    """The longest ``host/path`` rule that fits; ``rules`` lists paths by host."""
    best, name = None, host
    while name:
        for start in rules.get(name, ()):
            if path.startswith(start) and len(name + start) > len(best or ""):
                best = name + start
        name = name.partition(".")[2]
    return best


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url: str = "url",
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_limit: int = 2) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``strict_terms``, ``soft_terms`` and ``verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; rules and terms are
    configuration and travel with the tasks. Columns of these names are
    replaced. A null url, or one without ``://``, has an empty host and path,
    meets no rule and is judged by its terms alone (a null url has none and is
    allowed). Rows are never dropped or merged, so repeated ones stay.
    """
    by_host: dict[str, list[str]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append(slash + path)
    verdicts, strict, soft = dict(rules), tuple(strict), tuple(soft)
    kind = pa.struct([("rule", pa.string()), ("strict_terms", pa.int32()),
                      ("soft_terms", pa.int32()), ("verdict", pa.string())])

    @arrow_udf("rule string, strict_terms int, soft_terms int, verdict string")
    def judge(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = []
        for text, host, path in zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist()):
            rule = longest_rule(host, path, by_host)
            n_strict, n_soft = count_terms(text, strict, soft)
            verdict = verdicts[rule] if rule else \
                "block" if n_strict or n_soft >= soft_limit else "allow"
            rows.append((rule, n_strict, n_soft, verdict))
        return pa.array([dict(zip(kind.names, r)) for r in rows], kind)

    text = F.coalesce(F.col(url), F.lit(""))
    split = pages.withColumns({"host": lower_ascii(F.regexp_extract(text, _PARTS, 1)),
                               "path": F.regexp_extract(text, _PARTS, 2)})
    judged = split.withColumn("_judged", judge(lower_ascii(text), F.col("host"), F.col("path")))
    return judged.withColumns({c: F.col("_judged")[c] for c in kind.names}).drop("_judged")

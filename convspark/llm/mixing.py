"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate, its target amount over its own amount.
How often a document is repeated is a Poisson number with that mean, found by
inverting the distribution at a number in (0, 1) that a seeded hash derives
from the document. The draw needs no state, so it is the same on every run and
on every retry of a task, and a source of any size is drawn in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convspark.llm.text import broadcast_if_small
from convspark.session import materialize

#: Sources whose rates are sent to every task, at most.
MOST_SOURCES = 10_000


def uniform(seed: int, *cols: Column | str) -> Column:
    """A number in (0, 1) that depends only on the seed and the values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... as an array.

    It is summed from logarithms, so large means do not underflow, and ends
    where what is left is below the resolution of ``uniform``.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 25).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"),
                     F.array(F.exp(-mean)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(mean) - F.log(k.cast("double"))
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"),
                        F.concat(acc["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])
    return F.when(mean > 0, steps).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None, total: float,
                     source: str = "source", size: Column | None = None,
                     smoothing: float = 0.7) -> DataFrame:
    """One row per source: ``source``, ``amount``, ``rate``.

    ``weights`` gives each source's share of the result; sources it does not
    name get none. Without weights the shares follow ``amount ** smoothing``,
    which lifts small sources. ``total`` is the size of the result as a multiple
    of the input.
    """
    amounts = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.lit(1) if size is None else size).cast("double").alias("amount"))
    if weights is None:
        weight = F.pow("amount", F.lit(smoothing))
    else:
        pairs = [F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        known = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.element_at(known, F.coalesce("source", F.lit(""))), F.lit(0.0))
    weighed = amounts.withColumn("_weight", F.when(F.col("amount") > 0, weight).otherwise(0.0))
    sums = weighed.agg(F.sum("_weight"), F.sum("amount")).first()
    scale = total * sums[1] / sums[0] if sums[0] else 0.0
    rate = F.when(F.col("amount") > 0, F.col("_weight") * scale / F.col("amount")).otherwise(0.0)
    return weighed.select("source", "amount", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, total: float = 1.0,
                seed: int = 0, key: str = "doc_id", source: str = "source", text: str = "text",
                size: Column | None = None, smoothing: float = 0.7,
                copy: str = "copy_number") -> DataFrame:
    """The mixed documents in random order, each with its ``copy`` number from 1.

    ``size`` (default: each document counts 1) is what the weights measure. A
    null source is a source of its own; in ``weights`` it has the name ``""``.
    Draws use the id and the text, so equal texts with different ids, or with a
    null id, are drawn apart; rows alike in both are repeated equally often. An
    empty table gives an empty result. A column ``copy`` is replaced.
    """
    rates = repetition_rates(docs, weights, total, source, size, smoothing)
    steps = rates.select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps"))
    # One row per source: with few of them, texts are not shuffled by source first.
    steps = broadcast_if_small(materialize(steps), MOST_SOURCES)
    drawn = (docs.withColumn("_draw", uniform(seed, key, text))
             .join(steps, F.col(source).eqNullSafe(F.col("_source")))
             .withColumn("_count", F.size(F.filter("_steps", lambda s: s < F.col("_draw")))))
    copies = (drawn.where(F.col("_count") > 0)
              .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("_count"))))
              .withColumn("_place", F.xxhash64(F.lit(seed + 1), F.col("_draw"), F.col(copy)))
              .drop("_source", "_steps", "_draw", "_count"))
    # Rows go to a partition, and to a place in it, by hash: a global shuffle in one exchange.
    return copies.repartition("_place").sortWithinPartitions("_place").drop("_place")

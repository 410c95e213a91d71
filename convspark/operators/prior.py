"""Empirical-Bayes Beta priors for conversion counts.

For a cohort of keys with clicks I and purchases C, the prior (alpha, beta) is
the fixed point of Minka's iteration (Estimating a Dirichlet distribution, 2000):

    D  = sum[psi(I + a + b) - psi(a + b)]
    a' = a * sum[psi(C + a) - psi(a)] / D
    b' = b * sum[psi(I - C + b) - psi(b)] / D

Each sum depends on a single integer per key, so a cohort is summarised by
three weighted histograms (of C, of I - C and of I) before any Python runs. A
cohort of N clicks has at most about sqrt(2N) distinct values per histogram,
however many keys it holds, so the per-cohort work in ``applyInPandas`` stays
small at any scale. The histograms themselves are built by Spark aggregations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_STEPS = 100
DEFAULT_EPS = 1e-5

# Histogram kinds: value C, value I - C, value I.
KIND_C, KIND_F, KIND_N = "c", "f", "n"

PRIOR_FIELDS = "keys long, alpha double, beta double, iterations int, converged boolean"


def digamma(x: np.ndarray) -> np.ndarray:
    """psi(x) for positive x, vectorised without branches.

    psi(x) = psi(x + 6) - sum_{k<6} 1 / (x + k), and psi at x + 6 >= 6 comes
    from the asymptotic series, accurate to about 1e-15 there.
    """
    x = np.asarray(x, dtype=np.float64)
    shift = 1.0 / x + 1.0 / (x + 1) + 1.0 / (x + 2) + 1.0 / (x + 3) + 1.0 / (x + 4) + 1.0 / (x + 5)
    y = x + 6.0
    inv2 = 1.0 / (y * y)
    series = inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (
        1.0 / 240 - inv2 * (1.0 / 132 - inv2 * (691.0 / 32760 - inv2 / 12.0))))))
    return np.log(y) - 0.5 / y - series - shift


def fixed_point(c_vals, c_w, f_vals, f_w, n_vals, n_w, steps: int = DEFAULT_STEPS,
                eps: float = DEFAULT_EPS, alpha: float = 1.0, beta: float = 1.0):
    """Runs the iteration on weighted histograms.

    Returns (alpha, beta, iterations, converged). A step whose changes are both
    below ``eps`` is discarded and ends the fit as converged; a step that would
    make either parameter zero, negative or non-finite is not taken and ends it
    as not converged.
    """
    c_vals, c_w = np.asarray(c_vals, float), np.asarray(c_w, float)
    f_vals, f_w = np.asarray(f_vals, float), np.asarray(f_w, float)
    n_vals, n_w = np.asarray(n_vals, float), np.asarray(n_w, float)
    taken = 0
    n_total, c_total, f_total = n_w.sum(), c_w.sum(), f_w.sum()
    for _ in range(steps):
        base = digamma(np.array([alpha + beta, alpha, beta]))
        den = float(np.dot(n_w, digamma(n_vals + alpha + beta))) - n_total * base[0]
        num_a = float(np.dot(c_w, digamma(c_vals + alpha))) - c_total * base[1]
        num_b = float(np.dot(f_w, digamma(f_vals + beta))) - f_total * base[2]
        with np.errstate(divide="ignore", invalid="ignore"):
            new_a = alpha * num_a / den if den != 0 else float("nan")
            new_b = beta * num_b / den if den != 0 else float("nan")
        if abs(new_a - alpha) < eps and abs(new_b - beta) < eps:
            return alpha, beta, taken, True
        if not (np.isfinite(new_a) and np.isfinite(new_b)) or new_a <= 0 or new_b <= 0:
            return alpha, beta, taken, False
        alpha, beta = new_a, new_b
        taken += 1
    return alpha, beta, taken, False


def count_histograms(counts: DataFrame, group_cols: list[str], n: str = "n", c: str = "c",
                     weight: Column | None = None) -> DataFrame:
    """Weighted histograms of C, I - C and I per group, from rows of (I, C).

    Rows with I = 0 are not part of a cohort. Zero values add nothing to a sum
    and are dropped, except that the I histogram keeps the key count.
    """
    w = weight if weight is not None else F.lit(1).cast("bigint")
    kinds = F.array(
        F.struct(F.lit(KIND_C).alias("kind"), F.col(c).cast("bigint").alias("value")),
        F.struct(F.lit(KIND_F).alias("kind"), (F.col(n) - F.col(c)).cast("bigint").alias("value")),
        F.struct(F.lit(KIND_N).alias("kind"), F.col(n).cast("bigint").alias("value")),
    )
    return (counts.where(F.col(n) > 0)
            .select(*group_cols, w.alias("weight"), F.inline(kinds))
            .where((F.col("value") > 0) | (F.col("kind") == KIND_N))
            .groupBy(*group_cols, "kind", "value")
            .agg(F.sum("weight").cast("bigint").alias("weight")))


def fit_histograms(hist: DataFrame, group_cols: list[str], steps: int = DEFAULT_STEPS,
                   eps: float = DEFAULT_EPS) -> DataFrame:
    """One prior per group from ``count_histograms`` output.

    Runs on executors with ``applyInPandas``; each group holds only its
    histogram rows.
    """
    schema_fields = [f"{f.name} {f.dataType.simpleString()}" for f in hist.schema.fields
                     if f.name in group_cols]
    out_schema = ", ".join(schema_fields + [PRIOR_FIELDS])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        # A fixed summation order makes the result independent of partitioning.
        pdf = pdf.sort_values(["kind", "value"], kind="stable")
        parts = {k: pdf[pdf["kind"] == k] for k in (KIND_C, KIND_F, KIND_N)}
        keys = int(parts[KIND_N]["weight"].sum())
        a, b, it, conv = fixed_point(
            parts[KIND_C]["value"].to_numpy(), parts[KIND_C]["weight"].to_numpy(),
            parts[KIND_F]["value"].to_numpy(), parts[KIND_F]["weight"].to_numpy(),
            parts[KIND_N]["value"].to_numpy(), parts[KIND_N]["weight"].to_numpy(),
            steps=steps, eps=eps)
        row = {g: pdf[g].iloc[0] for g in group_cols}
        row.update(keys=keys, alpha=a, beta=b, iterations=it, converged=conv)
        return pd.DataFrame([row])

    return hist.groupBy(*group_cols).applyInPandas(fit, out_schema)


def fit_priors(counts: DataFrame, group_cols: list[str], n: str = "n", c: str = "c",
               steps: int = DEFAULT_STEPS, eps: float = DEFAULT_EPS) -> DataFrame:
    """Prior per group of a count table (one row per key with I and C)."""
    return fit_histograms(count_histograms(counts, group_cols, n, c), group_cols, steps, eps)


def smoothed_rate(n: Column, c: Column, alpha: Column, beta: Column) -> Column:
    """(C + alpha) / (I + alpha + beta)."""
    return (c + alpha) / (n + alpha + beta)

"""The Beta prior fit: hand-worked fixtures, digamma accuracy, and the Spark
job against an exact per-key computation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from convspark.operators.prior import digamma, fit_priors, fixed_point
from convspark.plans.history import fit_beta_prior
from tests.compare import data_dir, duck


def hist(pairs):
    def h(vals):
        c = Counter(v for v in vals if v > 0)
        return list(c.keys()), list(c.values())
    cv, cw = h([c for n, c in pairs])
    fv, fw = h([n - c for n, c in pairs])
    nv, nw = h([n for n, c in pairs])
    return cv, cw, fv, fw, nv, nw


def exact_fit(pairs, steps=100, eps=1e-5):
    """The iteration with psi(x + n) - psi(x) as a sum of 1 / (x + j)."""
    def d(x, n):
        return sum(1.0 / (x + j) for j in range(int(n)))
    a = b = 1.0
    it = 0
    for _ in range(steps):
        den = sum(d(a + b, n) for n, c in pairs)
        x = a * sum(d(a, c) for n, c in pairs) / den
        y = b * sum(d(b, n - c) for n, c in pairs) / den
        if abs(x - a) < eps and abs(y - b) < eps:
            return a, b, it, True
        if not (x > 0 and y > 0 and math.isfinite(x) and math.isfinite(y)):
            return a, b, it, False
        a, b, it = x, y, it + 1
    return a, b, it, False


FIVE = [(10, 0), (10, 1), (10, 5), (20, 2), (5, 4)]


@pytest.mark.parametrize("steps,kept,alpha,beta", [
    (1, 1, 0.676186404, 1.234504121),
    (100, 100, 0.695673337, 1.786041155),
    (1000, 143, 0.696185046, 1.787812316),
])
def test_fixed_point_fixture(steps, kept, alpha, beta):
    a, b, it, _ = fixed_point(*hist(FIVE), steps=steps)
    assert it == kept
    assert a == pytest.approx(alpha, abs=1e-9) and b == pytest.approx(beta, abs=1e-9)


def test_single_step_then_converged():
    a, b, it, conv = fixed_point(*hist([(1, 1), (1, 0), (1, 0), (1, 0)]))
    assert (it, conv) == (1, True)
    assert a == pytest.approx(0.5) and b == pytest.approx(1.5)


def test_no_purchases_takes_no_step():
    a, b, it, conv = fixed_point(*hist([(5, 0), (3, 0)]))
    assert (a, b, it, conv) == (1.0, 1.0, 0, False)


def test_digamma_differences_match_sums():
    xs = np.array([0.01, 0.3, 1.0, 2.5, 7.0, 40.0])
    for n in (1, 5, 37):
        exact = np.array([sum(1.0 / (x + j) for j in range(n)) for x in xs])
        assert np.allclose(digamma(xs + n) - digamma(xs), exact, rtol=1e-12, atol=1e-12)


def test_fit_beta_prior_matches_exact_fit(spark):
    path = data_dir("sf0.01")
    got = {r["cohort"]: r for r in fit_beta_prior(spark, path).collect()}
    _, rows = duck(path, "SELECT cohort, n, c FROM rate_counts")
    cohorts = {}
    for cohort, n, c in rows:
        if n > 0:
            cohorts.setdefault(cohort, []).append((n, c))
    assert set(got) == set(cohorts)
    for cohort, pairs in cohorts.items():
        a, b, it, conv = exact_fit(pairs)
        r = got[cohort]
        assert r["iterations"] == it and r["converged"] == conv
        assert r["alpha"] == pytest.approx(a, rel=1e-9) and r["beta"] == pytest.approx(b, rel=1e-9)


def test_fit_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([("x", n, c) for n, c in FIVE * 3] + [("y", 4, 1), ("y", 0, 0)],
                               "cohort string, n long, c long")
    one = fit_priors(df.coalesce(1), ["cohort"]).orderBy("cohort").collect()
    many = fit_priors(df.repartition(7, F.rand(3)), ["cohort"]).orderBy("cohort").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many]

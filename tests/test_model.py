"""The seasonal AR(1) fit recovers known parameters and agrees with an independent Gibbs sampler."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gurney.operators import posterior, seasonal_ar1

TRUE = {  # made-up parameters for three made-up series
    "A": (5.0, 1.0, -0.5, 4.0),
    "B": (2.0, -0.3, 0.8, 9.0),
    "C": (8.0, 0.5, 0.2, 1.0),
}
PHI = 0.5
WEEKS = 150


def _simulate(seed=3):
    rng = np.random.default_rng(seed)
    rows = {}
    for name, (a, b, g, tau) in TRUE.items():
        t = np.arange(1, WEEKS + 1)
        mu = a + b * np.cos(2 * np.pi * t / 52) + g * np.sin(2 * np.pi * t / 52)
        y = np.empty(WEEKS)
        y[0] = mu[0] + rng.normal(scale=1 / math.sqrt(tau))
        for k in range(1, WEEKS):
            y[k] = mu[k] + PHI * (y[k - 1] - mu[k - 1]) + rng.normal(scale=1 / math.sqrt(tau))
        rows[name] = y
    return rows


def _gibbs(data, iters=6000, burn=1000, seed=11):
    """Independent statement of the posterior: Gibbs over coefficients, tau and phi (phi on a fine grid)."""
    rng = np.random.default_rng(seed)
    names = sorted(data)
    t = np.arange(1, WEEKS + 1)
    X = np.column_stack([np.ones(WEEKS), np.cos(2 * np.pi * t / 52), np.sin(2 * np.pi * t / 52)])
    phi, tau = 0.0, {n: 1.0 for n in names}
    coef = {n: np.zeros(3) for n in names}
    grid = np.linspace(-0.999, 0.999, 4000)
    keep = {f"{p}_{n}": [] for n in names for p in ("alpha", "beta", "gamma", "tau")}
    keep["phi"] = []
    for it in range(iters):
        for n in names:
            y = data[n]
            Xt = np.vstack([X[:1], X[1:] - phi * X[:-1]])
            yt = np.concatenate([y[:1], y[1:] - phi * y[:-1]])
            P = tau[n] * Xt.T @ Xt + 0.001 * np.eye(3)
            m = np.linalg.solve(P, tau[n] * Xt.T @ yt)
            coef[n] = m + np.linalg.cholesky(np.linalg.inv(P)) @ rng.standard_normal(3)
            sse = np.sum((yt - Xt @ coef[n]) ** 2)
            tau[n] = rng.gamma(0.001 + WEEKS / 2, 1 / (0.001 + sse / 2))
        ll = np.zeros_like(grid)
        for n in names:
            r = data[n] - X @ coef[n]
            e = r[1:, None] - grid[None, :] * r[:-1, None]
            ll += -0.5 * tau[n] * (np.sum(e ** 2, axis=0))
        w = np.exp(ll - ll.max())
        phi = rng.choice(grid, p=w / w.sum())
        if it >= burn:
            for n in names:
                for k, p in enumerate(("alpha", "beta", "gamma")):
                    keep[f"{p}_{n}"].append(coef[n][k])
                keep[f"tau_{n}"].append(tau[n])
            keep["phi"].append(phi)
    return {k: np.array(v) for k, v in keep.items()}


@pytest.fixture(scope="module")
def fitted(spark):
    data = _simulate()
    rows = [(n, int(t + 1), float(v)) for n, ys in data.items() for t, v in enumerate(ys)]
    panel = spark.createDataFrame(rows, "series string, t int, value double")
    index = spark.createDataFrame([(n, i + 1) for i, n in enumerate(sorted(data))], "series string, idx int")
    draws = seasonal_ar1.fit_panel(panel, index, chains=2, per_chain=4000, seed=5)
    summ = {r.node: r for r in posterior.summarize(draws, by=("node",)).collect()}
    return data, summ


def test_recovers_known_parameters(fitted):
    _, summ = fitted
    assert summ["phi"].q025 < PHI < summ["phi"].q975
    for i, name in enumerate(sorted(TRUE), start=1):
        a, b, g, tau = TRUE[name]
        for node, true in ((f"alpha[{i}]", a), (f"beta[{i}]", b), (f"gamma[{i}]", g), (f"tau[{i}]", tau)):
            assert summ[node].q025 - 0.05 * abs(true) < true < summ[node].q975 + 0.05 * abs(true), node


def test_agrees_with_gibbs_sampler(fitted):
    data, summ = fitted
    ref = _gibbs(data)
    checks = {"phi": ref["phi"]}
    for i, name in enumerate(sorted(TRUE), start=1):
        for p in ("alpha", "beta", "gamma", "tau"):
            checks[f"{p}[{i}]"] = ref[f"{p}_{name}"]
    for node, vals in checks.items():
        for stat, want in (("mean", vals.mean()), ("q025", np.quantile(vals, 0.025)), ("q975", np.quantile(vals, 0.975))):
            got = getattr(summ[node], stat)
            assert abs(got - want) <= max(0.05 * abs(want), 0.03), (node, stat, got, want)


def test_draw_table_layout(fitted, spark):
    _, summ = fitted
    assert {n.split("[")[0] for n in summ} == {"alpha", "beta", "gamma", "tau", "phi"}
    assert all(r.n == 8000 for r in summ.values())


def test_gap_regions_match_sql(spark, mid_dir):
    from gurney.plans import model as model_jobs
    from tests.oracle import assert_same, duck

    assert_same(model_jobs.regions_left_out(spark, mid_dir), duck(mid_dir), model_jobs.MODEL_GAP_REGIONS_SQL)


def test_without_complete_series_phi_keeps_its_prior(spark):
    panel = spark.createDataFrame([], "series string, t int, value double")
    index = spark.createDataFrame([], "series string, idx int")
    draws = seasonal_ar1.fit_panel(panel, index, chains=2, per_chain=2000, seed=1)
    summ = {r.node: r for r in posterior.summarize(draws, by=("node",)).collect()}
    assert set(summ) == {"phi"}
    assert abs(summ["phi"].mean) < 0.05 and summ["phi"].q025 < -0.9 and summ["phi"].q975 > 0.9

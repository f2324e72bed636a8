"""Posterior summaries, convergence, bands and residual diagnostics."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gurney.operators import diagnostics, posterior as post_ops
from gurney.plans import posterior
from tests.oracle import assert_same, duck

CASES = [
    (posterior.posterior_summary, posterior.POSTERIOR_SUMMARY_SQL),
    (posterior.gelman_rubin, posterior.GELMAN_RUBIN_SQL),
    (posterior.parameter_tables, posterior.PARAMETER_TABLES_SQL),
    (posterior.baseline_ranking, posterior.BASELINE_RANKING_SQL),
    (posterior.seasonal_mean_curve, posterior.SEASONAL_MEAN_CURVE_SQL),
    (posterior.ar1_residual_diagnostics, posterior.AR1_RESIDUAL_DIAGNOSTICS_SQL),
    (posterior.first_year_residuals, posterior.FIRST_YEAR_RESIDUALS_SQL),
    (posterior.credible_bands, posterior.CREDIBLE_BANDS_SQL),
    (posterior.observed_vs_bands, posterior.OBSERVED_VS_BANDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql, digits=8)


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    got = {(r.run_id, r.node): r for r in posterior.approx_posterior_quantiles(spark, mid_dir).collect()}
    rows = duck(mid_dir).sql("SELECT run_id, node, list(value ORDER BY value) FROM sampler_draws GROUP BY ALL").fetchall()
    assert len(rows) == len(got)
    for run_id, node, vals in rows:
        n = len(vals)
        r = got[(run_id, node)]
        assert abs(r.mean - sum(vals) / n) < 1e-9 * max(1, abs(r.mean))
        for p, q in ((0.025, r.q025), (0.5, r.q50), (0.975, r.q975)):
            lo = max(1, min(n, math.floor((p - 0.001) * n)))
            hi = max(1, min(n, math.ceil((p + 0.001) * n)))
            assert vals[lo - 1] <= q <= vals[hi - 1]


def _ar_spectrum_brute(x):
    """Independent statement: Yule-Walker by solving the Toeplitz system for every order."""
    n = len(x)
    d = np.asarray(x) - np.mean(x)
    gamma = np.array([np.dot(d[k:], d[: n - k]) / n for k in range(n)])
    best = None
    for p in range(0, min(n - 1, int(math.floor(10 * math.log10(n)))) + 1):
        if p == 0:
            a, v = np.zeros(0), gamma[0]
        else:
            R = np.array([[gamma[abs(i - j)] for j in range(p)] for i in range(p)])
            a = np.linalg.solve(R, gamma[1 : p + 1])
            v = gamma[0] - np.dot(a, gamma[1 : p + 1])
        aic = n * math.log(v) + 2 * p
        if best is None or aic < best[0]:
            best = (aic, p, a, v)
    _, p, a, v = best
    return v * n / (n - p - 1) / (1 - a.sum()) ** 2


def test_mc_standard_error_matches_brute_force(spark, small_dir):
    got = {(r.run_id, r.node): r for r in posterior.mc_standard_error(spark, small_dir).collect()}
    rows = duck(small_dir).sql(
        "SELECT run_id, node, chain, list(value ORDER BY iteration) FROM sampler_draws GROUP BY ALL ORDER BY ALL"
    ).fetchall()
    per_node = {}
    for run_id, node, chain, vals in rows:
        per_node.setdefault((run_id, node), []).append(vals)
    for key, chains in per_node.items():
        s = [_ar_spectrum_brute(c) for c in chains if len(c) >= 3]
        want = math.sqrt(np.mean(s) / sum(len(c) for c in chains))
        assert got[key].n_chains == len(s)
        assert abs(got[key].ts_se - want) <= 1e-7 * want


def test_qq_pairs_against_stdlib_normal(spark, small_dir):
    res = posterior.ar1_residual_diagnostics(spark, small_dir)
    got = posterior.residual_qq(spark, small_dir).collect()
    by_region = {}
    for r in res.where(F.col("std_residual").isNotNull()).collect():
        by_region.setdefault(r.region, []).append(r.std_residual)
    assert len(got) == sum(len(v) for v in by_region.values())
    for r in got:
        vals = sorted(by_region[r.region])
        n = len(vals)
        assert r.sample == pytest.approx(vals[r.i - 1])
        assert r.theoretical == pytest.approx(statistics.NormalDist().inv_cdf(r.i / (n + 1)), abs=1e-8)


def _lowess_brute(x, y, frac=2 / 3, it=3):
    n = len(x)
    r = math.ceil(frac * n)
    rob = [1.0] * n
    fit = [0.0] * n
    for step in range(it + 1):
        for i in range(n):
            d = sorted(abs(x[j] - x[i]) for j in range(n))
            h = d[r - 1]
            w = []
            for j in range(n):
                u = abs(x[j] - x[i]) / h if h > 0 else (0.0 if x[j] == x[i] else 2.0)
                w.append(((1 - u ** 3) ** 3 if u < 1 else 0.0) * rob[j])
            sw = sum(w)
            mx = sum(wj * xj for wj, xj in zip(w, x)) / sw
            my = sum(wj * yj for wj, yj in zip(w, y)) / sw
            sxx = sum(wj * (xj - mx) ** 2 for wj, xj in zip(w, x))
            sxy = sum(wj * (xj - mx) * (yj - my) for wj, xj, yj in zip(w, x, y))
            fit[i] = my + (sxy / sxx if sxx > 0 else 0.0) * (x[i] - mx)
        if step == it:
            break
        e = [yj - fj for yj, fj in zip(y, fit)]
        m = statistics.median(abs(v) for v in e)
        rob = [(1 - (v / (6 * m)) ** 2) ** 2 if abs(v) < 6 * m else 0.0 for v in e]
    return fit


def test_lowess_matches_brute_force_with_outlier_and_ties():
    rng = np.random.default_rng(7)
    x = np.sort(rng.normal(size=40))
    x[5] = x[6]  # a tie in x
    y = 0.5 * x + rng.normal(scale=0.2, size=40)
    y[10] += 8.0  # an outlier the robustness passes must discount
    got = diagnostics.lowess_fit(x, y)
    want = _lowess_brute(list(x), list(y))
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def test_lowess_job_returns_every_point(spark, small_dir):
    res = posterior.ar1_residual_diagnostics(spark, small_dir)
    n_pts = res.where(F.col("fitted").isNotNull() & F.col("std_residual").isNotNull()).count()
    assert posterior.residual_lowess(spark, small_dir).count() == n_pts


def test_durbin_levinson_matches_toeplitz_solve():
    gamma = np.array([2.0, 1.2, 0.5, 0.1, -0.05])
    pacf, coefs, var = post_ops.durbin_levinson(gamma)
    for p in range(1, 5):
        R = np.array([[gamma[abs(i - j)] for j in range(p)] for i in range(p)])
        a = np.linalg.solve(R, gamma[1 : p + 1])
        assert np.allclose(coefs[p], a)
        assert pacf[p] == pytest.approx(a[-1])
        assert var[p] == pytest.approx(gamma[0] - a @ gamma[1 : p + 1])


def test_bands_equal_numpy_quantiles(spark, small_dir):
    per_draw, panel = posterior._band_inputs(spark, small_dir, None)
    groups = {}
    for r in posterior._band_values(per_draw, panel).collect():
        for target in ("mu", "fullmod"):
            if getattr(r, target) is not None:
                groups.setdefault((r.region, r.t, target), []).append(getattr(r, target))
    bands = {(r.region, r.t, r.target): r for r in posterior.credible_bands(spark, small_dir).collect()}
    for key, values in groups.items():
        got = bands[key]
        want = (np.mean(values), *np.quantile(values, (0.025, 0.975)))
        assert (got.mean, got.q025, got.q975) == pytest.approx(want, rel=1e-9)


def test_counted_quantiles_equal_numpy_at_every_size(spark):
    rng = np.random.default_rng(9)
    groups = {str(n): rng.standard_t(4, size=n) for n in (3, 3999, 4001, 100_000)}
    groups |= {"one": np.array([2.5]), "ties": np.repeat([-1.0, 0.0, 7.0], 2000), "narrow": 1e6 + rng.normal(size=5000)}
    groups["100000"][:30_000] = 1.0
    frame = pd.DataFrame({"g": np.repeat(list(groups), [len(v) for v in groups.values()]), "v": np.concatenate(list(groups.values()))})
    df = spark.createDataFrame(frame).union(spark.sql("SELECT 'ties', CAST(NULL AS DOUBLE) UNION ALL SELECT 'none', NULL UNION ALL SELECT NULL, 4.0"))
    probs = {"low": 0.0, "q025": 0.025, "q5": 0.5, "q975": 0.975, "high": 1.0}
    got = {r.g: r for r in post_ops.counted_quantiles(df, ["g"], "v", probs).collect()}
    for g, values in groups.items():
        assert got[g].n == len(values)
        assert got[g].mean == pytest.approx(np.mean(values), rel=1e-9)
        assert got[g].sd == (None if len(values) == 1 else pytest.approx(np.std(values, ddof=1), rel=1e-9))
        assert [got[g][k] for k in probs] == pytest.approx(np.quantile(values, list(probs.values())), rel=1e-12, abs=1e-12)
    assert (got["ties"].n_rows, got["none"].n, got["none"].n_rows, got["none"].q5) == (6001, 0, 1, None)
    assert (got[None].n, got[None].q5) == (1, 4.0)


def test_blocked_lags_equal_direct_sums(spark):
    rng = np.random.default_rng(12)
    rows = []
    series = {}
    for g in range(3):
        its = np.sort(rng.choice(np.arange(1, 5000), size=300 + 100 * g, replace=False))  # gaps in iteration numbers
        vals = rng.normal(size=len(its)).cumsum()
        series[g] = vals
        rows += [(g, int(i), float(v)) for i, v in zip(its, vals)]
    df = spark.createDataFrame(rows, "g int, it int, v double")
    got = {r.g: r for r in post_ops.lagged_autocovariances(df, ["g"], "it", "v", 7, block_rows=16).collect()}
    for g, vals in series.items():
        d = vals - vals.mean()
        want = [float(np.dot(d[k:], d[: len(d) - k])) for k in range(8)]
        assert got[g].n == len(vals)
        assert np.allclose(got[g].acov, want, rtol=1e-9, atol=1e-9)

"""Autocorrelation, periodogram and densities against SQL and direct NumPy statements."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gurney.operators import density, timeseries
from gurney.plans import analysis, rates
from tests.oracle import assert_same, duck

CASES = [
    (analysis.site_density, analysis.SITE_DENSITY_SQL),
    (analysis.regional_density, analysis.REGIONAL_DENSITY_SQL),
    (analysis.daily_periodogram, analysis.DAILY_PERIODOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir), sql, digits=7)


def _acf_brute(y, nlags):
    """acf, Bartlett band, PACF from Toeplitz solves, and PACF band."""
    y = np.asarray(y, float)
    n = len(y)
    d = y - y.mean()
    den = np.dot(d, d)
    K = min(nlags, n - 1)
    acf = np.array([np.dot(d[k:], d[: n - k]) / den for k in range(K + 1)])
    out = []
    for k in range(K + 1):
        if k == 0:
            out.append((0, 1.0, None, 1.0, None))
            continue
        band = 1.96 * math.sqrt((1 + 2 * sum(acf[j] ** 2 for j in range(1, k))) / n)
        R = np.array([[acf[abs(i - j)] for j in range(k)] for i in range(k)])
        pacf = np.linalg.solve(R, acf[1 : k + 1])[-1]
        out.append((k, acf[k], band, pacf, 1.96 / math.sqrt(n)))
    return out


def _check_acf(got_rows, series, nlags):
    got = {}
    for r in got_rows:
        got.setdefault(r.region, {})[r.lag] = r
    assert set(got) == set(series)
    for region, y in series.items():
        want = _acf_brute(y, nlags)
        assert len(got[region]) == len(want)
        for k, acf, band, pacf, pband in want:
            g = got[region][k]
            assert g.acf == pytest.approx(acf, abs=1e-9)
            assert g.pacf == pytest.approx(pacf, abs=1e-7)
            assert (g.acf_band is None) == (band is None) and (band is None or g.acf_band == pytest.approx(band))
            assert (g.pacf_band is None) == (pband is None) and (pband is None or g.pacf_band == pytest.approx(pband))


def test_weekly_autocorrelation_matches_numpy(spark, mid_dir):
    panel = rates.model_input_panel(spark, mid_dir).where("complete").orderBy("region", "t").collect()
    series = {}
    for r in panel:
        series.setdefault(r.region, []).append(r.value)
    series = {k: v for k, v in series.items() if min(v) < max(v)}
    _check_acf(analysis.weekly_autocorrelation(spark, mid_dir).collect(), series, 24)


def test_daily_autocorrelation_matches_numpy(spark, mid_dir):
    daily = rates.daily_rates(spark, mid_dir).orderBy("region", "date").collect()
    series, dates = {}, {}
    for r in daily:
        series.setdefault(r.region, []).append(r.value)
        dates.setdefault(r.region, []).append(r.date)
    keep = {
        k: v for k, v in series.items()
        if (dates[k][-1] - dates[k][0]).days + 1 == len(v) and None not in v and min(v) < max(v)
    }
    _check_acf(analysis.daily_autocorrelation(spark, mid_dir).collect(), keep, 60)


def test_short_and_constant_series(spark):
    rows = [("A", t, float(v)) for t, v in enumerate([1, 3, 2], start=1)] + [("B", t, 5.0) for t in range(1, 6)]
    df = spark.createDataFrame(rows, "region string, t int, value double")
    got = timeseries.autocorrelation(df, "region", "t", "value", 24).collect()
    assert sorted(r.lag for r in got) == [0, 1, 2]
    assert {r.region for r in got} == {"A"}


def test_periodogram_nyquist_not_doubled(spark):
    y = [1.0, -1.0, 2.0, 0.5, 3.0, -2.0]
    df = spark.createDataFrame([("A", i, v) for i, v in enumerate(y)], "region string, t int, value double")
    got = sorted(timeseries.periodogram(df, "region", "t", "value").collect(), key=lambda r: r.k)
    d = np.array(y) - np.mean(y)
    n = len(y)
    for r in got:
        X = sum(d[t] * complex(math.cos(2 * math.pi * r.k * t / n), -math.sin(2 * math.pi * r.k * t / n)) for t in range(n))
        want = (1 if 2 * r.k == n else 2) * abs(X) ** 2 / n
        assert r.density == pytest.approx(want)
        assert r.period == pytest.approx(n / r.k)
    assert [r.k for r in got] == [1, 2, 3]


def test_grid_points_are_made_after_the_joins(spark):
    # A join above them could broadcast all points of all series.
    df = spark.createDataFrame([(s, float(v)) for s in "ab" for v in range(5)], "s string, v double")
    plan = density.kde(df, "s", "v", 100)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate") < plan.index("Join")

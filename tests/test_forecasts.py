"""Forecasts, rank probabilities, and the seasonal model on saved rates."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pytest

from gurney.operators import forecast
from gurney.plans import forecasts, posterior
from gurney.sources import store
from tests.oracle import assert_same, duck


def cdf(x):
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def stated_mixture(draw, t, y, h):
    """Mean and standard deviation of one draw's forecast, summed term by term."""
    a, b, g, tau, phi = draw
    mu = lambda week: a + b * math.cos(2 * math.pi * week / 52) + g * math.sin(2 * math.pi * week / 52)
    return mu(t + h) + phi ** h * (y - mu(t)), math.sqrt(sum(phi ** (2 * k) for k in range(h)) / tau)


def test_normal_distribution_function():
    x = np.linspace(-8, 8, 1001)
    assert np.abs(forecast.normal_cdf(x) - [cdf(v) for v in x]).max() < 1e-6


def test_bounds_hold_their_share_of_the_mixture(spark):
    rng = np.random.default_rng(4)
    draws = {"A": [(5 + rng.normal(), rng.normal(), rng.normal(), rng.gamma(4), rng.uniform(-0.9, 0.9)) for _ in range(700)],
             "B": [(2.0, 0.5, 0.1, 4.0, 0.0)], "C": [(1.0, 0.0, 0.0, 1.0, 0.5)]}
    draws["A"].append((900.0, 0.0, 0.0, 1e-6, 0.99))  # one draw far off
    last = {"A": (151, 6.5), "B": (151, 0.0), "C": (151, None)}
    table = spark.createDataFrame([(n, *map(float, d)) for n, ds in draws.items() for d in ds], "region string, alpha double, beta double, gamma double, tau double, phi double")
    found = forecast.forecast(table.repartition(4), spark.createDataFrame([(n, *v) for n, v in last.items()], "region string, t int, value double"), weeks=9)
    rows = found.collect()
    assert Counter(r.region for r in rows) == {"A": 9, "B": 9}
    for r in rows:
        parts = [stated_mixture(d, *last[r.region], r.weeks_ahead) for d in draws[r.region]]
        assert r.mean == pytest.approx(np.mean([m for m, _ in parts]))
        for bound, p in ((r.q025, 0.025), (r.q975, 0.975)):
            assert abs(np.mean([cdf((bound - m) / s) for m, s in parts]) - p) < 1e-3


def test_forecast_follows_the_panel(spark, small_dir):
    rows = forecasts.weekly_rate_forecast(spark, small_dir).collect()
    con = duck(small_dir)
    panel = con.sql(posterior.MODEL_INPUT_PANEL_SQL).df()
    last = panel[panel["t"] == panel["t"].max()].dropna(subset=["value"]).set_index("region")
    values = con.sql("SELECT chain, iteration, node, value FROM sampler_draws WHERE run_id = (SELECT min(run_id) FROM sampler_draws)").df()
    wide = values.pivot(index=["chain", "iteration"], columns="node", values="value").dropna()
    index = dict(con.sql(f"WITH {posterior.REGION_INDEX_SQL} SELECT region, idx FROM regions").fetchall())
    expected = [r for r in last.index if f"alpha[{index.get(r)}]" in wide]
    assert Counter(r.region for r in rows) == {r: 52 for r in expected}
    for r in rows:
        if r.weeks_ahead not in (1, 30, 52):
            continue
        i, end = index[r.region], last.loc[r.region]
        assert r.week_end == end["week_end"].date() + dt.timedelta(weeks=r.weeks_ahead)
        parts = [stated_mixture(d, int(end["t"]), end["value"], r.weeks_ahead) for d in wide[[f"alpha[{i}]", f"beta[{i}]", f"gamma[{i}]", f"tau[{i}]", "phi"]].to_numpy()]
        assert r.mean == pytest.approx(np.mean([m for m, _ in parts]))
        for bound, p in ((r.q025, 0.025), (r.q975, 0.975)):
            assert abs(np.mean([cdf((bound - m) / s) for m, s in parts]) - p) < 0.005


def test_rank_probabilities_match_sql(spark, mid_dir):
    assert_same(posterior.baseline_rank_probabilities(spark, mid_dir), duck(mid_dir), posterior.BASELINE_RANK_PROBABILITIES_SQL)


def test_ranks_within_draws(spark, tmp_path):
    """Ties rank by name, a draw without every baseline is ignored, and ranks never held are listed."""
    folder = str(tmp_path)
    regions = ["West", "East", "North"]
    spark.createDataFrame([(r, 1, i) for i, r in enumerate(regions)], "region string, population long, row_no int").write.parquet(f"{folder}/catchment_population.parquet")
    draws = {(1, 1): (3.0, 1.0, 2.0), (1, 2): (3.0, 3.0, 2.0), (2, 1): (9.0, None, 1.0), (2, 2): (5.0, 4.0, 4.5)}
    rows = [(7, c, i, f"alpha[{k + 1}]", v) for (c, i), values in draws.items() for k, v in enumerate(values) if v is not None]
    rows += [(7, 1, 1, "alpha[9]", 99.0), (7, 1, 1, "phi", 0.5), (8, 1, 1, "alpha[1]", 0.0)]
    spark.createDataFrame(rows, "run_id long, chain int, iteration int, node string, value double").write.parquet(f"{folder}/sampler_draws.parquet")
    found = {(r.region, r.rank): r.n_draws for r in posterior.baseline_rank_probabilities(spark, folder).collect()}
    assert found == {("West", 1): 2, ("West", 2): 1, ("West", 3): 0, ("East", 1): 1, ("East", 2): 0, ("East", 3): 2, ("North", 1): 0, ("North", 2): 2, ("North", 3): 1}


TRUE = {"Alder": (5.0, 1.0, -0.5, 25.0), "Birch": (9.0, -2.0, 0.8, 9.0)}  # made-up alpha, beta, gamma, tau
PHI = 0.5


@pytest.fixture(scope="module")
def areas(spark, tmp_path_factory):
    """Made-up weekly rates of two whole areas and two with gaps."""
    rng, weeks, first = np.random.default_rng(8), 1200, dt.date(2001, 1, 7)
    t = np.arange(1, weeks + 1)
    values = {}
    for name, (a, b, g, tau) in TRUE.items():
        mu = a + b * np.cos(2 * np.pi * t / 52) + g * np.sin(2 * np.pi * t / 52)
        noise = rng.normal(scale=tau ** -0.5, size=weeks)
        away = np.zeros(weeks)
        for k in range(weeks):
            away[k] = noise[k] + (PHI * away[k - 1] if k else 0)
        values[name] = mu + away
    rows = [(n, first + dt.timedelta(weeks=k), float(v)) for n, ys in values.items() for k, v in enumerate(ys)]
    rows += [("Cedar", first, 1.0), ("Cedar", first + dt.timedelta(weeks=2), 2.0)]
    rows += [("Dogwood", first + dt.timedelta(weeks=k), None if k == 5 else 1.0) for k in range(weeks)]
    folder = str(tmp_path_factory.mktemp("areas"))
    spark.createDataFrame(rows, "area string, week_end date, value double").write.parquet(f"{folder}/weekly_area_rates.parquet")
    return folder, values


def test_report_recovers_known_parameters(spark, areas, tmp_path):
    folder, values = areas
    found = {r.area: r for r in forecasts.seasonal_model_report(spark, folder, str(tmp_path)).collect()}
    assert set(found) == set(TRUE)
    for name, (a, b, g, tau) in TRUE.items():
        r = found[name]
        assert r.baseline == pytest.approx(a, rel=0.05) and r.baseline_q025 < r.baseline < r.baseline_q975
        assert r.swing == pytest.approx(2 * math.hypot(b, g), rel=0.05)
        assert r.residual_sd == pytest.approx(tau ** -0.5, rel=0.05) and abs(r.residual_acf1) < 0.08
    read = lambda table: spark.read.parquet(store.current(spark, os.path.join(str(tmp_path), table)))
    assert {r.area: r.n_missing_weeks for r in read("left_out").collect()} == {"Cedar": 1198, "Dogwood": 1}
    assert {(r.parameter, r.area) for r in read("parameters").collect()} == {(p, a) for p in ("alpha", "beta", "gamma", "tau") for a in TRUE} | {("phi", None)}
    assert read("residuals").count() == 2 * 1200


def test_backtest_uses_only_earlier_weeks(spark, areas, tmp_path):
    folder, values = areas
    found = {r.area: r for r in forecasts.forecast_backtest(spark, folder, str(tmp_path)).collect()}
    assert set(found) == set(TRUE)
    for name, (a, b, g, tau) in TRUE.items():
        y = values[name]
        week = np.arange(1149, 1201)
        mu = lambda t: a + b * np.cos(2 * np.pi * t / 52) + g * np.sin(2 * np.pi * t / 52)
        ahead = mu(week) + PHI ** (week - 1148.0) * (y[1147] - mu(1148))
        assert found[name].naive_abs_error == pytest.approx(np.abs(y[-52:] - y[-104:-52]).mean())
        assert found[name].mean_abs_error == pytest.approx(np.abs(y[-52:] - ahead).mean(), rel=0.1)
        assert found[name].coverage > 0.8

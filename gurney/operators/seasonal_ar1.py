"""Bayesian seasonal AR(1) panel model with one autocorrelation shared by all series.

Model, for series i and week t = 1..T:
    y[i,1] ~ Normal(mu[i,1], 1/tau[i])
    y[i,t] ~ Normal(mu[i,t] + phi·(y[i,t-1] - mu[i,t-1]), 1/tau[i])      t >= 2
    mu[i,t] = alpha[i] + beta[i]·cos(2πt/P) + gamma[i]·sin(2πt/P)
    alpha, beta, gamma ~ Normal(0, precision λ); tau ~ Gamma(a0, b0); phi ~ Uniform(-1, 1)

Given phi, each series is a linear regression of y[t] - phi·y[t-1] on
x[t] - phi·x[t-1] (x = (1, cos, sin); the first week untransformed), so the
series separate. Given phi and tau the coefficients are Gaussian and integrate
out exactly; tau is integrated numerically on a grid in log tau. The job
  1. aggregates each series' cross-products of z[t] = (x[t], y[t]) with its
     previous week (one lag window, one aggregation);
  2. crosses the series with a grid of phi values (a fixed-size broadcast),
     evaluates each series' log marginal likelihood at every phi in Arrow
     batches, and sums over series per phi; a second, finer grid follows
     around the posterior mass;
  3. draws phi from the grid posterior, then per series tau from its grid
     conditional and the coefficients from their Gaussian conditional, with a
     random stream seeded by the series number.
Only the grid totals (a few thousand numbers) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gurney.operators.model import PERIOD
from gurney.session import ship_package

PRIOR_SHAPE = 0.001
PRIOR_RATE = 0.001
PRIOR_PRECISION = 0.001
GRID_POINTS = 2000
TAU_POINTS = 256
TAU_HALF_WIDTH = 10.0

_IDX = [(r, c) for r in range(4) for c in range(4)]


def _z(t_col, y_col) -> list:
    w = 2.0 * math.pi / PERIOD
    return [F.lit(1.0), F.cos(t_col * w), F.sin(t_col * w), y_col]


def series_statistics(panel: DataFrame, series: str = "series", t: str = "t", value: str = "value") -> DataFrame:
    """Per series: T and the cross-product sums F (first week), A, B, C (later weeks)."""
    w = Window.partitionBy(series).orderBy(t)
    rows = panel.select(series, F.col(t).alias("_t"), F.col(value).alias("_y"), F.lag(value).over(w).alias("_yp"))
    z = _z(F.col("_t").cast("double"), F.col("_y"))
    zp = _z((F.col("_t") - 1).cast("double"), F.col("_yp"))
    first = F.col("_t") == F.min("_t").over(Window.partitionBy(series))
    rows = rows.withColumn("_first", first)
    aggs = [F.count(F.lit(1)).alias("T")]
    for r, c in _IDX:
        aggs.append(F.sum(F.when(F.col("_first"), z[r] * z[c])).alias(f"F{r}{c}"))
        aggs.append(F.sum(F.when(~F.col("_first"), z[r] * z[c])).alias(f"A{r}{c}"))
        aggs.append(F.sum(F.when(~F.col("_first"), z[r] * zp[c])).alias(f"B{r}{c}"))
        aggs.append(F.sum(F.when(~F.col("_first"), zp[r] * zp[c])).alias(f"C{r}{c}"))
    return rows.groupBy(series).agg(*aggs).fillna(0.0)


def _matrices(pdf: pd.DataFrame, phi: np.ndarray):
    """X'X, X'y and y'y of the phi-transformed regression for every row."""
    n = len(pdf)
    mats = {}
    for name in "FABC":
        m = np.empty((n, 4, 4))
        for r, c in _IDX:
            m[:, r, c] = pdf[f"{name}{r}{c}"].to_numpy(float)
        mats[name] = m
    ph = phi[:, None, None]
    M = mats["F"] + mats["A"] - ph * (mats["B"] + np.transpose(mats["B"], (0, 2, 1))) + ph * ph * mats["C"]
    return M[:, :3, :3], M[:, :3, 3], M[:, 3, 3]


def _tau_grid(xtx, xty, yty, T):
    """Log tau grid and unnormalised log posterior of tau (coefficients integrated out).

    With X'X = Q·diag(e)·Q' and c = Q'X'y, the coefficient integral at tau is
    -½·Σ ln(tau·e + λ) - ½·tau·y'y + ½·tau²·Σ c²/(tau·e + λ); the grid is
    centred on the flat-prior mode of tau and spans ±10 of its log-scale sds.
    """
    e, Q = np.linalg.eigh(xtx)
    e = np.maximum(e, 0.0)
    c = np.einsum("nji,nj->ni", Q, xty)
    lam = PRIOR_PRECISION
    with np.errstate(divide="ignore", invalid="ignore"):
        sse = np.maximum(yty - np.sum(np.where(e > 1e-12, c * c / np.where(e > 1e-12, e, 1.0), 0.0), axis=1), 1e-12)
    shape = PRIOR_SHAPE + np.maximum(T - 3, 1) / 2
    centre = np.log(shape / (PRIOR_RATE + sse / 2))
    half = TAU_HALF_WIDTH / np.sqrt(shape)
    steps = np.linspace(-1.0, 1.0, TAU_POINTS)
    u = centre[:, None] + half[:, None] * steps[None, :]
    tau = np.exp(u)
    denom = tau[:, :, None] * e[:, None, :] + lam
    logp = (
        (T[:, None] / 2) * u
        - 0.5 * np.sum(np.log(denom), axis=2)
        - 0.5 * tau * yty[:, None]
        + 0.5 * tau * tau * np.sum(c[:, None, :] ** 2 / denom, axis=2)
        + (PRIOR_SHAPE - 1) * u - PRIOR_RATE * tau
        + u
    )
    du = (2 * half / (TAU_POINTS - 1))
    return u, logp, du, e, Q, c


def _logsumexp(x: np.ndarray) -> np.ndarray:
    m = np.max(x, axis=1)
    return m + np.log(np.sum(np.exp(x - m[:, None]), axis=1))


def _evaluate(pdf: pd.DataFrame) -> pd.DataFrame:
    """Log marginal likelihood of every (series, phi) row, in chunks of rows."""
    out = []
    for lo in range(0, len(pdf), 2000):
        part = pdf.iloc[lo:lo + 2000]
        phi = part["phi"].to_numpy(float)
        xtx, xty, yty = _matrices(part, phi)
        T = part["T"].to_numpy(float)
        _, logp, du, _, _, _ = _tau_grid(xtx, xty, yty, T)
        out.append(pd.DataFrame({
            "series": part["series"].to_numpy(), "g": part["g"].to_numpy(), "phi": phi,
            "loglik": _logsumexp(logp) + np.log(du) + 1.5 * math.log(PRIOR_PRECISION),
        }))
    if not out:
        return pd.DataFrame(columns=["series", "g", "phi", "loglik"])
    return pd.concat(out, ignore_index=True)


def evaluate_grid(stats: DataFrame, grid: DataFrame) -> DataFrame:
    """Every series at every grid phi: its log marginal likelihood."""
    ship_package(stats.sparkSession)
    schema = "series string, g long, phi double, loglik double"
    pairs = stats.crossJoin(F.broadcast(grid))
    return pairs.mapInPandas(lambda it: (_evaluate(p) for p in it), schema)


def _grid(spark, lo: float, hi: float, points: int) -> DataFrame:
    step = (hi - lo) / points
    return spark.range(points).select(F.col("id").alias("g"), (F.lit(lo) + (F.col("id") + 0.5) * step).alias("phi"))


def phi_posterior(stats: DataFrame, points: int = GRID_POINTS):
    """Grid posterior of phi, refined once around its mass: (grid frame, phi values, weights)."""
    spark = stats.sparkSession
    lo, hi = -1.0, 1.0
    for rnd in range(2):
        grid = _grid(spark, lo, hi, points)
        totals = evaluate_grid(stats, grid).groupBy("g", "phi").agg(F.sum("loglik").alias("ll")).orderBy("g").collect()
        if not totals:
            # No series: the posterior of phi is its uniform prior.
            step = (hi - lo) / points
            phis = lo + (np.arange(points) + 0.5) * step
            return grid, phis, np.full(points, 1.0 / points)
        ll = np.array([r.ll for r in totals], dtype=float)
        phis = np.array([r.phi for r in totals], dtype=float)
        w = np.exp(ll - np.max(ll))
        w /= w.sum()
        if rnd == 0:
            step = (hi - lo) / points
            mass = np.nonzero(w > 1e-12)[0]
            lo = max(-1.0, phis[mass[0]] - 2 * step)
            hi = min(1.0, phis[mass[-1]] + 2 * step)
    return grid, phis, w


def _uniform(seed: int, *cols) -> F.Column:
    """A uniform (0, 1) number per row from a hash of the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def draw_phi(spark, phis: np.ndarray, weights: np.ndarray, chains: int, per_chain: int, seed: int) -> DataFrame:
    """Draw table of phi: chains × draws per chain, by inverse CDF of the grid posterior."""
    cdf = np.cumsum(weights)
    cdf /= cdf[-1]
    cdf_list = [float(x) for x in cdf]

    @F.pandas_udf(T.LongType())
    def to_cell(u: pd.Series) -> pd.Series:
        return pd.Series(np.minimum(np.searchsorted(np.asarray(cdf_list), u.to_numpy(), side="left"), len(cdf_list) - 1))

    ship_package(spark)
    draws = spark.range(chains * per_chain).select(
        (F.col("id") / per_chain + 1).cast("int").alias("chain"),
        (F.col("id") % per_chain + 1).cast("int").alias("iteration"),
    )
    return draws.withColumn("g", to_cell(_uniform(seed, F.col("chain"), F.col("iteration"))))


def draw_series(phi_draws: DataFrame, stats: DataFrame, seed: int) -> DataFrame:
    """Per series and draw: tau from its grid conditional, then the coefficients.

    ``phi_draws`` carries (chain, iteration, phi); ``stats`` one row per series
    with its number ``idx``. Grouped by series, each group holds that series'
    draws (as many as requested), with a random stream seeded by ``idx``.
    """
    from gurney.session import small

    ship_package(phi_draws.sparkSession)
    rows = phi_draws.crossJoin(small(stats, 100_000))
    schema = "chain int, iteration int, node string, value double"

    def sample(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chain", "iteration"]).reset_index(drop=True)
        idx = int(pdf["idx"].iloc[0])
        rng = np.random.default_rng([seed, idx])
        n = len(pdf)
        phis, inverse = np.unique(pdf["phi"].to_numpy(float), return_inverse=True)
        first = pdf.iloc[np.zeros(len(phis), dtype=int)].reset_index(drop=True)
        xtx, xty, yty = _matrices(first, phis)
        T = first["T"].to_numpy(float)
        u, logp, du, e, Q, c = _tau_grid(xtx, xty, yty, T)
        w = np.exp(logp - logp.max(axis=1, keepdims=True))
        cdf = np.cumsum(w, axis=1)
        cdf /= cdf[:, -1:]
        r1, r2 = rng.random(n), rng.random(n)
        k = np.array([min(np.searchsorted(cdf[j], r), TAU_POINTS - 1) for j, r in zip(inverse, r1)])
        tau = np.exp(u[inverse, k] + (r2 - 0.5) * du[inverse])
        ee, QQ, cc = e[inverse], Q[inverse], c[inverse]
        prec = tau[:, None] * ee + PRIOR_PRECISION
        mean_rot = tau[:, None] * cc / prec
        z = rng.standard_normal((n, 3)) / np.sqrt(prec)
        coef = np.einsum("nij,nj->ni", QQ, mean_rot + z)
        parts = []
        for name, vals in (("alpha", coef[:, 0]), ("beta", coef[:, 1]), ("gamma", coef[:, 2]), ("tau", tau)):
            parts.append(pd.DataFrame({
                "chain": pdf["chain"].to_numpy(), "iteration": pdf["iteration"].to_numpy(),
                "node": f"{name}[{idx}]", "value": vals,
            }))
        return pd.concat(parts, ignore_index=True)

    return rows.groupBy("idx").applyInPandas(sample, schema)


def fit_panel(series: DataFrame, index: DataFrame, chains: int, per_chain: int, seed: int) -> DataFrame:
    """Posterior draws for a panel ``(series, t, value)`` of consecutive weeks.

    ``index`` numbers the series (``series``, ``idx``); nodes are named
    ``alpha[idx]``, ``beta[idx]``, ``gamma[idx]``, ``tau[idx]`` and ``phi``.
    Returns ``(chain, iteration, node, value)``.
    """
    spark = series.sparkSession
    stats = series_statistics(series).join(F.broadcast(index), "series").persist()
    grid, phis, weights = phi_posterior(stats)
    phi_draws = draw_phi(spark, phis, weights, chains, per_chain, seed).join(F.broadcast(grid), "g")
    phi_rows = phi_draws.select("chain", "iteration", F.lit("phi").alias("node"), F.col("phi").alias("value"))
    per_series = draw_series(phi_draws.select("chain", "iteration", "phi"), stats, seed)
    return per_series.unionByName(phi_rows)

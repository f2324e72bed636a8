"""Forecasts of the seasonal AR(1) model from its posterior draws.

Under one draw, the value h weeks past the last observed one is normal. A
forecast is the mixture of these normals over all draws. Its bounds have no
closed form; they are bracketed and the brackets narrowed for all series, weeks
and bounds at once, with one pass over the draws per round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gurney.operators.model import PERIOD
from gurney.session import cut_lineage, ship_package, small, spread

#: Output columns of the bounds with their probabilities and standard normal quantiles.
BOUNDS = {"q025": (0.025, -1.959964), "q975": (0.975, 1.959964)}

#: Points per bracket and round, ends included, and the share of the mixture a final bracket may hold.
POINTS = 9
TOLERANCE = 1e-3
_BLOCK = 64


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal distribution function, to about 1e-7 (Abramowitz and Stegun, formula 26.2.17)."""
    k = 1.0 / (1.0 + 0.2316419 * np.abs(x))
    tail = k * (0.319381530 + k * (-0.356563782 + k * (1.781477937 + k * (-1.821255978 + k * 1.330274429))))
    tail *= np.exp(-0.5 * x * x) / np.sqrt(2 * np.pi)
    return np.where(x >= 0, 1.0 - tail, tail)


def components(draws: pd.DataFrame, weeks: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every draw's forecast, a column per week ahead."""
    alpha, beta, gamma, tau, phi, t, last = (draws[c].to_numpy(float)[:, None] for c in ("alpha", "beta", "gamma", "tau", "phi", "t", "value"))
    ahead = np.arange(1, weeks + 1)

    def seasonal(week):
        angle = 2 * np.pi * week / PERIOD
        return alpha + beta * np.cos(angle) + gamma * np.sin(angle)

    mean = seasonal(t + ahead) + phi ** ahead * (last - seasonal(t))
    return mean, np.sqrt(np.cumsum(phi ** (2 * (ahead - 1)), axis=1) / tau)


def forecast(draws: DataFrame, last: DataFrame, series: str = "region", weeks: int = 52) -> DataFrame:
    """Mean and 95% bounds of each series for 1 to ``weeks`` weeks past its last value.

    ``draws`` has one row per draw and series with ``alpha, beta, gamma, tau`` and
    ``phi``; ``last`` the number ``t`` of each series' last week and its ``value``. Series
    without a last value are left out. The mixture's probability below a bound
    is right to within ``TOLERANCE``. Only sums per series, week and point reach the driver.
    """
    spark = draws.sparkSession
    ship_package(spark)
    known = last.where(F.col("value").isNotNull()).select(series, "t", "value")
    columns = ["alpha", "beta", "gamma", "tau", "phi"]
    rows = draws.join(small(known), series).select(F.col(series).alias("series"), *columns, "t", "value").dropna(subset=columns)
    rows = cut_lineage(spread(rows))
    steps = np.arange(weeks)

    def per_series(frames, work):
        for frame in frames:
            for name, part in frame.groupby("series"):
                for first in range(0, len(part), _BLOCK):
                    yield from work(name, *components(part.iloc[first:first + _BLOCK], weeks))

    def ranges(frames):
        def work(name, mean, sd):
            out = {"series": name, "week": steps, "n": len(mean), "total": mean.sum(0)}
            for bound, (_, z) in BOUNDS.items():
                out |= {f"{bound}_low": (mean + z * sd).min(0), f"{bound}_high": (mean + z * sd).max(0)}
            yield pd.DataFrame(out)

        return per_series(frames, work)

    ends = [f"{b}_{e}" for b in BOUNDS for e in ("low", "high")]
    spans = rows.mapInPandas(ranges, "series string, week int, n long, total double, " + ", ".join(f"{e} double" for e in ends))
    found = spans.groupBy("series", "week").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), *[(F.min if e.endswith("low") else F.max)(e).alias(e) for e in ends]
    ).toPandas().sort_values(["series", "week"])
    wanted = np.array([p for p, _ in BOUNDS.values()])
    names = found["series"].unique().tolist()
    low, high = (found[[f"{b}_{e}" for b in BOUNDS]].to_numpy().reshape(len(names), weeks, len(BOUNDS)) for e in ("low", "high"))
    n = found["n"].to_numpy().reshape(len(names), weeks)
    at_low, at_high = np.zeros(low.shape), np.ones(low.shape)
    while names and (at_high - at_low).max() > TOLERANCE:
        grid = np.linspace(low, high, POINTS, axis=-1)
        inner = dict(zip(names, grid[..., 1:-1]))

        def below(frames, inner=inner):
            def work(name, mean, sd):
                share = normal_cdf((inner[name] - mean[:, :, None, None]) / sd[:, :, None, None]).sum(0).ravel()
                yield pd.DataFrame({"series": name, "point": np.arange(len(share)), "total": share})

            return per_series(frames, work)

        sums = rows.mapInPandas(below, "series string, point int, total double").groupBy("series", "point").agg(F.sum("total").alias("total"))
        share = sums.toPandas().sort_values(["series", "point"])["total"].to_numpy().reshape(*low.shape, -1) / n[:, :, None, None]
        share = np.concatenate([at_low[..., None], share, at_high[..., None]], -1)
        cell = np.clip((share <= wanted[:, None]).sum(-1) - 1, 0, POINTS - 2)[..., None]
        at = lambda values, i: np.take_along_axis(values, i, -1)[..., 0]
        low, high, at_low, at_high = at(grid, cell), at(grid, cell + 1), at(share, cell), at(share, cell + 1)
        if (high - low <= 1e-12 * np.abs(high)).all():  # nothing left to narrow
            break
    part = (wanted - at_low) / np.maximum(at_high - at_low, 1e-300)
    bounds = (low + part * (high - low)).reshape(-1, len(BOUNDS))
    table = [(r.series, int(r.week) + 1, r.total / r.n, *map(float, b)) for r, b in zip(found.itertuples(), bounds)]
    return spark.createDataFrame(table, f"{series} string, weeks_ahead int, mean double, " + ", ".join(f"{b} double" for b in BOUNDS))

"""Residual diagnostics: normal Q-Q pairs and a robust LOWESS smooth per series."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gurney.functions import normal_quantile
from gurney.session import ship_package


def qq_normal(df: DataFrame, by: str, value: str) -> DataFrame:
    """Sorted non-NULL values of each series against Φ⁻¹(i / (n + 1))."""
    vals = df.where(F.col(value).isNotNull())
    w = Window.partitionBy(by).orderBy(F.col(value))
    n = F.count(F.lit(1)).over(Window.partitionBy(by))
    ranked = vals.select(by, F.row_number().over(w).alias("i"), n.alias("_n"), F.col(value).alias("sample"))
    return ranked.select(
        by, F.col("i").cast("int").alias("i"),
        normal_quantile(F.col("i") / (F.col("_n") + 1)).alias("theoretical"),
        "sample",
    )


def _tricube(u: np.ndarray) -> np.ndarray:
    return np.where(u < 1, (1 - u ** 3) ** 3, 0.0)


def lowess_fit(x: np.ndarray, y: np.ndarray, frac: float = 2.0 / 3.0, iterations: int = 3) -> np.ndarray:
    """Locally weighted lines with tricube weights and bisquare robustness reweighting.

    At each x_i the ceil(frac·n) nearest points (by |x − x_i|) get tricube
    weights scaled by the largest of those distances; each robustness pass
    multiplies in bisquare weights of the residuals over six median absolute
    residuals. O(n²) per series.
    """
    n = len(x)
    r = min(n, int(math.ceil(frac * n)))
    dist = np.abs(x[:, None] - x[None, :])
    h = np.sort(dist, axis=1)[:, r - 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        u = np.where(h[:, None] > 0, dist / h[:, None], np.where(dist == 0, 0.0, np.inf))
    base = _tricube(u)
    robust = np.ones(n)
    fitted = np.zeros(n)
    for it in range(iterations + 1):
        w = base * robust[None, :]
        sw = w.sum(axis=1)
        mx = (w * x).sum(axis=1) / sw
        my = (w * y).sum(axis=1) / sw
        sxx = (w * (x - mx[:, None]) ** 2).sum(axis=1)
        sxy = (w * (x - mx[:, None]) * (y - my[:, None])).sum(axis=1)
        slope = np.where(sxx > 1e-12 * np.maximum(sw, 1e-300), sxy / np.where(sxx == 0, 1, sxx), 0.0)
        fitted = my + slope * (x - mx)
        if it == iterations:
            break
        e = y - fitted
        m = np.median(np.abs(e))
        if m <= 0:
            break
        q = np.abs(e) / (6 * m)
        robust = np.where(q < 1, (1 - q ** 2) ** 2, 0.0)
    return fitted


def lowess(df: DataFrame, by: str, key: str, x: str, y: str) -> DataFrame:
    """Per series, the LOWESS smooth of ``y`` on ``x``; one output row per input point.

    Grouped by series with ``applyInPandas``: a series is a region's weekly
    points, bounded by the calendar, so it fits one task.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(by, key, x, y)
    schema = f"{by} string, {key} int, x double, y double, smoothed double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([x, key], kind="mergesort")
        xs, ys = pdf[x].to_numpy(float), pdf[y].to_numpy(float)
        return pd.DataFrame({
            by: pdf[by].to_numpy(), key: pdf[key].to_numpy(), "x": xs, "y": ys,
            "smoothed": lowess_fit(xs, ys),
        })

    ship_package(df.sparkSession)
    return pts.groupBy(by).applyInPandas(fit, schema)

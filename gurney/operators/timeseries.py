"""Per-series autocorrelation, partial autocorrelation and periodogram.

Series are long rows ``(series, order, value)``. Autocovariance sums come from
one lag window and one aggregation per series; only the short per-series lag
vectors (and, for the spectrum, one series at a time) reach Python.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gurney.operators.posterior import durbin_levinson, lagged_autocovariances
from gurney.session import ship_package

Z95 = 1.96


def varying_series(df: DataFrame, by: str, value: str) -> DataFrame:
    """Rows of series whose values are not all equal and never NULL."""
    ok = df.groupBy(by).agg(
        (F.min(value) < F.max(value)).alias("_varies"),
        (F.count(value) == F.count(F.lit(1))).alias("_full"),
    ).where("_varies AND _full").select(by)
    return df.join(ok, by, "left_semi")


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def pacf_from_acf(acf: pd.Series) -> pd.Series:
    """Durbin-Levinson partial autocorrelations of each row's autocorrelation vector."""
    return pd.Series([durbin_levinson(np.asarray(a, dtype=float))[0].tolist() for a in acf])


def autocorrelation(df: DataFrame, by: str, order: str, value: str, nlags: int) -> DataFrame:
    """ACF and PACF at lags 0..min(nlags, n - 1) with 95% bands, per series.

    acf[k] = Σ d[t]·d[t-k] / Σ d[t]², d centred on the series mean; the ACF band
    is Bartlett's 1.96·sqrt((1 + 2·Σ_{j<k} acf[j]²) / n) and the PACF band
    1.96 / sqrt(n). Constant series are left out.
    """
    ship_package(df.sparkSession)
    series = varying_series(df, by, value)
    acov = lagged_autocovariances(series, [by], order, value, nlags)
    acf = acov.select(by, "n", F.transform("acov", lambda s: s / F.col("acov")[0]).alias("acf"))
    acf = acf.withColumn("pacf", pacf_from_acf("acf"))
    rows = acf.select(by, "n", "pacf", F.posexplode("acf").alias("lag", "acf")).where(F.col("lag") <= F.col("n") - 1)
    # Per series at most nlags + 1 rows: a running sum over lags.
    w = Window.partitionBy(by).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(w), F.lit(0.0))
    n = F.col("n").cast("double")
    return rows.select(
        by,
        F.col("lag").cast("int").alias("lag"),
        "acf",
        F.when(F.col("lag") >= 1, Z95 * F.sqrt((1 + 2 * sq) / n)).alias("acf_band"),
        F.col("pacf")[F.col("lag")].alias("pacf"),
        F.when(F.col("lag") >= 1, Z95 / F.sqrt(n)).alias("pacf_band"),
    )


def periodogram(df: DataFrame, by: str, order: str, value: str, fs: float = 1.0) -> DataFrame:
    """One-sided spectral density of each centred series for k = 1..floor(n/2).

    density = 2·|X[k]|²/(fs·n), not doubled at the Nyquist frequency (2k = n).
    Each series goes to one Python worker for its FFT; series length is the
    number of periods (calendar-bounded), not the data volume.
    """
    schema = f"{by} string, k int, frequency double, period double, density double"

    def spectrum(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values(order)[value].to_numpy(float)
        n = len(y)
        if n < 2:
            return pd.DataFrame(columns=[by, "k", "frequency", "period", "density"])
        power = np.abs(np.fft.rfft(y - y.mean())) ** 2 / (fs * n)
        k = np.arange(1, n // 2 + 1)
        dens = 2 * power[k]
        if n % 2 == 0:
            dens[-1] = power[n // 2]
        freq = k * fs / n
        return pd.DataFrame({by: pdf[by].iloc[0], "k": k.astype("int32"), "frequency": freq, "period": 1 / freq, "density": dens})

    ship_package(df.sparkSession)
    return df.select(by, order, value).groupBy(by).applyInPandas(spectrum, schema)


def complete_daily_series(df: DataFrame, by: str, date: str) -> DataFrame:
    """Rows of series that have a row on every day between their first and last day."""
    ok = df.groupBy(by).agg(
        (F.count(F.lit(1)) == F.datediff(F.max(date), F.min(date)) + 1).alias("_complete")
    ).where("_complete").select(by)
    return df.join(ok, by, "left_semi")

"""Posterior draws: node parsing, summaries, convergence and Monte Carlo error.

Draws arrive long, one row per (run, chain, iteration, node). Summaries are
grouped aggregations; per-chain autocovariances come from lag windows over each
chain in iteration order, and only the short autocovariance vectors reach
Python for the Durbin-Levinson recursion.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gurney.session import cut_lineage, ship_package, small

#: Probabilities of the posterior summary's quantile columns.
SUMMARY_PROBS = {"q025": 0.025, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q975": 0.975}

#: percentile_approx accuracy; its rank error is at most n / accuracy, half of
#: the 0.001·n that approximate summaries promise.
APPROX_ACCURACY = 2_000

#: Buckets per doubling of a value when ranks are located by counting.
BUCKET_STEPS = 256


def parse_node(node) -> list[Column]:
    """``alpha[3]`` -> parameter 'alpha', idx 3; a bare name has a NULL idx."""
    c = F.col(node) if isinstance(node, str) else node
    parameter = F.when(c.contains("["), F.substring_index(c, "[", 1)).otherwise(c)
    idx = F.regexp_extract(c, r"\[(\d+)\]", 1)
    return [parameter.alias("parameter"), F.when(idx != "", idx.cast("int")).alias("idx")]


def pick_run(draws: DataFrame, run_id: int | None) -> DataFrame:
    """Draws of one run; with no run given, the smallest run id (kept lazy as a semi join)."""
    if run_id is not None:
        return draws.where(F.col("run_id") == F.lit(run_id))
    first = draws.agg(F.min("run_id").alias("run_id"))
    return draws.join(F.broadcast(first), "run_id", "left_semi")


def counted_quantiles(df: DataFrame, by, value: str, probs: dict, steps: int = BUCKET_STEPS) -> DataFrame:
    """Exact quantiles per group, interpolating linearly at 0-based position (n - 1)·p.

    Values fall into buckets that do not depend on the data: ``steps`` per
    doubling of the absolute value. Counts per bucket tell which buckets hold a
    wanted rank, and only the values in those are sorted. A group's size
    changes nothing but the amount of work, and repeated values are counted, not listed.
    Returns ``by``, ``n_rows``, ``n`` (non-NULL values), ``mean``, ``sd`` and one
    column per probability. A group of only NULLs keeps a row with n = 0.
    """
    by = list(by)
    v = F.col("_v")
    away = F.rint(F.log2(F.abs(v)) * steps) + 1100.0 * steps
    bucket = F.when(v.isNull(), float("inf")).when(v == 0, 0.0).otherwise(F.signum(v) * away)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).withColumn("_b", bucket)
    counted = vals.groupBy(*by, "_b").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("_v").alias("_c"),
        F.coalesce(F.avg("_v"), F.lit(0.0)).alias("_m"), F.coalesce(F.var_pop("_v"), F.lit(0.0)).alias("_s"),
    )
    # At most one row per bucket, however many values a group has.
    group = Window.partitionBy(*by)
    stats = counted.select(
        *by, "_b", "_c", "_m", "_s", F.sum("_rows").over(group).alias("n_rows"), F.sum("_c").over(group).alias("n"),
        F.try_divide(F.sum(F.col("_c") * F.col("_m")).over(group), F.sum("_c").over(group)).alias("mean"),
        (F.sum("_c").over(group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_before"),
    )
    spread_ = F.sum(F.col("_c") * (F.col("_s") + F.pow(F.col("_m") - F.col("mean"), 2))).over(group)
    stats = stats.withColumn("sd", F.sqrt(F.try_divide(spread_, F.col("n") - 1)))
    ranks = {}
    for name, p in probs.items():
        h = (F.col("n") - 1) * float(p)
        ranks[name] = (F.floor(h) + 1, F.ceil(h) + 1, h - F.floor(h))
    wanted = F.col("n") == 0
    for low, high, _ in ranks.values():
        for r in (low, high):
            wanted = wanted | ((r > F.col("_before")) & (r <= F.col("_before") + F.col("_c")))
    held = ["n_rows", "n", "mean", "sd", "_before"]
    chosen = stats.where(wanted).select(*[F.col(c).alias(f"_of_{c}") for c in (*by, "_b")], F.struct(*held).alias("_g"))
    # A few buckets per group, settled first: broadcast, they filter the values before any shuffle.
    chosen = small(cut_lineage(chosen))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*by, "_b")]
    values = vals.join(chosen, same).groupBy(*by, "_b", "_v").agg(F.count("_v").alias("_c"), F.any_value("_g").alias("_g"))
    upto = F.sum("_c").over(Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    values = values.select(*by, "_v", "_c", "_g.*", upto.alias("_upto")).withColumn("_last", F.col("_before") + F.col("_upto"))
    at = lambda r: F.max(F.when((r <= F.col("_last")) & (r > F.col("_last") - F.col("_c")), F.col("_v")))
    picked = values.groupBy(*by).agg(
        *[F.any_value(c).alias(c) for c in held[:-1]],
        *[x for name, (low, high, part) in ranks.items()
          for x in (at(low).alias(f"_{name}_lo"), at(high).alias(f"_{name}_hi"), F.any_value(part).alias(f"_{name}_f"))],
    )
    between = [(F.col(f"_{k}_lo") + F.col(f"_{k}_f") * (F.col(f"_{k}_hi") - F.col(f"_{k}_lo"))).alias(k) for k in probs]
    return picked.select(*by, *held[:-1], *between)


def summarize(draws: DataFrame, by=("run_id", "node"), value: str = "value", probs=SUMMARY_PROBS, approx: bool = False) -> DataFrame:
    """Pooled count, mean, sd, naive SE and quantiles per group.

    Exact quantiles interpolate linearly at position (n - 1)·p (``counted_quantiles``);
    ``approx=True`` uses ``percentile_approx`` with a bounded sketch (rank error
    at most n / APPROX_ACCURACY), which reads the draws once.
    """
    if approx:
        base = draws.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
            F.percentile_approx(value, [float(p) for p in probs.values()], APPROX_ACCURACY).alias("_q"),
        )
        quantiles = [F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(probs)]
    else:
        base = counted_quantiles(draws, by, value, probs).drop("n").withColumnRenamed("n_rows", "n")
        quantiles = list(probs)
    return base.select(*by, "n", "mean", "sd", (F.col("sd") / F.sqrt(F.col("n").cast("double"))).alias("naive_se"), *quantiles)


def complete_iterations(draws: DataFrame) -> DataFrame:
    """Draws at iterations that every chain of the run reached."""
    chains = draws.groupBy("run_id").agg(F.count_distinct("chain").alias("_m"))
    per_iter = draws.groupBy("run_id", "iteration").agg(F.count_distinct("chain").alias("_c"))
    full = per_iter.join(chains, "run_id").where(F.col("_c") == F.col("_m")).select("run_id", "iteration")
    return draws.join(full, ["run_id", "iteration"], "left_semi")


def gelman_rubin(draws: DataFrame) -> DataFrame:
    """Potential scale reduction factor per run and node, no degrees-of-freedom correction."""
    per_chain = complete_iterations(draws).groupBy("run_id", "node", "chain").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("cm"), F.var_samp("value").alias("cv")
    )
    agg = per_chain.groupBy("run_id", "node").agg(
        F.count(F.lit(1)).cast("int").alias("n_chains"),
        F.min("n").cast("int").alias("n_draws"),
        F.avg("cv").alias("W"),
        F.var_samp("cm").alias("B_over_n"),
    )
    n, m = F.col("n_draws").cast("double"), F.col("n_chains").cast("double")
    v = (n - 1) / n * F.col("W") + (1 + 1 / m) * F.col("B_over_n")
    return agg.where((F.col("n_chains") >= 2) & (F.col("n_draws") >= 2)).select(
        "run_id", "node", "n_chains", "n_draws", F.sqrt(F.try_divide(v, F.col("W"))).alias("psrf")
    )


#: Rows per block when long series are split for lag computations.
LAG_BLOCK_ROWS = 1 << 16


def _ordinal(col: str, dtype) -> F.Column:
    """An order column as a long (days since the epoch for dates)."""
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("long")
    return F.col(col).cast("long")


def series_positions(df: DataFrame, by, order: str, block_rows: int = LAG_BLOCK_ROWS) -> DataFrame:
    """Adds ``_pos``, each row's 1-based position in its series by ``order`` (unique within a series).

    Rows are bucketed by ranges of the order value (at most ``block_rows``
    values each), numbered within their bucket by a window, and offset by the
    running count of earlier buckets (a window over the few buckets of a
    series), so no series is sorted whole by one task.
    """
    by = list(by)
    o = _ordinal(order, df.schema[order].dataType)
    keyed = df.withColumn("_o", o).withColumn("_bucket", F.floor(F.col("_o") / block_rows))
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    # One row per (series, bucket): the bucket range is bounded by the order span.
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*by, "_bucket").orderBy("_o")
    ranked = keyed.withColumn("_rn", F.row_number().over(within))
    return ranked.join(offsets, [*by, "_bucket"]).withColumn("_pos", F.col("_offset") + F.col("_rn")).drop(
        "_bucket", "_offset", "_rn", "_o"
    )


def lagged_autocovariances(df: DataFrame, by, order: str, value: str, max_lag: int,
                           block_rows: int = LAG_BLOCK_ROWS) -> DataFrame:
    """Per group: n, the mean and sums Σ d[t]·d[t-k] for k = 0..max_lag, d centred on the group mean.

    The mean is aggregated first and joined back (one row per group). Each
    series is then cut into blocks of ``block_rows`` consecutive positions;
    every block also receives the last ``max_lag`` rows of the block before it
    as context, so one lag window per block sees every pair it needs, and long
    series are spread over many tasks. Returns ``by``, ``n``, ``mean`` and
    ``acov`` (array, index k).
    """
    by = list(by)
    block_rows = max(block_rows, max_lag + 1)
    means = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    centred = df.join(means, by).withColumn("_d", F.col(value) - F.col("mean"))
    pos = series_positions(centred.select(*by, order, "n", "mean", "_d"), by, order, block_rows)
    pos = pos.withColumn("_block", F.floor((F.col("_pos") - 1) / block_rows))
    own = pos.select(*by, "n", "mean", "_d", "_pos", "_block", F.lit(False).alias("_ctx"))
    context = pos.where((F.col("_pos") - 1) % block_rows >= block_rows - max_lag).select(
        *by, "n", "mean", "_d", "_pos", (F.col("_block") + 1).alias("_block"), F.lit(True).alias("_ctx")
    )
    rows = own.unionByName(context)
    w = Window.partitionBy(*by, "_block").orderBy("_pos")
    lags = [F.lag("_d", k).over(w).alias(f"_l{k}") for k in range(1, max_lag + 1)]
    wide = rows.select(*by, "n", "mean", "_d", "_ctx", *lags).where(~F.col("_ctx"))
    sums = [F.sum(F.col("_d") * F.col("_d")).alias("_s0")]
    sums += [F.coalesce(F.sum(F.col("_d") * F.col(f"_l{k}")), F.lit(0.0)).alias(f"_s{k}") for k in range(1, max_lag + 1)]
    out = wide.groupBy(*by, "n", "mean").agg(*sums)
    return out.select(*by, "n", "mean", F.array(*[F.col(f"_s{k}") for k in range(max_lag + 1)]).alias("acov"))


def durbin_levinson(gamma: np.ndarray):
    """Partial autocorrelations, AR coefficients per order and innovation variances.

    ``gamma[k]`` are autocovariances (any common scale). Returns (pacf, coefs,
    variances) where ``coefs[p]`` holds the p coefficients of the order-p fit.
    """
    kmax = len(gamma) - 1
    pacf = np.zeros(kmax + 1)
    pacf[0] = 1.0
    coefs = [np.zeros(0)]
    var = [gamma[0]]
    phi = np.zeros(0)
    for p in range(1, kmax + 1):
        if var[-1] <= 0:
            pacf[p:] = np.nan
            break
        k = (gamma[p] - np.dot(phi, gamma[p - 1:0:-1])) / var[-1]
        phi = np.concatenate([phi - k * phi[::-1], [k]])
        pacf[p] = k
        coefs.append(phi.copy())
        var.append(var[-1] * (1 - k * k))
    return pacf, coefs, np.array(var)


def _spectrum_at_zero(n: int, acov: np.ndarray) -> float:
    """AR spectral density at frequency zero, order chosen by AIC (Yule-Walker fit)."""
    gamma = np.asarray(acov, dtype=float) / n
    if gamma[0] <= 0:
        return 0.0
    order_max = min(n - 1, int(math.floor(10 * math.log10(n))), len(gamma) - 1)
    _, coefs, var = durbin_levinson(gamma[: order_max + 1])
    with np.errstate(divide="ignore"):
        aic = n * np.log(var) + 2 * np.arange(len(var))
    p = int(np.nanargmin(np.where(np.isfinite(aic), aic, np.inf))) if np.isfinite(aic).any() else 0
    a = coefs[p]
    return float(var[p] * n / (n - p - 1) / (1 - a.sum()) ** 2)


@F.pandas_udf(T.DoubleType())
def spectrum_at_zero(n: pd.Series, acov: pd.Series) -> pd.Series:
    """Vectorised over groups: each row carries one chain's autocovariance sums."""
    return pd.Series([_spectrum_at_zero(int(k), np.asarray(a)) for k, a in zip(n, acov)])


def mc_standard_error(draws: DataFrame, min_draws: int = 3) -> DataFrame:
    """Time-series SE of each node's mean: chains' AR spectra at zero, averaged, over total draws."""
    ship_package(draws.sparkSession)
    by = ["run_id", "node", "chain"]
    longest = draws.groupBy(*by).count().agg(F.max("count")).first()[0] or 1
    max_lag = min(int(math.floor(10 * math.log10(max(longest, 1)))), max(longest - 1, 0))
    acov = lagged_autocovariances(draws, by, "iteration", "value", max(max_lag, 1))
    per_chain = acov.where(F.col("n") >= min_draws).select(
        "run_id", "node", "chain", spectrum_at_zero(F.col("n"), F.col("acov")).alias("S")
    )
    totals = draws.groupBy("run_id", "node").agg(F.count(F.lit(1)).alias("N"))
    return (
        per_chain.groupBy("run_id", "node")
        .agg(F.avg("S").alias("S"), F.count(F.lit(1)).cast("int").alias("n_chains"))
        .join(totals, ["run_id", "node"])
        .select("run_id", "node", F.sqrt(F.col("S") / F.col("N")).alias("ts_se"), "n_chains")
    )

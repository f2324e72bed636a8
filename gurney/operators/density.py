"""Gaussian kernel density estimates on per-series grids, as joins and aggregations.

Values are first counted per (series, value), so repeated values cost one row;
each is joined to its series' figures and then meets every grid point, made with
``sequence``, which sums the kernel over the series' distinct values. Work is distinct values × grid size
per series, spread over series by the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gurney.session import cut_lineage, spread

INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def kde(df: DataFrame, by: str, value: str, points: int, pad: str = "range", common_norm: bool = False) -> DataFrame:
    """Density per series on ``points`` evenly spaced grid points.

    Bandwidth is Scott's rule, s·n^(-1/5) with s the sample standard deviation.
    ``pad='range'`` extends the grid half the range past each end; ``pad='bw3'``
    three bandwidths. With ``common_norm`` each curve is scaled by its series'
    share of all values, so the curves together integrate to about 1. Series
    with fewer than two distinct values are left out.
    """
    vals = df.where(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("v"))
    # The only pass over the values: counts per distinct value, materialised
    # once; every statistic below is computed from them.
    counts = cut_lineage(vals.groupBy(by, "v").agg(F.count(F.lit(1)).alias("c")))
    first = counts.groupBy(by).agg(
        F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("_mean"),
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("k"),
    )
    spread_sq = counts.join(first.select(by, "_mean"), by).groupBy(by).agg(
        F.sum(F.col("c") * (F.col("v") - F.col("_mean")) ** 2).alias("_ss")
    )
    stats = first.join(spread_sq, by).withColumn(
        "s", F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    ).drop("_mean", "_ss")
    if common_norm:
        total = stats.agg(F.sum("n").alias("_total"))
        stats = stats.crossJoin(F.broadcast(total))
    stats = stats.where(F.col("k") >= 2).withColumn("bw", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    if pad == "range":
        start = F.col("lo") - (F.col("hi") - F.col("lo")) / 2
        stop = F.col("hi") + (F.col("hi") - F.col("lo")) / 2
    else:
        start = F.col("lo") - 3 * F.col("bw")
        stop = F.col("hi") + 3 * F.col("bw")
    # The grid is made after the join: a join might broadcast the few rows of ``stats`` together with all points made from them.
    ends = stats.select(by, "n", "bw", *(["_total"] if common_norm else []), start.alias("_start"), ((stop - start) / (points - 1)).alias("_step"))
    grid = spread(counts.join(ends, by), by).withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    grid = grid.withColumn("x", F.col("_start") + F.col("point") * F.col("_step"))
    z = (F.col("x") - F.col("v")) / F.col("bw")
    kern = F.col("c") * F.exp(-0.5 * z * z)
    summed = grid.groupBy(by, "point", "x", "n", "bw", *(["_total"] if common_norm else [])).agg(
        F.sum(kern).alias("_k")
    )
    dens = F.col("_k") * INV_SQRT_2PI / (F.col("n") * F.col("bw"))
    if common_norm:
        dens = dens * F.col("n") / F.col("_total")
    return summed.select(by, F.col("point").cast("int").alias("point"), "x", dens.alias("density"))

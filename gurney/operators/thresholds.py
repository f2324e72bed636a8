"""Status-colour thresholds: ranges per colour, inferred cut points and colour transitions.

Each hospital prints its total in green, amber or red. The cut points are not
published, so they are inferred from the observed totals: per colour the range
of totals seen, and where a colour change happens between neighbouring totals.
All of it is one aggregation or one window per hospital.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Status colours in rising order of severity.
COLOURS = ("green", "amber", "red")


def status_ranges(df: DataFrame, by: str = "hospital", value: str = "total", status: str = "total_status") -> DataFrame:
    """Per entity and colour: min and max of ``value`` (DOUBLE) and the row count.

    One aggregation with conditional expressions; a colour never seen gives
    NULL min and max and a count of 0. Rows without a value are ignored.
    """
    v = F.col(value).cast("double")
    aggs = []
    for c in COLOURS:
        hit = F.col(status) == c
        aggs += [
            F.min(F.when(hit, v)).alias(f"{c}_min"),
            F.max(F.when(hit, v)).alias(f"{c}_max"),
            F.count_if(hit).cast("bigint").alias(f"{c}_count"),
        ]
    return df.where(F.col(value).isNotNull()).groupBy(by).agg(*aggs)


def infer_thresholds(ranges: DataFrame) -> DataFrame:
    """Amber and red cut points from the colour ranges.

    A colour's threshold is just above the top of the colour below it, unless
    the colour itself was seen lower; with the lower colour unseen it is the
    colour's own minimum, and with the colour unseen there is no threshold.
    ``least`` skips NULLs, so each case is spelled out.
    """
    def cut(lower: str, upper: str):
        lo_max, up_min = F.col(f"{lower}_max"), F.col(f"{upper}_min")
        return F.when(up_min.isNull(), F.lit(None).cast("double")).when(
            lo_max.isNotNull(), F.least(lo_max + 1, up_min)
        ).otherwise(up_min)

    return ranges.withColumns({
        "amber_threshold": cut("green", "amber"),
        "red_threshold": cut("amber", "red"),
    })


def status_transitions(df: DataFrame, by: str = "hospital", value: str = "value", status: str = "status", date: str = "date") -> DataFrame:
    """Adjacent rows in value order (then date, then status) whose statuses differ.

    Rows are ordered by value, not by time, so a colour change between
    neighbouring values brackets a threshold. The window is partitioned by
    entity; each entity's rows are streamed in sorted order, never held whole.
    """
    w = Window.partitionBy(by).orderBy(F.col(value), F.col(date), F.col(status))
    prev = F.lag(F.struct(F.col(value).alias("v"), F.col(status).alias("s"), F.col(date).alias("d"))).over(w)
    paired = df.select(by, value, status, date, prev.alias("_prev"))
    return paired.where(F.col("_prev").isNotNull() & (F.col("_prev.s") != F.col(status))).select(
        by,
        F.col("_prev.v").alias("from_value"),
        F.col("_prev.s").alias("from_status"),
        F.col(value).alias("to_value"),
        F.col(status).alias("to_status"),
        (F.col(value) - F.col("_prev.v")).alias("difference"),
        F.col("_prev.d").alias("from_date"),
        F.col(date).alias("to_date"),
    )


def exact_boundaries(transitions: DataFrame, by: str = "hospital") -> DataFrame:
    """Transitions between values exactly one apart: the threshold is proven."""
    return transitions.where(F.col("difference") == 1).select(
        by,
        "from_date",
        F.concat(F.col("from_status"), F.lit("→"), F.col("to_status")).alias("boundary_type"),
        F.col("from_value").cast("bigint").alias("below_threshold"),
        F.col("to_value").cast("bigint").alias("at_threshold"),
        F.lit(True).alias("proven"),
    )


def threshold_counts(thresholds: DataFrame) -> DataFrame:
    """Hospitals per amber and per red threshold value, NULL thresholds left out."""
    long = thresholds.select(
        F.explode(F.array(
            F.struct(F.lit("amber").alias("threshold_type"), F.col("amber_threshold").alias("threshold")),
            F.struct(F.lit("red").alias("threshold_type"), F.col("red_threshold").alias("threshold")),
        )).alias("t")
    ).select("t.*")
    return long.where(F.col("threshold").isNotNull()).groupBy("threshold_type", "threshold").agg(
        F.count(F.lit(1)).alias("n_hospitals")
    )

"""Long/wide reshaping and panel completion.

Data stays long; ``to_wide`` is for export only. Pivot column values are a
bounded set (weeks or series), collected once so the pivot needs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def to_wide(df: DataFrame, index: str, columns: str, value: str, fmt=None) -> DataFrame:
    """One row per ``index``, one column per distinct ``columns`` value (duplicates averaged)."""
    key = F.col(columns) if fmt is None else fmt(F.col(columns))
    keyed = df.withColumn("_col", key.cast("string"))
    names = [r[0] for r in keyed.select("_col").distinct().orderBy("_col").collect()]
    return keyed.groupBy(index).pivot("_col", names).agg(F.avg(value))


def to_long(wide: DataFrame, ids, name: str = "column", value: str = "value") -> DataFrame:
    """Melt every non-id column into (name, value) rows, keeping NULL cells."""
    ids = list(ids)
    cols = [c for c in wide.columns if c not in ids]
    return wide.unpivot(ids, cols, name, value)


def complete_panel(df: DataFrame, series: str, date: str, value: str = "value") -> DataFrame:
    """Every seen date for every seen series, NULL where a series has no row.

    The set of series is gathered into one row (it is a dimension: regions,
    not data rows), attached to each distinct date and exploded, so the grid
    is built without a join between the two key sets.
    """
    names = df.agg(F.sort_array(F.collect_set(series)).alias("_series"))
    grid = df.select(date).distinct().join(F.broadcast(names), how="cross").select(
        date, F.explode("_series").alias(series)
    )
    return grid.join(df.select(series, date, value), [series, date], "left")


def weekly_panel(weekly: DataFrame, series: str = "region", week: str = "week_end", value: str = "value") -> DataFrame:
    """Region-by-week panel over the common span with 1-based ``t`` and a completeness flag.

    The span is the earliest and latest week over all series; each series gets
    one row per week in it. Work is per series and bounded by the calendar.
    """
    span = weekly.agg(F.min(week).alias("first_week"), F.max(week).alias("last_week"))
    per_series = weekly.select(series).distinct().join(F.broadcast(span), how="cross")
    grid = per_series.select(
        series,
        "first_week",
        F.explode(F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))).alias(week),
    )
    panel = grid.join(weekly.select(series, week, value), [series, week], "left")
    by_series = Window.partitionBy(series)
    return panel.select(
        series,
        (F.datediff(week, "first_week") / 7 + 1).cast("int").alias("t"),
        week,
        value,
        (F.count(value).over(by_series) == F.count(F.lit(1)).over(by_series)).alias("complete"),
    )


def transpose_panel(df: DataFrame, key: str, name: str = "column") -> DataFrame:
    """Series-by-period becomes period-by-series: unpivot every column, then pivot by ``key``."""
    long = to_long(df, [key], name, "value")
    return to_wide(long, name, key, "value")

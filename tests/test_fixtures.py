"""Literal expected values: thresholds, week labels, per-capita rates, the model's formulas, a weekly cycle."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gurney.functions import week_ending_sunday
from gurney.operators import rollups, thresholds, timeseries


@pytest.mark.parametrize("green_max,amber_min,amber_max,red_min,amber_t,red_t", [
    (2, 4, 4, 6, 3, 5),
    (6, 7, 10, 11, 7, 11),
    (10, 15, 15, 16, 11, 16),
    (14, None, None, 17, None, 17),
    (8, None, None, None, None, None),
    (None, 5, 6, None, 5, None),
])
def test_threshold_cases(spark, green_max, amber_min, amber_max, red_min, amber_t, red_t):
    row = spark.createDataFrame(
        [(None if green_max is None else float(green_max), None if amber_min is None else float(amber_min),
          None if amber_max is None else float(amber_max), None if red_min is None else float(red_min))],
        "green_max double, amber_min double, amber_max double, red_min double",
    )
    got = thresholds.infer_thresholds(row).first()
    assert got.amber_threshold == (None if amber_t is None else float(amber_t))
    assert got.red_threshold == (None if red_t is None else float(red_t))


def test_week_labels(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2025, 11, 15), dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_ending_sunday("d")).collect()]
    assert got == [dt.date(2023, 1, 1), dt.date(2023, 1, 8), dt.date(2025, 11, 16), dt.date(2023, 12, 31), dt.date(2024, 1, 7)]


def test_per_capita_daily_value(spark):
    obs = spark.createDataFrame([("H1", dt.date(2023, 1, 1), "Mid West", 30), ("H2", dt.date(2023, 1, 1), "Mid West", 18),
                                 ("H3", dt.date(2023, 1, 1), "Mid West", None)],
                                "hospital string, date date, region string, total long")
    pop = spark.createDataFrame([("Mid West", 400000, 1), ("Mid West", 413059, 2)], "region string, population long, row_no int")
    got = rollups.daily_rollup(obs, pop).first()
    assert got.value == pytest.approx(1.162061594106411, rel=1e-12)


def test_all_missing_group_sums_to_zero_and_zero_population_gives_null(spark):
    obs = spark.createDataFrame([("H1", dt.date(2023, 1, 1), "A", None), ("H2", dt.date(2023, 1, 1), "B", 5)],
                                "hospital string, date date, region string, total long")
    pop = spark.createDataFrame([("A", 100, 1), ("B", 0, 1)], "region string, population long, row_no int")
    got = {r.region: r.value for r in rollups.daily_rollup(obs, pop).collect()}
    assert got == {"A": 0.0, "B": None}


def test_periodogram_finds_weekly_cycle(spark):
    n = 364
    rows = [("R", i, 10 + 3 * math.sin(2 * math.pi * i / 7)) for i in range(n)]
    df = spark.createDataFrame(rows, "region string, t int, value double")
    best = timeseries.periodogram(df, "region", "t", "value").orderBy(F.col("density").desc()).first()
    assert best.period == pytest.approx(7.0)

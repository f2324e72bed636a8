"""Regional rate roll-ups, panels and profiles agree with their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gurney.plans import rates
from tests.oracle import assert_same, duck

CASES = [
    (rates.daily_rates, rates.DAILY_REGIONAL_RATES_SQL),
    (rates.weekly_rates, rates.WEEKLY_REGIONAL_RATES_SQL),
    (rates.weekly_rates_dated_map, rates.WEEKLY_RATES_DATED_MAP_SQL),
    (rates.weekday_profile, rates.WEEKDAY_PROFILE_SQL),
    (rates.daily_complete_panel, rates.DAILY_COMPLETE_PANEL_SQL),
    (rates.model_input_panel, rates.MODEL_INPUT_PANEL_SQL),
    (rates.dashboard_region_labels, rates.DASHBOARD_REGION_LABELS_SQL),
    (rates.weekly_panel_unpivot, rates.WEEKLY_PANEL_UNPIVOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir), sql)


def test_weekly_sums_equal_daily_sums(spark, mid_dir):
    daily = rates.daily_rates(spark, mid_dir).agg(F.sum("value")).first()[0]
    weekly = rates.weekly_rates(spark, mid_dir).agg(F.sum("value"), F.sum("n_days")).first()
    n_daily = rates.daily_rates(spark, mid_dir).count()
    assert abs(daily - weekly[0]) < 1e-6 * max(1.0, abs(daily))
    assert weekly[1] == n_daily


def test_unpivot_round_trip_equals_panel_on_weeks_with_data(spark, mid_dir, small_dir):
    for d in (mid_dir, small_dir):
        back = rates.weekly_panel_unpivot(spark, d)
        panel = rates.model_input_panel(spark, d).select("region", "week_end", "value")
        seen = rates.weekly_rates(spark, d).select("week_end").distinct()
        panel = panel.join(seen, "week_end", "left_semi").select("region", "week_end", "value")
        assert back.exceptAll(panel).count() == 0
        assert panel.exceptAll(back).count() == 0


def test_dated_lookup_switches_on_the_changeover_day(spark):
    import datetime as dt

    from gurney.operators import cleaning

    sites = spark.createDataFrame(
        [("Alpha Hospital", "West", dt.date(2023, 1, 1), dt.date(2024, 2, 1)),
         ("Alpha Hospital", "North", dt.date(2024, 2, 1), None),
         ("Alpha Hospital", "North", dt.date(2024, 2, 1), None),  # a copied row
         ("Beta Infirmary", "West", dt.date(2023, 1, 1), None)],
        "site string, region string, valid_from date, valid_to date",
    )
    obs = spark.createDataFrame(
        [("Alpha Hospital", dt.date(2024, 1, 31), 3), ("Alpha Hospital", dt.date(2024, 2, 1), 4),
         ("Gamma Clinic", dt.date(2024, 2, 1), 5), ("Beta Infirmary", dt.date(2022, 12, 31), 1)],
        "hospital string, date date, total long",
    )
    got = sorted((r.hospital, r.date, r.region) for r in cleaning.assign_region_at(obs, sites).collect())
    assert got == [("Alpha Hospital", dt.date(2024, 1, 31), "West"), ("Alpha Hospital", dt.date(2024, 2, 1), "North")]
    current = {r.hospital: r.region for r in cleaning.assign_region(obs, sites).collect()}
    assert current == {"Alpha Hospital": "North", "Gamma Clinic": None, "Beta Infirmary": "West"}

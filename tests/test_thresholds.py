"""Threshold inference and colour transitions: SQL agreement and literal cases."""

from __future__ import annotations

import datetime as dt

import pytest

from gurney.operators import thresholds as th
from gurney.plans import thresholds as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.hospital_thresholds, plans.HOSPITAL_THRESHOLDS_SQL),
    (plans.threshold_distribution, plans.THRESHOLD_DISTRIBUTION_SQL),
    (plans.colour_transitions, plans.COLOUR_TRANSITIONS_SQL),
    (plans.exact_boundaries, plans.EXACT_BOUNDARIES_SQL),
    (plans.threshold_checks, plans.THRESHOLD_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir), sql)


def _obs(spark, rows):
    return spark.createDataFrame(rows, "hospital string, total long, total_status string")


def test_missing_amber_gives_no_amber_threshold(spark):
    rows = [("A", v, "green") for v in (3, 9, 14)] + [("A", v, "red") for v in (17, 20)]
    out = plans.thresholds_from_observations(_obs(spark, rows)).first()
    assert out.amber_threshold is None
    assert out.red_threshold == 17.0
    assert out.amber_count == 0 and out.green_max == 14.0


def test_threshold_sits_above_lower_colour_unless_seen_lower(spark):
    rows = [("A", 10, "green"), ("A", 8, "amber"), ("A", 12, "amber"), ("A", 30, "red"), ("A", None, "red")]
    out = plans.thresholds_from_observations(_obs(spark, rows)).first()
    assert out.amber_threshold == 8.0
    assert out.red_threshold == 13.0
    assert out.red_count == 1


def test_none_status_and_null_colour_count_for_no_colour(spark):
    rows = [("A", 5, "none"), ("A", 6, None), ("A", 7, "amber")]
    out = plans.thresholds_from_observations(_obs(spark, rows)).first()
    assert (out.green_count, out.amber_count, out.red_count) == (0, 1, 0)
    assert out.amber_threshold == 7.0


def test_transitions_follow_value_order_and_keep_none(spark):
    d = dt.date(2025, 1, 1)
    rows = [
        ("A", 5.0, "green", d), ("A", 6.0, "amber", d + dt.timedelta(1)),
        ("A", 6.0, "green", d + dt.timedelta(2)), ("A", 9.0, "none", d + dt.timedelta(3)),
        ("B", 1.0, "red", d),
    ]
    df = spark.createDataFrame(rows, "hospital string, value double, status string, date date")
    got = sorted(tuple(r) for r in th.status_transitions(df).collect())
    assert got == [
        ("A", 5.0, "green", 6.0, "amber", 1.0, d, d + dt.timedelta(1)),
        ("A", 6.0, "amber", 6.0, "green", 0.0, d + dt.timedelta(1), d + dt.timedelta(2)),
        ("A", 6.0, "green", 9.0, "none", 3.0, d + dt.timedelta(2), d + dt.timedelta(3)),
    ]
    exact = th.exact_boundaries(th.status_transitions(df)).collect()
    assert [(r.boundary_type, r.below_threshold, r.at_threshold, r.proven) for r in exact] == [("green→amber", 5, 6, True)]


def test_threshold_checks_compare_inferred_and_exact(spark, mid_dir):
    got = {r.hospital: r for r in plans.threshold_checks(spark, mid_dir).collect()}
    th = {r.hospital: r for r in plans.hospital_thresholds(spark, mid_dir).collect()}
    ex = plans.exact_boundaries(spark, mid_dir).collect()
    assert set(got) == set(th)
    for h, r in got.items():
        mine = [e for e in ex if e.hospital == h]
        amber = sorted({float(e.at_threshold) for e in mine if e.boundary_type == "green→amber"})
        reversed_ = sum(e.boundary_type in ("amber→green", "red→amber", "red→green") for e in mine)
        assert r.n_exact == len(mine) and r.n_reversed == reversed_
        assert r.exact_amber == (amber[0] if amber else None)
        if amber and th[h].amber_threshold is not None:
            assert r.amber_consistent == (len(amber) == 1 and amber[0] == th[h].amber_threshold)
        else:
            assert r.amber_consistent is None

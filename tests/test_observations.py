"""Cleaning, audits and inventories agree with their SQL statements."""

from __future__ import annotations

import pytest

from gurney.plans import observations as obs
from tests.oracle import assert_same, duck

CASES = [
    (obs.clean_observations, obs.CLEAN_OBSERVATIONS_SQL),
    (obs.trolley_totals_audit, obs.TROLLEY_TOTALS_AUDIT_SQL),
    (obs.negative_count_audit, obs.NEGATIVE_COUNT_AUDIT_SQL),
    (obs.unmapped_sites, obs.UNMAPPED_SITES_SQL),
    (obs.lowest_total_sites, obs.LOWEST_TOTAL_SITES_SQL),
    (obs.missing_total_counts, obs.MISSING_TOTAL_COUNTS_SQL),
    (obs.hospital_daily_totals, obs.HOSPITAL_DAILY_TOTALS_SQL),
    (obs.status_coverage, obs.STATUS_COVERAGE_SQL),
    (obs.store_key_counts, obs.STORE_KEY_COUNTS_SQL),
    (obs.name_inventory, obs.NAME_INVENTORY_SQL),
    (obs.population_lookup_audit, obs.POPULATION_LOOKUP_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir), sql)


def test_only_plain_decimal_text_is_a_count(spark):
    from gurney.functions.text import parse_count

    rows = spark.createDataFrame([("9d",), ("12f",), ("0x1p3",), (" 9.0",), ("-3",), ("n/a",), ("",)], "v string")
    assert [r[0] for r in rows.select(parse_count("v")).collect()] == [None, None, None, 9, -3, None, None]

"""Store writes: appends, duplicate-free merges, staged rewrites and half-year chunks."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gurney import session
from gurney.plans import store as jobs
from gurney.sources import store
from gurney.sources.tables import RAW_COUNTS_SCHEMA, read_table
from tests.oracle import assert_same, duck

CASES = [
    (jobs.counted_append, jobs.COUNTED_APPEND_SQL),
    (jobs.append_without_duplicates, jobs.APPEND_WITHOUT_DUPLICATES_SQL),
    (jobs.store_deduplication, jobs.STORE_DEDUPLICATION_SQL),
    (jobs.chunked_backfill_write, jobs.CHUNKED_BACKFILL_WRITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir), sql)


def _row(day, name, total, ts, colour=None):
    return (day, name, None, None, total, colour, None, None, None, None, None, ts)


def test_versioned_rewrite_keeps_old_version_readable(spark, small_dir):
    path = tempfile.mkdtemp(prefix="gurney-versions-") + "/store"
    raw = read_table(spark, small_dir, "trolley_counts")
    first = store.write_next(raw, path)
    before, removed, remaining = jobs.rewrite_distinct(spark, path)
    assert before == raw.count() and remaining == raw.distinct().count() and removed == before - remaining
    assert store.versions(spark, path) == [1, 2]
    assert spark.read.parquet(first).count() == before
    assert store.current(spark, path).endswith("version=000002")


def test_rewriting_one_chunk_leaves_the_others(spark):
    path = tempfile.mkdtemp(prefix="gurney-chunks-") + "/obs"
    rows = [("A", dt.date(2024, 1, 5)), ("A", dt.date(2024, 6, 1)), ("A", dt.date(2024, 6, 2)), ("A", dt.date(2025, 3, 3))]
    df = spark.createDataFrame(rows, "hospital string, date date")
    jobs.write_chunks(df, path)
    halves = {(r.year, r.half): r.n for r in spark.read.parquet(path).groupBy("year", "half").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert halves == {(2024, 1): 2, (2024, 2): 1, (2025, 1): 1}
    jobs.write_chunks(spark.createDataFrame([("B", dt.date(2024, 7, 1))], "hospital string, date date"), path)
    got = sorted((r.hospital, r.date) for r in spark.read.parquet(path).collect())
    assert got == [("A", dt.date(2024, 1, 5)), ("A", dt.date(2024, 6, 1)), ("A", dt.date(2025, 3, 3)), ("B", dt.date(2024, 7, 1))]


def test_appends_go_on_from_an_existing_store(spark, small_dir, tmp_path):
    from gurney.plans import store as jobs

    path = str(tmp_path / "distinct")
    first = jobs.append_without_duplicates(spark, small_dir, path).toPandas()
    again = jobs.append_without_duplicates(spark, small_dir, path).toPandas()
    assert len(again) == len(first) and again["rows_added"].sum() == 0
    assert set(again["rows_after"]) == {first["rows_added"].sum()} == {spark.read.parquet(path).count()}

    path = str(tmp_path / "counted")
    total = jobs.counted_append(spark, small_dir, path).toPandas()["rows_added"].sum()
    assert jobs.counted_append(spark, small_dir, path).toPandas()["rows_before"].min() == total


def test_more_rows_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    rows = spark.range(1000).selectExpr("id % 700 AS a", "if(id % 7 = 0, NULL, 'x') AS b")
    found = session.dealt(rows).distinct()
    assert found.count() == rows.toPandas().drop_duplicates().shape[0]
    assert found.rdd.getNumPartitions() == 20

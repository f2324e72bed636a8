"""Every table writer produces what it describes, read back from a scratch folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gurney.plans import model, observations, pages, written
from gurney.sources import store


def _tmp():
    return tempfile.mkdtemp(prefix="gurney-write-")


def test_cleaned_table_by_year(spark, small_dir):
    path = _tmp()
    rows = written.clean_observations(spark, small_dir, path)
    assert rows.columns == observations.clean_observations(spark, small_dir).columns
    back = spark.read.parquet(store.current(spark, path))
    assert back.count() == rows.count() and back.where(F.col("year") != F.year("date")).count() == 0
    years = {r[0] for r in rows.select(F.year("date")).distinct().collect()}
    assert {n for n in os.listdir(store.current(spark, path)) if n.startswith("year=")} == {f"year={y}" for y in years}


def test_one_table_per_parameter_family(spark, mid_dir):
    path = _tmp()
    fit = written.seasonal_ar1_fit(spark, mid_dir, path)
    current = store.current(spark, f"{path}/parameters")
    assert {n for n in os.listdir(current) if "=" in n} == {f"parameter={p}" for p in ("alpha", "beta", "gamma", "tau", "phi")}
    assert spark.read.parquet(current).count() == fit.count()
    gaps = {r.region for r in spark.read.parquet(store.current(spark, f"{path}/left_out")).collect()}
    assert gaps == {r.region for r in model.regions_left_out(spark, mid_dir).collect()}
    assert gaps.isdisjoint({r.region for r in fit.where(F.col("region").isNotNull()).collect()})


def test_range_ingest_appends_ok_days_and_rejects_once(spark, mid_dir):
    out = _tmp()
    for _ in range(2):
        report = pages.report_range_ingest(spark, mid_dir, records_path=f"{out}/records", rejects_path=f"{out}/rejects")
    ok_days = {r.date for r in report.where("outcome = 'ok'").collect()}
    recs = spark.read.parquet(f"{out}/records")
    assert {r.report_date for r in recs.select("report_date").distinct().collect()} == ok_days
    assert recs.count() == report.agg(F.sum("n_records")).first()[0]
    rejects = spark.read.parquet(store.current(spark, f"{out}/rejects"))
    assert rejects.where("outcome = 'ok'").count() == 0
    assert rejects.count() == report.where("outcome <> 'ok'").count()


def test_a_day_that_succeeds_later_is_no_longer_rejected(spark, small_dir, tmp_path):
    good = pages.pages(spark, small_dir).orderBy("page_id")
    records = pages.colour_report_extract(spark, small_dir)
    page = records.orderBy("page_id").first()
    first, later, rejects = (str(tmp_path / n) for n in ("first", "later", "rejects"))
    good.where(F.col("page_id") == page["page_id"]).withColumn("html", F.lit("<p>no table yet</p>")).write.parquet(f"{first}/report_pages.parquet")
    good.where(F.col("page_id") == page["page_id"]).write.parquet(f"{later}/report_pages.parquet")
    day, before = str(page["report_date"]), str(page["report_date"] - dt.timedelta(days=1))
    held = lambda: {str(r["date"]) for r in spark.read.parquet(store.current(spark, rejects)).collect()}
    pages.report_range_ingest(spark, first, before, day, rejects_path=rejects)
    assert held() == {before, day}
    pages.report_range_ingest(spark, later, day, day, rejects_path=rejects)
    assert held() == {before}


def test_range_ingest_reads_only_pages_of_the_range(spark, mid_dir):
    days = sorted(r.report_date for r in pages.pages(spark, mid_dir).select("report_date").distinct().collect())
    first, last = days[1], days[len(days) // 2]
    out = _tmp()
    report = pages.report_range_ingest(spark, mid_dir, str(first), str(last), f"{out}/records", f"{out}/rejects")
    assert report.agg(F.sum("n_pages")).first()[0] == pages.pages(spark, mid_dir).where(F.col("report_date").between(first, last)).count()
    assert spark.read.parquet(f"{out}/records").where(~F.col("report_date").between(first, last)).count() == 0


def test_colour_records_are_appended_once(spark, small_dir):
    path = f"{_tmp()}/records"
    for _ in range(2):
        records = pages.colour_report_extract(spark, small_dir, path)
    assert spark.read.parquet(path).exceptAll(records).count() == 0
    assert spark.read.parquet(path).count() == records.count() > 0


@pytest.mark.parametrize("job", [
    written.clean_observations, written.hospital_thresholds, written.exact_boundaries, written.posterior_summary, written.parameter_tables,
], ids=lambda job: job.__name__)
def test_a_rerun_replaces_the_table(spark, small_dir, job):
    path = f"{_tmp()}/table"
    job(spark, small_dir, path)
    rows = job(spark, small_dir, path)
    back = spark.read.parquet(store.current(spark, path)).select(rows.columns)
    assert len(store.versions(spark, path)) == 2 and back.count() == rows.count() > 0


def test_rates_and_bands_are_written_long_and_wide(spark, small_dir):
    out = _tmp()
    weekly = written.weekly_rates(spark, small_dir, f"{out}/weekly")
    wide = spark.read.parquet(store.current(spark, f"{out}/weekly/wide"))
    assert wide.count() == weekly.select("region").distinct().count()
    daily = written.daily_rates(spark, small_dir, f"{out}/daily")
    assert spark.read.parquet(store.current(spark, f"{out}/daily/wide")).count() == daily.select("date").distinct().count()
    bands = written.credible_bands(spark, small_dir, f"{out}/bands")
    assert spark.read.parquet(store.current(spark, f"{out}/bands/q975")).count() == bands.select("target", "t").distinct().count()

"""Streams over files equal the batch jobs, whatever the batch boundaries, order or restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gurney.plans import observations, pages, rates, thresholds
from gurney.sources.tables import read_table
from gurney.streaming import updates


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_counts(spark, small_dir):
    """The raw table cut into three files, newest scrapes first, so old days arrive late."""
    folder = tempfile.mkdtemp(prefix="gurney-stream-src-")
    raw = read_table(spark, small_dir, "trolley_counts").withColumn("_part", F.abs(F.hash("hospital", "scraped_at")) % 3)
    for k, part in enumerate([2, 0, 1]):
        raw.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"f{k}"))
    src = os.path.join(folder, "incoming")
    os.makedirs(src)
    return folder, src


def _arrive(folder, src, k):
    part = os.path.join(folder, f"f{k}")
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            os.link(os.path.join(part, name), os.path.join(src, f"f{k}-{name}"))


def test_store_and_derived_tables_equal_batch_after_restarts(spark, small_dir, split_counts):
    folder, src = split_counts
    out = tempfile.mkdtemp(prefix="gurney-stream-out-")
    ckpt = os.path.join(out, "_ck")
    for k in range(3):
        _arrive(folder, src, k)
        updates.run_observation_stream(spark, small_dir, out, ckpt, source=src, rates=True, thresholds=True, max_files_per_trigger=1)
    updates.run_observation_stream(spark, small_dir, out, ckpt, source=src, rates=True, thresholds=True)
    _same(updates.store_view(spark, small_dir, out), observations.clean_observations(spark, small_dir))
    got_rates = spark.read.parquet(updates.ObservationUpdater._state_before(spark, os.path.join(out, "daily_rates"), None)).select("region", "date", "value")
    _same(got_rates, rates.daily_rates(spark, small_dir))
    got_th = spark.read.parquet(updates.ObservationUpdater._state_before(spark, os.path.join(out, "thresholds"), None))
    _same(got_th, thresholds.hospital_thresholds(spark, small_dir))
    reports = updates.batch_reports(spark, out).orderBy("batch_id").collect()
    assert len(reports) == 3
    assert reports[-1].rows_after == observations.clean_observations(spark, small_dir).count()
    assert all(r.rows_after == r.rows_before + r.rows_added for r in reports)


def test_replayed_batch_adds_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="gurney-replay-")
    handler = updates.ObservationUpdater(
        out, read_table(spark, small_dir, "site_regions"), read_table(spark, small_dir, "catchment_population")
    )
    batch = read_table(spark, small_dir, "trolley_counts")
    handler(batch, 0)
    first = updates.store_view(spark, small_dir, out)
    n = first.count()
    handler(batch, 0)
    assert updates.store_view(spark, small_dir, out).count() == n
    assert spark.read.parquet(os.path.join(out, "log")).count() == batch.transform(
        lambda d: updates.cleaning.latest_per_key(updates.cleaning.drop_subtotals(updates.cleaning.type_records(d)))
    ).count()


def test_folding_the_log_changes_nothing_for_readers(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(updates, "FOLD_AFTER", 2)
    out, log = str(tmp_path), str(tmp_path / "log")
    handler = updates.ObservationUpdater(out, read_table(spark, small_dir, "site_regions"), read_table(spark, small_dir, "catchment_population"), rates=True)
    raw = read_table(spark, small_dir, "trolley_counts")
    parts = [raw.where(F.pmod(F.hash("hospital", "scraped_at"), F.lit(4)) == k) for k in range(4)]
    for k, part in enumerate([*parts, raw.limit(20)]):
        handler(part, k)
        handler(part, k)  # a replay
    assert updates.complete_batches(spark, updates.snapshot_path(log)) == [1, 3]
    assert len([n for n in os.listdir(f"{log}/batch_id=4") if n.startswith("part-")]) == 1
    _same(updates.store_view(spark, small_dir, out), observations.clean_observations(spark, small_dir))
    _same(spark.read.parquet(updates.ObservationUpdater._state_before(spark, f"{out}/daily_rates", None)).select("region", "date", "value"), rates.daily_rates(spark, small_dir))


def test_page_stream_equals_batch_extraction(spark, mid_dir):
    out = tempfile.mkdtemp(prefix="gurney-pages-")
    got = updates.streaming_page_extract(spark, mid_dir, out)
    _same(got, pages.colour_report_extract(spark, mid_dir))
    rejects = spark.read.parquet(os.path.join(out, "rejects")).select("page_id", "reason")
    _same(rejects, pages.colour_report_rejects(spark, mid_dir).select("page_id", "reason"))
    updates.run_page_stream(spark, mid_dir, out)
    _same(spark.read.parquet(os.path.join(out, "records")).drop("batch_id"), got)

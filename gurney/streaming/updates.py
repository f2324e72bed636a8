"""Daily updates as Structured Streaming jobs over arriving files.

The observation store is a log of typed batch rows, one folder per micro-batch
(``batch_id=N``), and a snapshot that stands for the older batches. After some
batches the log is folded into the next snapshot, so a read opens one snapshot
and a few batches however long the stream has run. A replayed micro-batch
overwrites its own folder, so it adds nothing. Reading the store resolves each
hospital-day with the same ``max(struct)`` reduction as the batch cleaning
(latest scrape, then largest total); the reduction is commutative, so the store
equals the batch result whatever the batch boundaries, arrival order or
restarts, and reports for any past date are accepted whenever they arrive.

Derived tables are maintained per micro-batch for the keys it touches only:
daily rates for the affected dates, thresholds for the affected hospitals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.operators import cleaning, rollups
from gurney.plans.thresholds import thresholds_from_observations
from gurney.session import scratch_path
from gurney.sources import store
from gurney.sources.tables import PAGES_SCHEMA, RAW_COUNTS_SCHEMA, read_table, table_path

RESOLVED_COLUMNS = [c for c in cleaning.OBSERVATION_COLUMNS if c != "region"]

#: Micro-batches after which the log is folded into the next snapshot.
FOLD_AFTER = 20

RECORD_SCHEMA = (
    "page_id long, report_date date, record_no int, hospital string, ed string, ward string, total string, "
    "total_status string, surge string, delayed string, delayed_status string, over_24h string, over_24h_75plus string"
)


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path: a folder as is, a single file as a one-file glob."""
    fs, p = store._fs(spark, path)
    if fs.exists(p) and fs.isFile(p):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _month(date_col: str = "date") -> F.Column:
    return F.date_format(F.col(date_col), "yyyy-MM")


def complete_batches(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """Micro-batches (earlier than ``before``, if given) whose folder under ``path`` is complete, in order."""
    fs, p = store._fs(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name[len("batch_id="):]))
    return sorted(i for i in ids if before is None or i < before)


def snapshot_path(log_path: str) -> str:
    return f"{log_path}-snapshot"


def read_store(spark: SparkSession, log_path: str, months=None, before: int | None = None, days=None) -> DataFrame:
    """Resolved store rows: one per hospital and date (no region).

    ``before`` gives the store as it was before that micro-batch. ``months`` limits
    the read to those month partitions of the snapshot, ``days`` to those dates.
    """
    schema = cleaning.type_records(spark.createDataFrame([], RAW_COUNTS_SCHEMA)).schema
    folded = complete_batches(spark, snapshot_path(log_path), before)[-1:]
    later = [i for i in complete_batches(spark, log_path, before) if not folded or i > folded[0]]
    rows = spark.createDataFrame([], schema).withColumn("month", _month())
    if folded:
        rows = spark.read.parquet(f"{snapshot_path(log_path)}/batch_id={folded[0]}").select(*RESOLVED_COLUMNS, "month")
    if later:
        log = spark.read.schema(schema).parquet(*[f"{log_path}/batch_id={i}" for i in later])
        rows = rows.unionByName(log.select(*RESOLVED_COLUMNS).withColumn("month", _month()))
    if months is not None:
        rows = rows.where(F.col("month").isin(*months))
    if days is not None:
        rows = rows.where(F.col("date").isin(*days))
    return cleaning.latest_per_key(rows.select(*RESOLVED_COLUMNS)).select(*RESOLVED_COLUMNS)


def fold_log(spark: SparkSession, log_path: str, before: int, after: int | None = None) -> bool:
    """Write the next snapshot when ``after`` batches or more have come since the last one; earlier folders stay.

    Only batches before ``before`` are folded: that one may still be replayed.
    """
    folded = complete_batches(spark, snapshot_path(log_path), before)[-1:] or [-1]
    later = [i for i in complete_batches(spark, log_path, before) if i > folded[0]]
    if len(later) < (after or FOLD_AFTER):
        return False
    rows = read_store(spark, log_path, before=before).withColumn("month", _month())
    rows.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{snapshot_path(log_path)}/batch_id={later[-1]}")
    return True


class ObservationUpdater:
    """``foreachBatch`` handler: upsert a micro-batch and refresh what depends on it."""

    def __init__(self, out_dir: str, site_regions: DataFrame, population: DataFrame | None = None,
                 rates: bool = False, thresholds: bool = False):
        self.out_dir = out_dir
        self.log_path = f"{out_dir}/log"
        self.site_regions = site_regions
        self.population = population
        self.rates = rates
        self.thresholds = thresholds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fold_log(spark, self.log_path, batch_id)
        typed = cleaning.latest_per_key(cleaning.drop_subtotals(cleaning.type_records(batch))).select(*RESOLVED_COLUMNS).persist()
        months = [r[0] for r in typed.select(_month()).distinct().collect()]
        keys = typed.select("hospital", "date")
        known = read_store(spark, self.log_path, months, batch_id).select("hospital", "date")
        added = keys.join(known, ["hospital", "date"], "left_anti").count()
        before = self._rows_before(spark, batch_id)
        # Spark joins a small batch into one file and splits a large one by size.
        typed.hint("rebalance").write.mode("overwrite").parquet(f"{self.log_path}/batch_id={batch_id}")
        report = spark.createDataFrame(
            [(batch_id, before, added, before + added)],
            "batch_id long, rows_before long, rows_added long, rows_after long",
        )
        report.write.mode("overwrite").parquet(f"{self.out_dir}/report/batch_id={batch_id}")
        if self.rates:
            self._refresh_rates(spark, typed, months, batch_id)
        if self.thresholds:
            self._refresh_thresholds(spark, typed, months, batch_id)
        typed.unpersist()

    def _rows_before(self, spark: SparkSession, batch_id: int) -> int:
        path = f"{self.out_dir}/report"
        if not store.exists(spark, path):
            return 0
        prev = spark.read.parquet(path).where(F.col("batch_id") < batch_id).agg(F.max_by("rows_after", "batch_id")).first()[0]
        return int(prev or 0)

    def _refresh_rates(self, spark: SparkSession, typed: DataFrame, months, batch_id: int) -> None:
        """Recompute the daily rates of the dates this batch touched and keep the others.

        The table has one row per region and day, so it is written whole as
        this batch's version; a replay starts again from the version before.
        """
        # The batch's distinct report days (bounded by the calendar).
        days = [r[0] for r in typed.select("date").distinct().collect()]
        obs = cleaning.assign_region(read_store(spark, self.log_path, months, days=days), self.site_regions)
        daily = rollups.daily_rollup(obs, self.population)
        earlier = self._state_before(spark, f"{self.out_dir}/daily_rates", batch_id)
        if earlier:
            daily = spark.read.parquet(earlier).where(~F.col("date").isin(*days)).unionByName(daily)
        daily.hint("rebalance").write.mode("overwrite").parquet(f"{self.out_dir}/daily_rates/batch_id={batch_id}")

    def _refresh_thresholds(self, spark: SparkSession, typed: DataFrame, months, batch_id: int) -> None:
        """Update per-hospital colour histograms by this batch's changes, then its hospitals' thresholds.

        The histogram counts resolved hospital-days per (hospital, status,
        total). A batch removes the previous winner of each hospital-day it
        touches and adds the new one, so the work depends on the batch, not on
        the store's history. State is versioned by micro-batch: a replay starts
        again from the previous batch's state and overwrites its own.
        """
        keys = typed.select("hospital", "date")
        before = read_store(spark, self.log_path, months, batch_id).join(keys, ["hospital", "date"], "left_semi")
        after = cleaning.latest_per_key(
            before.unionByName(typed.select(*RESOLVED_COLUMNS))
        ).select(*RESOLVED_COLUMNS)
        delta = (
            before.select("hospital", "total_status", "total", F.lit(-1).alias("c"))
            .unionByName(after.select("hospital", "total_status", "total", F.lit(1).alias("c")))
            .where(F.col("total").isNotNull())
        )
        hist_path = f"{self.out_dir}/histogram"
        prev = self._state_before(spark, hist_path, batch_id)
        base = spark.read.parquet(prev) if prev else spark.createDataFrame([], HISTOGRAM_SCHEMA)
        hist = base.select("hospital", "total_status", "total", "c").unionByName(delta).groupBy(
            "hospital", "total_status", "total"
        ).agg(F.sum("c").alias("c")).where(F.col("c") != 0)
        hist.write.mode("overwrite").parquet(f"{hist_path}/batch_id={batch_id}")
        hist = spark.read.parquet(f"{hist_path}/batch_id={batch_id}")
        touched = typed.select("hospital").distinct()
        fresh = thresholds_from_histogram(hist.join(touched, "hospital", "left_semi"))
        th_path = f"{self.out_dir}/thresholds"
        prev_th = self._state_before(spark, th_path, batch_id)
        if prev_th:
            fresh = spark.read.parquet(prev_th).join(touched, "hospital", "left_anti").unionByName(fresh)
        fresh.write.mode("overwrite").parquet(f"{th_path}/batch_id={batch_id}")

    @staticmethod
    def _state_before(spark: SparkSession, path: str, batch_id: int | None) -> str | None:
        """The state folder of the latest micro-batch before ``batch_id`` (any batch when None)."""
        ids = complete_batches(spark, path, batch_id)
        return f"{path}/batch_id={ids[-1]}" if ids else None


HISTOGRAM_SCHEMA = "hospital string, total_status string, total long, c long"


def thresholds_from_histogram(hist: DataFrame) -> DataFrame:
    """Colour ranges and thresholds from (hospital, status, total, count) rows."""
    from gurney.operators import thresholds as th
    from gurney.plans.thresholds import THRESHOLD_COLUMNS

    v = F.col("total").cast("double")
    aggs = []
    for c in th.COLOURS:
        hit = F.col("total_status") == c
        aggs += [
            F.min(F.when(hit, v)).alias(f"{c}_min"),
            F.max(F.when(hit, v)).alias(f"{c}_max"),
            F.coalesce(F.sum(F.when(hit, F.col("c"))), F.lit(0)).cast("bigint").alias(f"{c}_count"),
        ]
    ranges = hist.groupBy("hospital").agg(*aggs)
    return th.infer_thresholds(ranges).select(*THRESHOLD_COLUMNS)


def run_observation_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None, source: str | None = None,
                           rates: bool = False, thresholds: bool = False,
                           max_files_per_trigger: int | None = None) -> str:
    """Process every file that has arrived (``availableNow``) and return the output folder.

    Re-running with the same ``out_dir`` and ``checkpoint`` resumes where the
    last run stopped.
    """
    out_dir = out_dir or scratch_path(spark, "observation-stream")
    checkpoint = checkpoint or f"{out_dir}/_checkpoint"
    src = source or stream_path(spark, table_path(data_dir, "trolley_counts"))
    reader = spark.readStream.schema(RAW_COUNTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    handler = ObservationUpdater(
        out_dir,
        read_table(spark, data_dir, "site_regions"),
        read_table(spark, data_dir, "catchment_population"),
        rates=rates,
        thresholds=thresholds,
    )
    query = (
        reader.parquet(src).writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return out_dir


def store_view(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    obs = cleaning.assign_region(read_store(spark, f"{out_dir}/log"), read_table(spark, data_dir, "site_regions"))
    return obs.select(*cleaning.OBSERVATION_COLUMNS)


def daily_update_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw files into the observation store and return the store's rows."""
    out = run_observation_stream(spark, data_dir, out_dir)
    return store_view(spark, data_dir, out)


def batch_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows before, added and after for each micro-batch of a stream run."""
    return spark.read.parquet(f"{out_dir}/report")


def streaming_daily_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily regional rates maintained per micro-batch for the dates it touches."""
    out = run_observation_stream(spark, data_dir, out_dir, rates=True)
    current = ObservationUpdater._state_before(spark, f"{out}/daily_rates", None)
    if current is None:
        return spark.createDataFrame([], "region string, date date, value double")
    return spark.read.parquet(current).select("region", "date", "value")


def streaming_thresholds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hospital thresholds maintained per micro-batch for the hospitals it touches."""
    out = run_observation_stream(spark, data_dir, out_dir, thresholds=True)
    cur = ObservationUpdater._state_before(spark, f"{out}/thresholds", None)
    if cur is None:
        return thresholds_from_observations(spark.createDataFrame([], "hospital string, total long, total_status string"))
    return spark.read.parquet(cur)


class PageExtractor:
    """``foreachBatch`` handler: extract a micro-batch of pages; replays overwrite their own output."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from gurney.plans.pages import COLOUR_RECORD_COLUMNS, records_and_rejects

        records, rejects = records_and_rejects(batch)
        records.select(*COLOUR_RECORD_COLUMNS).write.mode("overwrite").parquet(f"{self.out_dir}/records/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{self.out_dir}/rejects/batch_id={batch_id}")


def run_page_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
                    source: str | None = None, max_files_per_trigger: int | None = None) -> str:
    out_dir = out_dir or scratch_path(spark, "page-stream")
    checkpoint = checkpoint or f"{out_dir}/_checkpoint"
    src = source or stream_path(spark, table_path(data_dir, "report_pages"))
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(src).writeStream.foreachBatch(PageExtractor(out_dir))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return out_dir


def streaming_page_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records extracted from pages as they arrive; equals the batch extraction at the end."""
    from gurney.plans.pages import COLOUR_RECORD_COLUMNS

    out = run_page_stream(spark, data_dir, out_dir)
    path = f"{out}/records"
    if not store.exists(spark, path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.parquet(path).select(*COLOUR_RECORD_COLUMNS)

"""Jobs that write the observation store: counted appends, duplicate-free merges,
staged deduplication and half-year chunks.

Each job writes under a fresh folder of the cluster's shared folder
(``spark.checkpoint.dir``) and reports per batch from the rows it wrote. The batch loops of
the scraper become single partitioned writes: batches are the ``batch_date``
partitions of one job, which gives the same store as applying them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gurney.operators import cleaning
from gurney.plans.observations import TYPED_RECORDS_SQL, observations
from gurney.session import cut_lineage, dealt, scratch_path, small
from gurney.sources import store
from gurney.sources.tables import RAW_COUNTS_SCHEMA, read_table


def _write_by_day(df: DataFrame, path: str) -> None:
    """Append rows partitioned by ``batch_date``; Spark joins small days in a task and splits large ones."""
    df.hint("rebalance", "batch_date").write.mode("append").partitionBy("batch_date").parquet(path)


def _held(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Rows that the store holds, with the columns of ``like``; none before the first write."""
    if not store.exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(like.columns)


def _running(report: DataFrame, before: int = 0) -> DataFrame:
    # One row per batch day: the running total is over a calendar-bounded frame.
    w = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    return report.withColumn("rows_after", F.sum("rows_added").over(w) + F.lit(before)).withColumn(
        "rows_before", F.col("rows_after") - F.col("rows_added")
    )


def counted_append(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Append scrape batches (by scrape date) to a store; rows before, added and after each."""
    path = store_path or scratch_path(spark, "observation-store")
    raw = store.with_batch_date(read_table(spark, data_dir, "trolley_counts"))
    before = _held(spark, path, raw).count()
    _write_by_day(raw, path)
    added = raw.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows_added"))
    return _running(added, before).select("batch_date", "rows_before", "rows_added", "rows_after")


def append_without_duplicates(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge scrape batches so no fully identical row is stored twice; rows added and after each."""
    path = store_path or scratch_path(spark, "distinct-store")
    fresh = store.with_batch_date(dealt(read_table(spark, data_dir, "trolley_counts")).distinct())
    held = _held(spark, path, fresh)
    before = held.count()
    batches = fresh.select("batch_date").distinct()
    if before:
        # Equal rows were scraped on the same day, so only the batches' days of the store are compared.
        # Settled before the write, which changes what the store holds.
        fresh = cut_lineage(fresh.subtract(held.join(small(batches), "batch_date", "left_semi").select(fresh.columns)))
    _write_by_day(fresh, path)
    added = fresh.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows_added"))
    added = batches.withColumnRenamed("batch_date", "day").join(added, F.col("day").eqNullSafe(F.col("batch_date")), "left")
    added = added.select(F.col("day").alias("batch_date"), F.coalesce("rows_added", F.lit(0)).alias("rows_added"))
    return _running(added, before).select("batch_date", "rows_added", "rows_after")


def catch_up(delivered: DataFrame, path: str) -> DataFrame:
    """Add those rows of a delivery that the store at ``path`` lacks; a report by month of ``scraped_at``.

    Rows are equal when all columns are, NULLs included. Store and delivery are
    counted together, so one shuffle finds repeats within the delivery and rows
    stored before, and the months need no loop. A replay adds nothing.
    """
    spark, columns = delivered.sparkSession, delivered.columns
    month = F.trunc("scraped_at", "month").alias("batch_month")
    held = spark.read.schema(delivered.schema).parquet(path).select(*columns) if store.exists(spark, path) else delivered.limit(0)
    both = held.withColumn("_stored", F.lit(1)).unionByName(delivered.withColumn("_stored", F.lit(0)))
    distinct = dealt(both, *columns).groupBy(*columns).agg(F.max("_stored").alias("_stored"), F.count_if(F.col("_stored") == 0).alias("_received"))
    # Settled before the write, which changes what the store holds; rows it has already need no copy.
    new = F.col("_stored") == 0
    distinct = cut_lineage(distinct.select(month, new.alias("_new"), "_received", F.when(new, F.struct(*columns)).alias("_row")))
    before = distinct.where("NOT _new").count()
    distinct.where("_new").select("_row.*", "batch_month").hint("rebalance", "batch_month").write.mode("append").partitionBy("batch_month").parquet(path)
    report = distinct.where("_received > 0").groupBy("batch_month").agg(F.sum("_received").alias("rows_received"), F.count_if("_new").alias("rows_added"))
    # One row per month.
    upto = F.sum("rows_added").over(Window.orderBy("batch_month").rowsBetween(Window.unboundedPreceding, 0)) + F.lit(before)
    return report.withColumn("rows_after", upto).select(
        "batch_month", (F.col("rows_after") - F.col("rows_added")).alias("rows_before"), "rows_received", "rows_added", "rows_after"
    )


def store_catch_up(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01", store_path: str | None = None) -> DataFrame:
    """Bring a store that ends at ``cutoff`` up to date from a delivery of the whole table, month by month."""
    path = store_path or scratch_path(spark, "caught-up-store")
    raw = read_table(spark, data_dir, "trolley_counts")
    if not store.exists(spark, path):
        catch_up(raw.where(F.col("scraped_at") < F.lit(cutoff).cast("timestamp_ntz")), path)
    return catch_up(raw, path)


class CompactedStore:
    """Typed observation rows as a snapshot of resolved rows and a log of later ones.

    Readers get one row per hospital and date, the winner over both. Batches are
    appended to the log; compacting folds the log up to a time into the snapshot
    and writes both as the next version, so reads do not slow down with history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.schema = cleaning.type_records(spark.createDataFrame([], RAW_COUNTS_SCHEMA)).schema

    def rows(self) -> DataFrame:
        """Snapshot and log rows; ``kind`` tells them apart."""
        return store.read_current(self.spark, self.path, T.StructType([*self.schema.fields, T.StructField("kind", T.StringType())]))

    def current(self) -> DataFrame:
        """What readers get: the winning row of each hospital and date."""
        return cleaning.latest_per_key(self.rows().drop("kind"))

    def append(self, raw: DataFrame) -> None:
        """Add a batch of scraped rows to the log, without summary rows and rows with an invalid date."""
        typed = cleaning.drop_subtotals(cleaning.type_records(raw)).withColumn("kind", F.lit("log"))
        target = store.current(self.spark, self.path) or store.next_path(self.spark, self.path)
        typed.write.mode("append").partitionBy("kind").parquet(target)

    def compact(self, until: str) -> DataFrame:
        """Fold log rows scraped before ``until`` into the snapshot; a report by month of the report date.

        The winner among a day's rows is the greatest of them, so folding in
        steps gives the same rows as all at once.
        """
        before = self.rows()
        old = (F.col("kind") == "snapshot") | (F.col("scraped_at") < F.lit(until).cast("timestamp_ntz"))
        snapshot = cleaning.latest_per_key(before.where(old).drop("kind")).withColumn("kind", F.lit("snapshot"))
        log_before = cut_lineage(before.where("kind = 'log'").groupBy(F.trunc("date", "month").alias("month")).agg(F.count("*").alias("log_rows_before")))
        store.write_next(snapshot.unionByName(before.where(~old)), self.path, ["kind"])
        month = F.trunc("date", "month").alias("month")
        after = self.rows().groupBy(month).agg(
            F.count_if(F.col("kind") == "snapshot").alias("snapshot_rows"), F.count_if(F.col("kind") == "log").alias("log_rows_after")
        )
        current = self.current().groupBy(month).agg(F.count("*").alias("current_rows"))
        return log_before.join(after, "month").join(current, "month").select("month", "log_rows_before", "snapshot_rows", "log_rows_after", "current_rows")


def store_compaction(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01", store_path: str | None = None) -> DataFrame:
    """Replace the log of rows scraped before ``cutoff`` by a snapshot; rows per month before and after."""
    held = CompactedStore(spark, store_path or scratch_path(spark, "compacted-store"))
    if store.current(spark, held.path) is None:
        held.append(read_table(spark, data_dir, "trolley_counts"))
    return held.compact(cutoff)


def store_deduplication(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Stage the store's distinct rows as its next version and report rows removed.

    The current data stays readable until the staged version is complete; the
    counts come from the two versions' rows.
    """
    path = store_path or scratch_path(spark, "dedup-store")
    raw = read_table(spark, data_dir, "trolley_counts")
    staged = store.write_next(dealt(raw).distinct(), path)
    before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
    after = spark.read.schema(RAW_COUNTS_SCHEMA).parquet(staged).agg(F.count(F.lit(1)).alias("rows_remaining"))
    return before.crossJoin(after).select(
        "rows_before", (F.col("rows_before") - F.col("rows_remaining")).alias("rows_removed"), "rows_remaining"
    )


def rewrite_distinct(spark: SparkSession, store_path: str) -> tuple[int, int, int]:
    """Replace a versioned store's current rows by their distinct rows (a new version)."""
    cur = store.current(spark, store_path)
    if cur is None:
        return 0, 0, 0
    df = spark.read.schema(RAW_COUNTS_SCHEMA).parquet(cur)
    before = df.count()
    staged = store.write_next(dealt(df).distinct(), store_path)
    remaining = spark.read.parquet(staged).count()
    return before, before - remaining, remaining


def half_of_year(date) -> F.Column:
    """1 for 1 January to 1 June, 2 for 2 June to 31 December."""
    d = F.col(date) if isinstance(date, str) else date
    june_first = F.make_date(F.year(d), F.lit(6), F.lit(1))
    return F.when(d <= june_first, F.lit(1)).otherwise(F.lit(2))


def write_chunks(df: DataFrame, path: str, date: str = "date") -> None:
    """Write by year and half; only the chunks present in ``df`` are replaced."""
    (
        df.withColumn("year", F.year(date)).withColumn("half", half_of_year(date))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "half").parquet(path)
    )


def chunked_backfill_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cleaned observations written in half-year chunks, described per chunk."""
    target = path or scratch_path(spark, "half-year-chunks")
    write_chunks(observations(spark, data_dir), target)
    written = spark.read.parquet(target)
    return written.groupBy("year", "half").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("hospital").alias("n_hospitals"),
    ).select(F.col("year").cast("int"), F.col("half").cast("int"), "n_rows", "first_date", "last_date", "n_hospitals")


# --- Portable SQL statements of the same results ---

COUNTED_APPEND_SQL = """
SELECT batch_date, (sum(n) OVER w) - n AS rows_before, n AS rows_added, sum(n) OVER w AS rows_after
FROM (SELECT CAST(scraped_at AS DATE) AS batch_date, count(*) AS n FROM trolley_counts GROUP BY 1)
WINDOW w AS (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

APPEND_WITHOUT_DUPLICATES_SQL = """
SELECT batch_date, n AS rows_added, sum(n) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_after
FROM (SELECT CAST(scraped_at AS DATE) AS batch_date, count(*) AS n FROM (SELECT DISTINCT * FROM trolley_counts) GROUP BY 1)"""

STORE_DEDUPLICATION_SQL = """
SELECT count(*) AS rows_before, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trolley_counts)) AS rows_removed,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trolley_counts)) AS rows_remaining
FROM trolley_counts"""

CHUNKED_BACKFILL_WRITE_SQL = f"""WITH {TYPED_RECORDS_SQL}
SELECT year(date)::INTEGER AS year, CASE WHEN date <= make_date(year(date), 6, 1) THEN 1 ELSE 2 END AS half,
       count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date, count(DISTINCT hospital) AS n_hospitals
FROM clean GROUP BY ALL"""

STORE_CATCH_UP_SQL = """
WITH months AS (SELECT date_trunc('month', scraped_at)::DATE AS batch_month, count(*) AS rows_received FROM trolley_counts GROUP BY 1),
fresh AS (SELECT date_trunc('month', scraped_at)::DATE AS batch_month, count(*) AS n FROM (SELECT DISTINCT * FROM trolley_counts)
          WHERE scraped_at >= '2025-01-01' GROUP BY 1),
held AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM trolley_counts) WHERE scraped_at < '2025-01-01')
SELECT batch_month, held.n + sum(coalesce(fresh.n, 0)) OVER w - coalesce(fresh.n, 0) AS rows_before, rows_received,
       coalesce(fresh.n, 0) AS rows_added, held.n + sum(coalesce(fresh.n, 0)) OVER w AS rows_after
FROM months LEFT JOIN fresh USING (batch_month) CROSS JOIN held WINDOW w AS (ORDER BY batch_month)"""

STORE_COMPACTION_SQL = f"""WITH {TYPED_RECORDS_SQL},
log AS (SELECT hospital, date, date_trunc('month', date)::DATE AS month, scraped_at < '2025-01-01' AS old FROM typed WHERE NOT hospital LIKE '% Total')
SELECT month, count(*) AS log_rows_before, count(DISTINCT (hospital, date)) FILTER (WHERE old) AS snapshot_rows,
       count(*) FILTER (WHERE NOT old) AS log_rows_after, count(DISTINCT (hospital, date)) AS current_rows
FROM log GROUP BY month"""

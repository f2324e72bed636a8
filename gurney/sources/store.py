"""The observation store: Parquet folders written by append, merge or versioned rewrite.

Parquet has no transactions, so a rewrite never touches the data it reads: it
writes the next ``version=N`` folder beside the current one, and readers take
the highest version whose ``_SUCCESS`` marker exists. Older versions are left
for the operator to expire. Paths go through Hadoop's FileSystem, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions under ``path``, ascending."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def current(spark: SparkSession, path: str) -> str | None:
    v = versions(spark, path)
    return f"{path}/{VERSION_PREFIX}{v[-1]:06d}" if v else None


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest complete version, or an empty frame of ``schema`` when there is none."""
    cur = current(spark, path)
    if cur is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(cur)


def next_path(spark: SparkSession, path: str) -> str:
    """The folder of the version after the newest complete one."""
    v = versions(spark, path)
    return f"{path}/{VERSION_PREFIX}{(v[-1] + 1 if v else 1):06d}"


def write_next(df: DataFrame, path: str, partition_by=()) -> str:
    """Write ``df`` as the next version; the current one stays readable until this succeeds."""
    target = next_path(df.sparkSession, path)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def with_batch_date(df: DataFrame, ts: str = "scraped_at") -> DataFrame:
    """Batch key of a scraped row: the calendar date it was scraped."""
    return df.withColumn("batch_date", F.to_date(ts))

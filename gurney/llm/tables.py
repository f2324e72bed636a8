"""Reading input tables and writing intermediate ones where every executor can reach them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as S

from gurney.session import scratch_path, ship_package


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` of a data folder."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the queries that run inside are deleted as each of them ends, not at some later garbage collection."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch space and read it back.

    Later steps then start from files that outlive any executor, and a frame
    that several steps read is computed once. Its shuffle files are not needed
    any more and are deleted.
    """
    path = scratch_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bundle(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` as one struct column ``document``, so that added columns cannot clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def extended(rows: DataFrame, fields: str) -> S.StructType:
    """The schema of ``rows`` with further fields in DDL form."""
    return S.StructType([*rows.schema.fields, *S.StructType.fromDDL(fields).fields])


def key_filter(rows: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits (a power of two) in which every 64-bit key of ``column`` has its bit set.

    Its size does not depend on the data, so it can be broadcast. It lets all
    of the keys pass and few others, more as the keys fill it; a join sorts
    those out.
    """
    bit = F.col(column).bitwiseAND(bits - 1)
    word = F.shiftright(bit, 6).alias("word")
    found = rows.select(word, F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    with shuffles_freed(rows.sparkSession):
        found = found.toArrow().to_pandas()
    out = np.zeros(bits // 64, np.int64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set in a bitmap of :func:`key_filter`."""
    bit = keys & (64 * len(bitmap) - 1)
    return (bitmap[bit >> 6] >> (bit & 63)) & 1 == 1


def least_count(counted: DataFrame, column: str, most: int) -> int:
    """The smallest count that at most ``most`` rows reach, to an eighth of a power of two.

    It bounds what every task gets. The rows below it count as well: callers join them to the texts that need them.
    """
    step = F.floor(F.log2(column) * 8).alias("step")
    seen = 0
    for row in counted.groupBy(step).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        seen += row["n"]
        if seen > most:
            return int(2 ** ((row["step"] + 1) / 8)) + 1
    return 1

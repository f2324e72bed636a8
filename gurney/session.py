"""Session helpers: building a session, shared scratch folders, checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows above which a dimension is joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 200_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "gurney") -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    The setting is static, so it is read, never set. When it is absent and
    Spark runs in local mode, a fresh folder is made and registered with the
    SparkContext as its checkpoint folder; on a cluster the setting is
    required, because a machine-local folder would not survive an executor loss.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(str(path))
        return str(path).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gurney-"))
    return str(sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check is a bounded count (it stops after ``max_rows + 1`` rows). When
    ``df`` is derived from a table with at least as many rows (a lookup built
    by grouping a dimension table), ``bound_by`` is counted instead, which is
    a plain scan rather than the derivation. Above the bound the frame is
    returned unmarked and Spark joins it by shuffle.
    """
    probe = df if bound_by is None else bound_by
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run Python (Arrow-batched UDFs, ``mapInPandas``,
    ``applyInPandas``) pickle functions that refer to this package. The package
    is zipped once per application into the shared folder and registered with
    ``addPyFile``, which distributes it with each task.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = scratch_path(spark, "gurney-package") + ".zip"
    # A path without a scheme may lie on the cluster's default file system, not on this disk.
    if target.startswith("file:"):
        local = "/" + target[len("file:"):].lstrip("/")
    else:
        local = os.path.join(tempfile.mkdtemp(prefix="gurney-zip-"), "gurney.zip")
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(local)
    _SHIPPED.add(app)


#: Rows of a store that one task compares at most, but for repeated ones.
ROWS_PER_TASK = 2_000_000


def dealt(df: DataFrame, *cols: str) -> DataFrame:
    """Equal rows together, in as many partitions as the number of rows asks for.

    Grouping by all of a table's columns keeps nearly every row, so a task's
    memory would grow with the table if the number of partitions were fixed.
    Grouping the result by ``cols`` (all columns by default) needs no further shuffle.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(max(least, -(-df.count() // ROWS_PER_TASK)), *(cols or df.columns))


def spread(df: DataFrame, *cols) -> DataFrame:
    """Hash-partition a small frame into the session's shuffle partitions before it is expanded.

    Adaptive execution sizes partitions by their input, so a small frame that a
    join or explode is about to multiply (draws × weeks, series × grid points)
    would otherwise be expanded by a single task. An explicit partition count
    is kept as given. The key is a hash of the columns rather than the columns
    themselves: a repartition on exactly the keys an upstream shuffle already
    used would be planned away as redundant before adaptive execution shrinks
    that upstream shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    if not cols:
        return df.repartition(n)
    return df.repartition(n, F.xxhash64(*[F.col(c) for c in cols]))

"""Typing, cleanup and deduplication of scraped bulletin records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gurney.functions import parse_day, plain_double, strip_space, whole_number
from gurney.session import small

#: Raw column name -> canonical measure name, for the seven counts.
COUNT_COLUMNS = {
    "ed_trolleys": "ed",
    "ward_trolleys": "ward",
    "total_trolleys": "total",
    "surge": "surge",
    "delayed": "delayed",
    "gt_24hrs": "over_24h",
    "gt_75_24hrs": "over_24h_75plus",
}
COUNTS = list(COUNT_COLUMNS.values())

#: Column order of a cleaned observation row.
OBSERVATION_COLUMNS = [
    "hospital", "date", "region", "ed", "ward", "total", "total_status", "surge",
    "delayed", "delayed_status", "over_24h", "over_24h_75plus", "scraped_at",
]

_TYPED_COLUMNS = [c for c in OBSERVATION_COLUMNS if c != "region"]


def type_records(raw: DataFrame) -> DataFrame:
    """Raw text records to typed ones: trimmed names, parsed dates and counts.

    Rows whose report date does not parse are dropped; counts that are not whole
    numbers become NULL; negative counts are kept. The work is staged so each
    cell is trimmed and parsed once: Catalyst does not merge projections that
    would repeat a non-trivial expression.
    """
    texts = raw.select(
        strip_space("hospital").alias("hospital"),
        parse_day("report_date").alias("date"),
        *[plain_double(strip_space(raw_name)).alias(name) for raw_name, name in COUNT_COLUMNS.items()],
        F.lower(strip_space("total_color")).alias("total_status"),
        F.lower(strip_space("delayed_color")).alias("delayed_status"),
        F.col("scraped_at"),
    ).where(F.col("date").isNotNull())
    return texts.select(
        "hospital", "date",
        *[whole_number(name).alias(name) if name in COUNTS else F.col(name) for name in _TYPED_COLUMNS[2:]],
    )


def drop_subtotals(df: DataFrame, col: str = "hospital", rule: str = "suffix") -> DataFrame:
    """Remove summary rows: names ending in ' Total', containing 'Total', or the national row."""
    c = F.col(col)
    if rule == "suffix":
        keep = ~c.endswith(" Total")
    elif rule == "contains":
        keep = ~c.contains("Total")
    elif rule == "national":
        keep = c != "National Total"
    else:
        raise ValueError(f"unknown subtotal rule {rule!r}")
    return df.where(keep)


def latest_per_key(df: DataFrame, keys=("hospital", "date")) -> DataFrame:
    """One row per key: the latest ``scraped_at`` wins, then the larger total (NULL lowest).

    Written as ``max`` over a struct so Spark combines map-side before the
    shuffle: the many rescrapes of one busy hospital-day shrink to a single row
    in each task instead of travelling to one reducer.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in ("scraped_at", "total")]
    order = ["scraped_at", "total"] + rest
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in order])


def current_regions(site_regions: DataFrame) -> DataFrame:
    """Site to region from rows with no end date (the latest start wins a clash)."""
    return (
        site_regions.where(F.col("valid_to").isNull() & F.col("site").isNotNull())
        .groupBy("site")
        .agg(F.max_by("region", "valid_from").alias("region"))
    )


def assign_region(df: DataFrame, site_regions: DataFrame, entity: str = "hospital") -> DataFrame:
    """Left-join each row's current region by exact name; unknown names get NULL."""
    regions = current_regions(site_regions).withColumnRenamed("site", entity)
    return df.join(small(regions, bound_by=site_regions), entity, "left")


def assign_region_at(df: DataFrame, site_regions: DataFrame, entity: str = "hospital", date: str = "date") -> DataFrame:
    """Region valid on each row's day: ``valid_from <= day < valid_to`` (NULL end is open).

    Rows with no valid membership are dropped.
    """
    dims = site_regions.where(F.col("site").isNotNull() & F.col("valid_from").isNotNull()).dropDuplicates(["site", "valid_from"])
    dims = dims.select(F.col("site").alias("_site"), F.col("region"), "valid_from", "valid_to")
    cond = (
        (F.col(entity) == F.col("_site"))
        & (F.col("valid_from") <= F.col(date))
        & (F.col("valid_to").isNull() | (F.col(date) < F.col("valid_to")))
    )
    joined = df.drop("region").join(small(dims, bound_by=site_regions), cond, "inner")
    return joined.drop("_site", "valid_from", "valid_to")


def clean_observations(raw: DataFrame, site_regions: DataFrame) -> DataFrame:
    """One typed row per hospital and report day, subtotals removed, with its current region."""
    typed = drop_subtotals(type_records(raw))
    resolved = latest_per_key(typed)
    return assign_region(resolved, site_regions).select(*OBSERVATION_COLUMNS)


def clean_totals(raw: DataFrame, site_regions: DataFrame) -> DataFrame:
    """``(hospital, date, region, total)`` of the cleaned table, reading only what that needs.

    The winning row's total does not depend on how other columns break ties,
    so only the name, day, total and scrape time are scanned and typed.
    """
    typed = drop_subtotals(type_records(raw)).select("hospital", "date", "total", "scraped_at")
    resolved = latest_per_key(typed).select("hospital", "date", "total")
    return assign_region(resolved, site_regions).select("hospital", "date", "region", "total")


def resolved_statuses(raw: DataFrame, keep_subtotals: bool = False) -> DataFrame:
    """``(hospital, date, total, total_status)`` of the resolved rows, reading only what that needs.

    The winner is chosen by scrape time, total, then ED, ward and status, the
    same leading order as the full row, so its status is the one the full
    cleaning keeps.
    """
    typed = type_records(raw)
    if not keep_subtotals:
        typed = drop_subtotals(typed)
    narrow = typed.select("hospital", "date", "ed", "ward", "total", "total_status", "scraped_at")
    return latest_per_key(narrow).select("hospital", "date", "total", "total_status")


def typed_with_subtotals(raw: DataFrame) -> DataFrame:
    """Typed and deduplicated like the cleaned table, but keeping summary rows."""
    return latest_per_key(type_records(raw))


def total_mismatches(obs: DataFrame, parts=("ed", "ward"), total: str = "total") -> DataFrame:
    """Rows whose parts, all present, do not add up to the total."""
    calc = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    present = F.col(total).isNotNull()
    for p in parts:
        present = present & F.col(p).isNotNull()
    return (
        obs.where(present)
        .withColumn("calculated", calc)
        .where(F.col("calculated") != F.col(total))
        .withColumn("difference", F.col(total) - F.col("calculated"))
    )


def negative_rows(obs: DataFrame, cols=tuple(COUNTS)) -> DataFrame:
    """Rows where any listed measure is below zero, with how many are."""
    flags = [F.when(F.col(c) < 0, 1).otherwise(0) for c in cols]
    n_neg = sum(flags[1:], flags[0]).cast("int")
    return obs.withColumn("n_negative", n_neg).where(F.col("n_negative") > 0)


def dedupe(df: DataFrame, keys=None, order=None) -> DataFrame:
    """Whole-row distinct (NULLs equal), or the first row per key by ``order``."""
    if keys is None:
        return df.distinct()
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

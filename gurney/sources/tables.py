"""Explicit schemas and scans for the project's tables.

Schemas are never inferred: raw scraped values are read as text and typed by the
cleaning operators, so a malformed file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Raw scraped bulletin records: every measure is cell text.
RAW_COUNTS_SCHEMA = T.StructType([
    T.StructField("report_date", T.StringType()),
    T.StructField("hospital", T.StringType()),
    T.StructField("ed_trolleys", T.StringType()),
    T.StructField("ward_trolleys", T.StringType()),
    T.StructField("total_trolleys", T.StringType()),
    T.StructField("total_color", T.StringType()),
    T.StructField("surge", T.StringType()),
    T.StructField("delayed", T.StringType()),
    T.StructField("delayed_color", T.StringType()),
    T.StructField("gt_24hrs", T.StringType()),
    T.StructField("gt_75_24hrs", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("html", T.StringType()),
])

SITE_REGIONS_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

POPULATION_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
])

MAP_REGIONS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("map_name", T.StringType()),
    T.StructField("label_lat", T.DoubleType()),
    T.StructField("label_lon", T.DoubleType()),
])

SHAPES_SCHEMA = T.StructType([
    T.StructField("feature_name", T.StringType()),
    T.StructField("crs", T.StringType()),
    T.StructField("geometry_type", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])

DRAWS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("chain", T.IntegerType()),
    T.StructField("iteration", T.IntegerType()),
    T.StructField("node", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

AREA_RATES_SCHEMA = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("week_end", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS = {
    "trolley_counts": RAW_COUNTS_SCHEMA,
    "report_pages": PAGES_SCHEMA,
    "early_bulletins": PAGES_SCHEMA,
    "weekly_area_rates": AREA_RATES_SCHEMA,
    "site_regions": SITE_REGIONS_SCHEMA,
    "catchment_population": POPULATION_SCHEMA,
    "map_regions": MAP_REGIONS_SCHEMA,
    "region_shapes": SHAPES_SCHEMA,
    "sampler_draws": DRAWS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the project's tables with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, paths, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV files; blank fields are missing. Without a schema, columns are text named by the header."""
    reader = spark.read.option("header", True).option("escape", '"')
    return (reader.schema(schema) if schema else reader).csv(paths)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV files, keeping white space around values."""
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def report_calendar(spark: SparkSession, ranges, url_template: str | None = None) -> DataFrame:
    """One row per report day of each (start, end) range, both ends included.

    With ``url_template`` (a ``{date}`` placeholder filled with the day as
    DD/MM/YYYY, URL-encoded) each day also gets the address its report is
    published at.
    """
    from pyspark.sql import functions as F

    days = None
    for start, end in ranges:
        part = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))).alias("date"))
        days = part if days is None else days.unionByName(part)
    days = days.distinct()
    if url_template is None:
        return days
    pre, _, post = url_template.partition("{date}")
    url = F.concat(F.lit(pre), F.url_encode(F.date_format("date", "dd/MM/yyyy")), F.lit(post))
    return days.withColumn("url", url)


GEOJSON_SCHEMA = T.StructType([
    T.StructField("crs", T.StructType([T.StructField("properties", T.StructType([T.StructField("name", T.StringType())]))])),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
    ]))),
])


def read_geojson(spark: SparkSession, paths, name_property: str) -> DataFrame:
    """GeoJSON feature collections to region_shapes rows, with an explicit schema.

    One row per feature: its ``name_property`` as ``feature_name``, the
    collection's CRS name (NULL when absent), the geometry type, and the
    geometry's coordinates kept as JSON text (their nesting depends on the
    type) to be parsed per type.
    """
    from pyspark.sql import functions as F

    raw = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", True).json(paths)
    feats = raw.select(F.col("crs.properties.name").alias("crs"), F.explode("features").alias("f"))
    return feats.select(
        F.col("f.properties")[name_property].alias("feature_name"),
        "crs",
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )


def read_html_pages(spark: SparkSession, path: str, glob: str = "*.html",
                    date_pattern: str = r"(\d{4}-\d{2}-\d{2})", date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Saved bulletin files as ``report_pages`` rows: page id, report date and HTML.

    Files are read with the ``binaryFile`` source (recursively, filtered by
    ``glob``); the report date is taken from the file path by
    ``date_pattern`` and ``date_format``; the page id is a stable hash of the
    path, so refetching the same file keeps its id. Text is decoded as UTF-8.
    """
    from pyspark.sql import functions as F

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    )
    day = F.regexp_extract(F.col("path"), date_pattern, 1)
    return files.select(
        F.xxhash64("path").alias("page_id"),
        F.try_to_date(F.when(day != "", day), date_format).alias("report_date"),
        F.decode(F.col("content"), "UTF-8").alias("html"),
    )

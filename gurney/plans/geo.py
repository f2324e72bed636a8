"""Map jobs: region shapes, their projection and label points, and the alpha layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.functions import region_label
from gurney.operators import geo
from gurney.plans.posterior import PARAMETER_TABLES_SQL, mean_by_parameter
from gurney.session import cut_lineage, small
from gurney.sources.tables import read_table


def region_feature_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region shapes with parsed polygons (a Polygon is a list of one)."""
    return geo.parse_features(read_table(spark, data_dir, "region_shapes"))


def rejected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of geometry types other than Polygon and MultiPolygon."""
    return geo.rejected_features(read_table(spark, data_dir, "region_shapes"))


def web_mercator_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of every region shape in Web Mercator metres."""
    return geo.to_web_mercator(geo.vertices(region_feature_scan(spark, data_dir)))


def interior_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """A label point strictly inside each projected region shape."""
    return geo.interior_points(web_mercator_projection(spark, data_dir))


def alpha_map_layer(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Posterior baseline alpha on each map shape, scaled 0..1, with a display label and the point to put it at.

    Fails when a region with an alpha has no map name, since its value would
    silently miss the map.
    """
    means = mean_by_parameter(spark, data_dir, run_id)
    # Read three times: one row per region.
    alpha = cut_lineage(means.where((F.col("parameter") == "alpha") & F.col("region").isNotNull()).select("region", F.col("mean").alias("alpha")))
    maps = read_table(spark, data_dir, "map_regions").select("region", "map_name")
    unmapped = alpha.join(maps, "region", "left_anti").agg(F.count(F.lit(1)).alias("_unmapped"))
    mapped = alpha.join(small(maps), "region").select(F.col("map_name").alias("feature_name"), "region", "alpha")
    shapes = read_table(spark, data_dir, "region_shapes").select("feature_name")
    layer = shapes.join(mapped, "feature_name", "left")
    # The scale spans the alphas that reach a shape (one-row aggregate).
    rng = layer.agg(F.min("alpha").alias("_lo"), F.max("alpha").alias("_hi"))
    guard = F.when(F.col("_unmapped") > 0, F.raise_error(F.lit("a region with alpha has no map name")).cast("string"))
    layer = layer.crossJoin(F.broadcast(rng)).crossJoin(F.broadcast(unmapped)).where(guard.isNull())
    scaled = F.when(F.col("_hi") > F.col("_lo"), (F.col("alpha") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    points = interior_label_points(spark, data_dir).select("feature_name", F.col("x").alias("label_x"), F.col("y").alias("label_y"))
    return layer.join(points, "feature_name", "left").select(
        "feature_name", "region", "alpha", scaled.alias("scaled"), region_label("feature_name", "alpha", 2).alias("label"), "label_x", "label_y",
    )


# --- Portable SQL statements of the same results ---

REGION_FEATURE_SCAN_SQL = """
WITH f AS (
  SELECT feature_name, coalesce(crs, 'EPSG:4326') AS crs, geometry_type,
         CASE WHEN geometry_type = 'Polygon' THEN [CAST(coordinates AS DOUBLE[][][])]
              ELSE CAST(coordinates AS DOUBLE[][][][]) END AS polygons
  FROM region_shapes WHERE geometry_type IN ('Polygon', 'MultiPolygon'))
SELECT feature_name, crs, geometry_type, len(polygons)::INTEGER AS n_polygons,
       len(flatten(flatten(polygons)))::INTEGER AS n_vertices, polygons
FROM f"""

WEB_MERCATOR_PROJECTION_SQL = f"""
WITH f AS ({REGION_FEATURE_SCAN_SQL}),
p AS (SELECT feature_name, unnest(polygons) AS rings, generate_subscripts(polygons, 1) - 1 AS polygon_no FROM f),
r AS (SELECT feature_name, polygon_no, unnest(rings) AS pts, generate_subscripts(rings, 1) - 1 AS ring_no FROM p),
v AS (SELECT feature_name, polygon_no, ring_no, unnest(pts) AS pt, generate_subscripts(pts, 1) - 1 AS vertex_no FROM r)
SELECT feature_name, polygon_no::INTEGER AS polygon_no, ring_no::INTEGER AS ring_no, vertex_no::INTEGER AS vertex_no,
       6378137 * radians(pt[1]) AS x, 6378137 * ln(tan(pi() / 4 + radians(pt[2]) / 2)) AS y
FROM v"""

#: The layer without its label points, of which any inside the shape will do.
ALPHA_MAP_LAYER_SQL = f"""
WITH p AS ({PARAMETER_TABLES_SQL}),
a AS (SELECT region, mean AS alpha FROM p WHERE parameter = 'alpha' AND region IS NOT NULL
        AND run_id = (SELECT min(run_id) FROM sampler_draws)),
m AS (SELECT mr.map_name AS feature_name, a.region, a.alpha FROM a JOIN map_regions mr USING (region)),
rng AS (SELECT min(m.alpha) AS lo, max(m.alpha) AS hi FROM region_shapes s JOIN m USING (feature_name))
SELECT s.feature_name, m.region, m.alpha,
       CASE WHEN rng.hi > rng.lo THEN (m.alpha - rng.lo) / (rng.hi - rng.lo) END AS scaled,
       CASE WHEN m.alpha IS NOT NULL THEN s.feature_name || ': ' || printf('%.2f', round_even(m.alpha, 2)) END AS label
FROM region_shapes s LEFT JOIN m USING (feature_name) CROSS JOIN rng"""


def unmatched_map_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names the region-to-map crosswalk cannot match, from either side.

    ``feature_without_region``: a map shape no region maps to (it stays grey);
    ``region_without_feature``: a region whose map name has no shape (its value
    never reaches the map).
    """
    shapes = read_table(spark, data_dir, "region_shapes").select(F.col("feature_name").alias("name"))
    maps = read_table(spark, data_dir, "map_regions").select("region", F.col("map_name").alias("name"))
    lonely_features = shapes.join(maps, "name", "left_anti").select(
        "name", F.lit(None).cast("string").alias("region"), F.lit("feature_without_region").alias("side")
    )
    lonely_regions = maps.join(shapes, "name", "left_anti").select(
        "name", "region", F.lit("region_without_feature").alias("side")
    )
    return lonely_features.unionByName(lonely_regions)


UNMATCHED_MAP_NAMES_SQL = """
SELECT feature_name AS name, NULL::VARCHAR AS region, 'feature_without_region' AS side FROM region_shapes
WHERE feature_name NOT IN (SELECT map_name FROM map_regions WHERE map_name IS NOT NULL)
UNION ALL
SELECT map_name, region, 'region_without_feature' FROM map_regions
WHERE map_name NOT IN (SELECT feature_name FROM region_shapes)"""

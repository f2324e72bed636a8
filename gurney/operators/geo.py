"""Region shapes as DataFrames: parsing, Web Mercator projection and interior label points.

Shapes are nested arrays (polygon, ring, vertex, [x, y]). Projection is a
column expression on exploded vertices. The label point is found with a
scanline per polygon, all in DataFrame operations: a horizontal line at the
middle of the widest gap between vertex heights meets no vertex, its edge
crossings sorted by x pair up into interior spans (even-odd rule, so holes are
respected), and the middle of the widest span is strictly inside the shape.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6378137.0
DEFAULT_CRS = "EPSG:4326"

POLYGON = "array<array<array<double>>>"
MULTI_POLYGON = "array<array<array<array<double>>>>"


def parse_features(shapes: DataFrame) -> DataFrame:
    """One row per Polygon or MultiPolygon feature with its parsed polygons.

    A Polygon becomes a one-element polygon list. Other geometry types are
    left out (see ``rejected_features``).
    """
    poly = F.array(F.from_json(F.col("coordinates"), POLYGON))
    multi = F.from_json(F.col("coordinates"), MULTI_POLYGON)
    polygons = F.when(F.col("geometry_type") == "Polygon", poly).when(F.col("geometry_type") == "MultiPolygon", multi)
    out = shapes.where(F.col("geometry_type").isin("Polygon", "MultiPolygon")).select(
        "feature_name",
        F.coalesce(F.col("crs"), F.lit(DEFAULT_CRS)).alias("crs"),
        "geometry_type",
        polygons.alias("polygons"),
    )
    return out.select(
        "feature_name", "crs", "geometry_type",
        F.size("polygons").cast("int").alias("n_polygons"),
        F.size(F.flatten(F.flatten("polygons"))).cast("int").alias("n_vertices"),
        "polygons",
    )


def rejected_features(shapes: DataFrame) -> DataFrame:
    return shapes.where(~F.col("geometry_type").isin("Polygon", "MultiPolygon") | F.col("geometry_type").isNull()).select(
        "feature_name", "geometry_type"
    )


def vertices(features: DataFrame) -> DataFrame:
    """One row per vertex with 0-based polygon, ring and vertex positions, in lon/lat."""
    polys = features.select("feature_name", F.posexplode("polygons").alias("polygon_no", "rings"))
    rings = polys.select("feature_name", "polygon_no", F.posexplode("rings").alias("ring_no", "pts"))
    pts = rings.select("feature_name", "polygon_no", "ring_no", F.posexplode("pts").alias("vertex_no", "pt"))
    return pts.select(
        "feature_name", "polygon_no", "ring_no", "vertex_no",
        F.get(F.col("pt"), 0).alias("lon"), F.get(F.col("pt"), 1).alias("lat"),
    )


def mercator_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def to_web_mercator(verts: DataFrame) -> DataFrame:
    """EPSG:4326 degrees to EPSG:3857 metres."""
    return verts.select(
        "feature_name", F.col("polygon_no").cast("int"), F.col("ring_no").cast("int"), F.col("vertex_no").cast("int"),
        mercator_x(F.col("lon")).alias("x"), mercator_y(F.col("lat")).alias("y"),
    )


def interior_points(verts: DataFrame) -> DataFrame:
    """A point strictly inside each feature (x, y columns in, same units out)."""
    poly = ["feature_name", "polygon_no"]
    ring = poly + ["ring_no"]
    # Scanline height: middle of the widest gap between distinct vertex heights.
    ys = verts.select(*poly, "y").distinct()
    gaps = ys.withColumn("_next", F.lead("y").over(Window.partitionBy(*poly).orderBy("y")))
    scan = gaps.where(F.col("_next").isNotNull()).groupBy(*poly).agg(
        F.max_by((F.col("y") + F.col("_next")) / 2, F.col("_next") - F.col("y")).alias("y0")
    )
    # Edges of every ring and where they cross the scanline.
    w = Window.partitionBy(*ring).orderBy("vertex_no")
    edges = verts.select(*ring, "x", "y", F.lead("x").over(w).alias("x2"), F.lead("y").over(w).alias("y2")).where(
        F.col("x2").isNotNull()
    )
    crossing = edges.join(scan, poly).where((F.col("y") < F.col("y0")) != (F.col("y2") < F.col("y0")))
    xs = crossing.select(
        *poly, "y0",
        (F.col("x") + (F.col("y0") - F.col("y")) * (F.col("x2") - F.col("x")) / (F.col("y2") - F.col("y"))).alias("cx"),
    )
    # Sorted crossings pair up: (1st, 2nd), (3rd, 4th), ... are inside spans.
    order = Window.partitionBy(*poly).orderBy("cx")
    ranked = xs.select(*poly, "y0", "cx", F.row_number().over(order).alias("_k"), F.lead("cx").over(order).alias("_end"))
    spans = ranked.where((F.col("_k") % 2 == 1) & F.col("_end").isNotNull())
    best = spans.groupBy("feature_name").agg(
        F.max_by(
            F.struct(F.col("polygon_no"), ((F.col("cx") + F.col("_end")) / 2).alias("x"), F.col("y0").alias("y")),
            F.col("_end") - F.col("cx"),
        ).alias("p")
    )
    return best.select("feature_name", F.col("p.polygon_no").cast("int").alias("polygon_no"), "p.x", "p.y")

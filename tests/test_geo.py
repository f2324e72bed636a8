"""Shapes, projection, label points and the alpha map layer."""

from __future__ import annotations

import pytest

from gurney.operators import geo
from gurney.plans import geo as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.region_feature_scan, jobs.REGION_FEATURE_SCAN_SQL),
    (jobs.web_mercator_projection, jobs.WEB_MERCATOR_PROJECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir), sql, digits=10)


def _inside_ring(x, y, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def _on_edge(x, y, ring):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if abs(cross) <= 1e-9 * max(1.0, abs(x2 - x1) + abs(y2 - y1)) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def _check_points(points, polygons_by_feature):
    assert set(points) == set(polygons_by_feature)
    for name, (poly_no, x, y) in points.items():
        rings = polygons_by_feature[name][poly_no]
        assert _inside_ring(x, y, rings[0]), name
        assert not any(_inside_ring(x, y, h) for h in rings[1:]), name
        assert not any(_on_edge(x, y, r) for r in rings), name


def test_label_points_inside_u_shape_hole_and_islands(spark):
    u = [[[0, 0], [6, 0], [6, 6], [4, 6], [4, 2], [2, 2], [2, 6], [0, 6], [0, 0]]]
    holed = [[[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], [[1, 1], [9, 1], [9, 9], [1, 9], [1, 1]]]
    islands = [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [9, 5], [9, 9], [5, 9], [5, 5]]]]
    rows = []
    polys = {"U": [u], "Holed": [holed], "Isles": islands}
    for name, ps in polys.items():
        for pn, rings in enumerate(ps):
            for rn, ring in enumerate(rings):
                for vn, (x, y) in enumerate(ring):
                    rows.append((name, pn, rn, vn, float(x), float(y)))
    verts = spark.createDataFrame(rows, "feature_name string, polygon_no int, ring_no int, vertex_no int, x double, y double")
    pts = {r.feature_name: (r.polygon_no, r.x, r.y) for r in geo.interior_points(verts).collect()}
    _check_points(pts, polys)


def test_label_points_inside_projected_shapes(spark, mid_dir):
    verts = jobs.web_mercator_projection(spark, mid_dir).collect()
    polys = {}
    for v in sorted(verts, key=lambda r: (r.feature_name, r.polygon_no, r.ring_no, r.vertex_no)):
        f = polys.setdefault(v.feature_name, {})
        f.setdefault(v.polygon_no, {}).setdefault(v.ring_no, []).append((v.x, v.y))
    polys = {k: {p: [rings[r] for r in sorted(rings)] for p, rings in v.items()} for k, v in polys.items()}
    pts = {r.feature_name: (r.polygon_no, r.x, r.y) for r in jobs.interior_label_points(spark, mid_dir).collect()}
    _check_points(pts, polys)


def test_every_shape_of_the_layer_has_its_label_point(spark, mid_dir):
    layer = jobs.alpha_map_layer(spark, mid_dir)
    assert_same(layer.drop("label_x", "label_y"), duck(mid_dir), jobs.ALPHA_MAP_LAYER_SQL, digits=10)
    points = {r.feature_name: (r.x, r.y) for r in jobs.interior_label_points(spark, mid_dir).collect()}
    assert {r.feature_name: (r.label_x, r.label_y) for r in layer.collect()} == points

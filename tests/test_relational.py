"""Small building blocks: calendar, GeoJSON reader, transposition, grid cleanup, labels."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from gurney.operators import extract, geo, reshape
from gurney.sources.tables import read_geojson, report_calendar


def test_report_calendar_both_ends_and_urls(spark):
    cal = report_calendar(spark, [("2023-01-01", "2023-01-03"), ("2023-01-03", "2023-01-04")], "https://example.test/r?d={date}")
    rows = sorted((r.date, r.url) for r in cal.collect())
    assert [d for d, _ in rows] == [dt.date(2023, 1, d) for d in (1, 2, 3, 4)]
    assert rows[0][1] == "https://example.test/r?d=01%2F01%2F2023"


def test_geojson_round_trip_to_features(spark):
    folder = tempfile.mkdtemp(prefix="gurney-geojson-")
    doc = {  # made-up shapes for the test
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"NAME": "Square"},
             "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}},
            {"type": "Feature", "properties": {"NAME": "Two"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[2, 2], [3, 2], [3, 3], [2, 2]]]]}},
            {"type": "Feature", "properties": {"NAME": "Dot"}, "geometry": {"type": "Point", "coordinates": [5, 5]}},
        ],
    }
    with open(os.path.join(folder, "shapes.geojson"), "w") as fh:
        json.dump(doc, fh)
    shapes = read_geojson(spark, os.path.join(folder, "shapes.geojson"), "NAME")
    feats = {r.feature_name: r for r in geo.parse_features(shapes).collect()}
    assert set(feats) == {"Square", "Two"}
    assert feats["Square"].crs == "EPSG:4326" and feats["Square"].n_polygons == 1 and feats["Square"].n_vertices == 5
    assert feats["Two"].n_polygons == 2 and feats["Two"].n_vertices == 8
    assert [r.feature_name for r in geo.rejected_features(shapes).collect()] == ["Dot"]


def test_transposed_panel(spark):
    wide = spark.createDataFrame([("North", 1.0, 2.0), ("South", 3.0, None)], "region string, w1 double, w2 double")
    t = {r.column: r for r in reshape.transpose_panel(wide, "region").collect()}
    assert t["w1"].North == 1.0 and t["w1"].South == 3.0 and t["w2"].South is None


def test_drop_empty_grid(spark):
    cells = [(1, 0, r, c, txt) for r, c, txt in [
        (0, 0, "Hospital"), (0, 1, ""), (0, 2, "ED"),
        (1, 0, "Area North"), (1, 1, "Area North"), (1, 2, "Area North"),
        (2, 0, "Alpha"), (2, 1, None), (2, 2, "3"),
    ]]
    grid = spark.createDataFrame(cells, "page_id long, table_no int, row_no int, col_no int, text string")
    out = extract.drop_empty(grid, blank_values=["Area North"]).collect()
    assert sorted({r.col_no for r in out}) == [0, 2]
    assert sorted({r.row_no for r in out}) == [0, 2]


def test_region_label_rounds_half_even(spark):
    from gurney.functions import region_label

    df = spark.createDataFrame([("North and Lakes", 0.25), ("South", None), ("West", 1.015)], "r string, v double")
    got = [r[0] for r in df.select(region_label("r", "v", 1, dashboard=True)).collect()]
    assert got == ["North & Lakes: 0.2", None, "West: 1.0"]
    got2 = [r[0] for r in df.select(region_label("r", "v", 2)).collect()]
    assert got2[2] == "West: 1.01"

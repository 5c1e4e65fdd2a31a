"""Raw point files and converter files: headers, skipped and bad lines, binding by name.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import pytest

from kartta.plans import files
from kartta.sources import point_files, xy_files

POINT_LINES = [
    ("a.csv", 1, "﻿X;Y;Vkpv"),
    ("a.csv", 2, "384291;6682046;Maanantai"),
    ("a.csv", 3, "384291,5;6682046.25;\"Tiistai\"\r"),
    ("a.csv", 4, ""),
    ("a.csv", 5, "X;Y;Vkpv"),
    ("a.csv", 6, "virhe;6682046;Torstai"),
    ("a.csv", 7, "384291;6682046"),
    ("a.csv", 8, ";;Sunnuntai"),
    ("a.csv", 9, "1;2;Perjantai;extra;"),
    ("b.csv", 1, " vkpv ;y; X \r"),
    ("b.csv", 2, "Lauantai;7000000;500000"),
    ("b.csv", 3, "Lauantai;7000000,5;-12"),
    ("c.csv", 1, "Kunta;Y"),
    ("c.csv", 2, "091;7000000"),
    ("d.csv", 1, "X;Y"),
    ("d.csv", 2, "1;2"),
    ("d.csv", 3, "NULL;NULL"),
]


@pytest.fixture()
def point_lines(spark):
    return spark.createDataFrame(POINT_LINES, "file_name string, line_no int, line string")


def test_point_files_bind_by_name_and_quarantine(point_lines):
    classified = point_files.classify_lines(point_lines)
    good = {(r["file_name"], r["line_no"]): (r["x"], r["y"], r["vkpv"])
            for r in point_files.good_points(classified).collect()}
    assert good == {
        ("a.csv", 2): (384291.0, 6682046.0, "Maanantai"),
        ("a.csv", 3): (384291.5, 6682046.25, "Tiistai"),
        ("a.csv", 8): (None, None, "Sunnuntai"),
        ("a.csv", 9): (1.0, 2.0, "Perjantai"),
        ("b.csv", 2): (500000.0, 7000000.0, "Lauantai"),
        ("b.csv", 3): (-12.0, 7000000.5, "Lauantai"),
        ("d.csv", 2): (1.0, 2.0, None),
    }
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in point_files.bad_lines(classified).collect()}
    assert bad == {("a.csv", 6): "X is not a number", ("a.csv", 7): "too few fields",
                   ("d.csv", 3): "X is not a number"}
    assert [r["file_name"] for r in point_files.rejected_files(point_lines).collect()] == ["c.csv"]


def test_point_file_header_report(point_lines):
    rep = {r["file_name"]: tuple(r)[1:] for r in point_files.header_report(point_lines).collect()}
    assert rep["a.csv"] == (True, 1, 2, 3, 4, 2, 2)
    assert rep["b.csv"] == (True, 3, 2, 1, 2, 0, 0)
    assert rep["c.csv"] == (False, None, 2, None, None, None, None)
    assert rep["d.csv"] == (True, 1, 2, None, 1, 0, 1)


XY_LINES = [
    ("p.csv", 1, " X , y ,Day"),
    ("p.csv", 2, "500000,7000000, 3 ,extra"),
    ("p.csv", 3, "500000,7000000"),
    ("p.csv", 4, ""),
    ("p.csv", 5, "500000"),
    ("p.csv", 6, "abc,7000000"),
    ("p.csv", 7, ",7000000,x"),
    ("p.csv", 8, "  400000.5 , 6900000.25 ,  "),
    ("q.csv", 1, "k,value"),
    ("q.csv", 2, "2,3.5"),
    ("r.csv", 1, "y,x"),
    ("r.csv", 2, "1,2"),
]


def test_xy_files(spark):
    lines = spark.createDataFrame(XY_LINES, "file_name string, line_no int, line string")
    classified = xy_files.classify_lines(lines)
    good = {r["line_no"]: (r["x"], r["y"], r["label"]) for r in xy_files.good_rows(classified).collect()}
    assert good == {2: (500000.0, 7000000.0, "3"), 3: (500000.0, 7000000.0, None), 8: (400000.5, 6900000.25, None)}
    bad = {r["line_no"]: r["reason"] for r in xy_files.bad_lines(classified).collect()}
    assert bad == {6: "x is not a number", 7: "x is empty"}
    assert sorted(r["file_name"] for r in xy_files.rejected_files(lines).collect()) == ["q.csv", "r.csv"]


def test_label_export_writes_csv(spark, sf001, tmp_path):
    from kartta.plans.files import lonlat_label_export

    out = lonlat_label_export(spark, sf001, out_dir=str(tmp_path)).collect()
    assert out and all(r["label"] for r in out)
    written = spark.read.option("header", True).csv(str(tmp_path / "export"))
    assert written.columns == ["LONGITUDE", "LATITUDE", "LABEL"]
    assert written.count() == len(out)


def test_point_scan_writes_what_the_classification_says(spark, data_root, tmp_path):
    from kartta.sources.tables import read_table
    from tests.conftest import assert_same_rows

    base = f"{data_root}/odd"
    lines = read_table(spark, base, "point_csv_lines")
    out = str(tmp_path / "scan")
    got = files.point_file_scan(spark, base, out_dir=out).collect()
    classified = point_files.classify_lines(lines)
    assert_same_rows(got, point_files.good_points(classified).collect())
    assert_same_rows(spark.read.parquet(f"{out}/bad_lines").collect(), point_files.bad_lines(classified).collect())
    assert_same_rows(spark.read.parquet(f"{out}/rejected_files").collect(),
                     point_files.rejected_files(lines).collect())


def test_files_with_headers_only_give_empty_tables(spark, tmp_path):

    # Made-up files that hold a header line and nothing else.
    point_lines = spark.createDataFrame([("a.csv", 1, "X;Y;Vkpv")], "file_name string, line_no int, line string")
    assert files._scan_points(spark, point_lines, str(tmp_path / "points")).count() == 0
    xy_lines = spark.createDataFrame([("b.csv", 1, "x,y")], "file_name string, line_no int, line string")
    assert files._stage_xy(spark, xy_lines, str(tmp_path / "xy")).count() == 0


def test_converter_lines_may_be_padded_with_any_white_space(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"x,y\r\n400000,6900000\r\n\t400001 ,\t6900001,abc\t\r\n")
    got = files.export_xy_files(spark, str(tmp_path / "a.csv"))
    again = files.export_xy_files(spark, str(tmp_path / "a.csv"))
    for result in (got, again):  # a later run leaves the earlier result readable
        labels = [r["label"] for r in result.orderBy("line_no").collect()]
        assert len(labels) == 2 and labels[1] == "abc"

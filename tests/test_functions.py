"""Column functions on small rows built here, odd values included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadlens.functions import (
    format_bbox,
    grid_bin,
    iso_text,
    normalize_plate,
    parse_bbox,
    parse_event_time,
    parse_iso_time,
    seconds_text,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-03-14 08:09:10", dt.datetime(2025, 3, 14, 8, 9, 10)),
        ("2025-03-09 02:30:00", dt.datetime(2025, 3, 9, 2, 30)),  # spring clock change
        (" 2025-03-14 08:09:10", None),
        ("2025-03-14T08:09:10", None),
        ("2025-03-14", None),
        ("2025/03/14 08:09:10", None),
        ("2025-02-30 10:00:00", None),
        ("2025-02-28 25:00:00", None),
        ("2025-03-14 08:09:10\n", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    got = one_col(spark, [text], "string").select(parse_event_time("x")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-09-23T15:45:58", dt.datetime(2025, 9, 23, 15, 45, 58)),
        ("2025-09-23T15:45:58.5", dt.datetime(2025, 9, 23, 15, 45, 58, 500000)),
        ("2025-09-23T15:45:58.123456", dt.datetime(2025, 9, 23, 15, 45, 58, 123456)),
        ("2025-09-23T15:45:58Z", None),
        ("2025-09-23T15:45:58+02:00", None),
        ("20250923T154558", None),
        ("2025", None),
        ("23/09/2025 15:45", None),
        ("2025-13-01T00:00:00", None),
    ],
)
def test_parse_iso_time(spark, text, expected):
    assert one_col(spark, [text], "string").select(parse_iso_time("x")).first()[0] == expected


@pytest.mark.parametrize(
    "raw,plate",
    [
        (None, ""), ("", ""), ("--", ""), ("ab-12 cd", "AB12CD"), ("OI12", "OI12"),
        ("OI123", "01123"), ("o12 34l", "012341"), ("dl 01 ab 1234", "D101AB1234"),
        ("straße 1", "STRASSE1"), ("ＡＢ１２\tкир", ""), ("\tMM-818-GM ", "MM818GM"),
    ],
)
def test_normalize_plate(spark, raw, plate):
    got = one_col(spark, [raw], "string").select(normalize_plate("x")).first()[0]
    assert got == plate
    again = one_col(spark, [got], "string").select(normalize_plate("x")).first()[0]
    assert again == got


def test_grid_bin_halves_away_from_zero(spark):
    rows = one_col(spark, [40.125, -73.995, 1.005, 52.355, None, float("nan")], "double")
    got = [r[0] for r in rows.select(grid_bin("x")).collect()]
    assert got[:4] == [40.13, -74.0, 1.01, 52.36]
    assert got[4] is None and math.isnan(got[5])


def test_boxes_round_trip(spark):
    texts = ["[1, 2, 3, 4]", "[1,2,3]", "[ -5 , 7 ]", "[1, 2.5]", "1, 2", "[]", "[01, 2, 3, 4]", None]
    got = [r[0] for r in one_col(spark, texts, "string").select(parse_bbox("x")).collect()]
    assert got == [[1, 2, 3, 4], [1, 2, 3], [-5, 7], None, None, [], [1, 2, 3, 4], None]
    boxes = spark.createDataFrame([([10, 20, 30, 40],)], "x array<int>")
    assert boxes.select(format_bbox("x")).first()[0] == "[10, 20, 30, 40]"


def test_time_texts(spark):
    ts = spark.createDataFrame(
        [(dt.datetime(2025, 3, 9, 2, 30, 0),), (dt.datetime(2025, 1, 2, 3, 4, 5, 50000),)],
        "x timestamp_ntz",
    )
    assert [r[0] for r in ts.select(seconds_text("x")).collect()] == [
        "2025-03-09 02:30:00", "2025-01-02 03:04:05",
    ]
    assert [r[0] for r in ts.select(iso_text("x")).collect()] == [
        "2025-03-09T02:30:00", "2025-01-02T03:04:05.050000",
    ]


def test_zone_free_literals_and_differences(spark):
    from roadlens.functions import ntz_literal, wall_clock_micros

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        gap = dt.datetime(2025, 3, 9, 2, 30, 0, 5)
        row = spark.range(1).select(
            ntz_literal(gap).alias("t"),
            (wall_clock_micros(ntz_literal(gap)) - wall_clock_micros(ntz_literal(dt.datetime(2025, 3, 9)))).alias("d"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.t == gap
    assert row.d == (2 * 3600 + 30 * 60) * 1000000 + 5

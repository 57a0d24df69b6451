"""Violation cleaning and reports on rows built here (made-up records)."""

import os

import pytest

from roadlens import schemas
from roadlens.operators import violations as V
from roadlens.plans import reports as R
from roadlens.sources.reports import read_report

ROWS = [
    # exact duplicate pair
    ("a", "2025-01-01 08:00:00", 52.301, 4.801, "North Gate", "Speeding", 100.0),
    ("a", "2025-01-01 08:00:00", 52.301, 4.801, "North Gate", "Speeding", 100.0),
    # same id, other fine: both stay
    ("b", "2025-01-01 08:10:00", 52.302, 4.802, "North Gate", "Speeding", 100.0),
    ("b", "2025-01-01 08:10:00", 52.302, 4.802, "North Gate", "Speeding", 150.0),
    # tie of names in the cell: 'Alpha' and 'North Gate' three rows each
    ("c", "2025-01-01 09:00:00", 52.303, 4.803, "Alpha", None, None),
    ("d", "2025-01-01 09:00:00", 52.304, 4.804, "Alpha", "speeding", 20.0),
    ("j", "2025-01-01 09:30:00", 52.3044, 4.8044, "Alpha", "Speeding", 5.0),
    # dropped: null time, bad time, null and NaN coordinates
    ("e", None, 52.3, 4.8, "X", "Speeding", 1.0),
    ("f", "2025-02-30 10:00:00", 52.3, 4.8, "X", "Speeding", 1.0),
    ("g", "2025-01-01 10:00:00", None, 4.8, "X", "Speeding", 1.0),
    ("h", "2025-01-01 10:00:00", 52.3, float("nan"), "X", "Speeding", 1.0),
    # another cell with only null names
    ("i", "2025-03-09 02:30:00", 40.0, -73.995, None, "Red Light", 1.0),
]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(ROWS, schemas.VIOLATION_LOG)


def test_dedupe_keeps_same_id_with_other_values(log):
    out = V.dedupe_violations(log)
    assert out.count() == len(ROWS) - 1
    assert V.dedupe_violations(out).count() == out.count()


def test_drop_incomplete_keeps_unparsed_time_and_null_type(log):
    ids = sorted(r.violation_id for r in V.drop_incomplete(log).collect())
    assert ids == ["a", "a", "b", "b", "c", "d", "f", "i", "j"]


def test_clean_rows_and_features(log):
    clean = V.clean_violations(log)
    assert clean.count() == 7
    spring = clean.where("violation_id = 'i'").first()
    assert (spring.hour, spring.day_of_week, spring.lat_bin, spring.lon_bin) == (2, 1, 40.0, -74.0)


def test_cell_label_tie_takes_smallest_name(log):
    cells = {(r.lat_bin, r.lon_bin): r for r in V.cell_counts(V.clean_violations(log)).collect()}
    assert cells[(52.3, 4.8)].violation_count == 6
    assert cells[(52.3, 4.8)].area == "Alpha"
    assert cells[(40.0, -74.0)].area is None


def test_hotspot_threshold_is_strict(log):
    cells = V.cell_counts(V.clean_violations(log))
    assert V.hotspots(cells, 6).count() == 0
    assert V.hotspots(cells, 5).count() == 1


def test_types_are_case_sensitive_with_null_group(log):
    types = {r.violation_type: r["count"] for r in V.type_counts(V.clean_violations(log)).collect()}
    assert types == {"Speeding": 4, "speeding": 1, None: 1, "Red Light": 1}
    shares = V.type_shares(V.type_counts(V.clean_violations(log)))
    assert abs(sum(r.share for r in shares.collect()) - 1) < 1e-12


def test_peak_and_total_on_ties_and_empty(spark):
    hourly = spark.createDataFrame([(9, 5), (8, 5), (3, 1)], "hour int, count bigint")
    assert tuple(V.peak_hour(hourly).first()) == (8, 5)
    empty = spark.createDataFrame([], "hour int, count bigint")
    assert tuple(V.peak_hour(empty).first()) == (None, 0)
    assert V.total_violations(empty).first()[0] == 0
    assert V.hotspot_zones(spark.createDataFrame([], schemas.HOTSPOT_REPORT)).first()[0] == 0


def test_reports_written_sorted_single_file_and_replaced(spark, log, scratch):
    folders = R.violation_reports(log, f"{scratch}/reports", threshold=0)
    for folder in (folders.hourly, folders.hotspots, folders.types):
        parts = [f for f in os.listdir(f"{folder}/v=1") if f.startswith("part-")]
        assert len(parts) == 1
    hours = [r.hour for r in read_report(spark, folders.hourly, schemas.HOURLY_REPORT).collect()]
    assert hours == sorted(hours)
    counts = [r["count"] for r in read_report(spark, folders.types, schemas.TYPE_REPORT).collect()]
    assert counts == sorted(counts, reverse=True)
    long = R.read_reports(spark, folders)
    assert long.where("report = 'types' AND violation_type IS NULL").count() == 1
    R.violation_reports(log.limit(0), f"{scratch}/reports", threshold=0)
    assert R.read_reports(spark, folders).count() == 0
    # the earlier output is superseded, not deleted
    assert os.path.isdir(f"{folders.hourly}/v=1") and os.path.isdir(f"{folders.hourly}/v=2")


def test_absent_report_reads_empty(spark, scratch):
    kpis = R.dashboard_kpis(
        read_report(spark, f"{scratch}/none", schemas.HOURLY_REPORT),
        read_report(spark, f"{scratch}/none", schemas.HOTSPOT_REPORT),
    )
    assert tuple(kpis.first()) == (0, None, 0)


def test_map_points_drops_non_numeric_bins(spark):
    text = spark.createDataFrame(
        [("52.3", "4.8", 10, "A"), ("abc", "4.8", 5, "B"), ("1e1", "-7", 3, None)],
        schemas.HOTSPOT_REPORT_TEXT,
    )
    assert sorted(tuple(r) for r in V.map_points(text).collect()) == [
        (10.0, -7.0, 3, None), (52.3, 4.8, 10, "A"),
    ]


def test_approx_hotspots_within_bounds(spark, sf001):
    from roadlens.sources import tables

    log = tables.violation_log(spark, sf001)
    exact = {(r.lat_bin, r.lon_bin): r.violation_count
             for r in V.cell_counts(V.clean_violations(log)).collect()}
    threshold = 200
    approx = {(r.lat_bin, r.lon_bin): r.violation_count
              for r in V.approx_hotspots(log, threshold).collect()}
    for cell, n in approx.items():
        assert abs(n - exact[cell]) <= 0.01 * exact[cell]
    for cell, n in exact.items():
        if n > 1.01 * threshold:
            assert cell in approx
        if n <= 0.99 * threshold:
            assert cell not in approx


def test_command_line_reports_from_csv(spark, log, scratch, capsys):
    from roadlens.__main__ import main
    from roadlens.sources.violations import read_violations, write_violation_csv

    write_violation_csv(log, f"{scratch}/log")
    assert read_violations(spark, f"{scratch}/log/v=1").count() == len(ROWS)
    assert main(["reports", f"{scratch}/log/v=1", f"{scratch}/out", "--threshold", "0"]) == 0
    assert "reports written" in capsys.readouterr().out
    hourly = read_report(spark, f"{scratch}/out/hourly_patterns", schemas.HOURLY_REPORT)
    assert sum(r["count"] for r in hourly.collect()) == 7


def test_report_stream_from_csv_drops(spark, log, scratch):
    from roadlens.sources.violations import stream_violation_csv, write_violation_csv
    from roadlens.streaming import pipelines as S

    drops = f"{scratch}/drops"
    os.makedirs(drops)
    first = write_violation_csv(log.limit(6), f"{scratch}/w1")
    for name in os.listdir(first):
        if name.endswith(".csv"):
            os.rename(f"{first}/{name}", f"{drops}/a_{name}")

    def run():
        S.violation_reports_stream(stream_violation_csv(spark, drops, 1), f"{scratch}/out",
                                   f"{scratch}/ckpt", threshold=0).awaitTermination()

    run()
    second = write_violation_csv(log, f"{scratch}/w2")
    for name in os.listdir(second):
        if name.endswith(".csv"):
            os.rename(f"{second}/{name}", f"{drops}/b_{name}")
    run()
    folders = R.ReportFolders(f"{scratch}/out")
    hourly = read_report(spark, folders.hourly, schemas.HOURLY_REPORT)
    assert sum(r["count"] for r in hourly.collect()) == V.clean_violations(log).count()

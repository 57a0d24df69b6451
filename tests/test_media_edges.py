"""Frame sampling, crops, clip lookup and capture on rows built here."""

import datetime as dt
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.operators import media as M
from roadlens.plans import capture as C
from roadlens.plans import reports as R
from roadlens.sources import tables
from roadlens.streaming import pipelines as S
from tests.helpers import split_table

START = dt.datetime(2025, 4, 1, 12, 0, 0)


def videos(spark, rows):
    return spark.createDataFrame(rows, schemas.VIDEOS)


@pytest.mark.parametrize("frames,rows", [(0, 0), (1, 1), (49, 49), (50, 50), (99, 99), (100, 50), (720, 52)])
def test_sample_counts(spark, frames, rows):
    v = videos(spark, [("v.mp4", "c", 25.0, frames, START, 4, 4)])
    got = M.sample_frames(v).collect()
    assert len(got) == rows
    assert [r.record_no for r in got] == list(range(rows))


def test_frame_times(spark):
    v = videos(spark, [("a", "c", 29.97, 720, START, 4, 4), ("b", "c", 0.0, 60, START, 4, 4),
                       ("n", "c", 25.0, 60, None, 4, 4), ("h", "c", 0.5, 3, START, 4, 4)])
    rows = {(r.video_path, r.frame_index): r for r in M.frame_times(M.sample_frames(v)).collect()}
    a = rows[("a", 28)]
    assert a.forward_time == START + dt.timedelta(microseconds=round(28 / 29.97 * 1e6))
    assert a.rewind_time == START - dt.timedelta(seconds=28 // 29)
    assert rows[("b", 10)].forward_time is None and rows[("b", 10)].rewind_time is None
    assert rows[("n", 0)].forward_time is None
    assert rows[("h", 2)].forward_time == START + dt.timedelta(seconds=4)
    assert rows[("h", 2)].rewind_time is None


def frame_bytes(index, h, w, c):
    y, x, ch = np.meshgrid(np.arange(h), np.arange(w), np.arange(c), indexing="ij")
    return ((index + 7 * y + 3 * x + ch) % 256).astype(np.uint8).tobytes()


def test_crops_match_pixel_formula(spark):
    h, w, c = 6, 8, 3
    frames = spark.createDataFrame([("v", 5, h, w, c, frame_bytes(5, h, w, c))], schemas.FRAMES)
    boxes = [[1, 2, 4, 5], [-3, -1, 2, 2], [6, 4, 20, 30], [3, 3, 3, 5], [1, 2, 3], [1, 1, 2, 2]]
    dets = spark.createDataFrame(
        [("v", "c", 5, START, b, 0.9, "car") for b in boxes]
        + [("v", "c", 6, START, [0, 0, 1, 1], 0.9, "car"), (None, "c", 5, START, [0, 0, 1, 1], 0.9, "car"),
           ("v", "c", 5, START, [1, 1, 2, 2], 0.9, "car")],
        schemas.DETECTIONS,
    )
    out = M.crop_detections(dets, frames).collect()
    assert len(out) == 9
    img = np.frombuffer(frame_bytes(5, h, w, c), np.uint8).reshape(h, w, c)
    for r in out:
        if r.error is None:
            x1, y1, x2, y2 = r.bbox
            x1, x2 = min(max(x1, 0), w), min(max(x2, 0), w)
            y1, y2 = min(max(y1, 0), h), min(max(y2, 0), h)
            assert r.crop == img[y1:y2, x1:x2].tobytes()
            assert len(r.crop) == r.crop_height * r.crop_width * c
    errors = sorted((r.error or "") for r in out)
    assert errors == ["", "", "", "", "", "bad_box", "empty_crop", "frame_missing", "frame_missing"]


def test_crops_match_brute_force_on_tables(spark, sf001):
    frames = tables.frames(spark, sf001)
    store = {(r.video_path, r.frame_index): r for r in frames.collect()}
    for r in M.crop_detections(tables.detections(spark, sf001), frames).collect():
        f = store.get((r.video_path, r.frame_index))
        if f is None:
            assert r.error == "frame_missing"
            continue
        if len(r.bbox) != 4:
            assert r.error == "bad_box"
            continue
        img = np.frombuffer(f.pixels, np.uint8).reshape(f.height, f.width, f.channels)
        x1, y1, x2, y2 = r.bbox
        x1, x2 = min(max(x1, 0), f.width), min(max(x2, 0), f.width)
        y1, y2 = min(max(y1, 0), f.height), min(max(y2, 0), f.height)
        if x2 <= x1 or y2 <= y1:
            assert r.error == "empty_crop"
        else:
            assert r.crop == img[y1:y2, x1:x2].tobytes()


def test_no_task_cuts_crops_from_most_frames(spark):
    """Pixels that compress to nothing still take memory: 30 frames of 4 MB in one partition are dealt out."""
    frames = spark.range(0, 30, 1, 1).selectExpr(
        "'v' AS video_path", "id AS frame_index", "2000 AS height", "2000 AS width", "1 AS channels",
        "CAST(repeat('a', 4000000) AS binary) AS pixels")
    boxes = spark.range(0, 30, 1, 1).selectExpr("'v' AS video_path", "id AS frame_index", "array(0, 0, 2, 2) AS bbox")
    crops = M.crop_detections(boxes, frames).groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.count_if(F.expr("crop = CAST('aaaa' AS binary)")).alias("right")).collect()
    assert sum(r.right for r in crops) == 30
    assert max(r.n for r in crops) * 4000000 <= 4 * M.TASK_PIXELS


def test_frames_are_dealt_out_without_holding_their_pixels(spark):
    """Over 200 partitions, a shuffle sorts its rows in memory before it writes them."""
    def parts(n):
        frames = spark.range(n).selectExpr("'v' AS video_path", "id AS frame_index", "4096 AS height", "4096 AS width",
                                           "1 AS channels", "CAST(NULL AS binary) AS pixels")
        boxes = spark.range(1).selectExpr("'v' AS video_path", "id AS frame_index", "array(0, 0, 2, 2) AS bbox")
        plan = M.crop_detections(boxes, frames)._jdf.queryExecution().executedPlan().toString()
        return {int(k) for k in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)}

    assert parts(50) == {51}
    assert parts(5000) == {200}


def test_no_task_is_sent_the_pixels_of_all_frames(spark, scratch):
    """Stored frames can look small beside records whose size Spark overestimates."""
    spark.range(4).selectExpr("'v' AS video_path", "id AS frame_index", "8 AS height", "8 AS width", "1 AS channels",
                              "CAST(repeat('a', 64) AS binary) AS pixels").write.parquet(f"{scratch}/frames")
    boxes = spark.range(4).selectExpr("'v' AS video_path", "id AS frame_index", "array(0, 0, 2, 2) AS bbox")
    records = boxes.crossJoin(spark.range(1000).select()).distinct().checkpoint()
    crops = M.crop_detections(records, spark.read.parquet(f"{scratch}/frames"))
    plan = crops._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert not re.search(r"(BroadcastHash|BroadcastNestedLoop)Join.*Inner", plan), plan
    assert [len(r.crop) for r in crops.collect()] == [4] * 4


def test_clip_lookup_prefers_latest_start(spark):
    v = videos(spark, [
        ("early.mp4", "c", 10.0, 600, START, 4, 4),  # 60 s
        ("late.mp4", "c", 10.0, 600, START + dt.timedelta(seconds=30), 4, 4),
        ("other.mp4", "d", 10.0, 600, START, 4, 4),
        ("nofps.mp4", "c", 0.0, 600, START, 4, 4),
    ])
    t = START + dt.timedelta(seconds=40, microseconds=5)
    dets = spark.createDataFrame(
        [("x", "c", 1, t, [0, 0, 1, 1], 0.5, "car"), ("x", "c", 1, t, [0, 0, 1, 1], 0.5, "car"),
         ("x", "c", 2, START + dt.timedelta(seconds=10), [0, 0, 1, 1], 0.5, "car"),
         ("x", "c", 3, START + dt.timedelta(seconds=95), [0, 0, 1, 1], 0.5, "car"),
         ("x", "c", 4, None, [0, 0, 1, 1], 0.5, "car")],
        schemas.DETECTIONS,
    )
    got = sorted((r.frame_index, r.source_video, r.offset_seconds, r.clip_error)
                 for r in M.clip_requests(dets, v).collect())
    assert got == [
        (1, "late.mp4", 10.000005, None), (1, "late.mp4", 10.000005, None),
        (2, "early.mp4", 10.0, None), (3, None, None, "no_covering_video"),
        (4, None, None, "no_capture_time"),
    ]


def test_capture_names_boxes_of_one_frame(spark, scratch):
    run_time = dt.datetime(2026, 2, 3, 4, 5, 6)
    dets = spark.createDataFrame(
        [("x", "c", 7, START, [5, 0, 1, 1], 0.5, "car"), ("x", "c", 7, START, [1, 0, 1, 1], 0.5, "car"),
         ("x", "c", 7, START, [1, 0, 1, 1], 0.5, "car"),  # repeated row counts once
         ("x", "c", 8, None, [0, 0, 1, 1], 0.5, "car")],
        schemas.DETECTIONS,
    )
    recs = C.capture_evidence(dets, videos(spark, [("y", "c", 10.0, 10, START, 4, 4)]),
                              f"{scratch}/files", run_time=run_time)
    got = sorted((r.frame_index, r.bbox[0], r.crop_path, r.clip_path, r.clip_error) for r in recs.collect())
    assert got == [
        (7, 1, "evidence/c/2025-04-01T12-00-00/crop_7.jpg", "evidence/c/2025-04-01T12-00-00/clip_7.mp4", None),
        (7, 5, "evidence/c/2025-04-01T12-00-00/crop_7_2.jpg", "evidence/c/2025-04-01T12-00-00/clip_7_2.mp4", None),
        (8, 0, "evidence/c/2026-02-03T04-05-06/crop_8.jpg", None, "no_capture_time"),
    ]
    import json
    with open(f"{scratch}/files/evidence/c/2025-04-01T12-00-00/meta_7_2.json") as fh:
        meta = json.load(fh)
    assert meta["bbox"] == [5, 0, 1, 1] and meta["timestamp"] == "2025-04-01T12:00:00"


def test_capture_stream_equals_batch(spark, sf001, scratch):
    run_time = dt.datetime(2026, 2, 3, 4, 5, 6)
    src = f"{scratch}/src"
    split_table(sf001, "detections", src, 4, last=2)
    v = tables.videos(spark, sf001)

    def run():
        stream = tables.stream_table(spark, src, "detections", schemas.DETECTIONS, 1)
        S.capture_evidence_stream(stream, v, f"{scratch}/work", f"{scratch}/files", f"{scratch}/ckpt",
                                  run_time=run_time).awaitTermination()

    run()
    split_table(sf001, "detections", src, 4, first=2)
    run()
    cols = C.CAPTURE_COLUMNS
    streamed = sorted(map(tuple, S.latest_records(spark, f"{scratch}/work").select(*cols).collect()), key=str)
    batch = M.capture_records(tables.detections(spark, sf001), v, run_time=run_time).select(*cols)
    assert streamed == sorted(map(tuple, batch.collect()), key=str)


def test_capture_stream_writes_few_files(spark, sf001, scratch):
    """A batch adds one file to each month it has rows for, whatever the number of tasks."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    stream = tables.stream_table(spark, sf001, "detections", schemas.DETECTIONS)
    S.capture_evidence_stream(stream, tables.videos(spark, sf001), f"{scratch}/work", f"{scratch}/files", f"{scratch}/ckpt",
                              run_time=dt.datetime(2026, 2, 3, 4, 5, 6)).awaitTermination()
    for folder in ("detections", "records"):
        months = list(Path(scratch, "work", folder).glob("month=*/*=0"))
        assert len(months) > 1 and all(len(list(month.glob("*.parquet"))) == 1 for month in months)
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive


def test_report_stream_equals_batch(spark, sf001, scratch):
    src = f"{scratch}/src"
    split_table(sf001, "violation_log", src, 4, last=2)
    out, ckpt = f"{scratch}/reports", f"{scratch}/ckpt"

    def run():
        stream = tables.stream_table(spark, src, "violation_log", schemas.VIOLATION_LOG, 1)
        S.violation_reports_stream(stream, out, ckpt, threshold=300).awaitTermination()

    run()
    split_table(sf001, "violation_log", src, 4, first=2)
    run()
    streamed = R.read_reports(spark, R.ReportFolders(out))
    batch = R.long_form(*R.build_reports(tables.violation_log(spark, sf001), 300))
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_cutter_errors_are_kept_per_row(spark, scratch):
    v = videos(spark, [("v.mp4", "c", 10.0, 600, START, 4, 4)])
    dets = spark.createDataFrame(
        [("x", "c", 1, START + dt.timedelta(seconds=1), [0, 0, 1, 1], 0.5, "car"),
         ("x", "c", 2, START + dt.timedelta(seconds=2), [0, 0, 1, 1], 0.5, "car"),
         ("x", "c", 3, None, [0, 0, 1, 1], 0.5, "car")],
        schemas.DETECTIONS,
    )

    def cutter(video, offset, seconds, target):
        if offset > 1.5:
            raise RuntimeError("codec failure")  # a made-up failure for the test
        import os
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(f"{video}@{offset}+{seconds}".encode())

    out = C.cut_requested_clips(M.clip_requests(dets, v), cutter, f"{scratch}/clips").collect()
    got = sorted((r.frame_index, r.clip_path, r.clip_error) for r in out)
    assert got == [
        (1, "c/2025-04-01T12-00-01_1.mp4", None),
        (2, None, "RuntimeError: codec failure"),
        (3, None, "no_capture_time"),
    ]
    with open(f"{scratch}/clips/c/2025-04-01T12-00-01_1.mp4", "rb") as fh:
        assert fh.read() == b"v.mp4@1.0+2"


def test_append_captured_twice_adds_nothing(spark, sf001, scratch):
    from roadlens.sources import evidence_table as ET

    run_time = dt.datetime(2026, 2, 3, 4, 5, 6)
    table = f"{scratch}/evidence"
    ET.append_rows(tables.evidence_store(spark, sf001), table)
    for i in range(2):
        recs = C.capture_evidence(tables.detections(spark, sf001), tables.videos(spark, sf001),
                                  f"{scratch}/files", run_time=run_time)
        C.append_captured(recs, table)
        counts = ET.read_evidence(spark, table).count()
        if i == 0:
            first = counts
    assert counts == first > tables.evidence_store(spark, sf001).count()
    ids = ET.read_evidence(spark, table).select("id")
    assert ids.distinct().count() == ids.count()


def test_clip_lookup_ignores_the_session_time_zone(spark):
    v = videos(spark, [("v.mp4", "c", 1.0, 4 * 3600, dt.datetime(2025, 3, 9, 0, 30), 4, 4)])
    dets = spark.createDataFrame(
        [("x", "c", 1, dt.datetime(2025, 3, 9, 2, 30), [0, 0, 1, 1], 0.5, "car"),
         ("x", "c", 2, dt.datetime(2025, 3, 9, 3, 45), [0, 0, 1, 1], 0.5, "car")],
        schemas.DETECTIONS,
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted((r.frame_index, r.source_video, r.offset_seconds)
                     for r in M.clip_requests(dets, v).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(1, "v.mp4", 7200.0), (2, "v.mp4", 11700.0)]

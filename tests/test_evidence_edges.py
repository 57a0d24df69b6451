"""Sidecar validation, ingest and evidence outputs on made-up files."""

import datetime as dt
import json
import os

import pytest

from roadlens import schemas
from roadlens.operators import evidence as E
from roadlens.plans.ingest import ingest_files, read_quarantine
from roadlens.sources import evidence_table as ET
from roadlens.sources import tables
from roadlens.sources.sidecars import read_sidecars, read_written_sidecars, write_sidecars
from roadlens.streaming import pipelines as S
from tests.helpers import split_table

T0 = dt.datetime(2025, 9, 24, 10, 0, 0)
T1 = dt.datetime(2025, 10, 30, 10, 0, 0)

# Made-up detection metadata for these tests.
VALID = {
    "camera_id": "cam_1", "frame_index": 7, "timestamp": "2025-09-23T15:45:58.250000",
    "bbox": [1, 2, 30, 40], "detection_confidence": 0.75, "class": "car", "crop_path": "",
}


def doc(**changes):
    d = dict(VALID)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d, indent=2)


FILES = {
    "ev/d1/cam_1/a/meta_1.json": (T0, doc(), None),
    "ev/d1/cam_1/a/meta_2.json": (T0, '{"camera_id": "cam_1", "frame_index": 1', "bad_json"),
    "ev/d1/cam_1/a/meta_3.json": (T0, "[1, 2]", "bad_json"),
    "ev/d1/cam_1/a/meta_4.json": (T0, doc(speed_kmh=80), "unknown_key"),
    "ev/d1/cam_1/a/meta_5.json": (T0, doc(**{"class": ...}), "missing_field"),
    "ev/d1/cam_1/a/meta_6.json": (T0, doc(timestamp="2025-09-23T15:45:58Z"), "bad_timestamp"),
    "ev/d1/cam_1/a/meta_7.json": (T0, doc(frame_index="12", bbox=[5, 5, 9, 9]), None),
    "ev/d1/cam_1/a/meta_8.json": (T0, doc(timestamp="20250923T154558", camera_id=3), "bad_timestamp"),
    "ev/d1/cam_1/a/meta_9.json": (T0, doc(frame_index=12.0), "missing_field"),
    "ev/d1/cam_1/a/meta_10.json": (T0, doc(bbox=[1, 2, "3", 4]), "missing_field"),
    "ev/d1/cam_1/a/meta_11.json": (T0, doc(timestamp=None), "missing_field"),
    "ev/d1/cam_1/a/meta_12.json": (T0, doc(timestamp=""), "missing_field"),
    "ev/d1/cam_1/a/meta_13.json": (
        T0, doc(frame_index=13, evidence_dir="ev/cam_1/x", clip_path="c.mp4", plate_text="AB12"), None,
    ),
    "ev/d1/cam_1/a/meta_14.json": (T0, json.dumps(json.loads(doc(frame_index=14))), None),
    # a resent copy arriving later in another drop folder
    "ev/d2/cam_1/a/meta_1.json": (T1, doc(), None),
    # ignored: other names, hidden names, empty files
    "ev/d1/cam_1/a/meta_15.txt": (T0, doc(), "ignored"),
    "ev/d1/cam_1/a/_meta_16.json": (T0, doc(), "ignored"),
    "ev/d1/cam_1/a/.meta_17.json": (T0, doc(), "ignored"),
    "ev/d1/cam_1/a/meta_18.json": (T0, "", "ignored"),
}


@pytest.fixture()
def files(spark):
    return spark.createDataFrame(
        [(p, t, c) for p, (t, c, _) in FILES.items()], schemas.SIDECAR_FILES
    )


def test_validation_reasons(files):
    got = {r.file_path: r.error for r in E.validate_evidence(files).collect()}
    want = {p: e for p, (_, _, e) in FILES.items() if e != "ignored"}
    assert got == want


def test_valid_fields_parsed_as_written(files):
    rows = {r.file_path: r for r in E.validate_evidence(files).collect()}
    one = rows["ev/d1/cam_1/a/meta_1.json"]
    assert one.timestamp == dt.datetime(2025, 9, 23, 15, 45, 58, 250000)
    assert (one.frame_index, one.bbox, one.crop_path, one.plate_text) == (7, [1, 2, 30, 40], "", None)
    assert rows["ev/d1/cam_1/a/meta_7.json"].frame_index == 12
    assert rows["ev/d1/cam_1/a/meta_13.json"].plate_text == "AB12"
    assert rows["ev/d1/cam_1/a/meta_2.json"].camera_id is None


def test_summary_and_reasons(files):
    assert tuple(E.ingest_summary(E.validate_evidence(files)).first()) == (5, 10)
    reasons = {r.reason: r.files for r in E.errors_by_reason(E.validate_evidence(files)).collect()}
    assert reasons == {"bad_json": 2, "unknown_key": 1, "missing_field": 5, "bad_timestamp": 2}


def test_ingest_is_idempotent_and_first_file_wins(spark, files, scratch):
    table, quarantine = f"{scratch}/evidence", f"{scratch}/quarantine"
    ingest_files(files, table, quarantine)
    first = ET.read_evidence(spark, table).collect()
    assert len(first) == 4
    ingest_files(files, table, quarantine)
    again = ET.read_evidence(spark, table).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
    assert len({r.id for r in again}) == 4
    held = read_quarantine(spark, quarantine)
    assert held.count() == 10
    assert held.columns == ["file_path", "reason", "content"]


def test_ingest_skips_detections_already_stored(spark, files, scratch):
    table = f"{scratch}/evidence"
    ET.init_evidence_table(spark, table)
    stored = spark.createDataFrame(
        [(5, "cam_1", 7, dt.datetime(2025, 9, 23, 15, 45, 58, 250000), [1, 2, 30, 40], 0.1, "bus",
          None, None, None, None, None)],
        schemas.EVIDENCE,
    )
    ET.append_rows(stored, table)
    ingest_files(files, table, f"{scratch}/q")
    out = ET.read_evidence(spark, table)
    assert out.count() == 4
    assert out.where("id = 5 AND class = 'bus'").count() == 1
    assert out.where("id <= 5").count() == 1


def test_missing_folder_is_a_no_op(spark, scratch):
    assert read_sidecars(spark, f"{scratch}/nothing").count() == 0


def test_folder_reader_feeds_validation(spark, scratch):
    for path, (_, content, _) in FILES.items():
        full = f"{scratch}/{path}"
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as fh:
            fh.write(content)
    found = read_sidecars(spark, f"{scratch}/ev")
    # Spark's file listing skips names starting with '_' or '.', and empty
    # files give no row; '.txt' names are filtered by the glob.
    errors = [r.error for r in E.validate_evidence(found).collect()]
    assert len(errors) == len([e for _, _, e in FILES.values() if e != "ignored"])


def test_stream_ingest_equals_batch_and_resumes(spark, sf001, scratch):
    src = f"{scratch}/src"
    split_table(sf001, "sidecar_files", src, 4, order_by="modified_at", last=2)
    table, ckpt = f"{scratch}/stream_table", f"{scratch}/ckpt"
    ET.append_rows(tables.evidence_store(spark, sf001), table)

    def run():
        stream = tables.stream_table(spark, src, "sidecar_files", schemas.SIDECAR_FILES, 1)
        S.ingest_evidence_stream(stream, table, f"{scratch}/q", ckpt).awaitTermination()

    run()
    split_table(sf001, "sidecar_files", src, 4, order_by="modified_at", first=2)
    run()
    batch_table = f"{scratch}/batch_table"
    ET.append_rows(tables.evidence_store(spark, sf001), batch_table)
    ingest_files(tables.sidecar_files(spark, sf001), batch_table, f"{scratch}/bq")
    key = [c for c in schemas.EVIDENCE_COLUMNS if c != "id"]
    streamed = sorted(map(tuple, ET.read_evidence(spark, table).select(*key).collect()), key=str)
    batched = sorted(map(tuple, ET.read_evidence(spark, batch_table).select(*key).collect()), key=str)
    assert streamed == batched


def test_write_sidecars_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [
            (1, "cam_1", 3, dt.datetime(2025, 1, 1, 0, 0, 0, 123456), [1, 2, 3, 4], 0.5, "car",
             "", None, None, None, None),
            (2, "cam 2", 4, dt.datetime(2025, 3, 30, 2, 30, 0), [0, 0, 1, 1], 0.25, "van",
             None, "d", "c.mp4", None, ""),
        ],
        schemas.EVIDENCE,
    )
    write_sidecars(rows, f"{scratch}/side")
    write_sidecars(rows, f"{scratch}/side")
    back = read_written_sidecars(spark, f"{scratch}/side")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    folders = sorted(d for d in os.listdir(f"{scratch}/side/v=2") if d.startswith("camera_id="))
    assert folders == ["camera_id=cam 2", "camera_id=cam_1"]


def test_cards_and_camera_choice(spark):
    recs = spark.createDataFrame(
        [(0, "cam_1", 5, "2025-01-01 00:00:00", "Speeding", 0.125, "[1, 2, 3, 4]", "a\\b/c.jpg"),
         (1, "cam_2", 6, None, None, 0.135, "[1, 2, 3]", "x\\y.jpg")],
        schemas.FRAME_RECORDS,
    )
    cards = {r.frame_id: r for r in E.evidence_cards(recs).collect()}
    assert (cards[5].caption, cards[5].confidence_text, cards[5].image_name) == (
        "Speeding @ cam_1", "0.12", "c.jpg")
    assert (cards[6].caption, cards[6].confidence_text, cards[6].image_name) == (
        " @ cam_2", "0.14", "y.jpg")
    assert E.filter_cameras(recs, []).count() == 0
    assert E.filter_cameras(recs, ["cam_9"]).count() == 0
    assert E.evidence_count(recs, ["cam_2"]).first()[0] == 1
    assert [r.camera_id for r in E.camera_list(recs).collect()] == ["cam_1", "cam_2"]


def test_duplicates_and_media(spark):
    ts = dt.datetime(2025, 1, 1)
    ev = spark.createDataFrame(
        [(9, "c", 1, ts, [1, 2, 3, 4], 0.5, "car", "file:/srv/enforcement/ev\\a.jpg", None, None, None, None),
         (3, "c", 1, ts, [1, 2, 3, 4], 0.6, "car", "", None, "ev/b.mp4", None, None),
         (4, "c", 1, ts, [1, 2, 3, 5], 0.6, "car", None, None, None, None, None)],
        schemas.EVIDENCE,
    )
    dup = E.duplicate_evidence(ev).collect()
    assert [(r.copies, r.ids, r.keep_id) for r in dup] == [(2, [3, 9], 3)]
    media = spark.createDataFrame(
        [("ev/a.jpg", 1, ts), ("/srv/enforcement/ev/b.mp4", 2, ts)], schemas.MEDIA_FILES
    )
    got = {r.id: (r.has_crop, r.has_clip) for r in E.media_availability(ev, media).collect()}
    assert got == {9: (True, False), 3: (False, True), 4: (False, False)}


def test_append_evidence_skips_stored_and_repeated(spark, scratch):
    rows = spark.createDataFrame(
        [(0, "c", 1, T0, [1, 2, 3, 4], 0.5, "car", "", None, None, None, None),
         (0, "c", 1, T0, [1, 2, 3, 4], 0.7, "car", "", None, None, None, None),
         (0, "c", 2, T0, [1, 2, 3, 4], 0.5, "car", None, None, None, None, None)],
        schemas.EVIDENCE,
    ).drop("id")
    table = f"{scratch}/evidence"
    ET.append_evidence(rows, table)
    ET.append_evidence(rows, table)
    assert ET.read_evidence(spark, table).count() == 2
    ET.append_evidence(rows, table, skip_existing=False)
    out = ET.read_evidence(spark, table)
    assert out.count() == 5
    assert out.select("id").distinct().count() == 5


def test_camera_choice_as_a_table(spark):
    recs = spark.createDataFrame(
        [(0, "cam_1", 5, None, None, 0.5, "[1, 2, 3, 4]", "a.jpg"),
         (1, "cam_2", 6, None, None, 0.5, "[1, 2, 3, 4]", "b.jpg"),
         (2, "cam_2", 7, None, None, 0.5, "[1, 2, 3, 4]", "c.jpg")],
        schemas.FRAME_RECORDS,
    )
    chosen = spark.createDataFrame([("cam_2",), ("cam_2",), ("cam_9",)], "cam string")
    assert sorted(r.frame_id for r in E.filter_cameras(recs, chosen).collect()) == [6, 7]
    assert E.evidence_count(recs, chosen).first()[0] == 2


def test_export_csv_formats_times_and_boxes(spark, scratch):
    from roadlens.sources.evidence_csv import export_csv, read_csv

    rows = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 30, 2, 30, 0, 999999), [1, 2, 3, 4], ""),
         (2, None, None, None)],
        "id bigint, timestamp timestamp_ntz, bbox array<int>, crop_path string",
    )
    export_csv(rows, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", "id bigint, timestamp string, bbox string, crop_path string")
    assert sorted(map(tuple, back.collect()), key=str) == [
        (1, "2025-03-30 02:30:00", "[1, 2, 3, 4]", ""), (2, None, None, None)]


def test_new_ids_are_dense_above_stored(spark):
    rows = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "x").checkpoint(eager=True)
    ids = sorted(r.id for r in ET.new_ids(rows, 41).collect())
    assert ids == list(range(42, 1042))


def test_command_line_ingest(spark, scratch, capsys):
    from roadlens.__main__ import main

    for path, (_, content, _) in FILES.items():
        full = f"{scratch}/{path}"
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as fh:
            fh.write(content)
    assert main(["ingest", f"{scratch}/ev", f"{scratch}/table", f"{scratch}/q"]) == 0
    assert "processed 5 files, 10 errors" in capsys.readouterr().out
    assert ET.read_evidence(spark, f"{scratch}/table").count() == 4


def test_csv_keeps_surrounding_white_space(spark, scratch):
    from roadlens.sources.evidence_csv import read_csv, write_csv

    rows = spark.createDataFrame([(1, "  ZX 7314\t"), (2, " "), (3, ""), (4, None)], "id bigint, t string")
    write_csv(rows, f"{scratch}/ws")
    back = read_csv(spark, f"{scratch}/ws", "id bigint, t string")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_folder_stream_ingest_resumes_with_new_files(spark, scratch):
    from roadlens.sources.sidecars import stream_sidecars

    def drop(items):
        for path, content in items:
            full = f"{scratch}/ev/{path}"
            os.makedirs(os.path.dirname(full), exist_ok=True)
            with open(full, "w") as fh:
                fh.write(content)

    first = [(f"d1/cam_1/meta_{i}.json", doc(frame_index=i)) for i in range(3)]
    first.append(("d1/cam_1/meta_bad.json", '{"camera_id": "cam_1"'))
    drop(first)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"

    def run():
        files = stream_sidecars(spark, f"{scratch}/ev", files_per_batch=2)
        S.ingest_evidence_stream(files, table, f"{scratch}/q", ckpt).awaitTermination()

    run()
    assert ET.read_evidence(spark, table).count() == 3
    # a resent copy and two new detections arrive after a restart
    drop([("d2/cam_1/meta_0.json", doc(frame_index=0)),
          ("d2/cam_1/meta_7.json", doc(frame_index=7)),
          ("d2/cam_1/meta_8.json", doc(frame_index=8))])
    run()
    out = ET.read_evidence(spark, table)
    assert sorted(r.frame_index for r in out.collect()) == [0, 1, 2, 7, 8]
    assert read_quarantine(spark, f"{scratch}/q").count() == 1

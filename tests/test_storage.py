"""Outputs that must survive storage, and inputs in the shapes storage gives them."""

import datetime as dt
import os
import shutil

import pytest

from roadlens import schemas
from roadlens.operators.evidence import validate_evidence
from roadlens.sources import evidence_table as ET
from roadlens.sources.blobs import check_written, write_blobs
from roadlens.sources.evidence_csv import read_csv, write_csv
from roadlens.sources.reports import read_report, write_report
from roadlens.sources.tables import stream_table

# Made up to hold everything that CSV gives a meaning to.
TEXTS = ["two\nlines", "a\r\nb", 'say "no"', '\\"', "\\", "\\N", "\\\\N", "", None, " spaced ", "a,b", "N"]


@pytest.mark.parametrize("write, read", [(write_report, read_report), (write_csv, read_csv)])
def test_texts_read_back_from_csv_as_written(spark, scratch, write, read):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    write(rows, f"{scratch}/out")
    assert dict(read(spark, f"{scratch}/out", rows.schema).collect()) == dict(enumerate(TEXTS))


@pytest.mark.parametrize("folder", [False, True])
def test_streams_read_tables_of_one_file_and_of_many(spark, scratch, sf001, folder):
    target = f"{scratch}/tables/violation_log.parquet"
    source = spark.read.schema(schemas.VIOLATION_LOG).parquet(f"{sf001}/violation_log.parquet")
    if folder:
        source.repartition(3).write.parquet(target)
    else:
        os.makedirs(f"{scratch}/tables")
        shutil.copy(f"{sf001}/violation_log.parquet", target)

    def run():
        stream = stream_table(spark, f"{scratch}/tables", "violation_log", schemas.VIOLATION_LOG)
        query = (stream.writeStream.option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True)
                 .format("parquet").start(f"{scratch}/out"))
        query.awaitTermination()
        return spark.read.parquet(f"{scratch}/out").count()

    assert run() == source.count()
    assert run() == source.count()


SIDECAR = ('{"camera_id": "c", "frame_index": 1, "timestamp": "2025-01-02T03:04:05", "bbox": [1, 2, 3, 4], '
           '"detection_confidence": 0.5, "class": "car"}')


@pytest.mark.parametrize("content, error", [
    (SIDECAR, None), (f"\r\n\t {SIDECAR}\n\n", None), (SIDECAR + SIDECAR, "bad_json"), (f"{SIDECAR},{SIDECAR}", "bad_json"),
    (f"{SIDECAR}],[{SIDECAR}", "bad_json"), (f"{SIDECAR} x", "bad_json"), (SIDECAR + "}", "bad_json"), (f"[{SIDECAR}]", "bad_json"),
    (SIDECAR.replace("{", '{"class": "bus", '), "bad_json"),
])
def test_a_sidecar_is_one_json_object_and_white_space(spark, content, error):
    files = spark.createDataFrame([("a/b.json", dt.datetime(2025, 1, 2), content)], "file_path string, modified_at timestamp_ntz, content string")
    assert [r.error for r in validate_evidence(files).collect()] == [error]


def test_writes_reach_file_uris_and_failures_are_errors(spark, scratch):
    rows = spark.createDataFrame([("a/b.txt", b"x")], "path string, payload binary")
    for base in (f"{scratch}/plain", f"file:{scratch}/short", f"file://{scratch}/full"):
        check_written(write_blobs(rows, base))
    assert [open(f"{scratch}/{d}/a/b.txt").read() for d in ("plain", "short", "full")] == ["x"] * 3
    with pytest.raises(OSError, match="could not be written"):
        check_written(write_blobs(rows, f"{scratch}/plain/a/b.txt"))


def test_stored_keys_are_sought_in_the_months_of_the_batch_only(spark, scratch, sf001):
    stored = spark.read.schema(schemas.EVIDENCE).parquet(f"{sf001}/evidence_store.parquet")
    ET.append_rows(stored, f"{scratch}/table")
    day = stored.agg({"timestamp": "min"}).first()[0]
    keys = ET.existing_keys(spark, f"{scratch}/table", stored.where(stored["timestamp"] == day))
    assert keys.count() > 0
    scan = keys._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in scan and day.strftime("%Y-%m-01") in scan.split("PartitionFilters")[1].split("]")[0]


def test_appends_do_not_read_stored_ids(spark, scratch, sf001, monkeypatch):
    some = spark.read.schema(schemas.EVIDENCE).parquet(f"{sf001}/evidence_store.parquet").dropDuplicates(schemas.EVIDENCE_KEY).take(8)
    rows = lambda *ids: spark.createDataFrame([(k, *some[k % 8][1:]) for k in ids], schemas.EVIDENCE)
    rows(3, 20).write.parquet(f"{scratch}/table")  # written by others, so without a mark
    assert ET.top_id(spark, f"{scratch}/table") == 20
    own = f"{scratch}/own"
    ET.append_rows(rows(24, 33), own)
    whole = ET.read_evidence

    def only_keys(*args, with_partition=False):
        assert with_partition, "the whole table is read"
        return whole(*args, with_partition=True)

    monkeypatch.setattr(ET, "read_evidence", only_keys)
    for _ in range(2):
        ET.append_evidence(rows(2, 3, 4), own)
        assert sorted(r.id for r in whole(spark, own).collect()) == [24, 33, 34, 35, 36]
    ET.append_rows(rows(29), own)
    assert ET.top_id(spark, own) == 36

"""Media jobs: frame sampling and times, crops, clip lookup and capture."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.jobs.evidence import seeded_table
from roadlens.operators import incidents
from roadlens.operators import media as M
from roadlens.plans import capture as C
from roadlens.sources import evidence_table as ET
from roadlens.sources import tables
from roadlens.sources.blobs import check_written, encode_images, write_blobs
from roadlens.sources.evidence_csv import read_csv, write_csv
from roadlens.sources.workspace import new_run_dir

TARGET = 50
IMAGE_DIR = "images/"

CAPTURE_COLUMNS = C.CAPTURE_COLUMNS


def run_time(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """The capture time given to detections that carry none: the latest
    detection time in the table, a stand-in for the scheduler's logical run
    time. It depends only on the data, so a rerun names every file the same
    way and appends nothing new."""
    latest = tables.detections(spark, tables_dir).agg(F.max("timestamp")).first()[0]
    return latest or dt.datetime(1970, 1, 1)


def sample_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sample_frames(tables.videos(spark, tables_dir), TARGET).select(
        "video_path", "camera_id", "record_no", "frame_index", "offset_seconds", "frame_time"
    )


def frame_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.frame_times(M.sample_frames(tables.videos(spark, tables_dir), TARGET))


def video_evidence_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the evidence CSV and each sampled stored frame's still image,
    then return the CSV read back."""
    run = new_run_dir(spark, "video_evidence_records")
    sampled = M.sample_frames(tables.videos(spark, tables_dir), TARGET)
    records = M.video_records(sampled, tables.detections(spark, tables_dir), IMAGE_DIR)
    write_csv(records, f"{run}/evidence_records")
    stills = (
        tables.frames(spark, tables_dir)
        .join(sampled.select("video_path", "frame_index", "camera_id"), ["video_path", "frame_index"])
        .withColumn("image_path", M.still_path(IMAGE_DIR))
    )
    check_written(write_blobs(encode_images(stills, "image_path"), f"{run}/stills"))
    return read_csv(spark, f"{run}/evidence_records", VIDEO_RECORD_SCHEMA)


VIDEO_RECORD_SCHEMA = schemas._struct(
    "record_no bigint, camera_id string, frame_id bigint, timestamp string, "
    "detection_confidence double, bbox string, image_path string"
)


def crop_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.crop_detections(
        tables.detections(spark, tables_dir), tables.frames(spark, tables_dir)
    ).select("video_path", "frame_index", "bbox", "crop_height", "crop_width", "crop", "error")


def clip_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.clip_requests(
        tables.detections(spark, tables_dir), tables.videos(spark, tables_dir)
    ).select("camera_id", "frame_index", "timestamp", "bbox", "source_video", "offset_seconds",
             "clip_seconds", "clip_error")


def capture_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "capture_evidence")
    records = C.capture_evidence(
        tables.detections(spark, tables_dir), tables.videos(spark, tables_dir), f"{run}/files",
        run_time=run_time(spark, tables_dir), frames=tables.frames(spark, tables_dir),
    )
    return records.select(*CAPTURE_COLUMNS)


def append_captured_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    run, table = seeded_table(spark, tables_dir, "append_captured_evidence")
    records = C.capture_evidence(
        tables.detections(spark, tables_dir), tables.videos(spark, tables_dir), f"{run}/files",
        run_time=run_time(spark, tables_dir),
    )
    C.append_captured(records, table)
    return ET.read_evidence(spark, table)


def vehicle_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the incident of each distinct detection, then sum up the incidents."""
    path = f"{new_run_dir(spark, 'vehicle_incidents')}/detections"
    incidents.detection_incidents(tables.detections(spark, tables_dir)).write.parquet(path)
    return incidents.vehicle_incidents(spark.read.parquet(path))

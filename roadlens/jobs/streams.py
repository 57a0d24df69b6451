"""Streaming jobs: each streams one table of the folder from its start
until every row present has been processed (an available-now trigger), then
returns the output the stream maintained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens import schemas
from roadlens.jobs.evidence import seeded_table
from roadlens.jobs.media import CAPTURE_COLUMNS, run_time
from roadlens.plans import reports as R
from roadlens.sources import evidence_table as ET
from roadlens.sources import tables
from roadlens.sources.workspace import new_run_dir
from roadlens.streaming import pipelines as S

THRESHOLD = 1000


def violation_reports_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "violation_reports_stream")
    log = tables.stream_table(spark, tables_dir, "violation_log", schemas.VIOLATION_LOG)
    S.violation_reports_stream(log, f"{run}/reports", f"{run}/checkpoint", THRESHOLD).awaitTermination()
    return R.read_reports(spark, R.ReportFolders(f"{run}/reports"))


def ingest_evidence_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run, table = seeded_table(spark, tables_dir, "ingest_evidence_stream")
    files = tables.stream_table(spark, tables_dir, "sidecar_files", schemas.SIDECAR_FILES)
    S.ingest_evidence_stream(files, table, f"{run}/quarantine", f"{run}/checkpoint").awaitTermination()
    return ET.read_evidence(spark, table)


def apply_reviews_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "apply_reviews_stream")
    reviews = tables.stream_table(spark, tables_dir, "review_log", schemas.REVIEW_LOG)
    evidence = tables.evidence_store(spark, tables_dir)
    state = f"{run}/review_state"
    S.apply_reviews_stream(reviews, evidence, state, f"{run}/checkpoint").awaitTermination()
    return S.read_review_state(spark, state)


def capture_evidence_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "capture_evidence_stream")
    dets = tables.stream_table(spark, tables_dir, "detections", schemas.DETECTIONS)
    S.capture_evidence_stream(
        dets, tables.videos(spark, tables_dir), f"{run}/work", f"{run}/files",
        f"{run}/checkpoint", run_time=run_time(spark, tables_dir),
    ).awaitTermination()
    return S.latest_records(spark, f"{run}/work").select(*CAPTURE_COLUMNS)


def camera_silence_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "camera_silence_stream")
    seen = tables.stream_table(spark, tables_dir, "plate_sightings", schemas.PLATE_SIGHTINGS)
    S.camera_silence_stream(seen, f"{run}/spans", f"{run}/checkpoint").awaitTermination()
    return S.read_silences(spark, f"{run}/spans")

"""Evidence jobs: sidecar validation and ingest, CSV exports, camera views,
duplicates and media availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens import schemas
from roadlens.operators import evidence as E
from roadlens.plans.ingest import ingest_files
from roadlens.sources import evidence_table as ET
from roadlens.sources import tables
from roadlens.sources.evidence_csv import evidence_export_rows, read_csv, read_evidence_csv as read_export_folder, write_csv
from roadlens.sources.sidecars import read_written_sidecars, write_sidecars as write_sidecar_folder
from roadlens.sources.workspace import new_run_dir


def validate_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.validate_evidence(tables.sidecar_files(spark, tables_dir))


def ingest_errors_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.errors_by_reason(E.validate_evidence(tables.sidecar_files(spark, tables_dir)))


def seeded_table(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    """A fresh evidence table holding ``evidence_store``, and its run folder."""
    run = new_run_dir(spark, job)
    table = f"{run}/evidence"
    ET.init_evidence_table(spark, table)
    ET.append_rows(tables.evidence_store(spark, tables_dir), table)
    return run, table


def _ingest(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    run, table = seeded_table(spark, tables_dir, "ingest_evidence")
    summary = ingest_files(tables.sidecar_files(spark, tables_dir), table, f"{run}/quarantine")
    return table, summary


def ingest_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _ = _ingest(spark, tables_dir)
    return ET.read_evidence(spark, table)


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, summary = _ingest(spark, tables_dir)
    return summary


def read_evidence_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.type_evidence_records(tables.frame_records(spark, tables_dir))


def export_evidence_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'export_evidence_csv')}/evidence_csv"
    write_csv(evidence_export_rows(tables.evidence_store(spark, tables_dir)), path)
    return read_csv(spark, path, schemas.EVIDENCE_EXPORT)


def write_sidecars(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = f"{new_run_dir(spark, 'write_sidecars')}/sidecars"
    write_sidecar_folder(tables.evidence_store(spark, tables_dir), root)
    return read_written_sidecars(spark, root)


def media_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.media_availability(
        tables.evidence_store(spark, tables_dir), tables.media_files(spark, tables_dir)
    )


def duplicate_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.duplicate_evidence(tables.evidence_store(spark, tables_dir))


def filter_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.filter_cameras(tables.frame_records(spark, tables_dir))


def evidence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.evidence_count(tables.frame_records(spark, tables_dir))


def evidence_per_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.evidence_per_camera(tables.frame_records(spark, tables_dir))


def camera_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.camera_list(tables.frame_records(spark, tables_dir))


def evidence_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.evidence_cards(tables.frame_records(spark, tables_dir))


def evidence_by_camera_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.evidence_by_camera_hour(tables.evidence_store(spark, tables_dir))


def orphan_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.orphan_media(tables.media_files(spark, tables_dir), tables.evidence_store(spark, tables_dir),
                          tables.sidecar_files(spark, tables_dir))


def evidence_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exports are written as a folder of CSV files and read from there, as a
    dashboard finds them; without any export, the folder is missing."""
    folder = f"{new_run_dir(spark, 'evidence_catalogue')}/evidence_csv"
    records = tables.frame_records(spark, tables_dir)
    if not records.isEmpty():
        write_csv(records, folder)
    return E.evidence_catalogue(read_export_folder(spark, folder, missing_ok=True), E.validate_evidence(tables.sidecar_files(spark, tables_dir)),
                                tables.evidence_store(spark, tables_dir))

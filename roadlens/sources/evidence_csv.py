"""Evidence CSV exports: header CSV with times to the second and boxes as
text. Nulls are written as ``\\N`` so that '' and null stay distinct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions import format_bbox, seconds_text
from roadlens.operators.evidence import type_evidence_records
from roadlens.sources.reports import current_folder, read_csv_files, write_csv_files
from roadlens.sources.versioned import next_version_dir


def read_evidence_csv(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Rows of evidence CSV exports as typed evidence columns. A missing
    folder is an error unless ``missing_ok``, then an empty table."""
    folder = current_folder(spark, path)
    if folder is None:
        if not missing_ok:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schemas.EVIDENCE_CSV_TYPED)
    raw = read_csv_files(spark, folder, schemas.FRAME_RECORDS)
    return type_evidence_records(raw)


def evidence_export_rows(evidence: DataFrame) -> DataFrame:
    """Evidence rows in export form: time to the second, box as text."""
    return evidence.select(
        "id", "camera_id", "frame_index",
        seconds_text("timestamp").alias("timestamp"),
        format_bbox("bbox").alias("bbox"),
        "detection_confidence", "class", "crop_path",
    )


def export_csv(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as a new version of ``path``, header CSV in export form:
    every zone-less time to the second and every integer-list column (a
    box) as '[x1, y1, x2, y2]' text; other columns as they are."""
    cols = []
    for field in rows.schema.fields:
        kind = field.dataType.simpleString()
        if kind == "timestamp_ntz":
            cols.append(seconds_text(field.name).alias(field.name))
        elif kind in ("array<int>", "array<bigint>"):
            cols.append(format_bbox(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return write_csv(rows.select(*cols), path)


def write_csv(rows: DataFrame, path: str) -> str:
    """Write header CSV parts (one per partition) as a new version of
    ``path``, which replaces the export for readers; returns the folder."""
    target = next_version_dir(rows.sparkSession, path)
    write_csv_files(rows, target)
    return target


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current version of a CSV export with declared types."""
    folder = current_folder(spark, path)
    if folder is None:
        return spark.createDataFrame([], schema)
    return read_csv_files(spark, folder, schema)

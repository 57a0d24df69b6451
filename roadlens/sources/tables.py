"""Reading the standard input tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Each reader passes the
declared schema, so no inference pass runs and projections and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def violation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "violation_log", schemas.VIOLATION_LOG)


def violation_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "violation_exports", schemas.VIOLATION_EXPORTS)


def sidecar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sidecar_files", schemas.SIDECAR_FILES)


def evidence_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "evidence_store", schemas.EVIDENCE)


def plate_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plate_reads", schemas.PLATE_READS)


def review_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_log", schemas.REVIEW_LOG)


def media_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "media_files", schemas.MEDIA_FILES)


def videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "videos", schemas.VIDEOS)


def frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frames", schemas.FRAMES)


def detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detections", schemas.DETECTIONS)


def frame_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frame_records", schemas.FRAME_RECORDS)


def plate_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plate_sightings", schemas.PLATE_SIGHTINGS)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A table as a stream: each micro-batch holds the files added since the
    last one, be they ``<name>*.parquet`` files or part files in a folder of
    such a name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")

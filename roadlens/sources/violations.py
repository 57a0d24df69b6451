"""Violation logs kept as header CSV (the format field systems export).

These files follow plain CSV conventions: an empty field is a null. White
space around values is kept, since the cleaning compares text exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.sources.sidecars import whole_files

RAW_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_violations(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The violation log at ``path`` as header CSV (``fmt="csv"``) or
    Parquet, always with the declared schema."""
    if fmt == "parquet":
        return spark.read.schema(schemas.VIOLATION_LOG).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt!r}")
    return read_violation_csv(spark, path)


def read_violation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with the declared violation schema: no inference pass, and
    the time stays text until it is parsed leniently. Fields that do not
    read as their type become null rather than failing the job. A missing
    path is an error."""
    return (
        spark.read.schema(schemas.VIOLATION_LOG)
        .options(**RAW_CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_violation_csv(log: DataFrame, path: str) -> str:
    """Write the log as header CSV parts into a new version folder of
    ``path``; returns that folder."""
    from roadlens.sources.versioned import next_version_dir

    target = next_version_dir(log.sparkSession, path)
    log.select(*[F.col(c) for c in schemas.VIOLATION_COLUMNS]).write.options(**RAW_CSV_OPTIONS).csv(target)
    return target


def stream_violation_csv(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Header-CSV violation files as they land in ``folder``, as a stream
    with the declared schema; each micro-batch holds newly arrived files."""
    reader = spark.readStream.schema(schemas.VIOLATION_LOG).options(**RAW_CSV_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.csv`` file under ``folder``, at any depth, as (file_path,
    modified_at, content). A missing folder is an error."""
    return whole_files(
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder, wholetext=True)
    )

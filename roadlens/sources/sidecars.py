"""Evidence sidecar files: one JSON object per detection.

``read_sidecars`` finds every file under an evidence folder, at any
depth, as one row per file (path, arrival time, whole text), the shape the
validation step takes. ``write_sidecars`` writes evidence metadata as JSON
Lines grouped in one folder per camera, and ``read_written_sidecars`` reads
that layout back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.sources.reports import current_folder, path_exists
from roadlens.sources.versioned import next_version_dir

# Six fraction digits, so times are not cut to milliseconds.
NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def whole_files(df: DataFrame) -> DataFrame:
    """Files read as whole texts, with their path and arrival time."""
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_sidecars(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` file under ``root`` as (file_path, modified_at,
    content); a missing folder gives no rows."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schemas.SIDECAR_FILES)
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(root, wholetext=True)
    )
    return whole_files(raw)


def stream_sidecars(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The same rows as a stream: each micro-batch holds files that arrived
    since the last one, oldest first."""
    reader = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return whole_files(reader.text(root, wholetext=True))


def write_sidecars(evidence: DataFrame, root: str) -> str:
    """Write the rows' metadata as JSON Lines, one subfolder per camera, as a
    new version of ``root`` (which replaces the export for readers without
    deleting the old one). Absent optional fields are omitted; times keep
    microseconds. Returns the version folder."""
    target = next_version_dir(evidence.sparkSession, root)
    (
        evidence.hint("rebalance", "camera_id").write.partitionBy("camera_id")
        .option("timestampNTZFormat", NTZ_FORMAT)
        .json(target)
    )
    return target


def read_written_sidecars(spark: SparkSession, root: str) -> DataFrame:
    """Read the current ``write_sidecars`` output with the evidence schema."""
    folder = current_folder(spark, root)
    if folder is None:
        return spark.createDataFrame([], schemas.EVIDENCE)
    return (
        spark.read.schema(schemas.EVIDENCE)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .json(folder)
        .select(*schemas.EVIDENCE_COLUMNS)
    )

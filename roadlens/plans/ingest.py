"""Loading sidecar files into the evidence table.

One call handles one set of files (a whole folder, or one micro-batch of a
stream): validate, quarantine the failures, keep one file per new detection,
skip detections already stored and append the rest under fresh ids. Running
it again over the same files appends nothing, which also makes a replayed
stream batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from roadlens import schemas
from roadlens.operators.evidence import ingest_summary, parse_sidecars
from roadlens.sources import evidence_table as ET
from roadlens.sources.reports import path_exists

FIELDS = [c for c in schemas.EVIDENCE_COLUMNS if c != "id"]


ARRIVAL = "arrival_month"
QUARANTINE_STORED = StructType(schemas.QUARANTINE.fields + [StructField(ARRIVAL, DateType(), True)])


def init_quarantine(spark, path: str) -> None:
    if not path_exists(spark, path):
        spark.createDataFrame([], QUARANTINE_STORED).write.partitionBy(ARRIVAL).parquet(path)


def read_quarantine(spark, path: str) -> DataFrame:
    """Failing files held so far: file_path, reason, content."""
    return spark.read.schema(QUARANTINE_STORED).parquet(path).drop(ARRIVAL)


def quarantine_failures(parsed: DataFrame, path: str) -> None:
    """Append failing files (path, reason, whole text) not already held.

    The quarantine is partitioned by the files' arrival month, and only the
    months that this batch's failures arrived in are read."""
    spark = parsed.sparkSession
    init_quarantine(spark, path)
    failures = parsed.where(F.col("error").isNotNull()).select(
        "file_path", F.col("error").alias("reason"), "content",
        F.trunc("modified_at", "month").alias(ARRIVAL),
    )
    months = failures.select(ARRIVAL).distinct()
    held = (
        spark.read.schema(QUARANTINE_STORED).parquet(path)
        .where(ET.in_periods(ARRIVAL, months))
        .select(ARRIVAL, "file_path", "content")
    )
    failures.join(held, [ARRIVAL, "file_path", "content"], "left_anti").select(
        "file_path", "reason", "content", ARRIVAL
    ).hint("rebalance", ARRIVAL).write.mode("append").partitionBy(ARRIVAL).parquet(path)


def first_file_per_detection(valid: DataFrame) -> DataFrame:
    """One row per natural key: the file that arrived first, then the
    smallest path. ``min_by`` aggregates partially before the shuffle."""
    others = [c for c in FIELDS if c not in schemas.EVIDENCE_KEY]
    pick = F.min_by(F.struct(*others), F.struct("modified_at", "file_path")).alias("w")
    return valid.groupBy(*schemas.EVIDENCE_KEY).agg(pick).select(*schemas.EVIDENCE_KEY, "w.*")


def ingest_files(files: DataFrame, table: str, quarantine: str,
                 skip_existing: bool = True) -> DataFrame:
    """Ingest ``files`` (file_path, modified_at, content) into ``table``.

    Returns the one-row summary (processed, errors). With
    ``skip_existing=False`` every valid file is appended, as a plain insert
    would."""
    spark = files.sparkSession
    ET.init_evidence_table(spark, table)
    # Only failing files need their text (for the quarantine), so valid
    # files are checkpointed as parsed fields alone.
    parsed = parse_sidecars(files).withColumn(
        "content", F.when(F.col("error").isNotNull(), F.col("content"))
    ).checkpoint(eager=True)
    quarantine_failures(parsed, quarantine)
    valid = parsed.where(F.col("error").isNull())
    if skip_existing:
        candidates = first_file_per_detection(valid)
        fresh = candidates.join(
            ET.existing_keys(spark, table, candidates), schemas.EVIDENCE_KEY, "left_anti"
        )
    else:
        fresh = valid.select(*FIELDS)
    fresh = fresh.checkpoint(eager=True)
    ET.append_under_new_ids(fresh, table)
    return ingest_summary(parsed)

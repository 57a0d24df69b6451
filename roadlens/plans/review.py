"""Review outputs: the review state table and the accepted-evidence export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions import format_bbox, normalize_plate, seconds_text
from roadlens.operators.plates import best_plate
from roadlens.operators.review import apply_reviews, current_state, latest_verdicts, reconcile_evidence
from roadlens.sources.evidence_csv import write_csv
from roadlens.sources.reports import current_folder
from roadlens.sources.versioned import next_version_dir

ACCEPTED_EXPORT_SCHEMA = schemas._struct(
    "id bigint, camera_id string, timestamp string, bbox string, class string, "
    "plate_text string, notes string, reviewer string"
)


def write_review_state(evidence: DataFrame, reviews: DataFrame, path: str) -> str:
    """Write the review state as a new version of the table at ``path``
    (readers take the newest); the verdict log itself is only ever read."""
    target = next_version_dir(evidence.sparkSession, path)
    apply_reviews(evidence, reviews).write.parquet(target)
    return target


def read_review_state(spark: SparkSession, path: str) -> DataFrame:
    folder = current_folder(spark, path)
    if folder is None:
        return spark.createDataFrame([], schemas.REVIEW_STATE)
    return spark.read.schema(schemas.REVIEW_STATE).parquet(folder)


def accepted_with_plates(evidence: DataFrame, reviews: DataFrame, reads: DataFrame) -> DataFrame:
    """Accepted evidence with its final plate: the reviewed or stored plate,
    else the best read, else ''. One pass over the evidence table: the box
    and class ride along with the review state."""
    state = current_state(evidence, latest_verdicts(reviews), keep=("bbox", "class")).where(
        F.col("status") == "accepted"
    )
    best = best_plate(reads).select(F.col("evidence_id").alias("id"),
                                    F.col("plate_text").alias("read_plate"))
    return state.join(best, "id", "left").select(
        "id", "camera_id", "timestamp", "bbox", "class",
        F.coalesce("plate_text", "read_plate", F.lit("")).alias("plate_text"),
        "notes", "reviewer",
    )


def accepted_export_rows(evidence: DataFrame, reviews: DataFrame, reads: DataFrame) -> DataFrame:
    """Accepted evidence in export form: time to the second, box as text."""
    return accepted_with_plates(evidence, reviews, reads).select(
        "id", "camera_id",
        seconds_text("timestamp").alias("timestamp"),
        format_bbox("bbox").alias("bbox"),
        "class", "plate_text", "notes", "reviewer",
    )


def export_accepted(evidence: DataFrame, reviews: DataFrame, reads: DataFrame, path: str) -> str:
    """Write the accepted export as a new version of ``path``."""
    return write_csv(accepted_export_rows(evidence, reviews, reads), path)


def repeat_plates(evidence: DataFrame, reviews: DataFrame, reads: DataFrame,
                  min_items: int = 2) -> DataFrame:
    """Plates seen on at least ``min_items`` accepted evidence items, the
    final plate (as in the accepted export) compared after normalisation:
    how many items, on how many cameras, and the first and last capture
    time. Plates that normalise to nothing are left out. Only counts and bounds are kept per plate, never a list of items,
    so a very common plate costs no more than a rare one."""
    rows = accepted_with_plates(evidence, reviews, reads).select(
        "camera_id", "timestamp", normalize_plate("plate_text").alias("plate_text")
    )
    return (
        rows.where(F.length("plate_text") > 0)
        .groupBy("plate_text")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("camera_id").alias("cameras"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("items") >= F.lit(min_items))
    )


def write_reconciled(evidence: DataFrame, reviews: DataFrame, path: str) -> str:
    """Write the merged evidence items as a new version of the table at
    ``path``; the evidence table and the verdict log are only read."""
    target = next_version_dir(evidence.sparkSession, path)
    reconcile_evidence(evidence, reviews).write.parquet(target)
    return target

"""Review of evidence: current state from the append-only verdict log, the
pending queue and status counts.

A verdict is a log row whose status is exactly 'accepted' or 'rejected'.
Verdicts apply in ``review_seq`` order whatever their ``reviewed_at``; the
latest decides status, notes and reviewer, and the latest that carries a
plate edit (null means no edit, '' clears) decides the plate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions import file_name
from roadlens.functions.times import ntz_literal, wall_clock_micros

VERDICTS = ["accepted", "rejected"]
PENDING = "pending"
STATUSES = [PENDING, *VERDICTS]
MAX_QUEUE = 500


def verdicts(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("status").isin(VERDICTS))


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Per evidence id: the fields of its verdict with the largest
    ``review_seq`` and the latest non-null plate edit. Replayed rows share
    their ``review_seq`` and values, so they change nothing."""
    last = F.max_by(
        F.struct("status", "notes", "reviewer", "review_seq", "reviewed_at"), F.col("review_seq")
    )
    plate_seq = F.when(F.col("plate_text").isNotNull(), F.col("review_seq"))
    return (
        verdicts(reviews)
        .groupBy("evidence_id")
        .agg(last.alias("v"), F.max_by("plate_text", plate_seq).alias("edited_plate"))
        .select("evidence_id", "v.*", "edited_plate")
    )


def current_state(evidence: DataFrame, latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per evidence row with its review state; 'pending' when it has
    no verdict. Verdicts on unknown ids fall away in the left join. ``keep``
    names further evidence columns to carry along (saving a second join)."""
    lv = latest.withColumnRenamed("evidence_id", "id")
    return evidence.join(lv, "id", "left").select(
        "id", "camera_id", "timestamp",
        F.coalesce("status", F.lit(PENDING)).alias("status"),
        "notes", "reviewer", "review_seq", "reviewed_at",
        F.coalesce(F.col("edited_plate"), evidence["plate_text"]).alias("plate_text"),
        *[evidence[c] for c in keep],
    )


def apply_reviews(evidence: DataFrame, reviews: DataFrame) -> DataFrame:
    return current_state(evidence, latest_verdicts(reviews))


def pending_evidence(evidence: DataFrame, reviews: DataFrame) -> DataFrame:
    """Evidence rows without any verdict."""
    decided = verdicts(reviews).select(F.col("evidence_id").alias("id"))
    return evidence.join(decided, "id", "left_anti")


def review_backlog_age(evidence: DataFrame, reviews: DataFrame,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Pending items by their age in full days at ``as_of`` (default: the
    latest capture in ``evidence``). Items captured later, or without a time,
    have no age and are left out."""
    if as_of is None:
        now = evidence.agg(F.max("timestamp").alias("__now"))
    else:
        now = evidence.sparkSession.range(1).select(ntz_literal(as_of).alias("__now"))
    age = F.floor((wall_clock_micros("__now") - wall_clock_micros("timestamp")) / 86_400_000_000)
    return (
        pending_evidence(evidence, reviews)
        .join(F.broadcast(now), F.col("timestamp") <= F.col("__now"))
        .groupBy(age.cast("bigint").alias("age_days"))
        .agg(F.count(F.lit(1)).alias("items"))
    )


def review_queue(pending: DataFrame, limit: int = 25) -> DataFrame:
    """The ``limit`` oldest pending items (then by id), numbered from 0.

    ``orderBy().limit()`` plans as a distributed top-k, so only ``limit``
    rows per partition reach the final step; the numbering window then runs
    over at most 500 rows."""
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= MAX_QUEUE:
        raise ValueError(f"limit must be an integer from 1 to {MAX_QUEUE}, got {limit!r}")
    top = pending.orderBy("timestamp", "id").limit(limit)
    numbered = top.withColumn(
        "position", (F.row_number().over(Window.orderBy("timestamp", "id")) - 1).cast("int")
    )
    return numbered.select("position", "id", "camera_id", "timestamp", "crop_path", "plate_text",
                           "detection_confidence", "bbox", "clip_path")


def queue_item(queue: DataFrame, index: int = 0) -> DataFrame:
    """The queue row at ``index`` with the review card's fields; no row when
    the index is negative or past the end."""
    return queue.where(F.col("position") == F.lit(index)).select(
        "position", "id", "camera_id", "timestamp", "detection_confidence", "bbox", "clip_path",
        F.when(F.length("crop_path") > 0, file_name("crop_path")).otherwise(F.lit("")).alias("crop_name"),
        F.coalesce("plate_text", F.lit("")).alias("plate_text"),
    )


def queue_preview(queue: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` queue rows, with a missing plate shown as ''."""
    return queue.where(F.col("position") < F.lit(n)).select(
        "position", "id", "camera_id", "timestamp",
        F.coalesce("plate_text", F.lit("")).alias("plate_text"),
    )


def review_status_counts(state: DataFrame) -> DataFrame:
    """Items per status, all three statuses present, 0 when none."""
    spark: SparkSession = state.sparkSession
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = state.groupBy("status").agg(F.count(F.lit(1)).alias("items"))
    return statuses.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce("items", F.lit(0)).cast("bigint").alias("items")
    )


def reviewer_activity(evidence: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewer: verdicts given on stored evidence (a replayed row counts
    once), how many accepted and rejected, distinct items decided, and how
    many of those verdicts still stand as the item's latest.

    The latest verdict per item is a grouped ``max`` of ``review_seq`` joined
    back on (item, seq); no window spans a reviewer's whole history."""
    known = evidence.select(F.col("id").alias("evidence_id"))
    given = verdicts(reviews).dropDuplicates(["review_seq"]).join(known, "evidence_id", "left_semi")
    latest = given.groupBy("evidence_id").agg(F.max("review_seq").alias("review_seq")).withColumn(
        "__standing", F.lit(1)
    )
    marked = given.join(latest, ["evidence_id", "review_seq"], "left")
    return marked.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_distinct("evidence_id").alias("items"),
        F.count("__standing").alias("standing"),
    )


def reconcile_evidence(evidence: DataFrame, reviews: DataFrame) -> DataFrame:
    """One item per detection, however many ids it is stored under.

    The smallest id stands for the item and ``merged_ids`` lists the others. A
    verdict on any of them counts for all, the latest deciding as in
    ``apply_reviews``; crop, clip and stored plate are the first there are, in id
    order. Verdicts are reduced to one row per id before they meet the evidence."""
    edit = F.when(F.col("plate_text").isNotNull(), F.struct("review_seq", "plate_text"))
    decided = verdicts(reviews).groupBy(F.col("evidence_id").alias("id")).agg(
        F.max(F.struct("review_seq", "status", "reviewer")).alias("verdict"), F.max(edit).alias("edit")
    )

    def first(column: str, usable: Column) -> Column:
        return F.min(F.when(usable, F.struct("id", column)))[column]

    return (
        evidence.join(decided, "id", "left")
        .groupBy(*schemas.EVIDENCE_KEY)
        .agg(
            F.array_sort(F.collect_list("id")).alias("ids"),
            first("crop_path", F.length("crop_path") > 0).alias("crop_path"),
            first("clip_path", F.length("clip_path") > 0).alias("clip_path"),
            first("plate_text", F.col("plate_text").isNotNull()).alias("stored_plate"),
            F.max("verdict").alias("verdict"),
            F.max("edit").alias("edit"),
        )
        .select(
            F.get("ids", F.lit(0)).alias("id"),
            F.slice("ids", F.lit(2), F.size("ids")).alias("merged_ids"),
            "camera_id", "timestamp", "frame_index", "bbox", "crop_path", "clip_path",
            F.coalesce("verdict.status", F.lit(PENDING)).alias("status"),
            "verdict.reviewer", "verdict.review_seq",
            F.coalesce("edit.plate_text", "stored_plate").alias("plate_text"),
        )
    )

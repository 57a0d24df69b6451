"""Plate-reader candidates: normalisation, the best read per crop, attaching
it to evidence and checking it against reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import normalize_plate
from roadlens.operators.review import latest_verdicts


def normalize_reads(reads: DataFrame) -> DataFrame:
    """Every candidate with its normalised ``plate``."""
    return reads.select("evidence_id", "pos", "text", normalize_plate("text").alias("plate"))


def best_plate(reads: DataFrame) -> DataFrame:
    """Per evidence id, the most probable candidate (the smallest position on
    a tie), normalised after it is chosen, with its probability."""
    order = F.struct(F.col("prob"), (-F.col("pos")).alias("neg_pos"))
    return (
        reads.groupBy("evidence_id")
        .agg(F.max_by(F.struct("text", "prob"), order).alias("w"))
        .select("evidence_id", normalize_plate("w.text").alias("plate_text"), F.col("w.prob").alias("prob"))
    )


def attach_plates(evidence: DataFrame, best: DataFrame) -> DataFrame:
    """Each evidence row with its best plate ('' when none was read) and
    that read's probability (null when none)."""
    b = best.select(F.col("evidence_id").alias("id"), F.col("plate_text").alias("__plate"),
                    F.col("prob").alias("plate_prob"))
    return evidence.join(b, "id", "left").select(
        "id", "camera_id", "timestamp",
        F.coalesce("__plate", F.lit("")).alias("plate_text"),
        "plate_prob",
    )


def plate_read_accuracy(evidence: DataFrame, best: DataFrame, reviews: DataFrame) -> DataFrame:
    """How often, and by how many characters, the best read differs from the
    plate a reviewer gave, per tenth of the read's probability.

    Compared are stored items that have both. The probability is judged on its
    decimal value, so 0.7 falls in band 7 whatever its binary form."""
    reviewed = latest_verdicts(reviews).where(F.col("edited_plate").isNotNull()).select(
        "evidence_id", normalize_plate("edited_plate").alias("truth")
    )
    stored = evidence.select(F.col("id").alias("evidence_id"))
    band = F.floor(F.col("prob").cast("decimal(38,18)") * 10).cast("int")
    return (
        best.join(reviewed, "evidence_id")
        .join(stored, "evidence_id", "left_semi")
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("compared"),
            F.count_if(F.col("plate_text") == F.col("truth")).alias("exact"),
            F.sum(F.levenshtein("plate_text", "truth")).cast("bigint").alias("char_errors"),
            F.sum(F.length("truth")).cast("bigint").alias("characters"),
        )
    )

"""Incidents: detections of one vehicle in neighbouring frames.

Two detections of a camera belong together when they are close in time and
their boxes overlap enough; an incident is everything such links connect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions.times import wall_clock_micros
from roadlens.operators.components import connected_components
from roadlens.sources.workspace import settled


def _side(box: str, low: int, high: int) -> Column:
    return F.get(box, F.lit(high)).cast("long") - F.get(box, F.lit(low))


def _shared_side(low: int, high: int) -> Column:
    upper = F.least(F.get("a_box", F.lit(high)), F.get("b_box", F.lit(high))).cast("long")
    return F.greatest(upper - F.greatest(F.get("a_box", F.lit(low)), F.get("b_box", F.lit(low))), F.lit(0))


def _links(numbered: DataFrame, max_gap: float, min_overlap: float) -> DataFrame:
    """Pairs of detection numbers that belong together.

    Detections meet by camera and a stretch of time of ``max_gap``; each also
    looks into the stretch before its own. What meets is what one camera sees
    in that time, which does not grow with the table."""
    gap = max(round(max_gap * 1_000_000), 1)
    real = (F.size("bbox") == 4) & (_side("bbox", 0, 2) > 0) & (_side("bbox", 1, 3) > 0)
    boxes = numbered.where(F.col("timestamp").isNotNull() & real).select(
        "camera_id", "detection_no", "bbox", wall_clock_micros("timestamp").alias("at"),
        (_side("bbox", 0, 2) * _side("bbox", 1, 3)).alias("area"),
    ).withColumn("stretch", F.floor(F.col("at") / gap))
    later = boxes.select(
        "camera_id", F.explode(F.array("stretch", F.col("stretch") - 1)).alias("stretch"),
        *[F.col(c).alias(f"b_{n}") for c, n in (("detection_no", "no"), ("bbox", "box"), ("at", "at"), ("area", "area"))],
    )
    earlier = boxes.select(
        "camera_id", "stretch",
        *[F.col(c).alias(f"a_{n}") for c, n in (("detection_no", "no"), ("bbox", "box"), ("at", "at"), ("area", "area"))],
    )
    shared = _shared_side(0, 2) * _shared_side(1, 3)
    return (
        earlier.join(later, ["camera_id", "stretch"])
        .where(F.struct("a_at", "a_no") < F.struct(F.col("b_at").alias("a_at"), F.col("b_no").alias("a_no")))
        .where(F.col("b_at") - F.col("a_at") <= round(max_gap * 1_000_000))
        .where(shared >= F.lit(float(min_overlap)) * (F.col("a_area") + F.col("b_area") - shared))
        .select(F.col("a_no").alias("a"), F.col("b_no").alias("b"))
    )


def detection_incidents(detections: DataFrame, max_gap: float = 2.0, min_overlap: float = 0.5) -> DataFrame:
    """Each distinct detection with the number of its incident.

    Linked are detections of one camera at most ``max_gap`` seconds apart whose
    boxes share at least ``min_overlap`` of the area they cover together. A
    detection without a time or a real box is an incident of its own."""
    distinct = detections.select(*schemas.DETECTION_COLUMNS).distinct()
    # The numbers must not change between the steps below.
    numbered = settled(distinct.withColumn("detection_no", F.monotonically_increasing_id()))
    groups = connected_components(_links(numbered, max_gap, min_overlap)).select(
        F.col("node").alias("detection_no"), "component"
    )
    return numbered.join(groups, "detection_no", "left").select(
        F.coalesce("component", "detection_no").alias("incident_no"), *schemas.DETECTION_COLUMNS
    )


def vehicle_incidents(assigned: DataFrame) -> DataFrame:
    """One row per incident of ``detection_incidents``."""
    return assigned.groupBy("incident_no").agg(
        F.first("camera_id").alias("camera_id"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("detections"),
        F.max("detection_confidence").alias("best_confidence"),
    ).drop("incident_no")

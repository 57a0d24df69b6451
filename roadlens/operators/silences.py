"""Silences of cameras: times in which a camera that should send records sends none."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import wall_clock_micros


def active_spans(seen: DataFrame, max_silence: dt.timedelta) -> DataFrame:
    """Spans (camera_id, first_seen, last_seen) in which a camera is never silent for
    longer than ``max_silence``.

    ``seen`` has spans of the same form; a single record is a span of its own. Spans can
    be merged again with later ones in any order. What starts within the same
    ``max_silence`` is summed up first, so few rows of each camera are put in order."""
    longest = round(max_silence.total_seconds() * 1e6)
    slot = F.floor(wall_clock_micros("first_seen") / longest)
    summed = seen.groupBy("camera_id", slot.alias("slot")).agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    order = Window.partitionBy("camera_id").orderBy("first_seen")
    before = F.max("last_seen").over(order.rowsBetween(Window.unboundedPreceding, -1))
    silent = F.coalesce(wall_clock_micros("first_seen") - wall_clock_micros(before) > longest, F.lit(False))
    return (
        summed.withColumn("silent", silent.cast("int")).withColumn("span", F.sum("silent").over(order))
        .groupBy("camera_id", "span").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("span")
    )


def silences(spans: DataFrame, max_silence: dt.timedelta) -> DataFrame:
    """Silences (camera_id, silent_from, resumed_at) between ``active_spans``. A camera
    whose last record is too long before the last of all is silent still: resumed_at is null."""
    longest = round(max_silence.total_seconds() * 1e6)
    following = F.lead("first_seen").over(Window.partitionBy("camera_id").orderBy("first_seen"))
    now = spans.agg(F.max(wall_clock_micros("last_seen"))).first()[0]
    return (
        spans.select("camera_id", F.col("last_seen").alias("silent_from"), following.alias("resumed_at"))
        .where(F.col("resumed_at").isNotNull() | (F.lit(now) - wall_clock_micros("silent_from") > longest))
    )

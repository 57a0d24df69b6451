"""Hourly forecast of violations in hotspot cells, for planning patrols."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.times import ntz_literal, wall_clock_micros
from roadlens.sources.workspace import settled

HOURS_A_WEEK = 168
#: Weeks before the start that the forecast learns from; older rows only decide what a hotspot is.
WEEKS = 52


def violation_forecast(clean: DataFrame, start: dt.datetime, days: int = 28, threshold: int = 1000) -> DataFrame:
    """Expected violations per hotspot cell and hour for ``days`` days from ``start``.

    A cell's level is its mean hourly count over the last 52 weeks, or since the
    log's first row in them. The level follows the weekly rhythm of all cells
    together, because a single cell has too few rows to show its own. Only rows
    before ``start`` count.

    The log is counted once by cell, week and hour of the week; everything else
    works on these counts."""
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"start must be a full hour, got {start}")
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    begin = ntz_literal(start)
    hour = F.floor((wall_clock_micros("event_time") - wall_clock_micros(begin)) / 3_600_000_000)
    counts = settled(
        clean.where(F.col("event_time") < begin)
        .withColumn("hour_no", hour)
        .groupBy(
            "lat_bin", "lon_bin",
            F.pmod("hour_no", F.lit(HOURS_A_WEEK)).cast("int").alias("slot"),
            F.least(F.floor((-F.col("hour_no") - 1) / HOURS_A_WEEK), F.lit(WEEKS)).alias("week"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    recent = counts.where(F.col("week") < WEEKS)
    # One row, and one row for each hour of the week.
    overall = recent.agg(F.sum("n").alias("all_rows"), (F.max("week") + 1).alias("weeks"))
    rhythm = recent.groupBy("slot").agg(F.sum("n").alias("slot_rows"))
    cells = (
        counts.groupBy("lat_bin", "lon_bin")
        .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("week") < WEEKS, F.col("n"))).alias("recent_rows"))
        .where(F.col("rows") > threshold)
    )
    hours = cells.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1))))
    expected = F.col("recent_rows") / F.col("weeks") * F.col("slot_rows") / F.col("all_rows")
    return (
        hours.withColumn("slot", F.col("ahead") % HOURS_A_WEEK)
        .join(F.broadcast(rhythm), "slot", "left")
        .crossJoin(F.broadcast(overall))
        .select(
            "lat_bin", "lon_bin",
            F.timestamp_add("HOUR", F.col("ahead"), begin).alias("hour_start"),
            F.coalesce(expected, F.lit(0.0)).alias("expected"),
        )
    )

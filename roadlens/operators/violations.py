"""Violation-log cleaning and the hourly, grid-cell and type counts.

Counting operators take an optional ``weight`` column. Without it each row
counts once; with it, each row counts ``weight`` times, which lets the report
pipeline count once into a small pre-aggregated table and then sum it three
ways instead of rescanning the log for every report.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from roadlens.functions import grid_bin, parse_event_time
from roadlens.sources.workspace import settled

REQUIRED = ("timestamp", "latitude", "longitude")

# Grain of the shared pre-aggregate: everything any report groups by.
CUBE_KEYS = ["hour", "lat_bin", "lon_bin", "location_name", "violation_type"]


def _count(weight: str | None) -> Column:
    return F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))


def dedupe_violations(log: DataFrame) -> DataFrame:
    """Rows equal in every column count once (nulls equal nulls, NaN equals
    NaN); rows sharing an id but differing anywhere else all stay."""
    return log.dropDuplicates()


def complete_rows(df: DataFrame, required: Sequence[str] = REQUIRED) -> Column:
    """True when no required column is null and no required number is NaN."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    conds = []
    for name in required:
        c = F.col(name)
        conds.append(c.isNotNull())
        if name in numeric:
            conds.append(~F.isnan(c))
    return reduce(lambda a, b: a & b, conds)


def drop_incomplete(log: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Drop rows missing a required column; the time text is not parsed."""
    return log.where(complete_rows(log, required))


def with_event_time(log: DataFrame) -> DataFrame:
    return log.withColumn("event_time", parse_event_time("timestamp"))


def time_features(df: DataFrame) -> DataFrame:
    """Add ``hour`` (0-23 as written) and ``day_of_week`` (1 = Sunday)."""
    return df.withColumn("hour", F.hour("event_time")).withColumn(
        "day_of_week", F.dayofweek("event_time")
    )


def grid_bins(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Add ``lat_bin`` and ``lon_bin``, the centre of each row's grid cell."""
    return df.withColumn("lat_bin", grid_bin("latitude", decimals)).withColumn(
        "lon_bin", grid_bin("longitude", decimals)
    )


def clean_violations(log: DataFrame, decimals: int = 2) -> DataFrame:
    """Deduplicate, parse the time, drop rows without a readable time or a
    position, then add hour, weekday and grid cell.

    The completeness filter is a function of the row alone, so it commutes
    with the exact-row deduplication; applying it first lets the null checks
    reach the Parquet scan and shrinks the deduplication shuffle."""
    parsed = parse_event_time("timestamp")
    kept = log.where(complete_rows(log) & parsed.isNotNull())
    return grid_bins(time_features(with_event_time(dedupe_violations(kept))), decimals)


def violation_cube(clean: DataFrame) -> DataFrame:
    """Clean rows counted by (hour, cell, place, type) into ``n``.

    Its size is bounded by the number of distinct hours x cells x places x
    types, not by the log, and every report is a sum over it."""
    return clean.groupBy(*CUBE_KEYS).agg(F.count(F.lit(1)).alias("n"))


def hourly_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per hour holding a clean row: ``hour, count``."""
    return df.groupBy("hour").agg(_count(weight).alias("count"))


def cell_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per grid cell: ``lat_bin, lon_bin, violation_count, area``.

    ``area`` is the most frequent non-null place name in the cell, the
    smallest name on a tie, null if every name is null. Names are counted per
    cell first (partial aggregation collapses hot cells before the shuffle),
    then the winner is picked per cell."""
    per_name = df.groupBy("lat_bin", "lon_bin", "location_name").agg(
        _count(weight).alias("n")
    )
    rank = F.when(
        F.col("location_name").isNotNull(),
        F.struct((-F.col("n")).alias("neg_n"), F.col("location_name").alias("name")),
    )
    return per_name.groupBy("lat_bin", "lon_bin").agg(
        F.sum("n").cast("bigint").alias("violation_count"),
        F.min_by("location_name", rank).alias("area"),
    )


def hotspots(cells: DataFrame, threshold: int = 1000) -> DataFrame:
    """Cells holding strictly more than ``threshold`` clean rows."""
    return cells.where(F.col("violation_count") > F.lit(threshold))


def type_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per violation type as written; null types form one row."""
    return df.groupBy("violation_type").agg(_count(weight).alias("count"))


def type_shares(types: DataFrame) -> DataFrame:
    """Add ``share``: each type's count over the total of all counts.

    The total is a one-row aggregate, so the cross join against it is a
    broadcast of exactly one row whatever the data size."""
    total = types.agg(F.sum("count").alias("__total"))
    return types.crossJoin(F.broadcast(total)).select(
        "violation_type", "count", F.try_divide(F.col("count"), F.col("__total")).alias("share")
    )


def total_violations(hourly: DataFrame) -> DataFrame:
    """One row: the sum of the hourly counts, 0 when there are none."""
    return hourly.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_violations"))


def peak_hour(hourly: DataFrame) -> DataFrame:
    """One row: the busiest hour (the earliest on a tie) and its count; a
    null hour and count 0 when there are no rows."""
    rank = F.struct((-F.col("count")).alias("neg"), F.col("hour").alias("hour"))
    return hourly.agg(
        F.min_by("hour", rank).cast("int").alias("peak_hour"),
        F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("peak_count"),
    )


def hotspot_zones(hotspot_rows: DataFrame) -> DataFrame:
    """One row: the number of hotspot rows."""
    return hotspot_rows.agg(F.count(F.lit(1)).alias("hotspot_zones"))


def map_points(hotspot_text: DataFrame) -> DataFrame:
    """Hotspot report rows whose bins both read as numbers, bins as doubles."""
    lat = F.col("lat_bin").cast("string").try_cast("double")
    lon = F.col("lon_bin").cast("string").try_cast("double")
    return (
        hotspot_text.withColumn("lat_bin", lat)
        .withColumn("lon_bin", lon)
        .where(F.col("lat_bin").isNotNull() & F.col("lon_bin").isNotNull())
        .select("lat_bin", "lon_bin", "violation_count", "area")
    )


def approx_hotspots(log: DataFrame, threshold: int = 1000, decimals: int = 2) -> DataFrame:
    """Hotspot cells counted without shuffling whole rows.

    Exact deduplication shuffles every column of every row. Here each clean
    row is reduced to a 96-bit fingerprint (xxhash64 and murmur3 of all seven
    columns) and distinct fingerprints are counted per cell, so the shuffle
    carries a cell and two hashes per row instead of the row. The count can
    only fall short of the exact one by the number of fingerprint collisions
    within a cell: about n^2 / 2^97 for n rows, far below 1 % at any size.
    Cells come from real rows, so no cell is invented."""
    # Hashes skip nulls, so where they stand is hashed, too.
    cols = [F.col(c) for c in log.columns] + [F.isnull(c) for c in log.columns]
    parsed = parse_event_time("timestamp")
    prints = (
        log.where(complete_rows(log) & parsed.isNotNull())
        .select(
            grid_bin("latitude", decimals).alias("lat_bin"),
            grid_bin("longitude", decimals).alias("lon_bin"),
            F.xxhash64(*cols).alias("h1"),
            F.hash(*cols).alias("h2"),
        )
        .distinct()
    )
    return (
        prints.groupBy("lat_bin", "lon_bin")
        .agg(F.count(F.lit(1)).cast("double").alias("violation_count"))
        .where(F.col("violation_count") > F.lit(threshold))
    )


def weekday_hour_counts(clean: DataFrame) -> DataFrame:
    """Clean rows by weekday (1 = Sunday) and hour: the heatmap behind a
    'when do violations happen' view. Only cells holding rows appear."""
    return clean.groupBy("day_of_week", "hour").agg(F.count(F.lit(1)).alias("count"))


def hotspot_type_mix(df: DataFrame, threshold: int = 1000, weight: str | None = None) -> DataFrame:
    """For each hotspot cell, its clean rows by violation type (as written,
    null a group of its own) and each type's share of the cell.

    Takes clean rows, or with ``weight`` a pre-aggregate such as
    ``violation_cube``; the hotspot cells, their labels and the type mix are
    then all sums over that one small table."""
    cells = hotspots(cell_counts(df, weight), threshold)
    mix = df.groupBy("lat_bin", "lon_bin", "violation_type").agg(_count(weight).alias("count"))
    return mix.join(cells, ["lat_bin", "lon_bin"]).select(
        "lat_bin", "lon_bin", "area", "violation_type", "count",
        (F.col("count") / F.col("violation_count")).alias("share"),
    )


def hotspot_trend(clean: DataFrame, threshold: int = 1000) -> DataFrame:
    """Each hotspot cell's clean rows by calendar month against the month before.

    A month appears when it or the month before has rows, so a cell that falls
    silent shows its drop. The log is counted once by cell, place and month, and
    the hotspots, their labels and the months are sums over these counts."""
    month = F.trunc("event_time", "month").alias("month")
    counts = settled(clean.groupBy("lat_bin", "lon_bin", "location_name", month).agg(F.count(F.lit(1)).alias("n")))
    cells = hotspots(cell_counts(counts, "n"), threshold).select("lat_bin", "lon_bin", "area")
    zero = F.lit(0).cast("bigint")
    own = F.struct("month", F.col("n").alias("now"), zero.alias("before"))
    following = F.struct(F.add_months("month", 1).alias("month"), zero.alias("now"), F.col("n").alias("before"))
    return (
        counts.select("lat_bin", "lon_bin", F.inline(F.array(own, following)))
        .groupBy("lat_bin", "lon_bin", "month")
        .agg(F.sum("now").alias("violation_count"), F.sum("before").alias("previous_count"))
        .join(cells, ["lat_bin", "lon_bin"])
        .select("lat_bin", "lon_bin", "month", "area", "violation_count", "previous_count",
                (F.col("violation_count") - F.col("previous_count")).alias("change"))
    )

"""Violation-log jobs: cleaning steps, counts, reports and dashboard figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.operators import clusters, forecast
from roadlens.operators import violations as V
from roadlens.plans import reports as R
from roadlens.plans.exports import load_exports
from roadlens.sources import tables
from roadlens.sources.workspace import new_run_dir

THRESHOLD = 1000
FORECAST_START = dt.datetime(2026, 12, 1)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.clean_violations(tables.violation_log(spark, tables_dir))


def dedupe_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.dedupe_violations(tables.violation_log(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.with_event_time(tables.violation_log(spark, tables_dir)).select(
        "violation_id", "timestamp", "event_time"
    )


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.drop_incomplete(tables.violation_log(spark, tables_dir))


def grid_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.grid_bins(tables.violation_log(spark, tables_dir)).select(
        "violation_id", "latitude", "longitude", "lat_bin", "lon_bin"
    )


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = V.with_event_time(tables.violation_log(spark, tables_dir)).where(
        F.col("event_time").isNotNull()
    )
    return V.time_features(timed).select("violation_id", "event_time", "hour", "day_of_week")


def clean_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.hourly_counts(_clean(spark, tables_dir))


def cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.cell_counts(_clean(spark, tables_dir))


def hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspot cells, busiest first, then by cell."""
    return V.hotspots(V.cell_counts(_clean(spark, tables_dir)), THRESHOLD).orderBy(
        F.desc("violation_count"), "lat_bin", "lon_bin"
    )


def type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.type_counts(_clean(spark, tables_dir))


def type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.type_shares(V.type_counts(_clean(spark, tables_dir)))


def total_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.total_violations(V.hourly_counts(_clean(spark, tables_dir)))


def peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.peak_hour(V.hourly_counts(_clean(spark, tables_dir)))


def hotspot_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.hotspot_zones(hotspots(spark, tables_dir))


def approx_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.approx_hotspots(tables.violation_log(spark, tables_dir), THRESHOLD)


def _write_reports(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> R.ReportFolders:
    log = tables.violation_log(spark, tables_dir)
    return R.violation_reports(log, new_run_dir(spark, "violation_reports"), threshold)


def violation_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three reports, then return what was written, in long form."""
    return R.read_reports(spark, _write_reports(spark, tables_dir))


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.read_reports(spark, _write_reports(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = _write_reports(spark, tables_dir)
    return R.dashboard_kpis(R.read_hourly(spark, folders), R.read_hotspots(spark, folders))


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = _write_reports(spark, tables_dir)
    return V.map_points(R.read_hotspots_text(spark, folders))


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.weekday_hour_counts(_clean(spark, tables_dir))


def hotspot_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted once into the shared pre-aggregate, then summed two ways."""
    cube = V.violation_cube(_clean(spark, tables_dir)).checkpoint(eager=True)
    return V.hotspot_type_mix(cube, THRESHOLD, weight="n")


def hotspot_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.hotspot_trend(_clean(spark, tables_dir), THRESHOLD)


def violation_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.violation_forecast(_clean(spark, tables_dir), FORECAST_START, threshold=THRESHOLD)


def violation_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.violation_clusters(_clean(spark, tables_dir))


def load_violation_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export files, then return both written tables as one: loaded
    violations without an error, quarantined records with the reason only."""
    run = new_run_dir(spark, "load_violation_exports")
    load_exports(tables.violation_exports(spark, tables_dir), f"{run}/violations", f"{run}/quarantine")
    loaded = spark.read.schema(schemas.LOADED_VIOLATIONS).parquet(f"{run}/violations")
    failed = spark.read.schema(schemas.QUARANTINE).parquet(f"{run}/quarantine")
    return loaded.withColumn("error", F.lit(None).cast("string")).unionByName(
        failed.select("file_path", F.col("reason").alias("error")), allowMissingColumns=True
    )

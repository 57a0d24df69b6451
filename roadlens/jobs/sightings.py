"""Plate-sighting jobs: routes, misread and cloned plates, vehicles behind violations
and traffic per camera."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import sightings as S
from roadlens.operators.violations import clean_violations
from roadlens.sources import tables, traffic
from roadlens.sources.workspace import new_run_dir


def plate_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.plate_journeys(tables.plate_sightings(spark, tables_dir))


def plate_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.plate_matches(tables.plate_sightings(spark, tables_dir))


def cloned_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.cloned_plates(tables.plate_sightings(spark, tables_dir))


def violation_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.violation_vehicles(clean_violations(tables.violation_log(spark, tables_dir)), tables.plate_sightings(spark, tables_dir))


def distinct_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries of all sightings are stored, then asked for all days."""
    summaries = f"{new_run_dir(spark, 'distinct_plates')}/summaries"
    traffic.add_sightings(tables.plate_sightings(spark, tables_dir), summaries)
    return traffic.distinct_plates(spark, summaries)

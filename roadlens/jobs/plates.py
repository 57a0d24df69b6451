"""Plate jobs: normalised candidates, the best read, attached plates and the
reader's accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import plates as Pl
from roadlens.sources import tables


def normalize_plate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Pl.normalize_reads(tables.plate_reads(spark, tables_dir))


def best_plate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Pl.best_plate(tables.plate_reads(spark, tables_dir))


def attach_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Pl.attach_plates(
        tables.evidence_store(spark, tables_dir), Pl.best_plate(tables.plate_reads(spark, tables_dir))
    )


def plate_read_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Pl.plate_read_accuracy(
        tables.evidence_store(spark, tables_dir), Pl.best_plate(tables.plate_reads(spark, tables_dir)),
        tables.review_log(spark, tables_dir),
    )

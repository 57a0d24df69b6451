"""Review jobs: current state, queue, counts and the accepted export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import review as Rv
from roadlens.plans import review as P
from roadlens.sources import tables
from roadlens.sources.evidence_csv import read_csv
from roadlens.sources.workspace import new_run_dir

QUEUE_LIMIT = 25


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.evidence_store(spark, tables_dir), tables.review_log(spark, tables_dir)


def apply_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'apply_reviews')}/review_state"
    P.write_review_state(*_inputs(spark, tables_dir), path)
    return P.read_review_state(spark, path)


def pending_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rv.pending_evidence(*_inputs(spark, tables_dir))


def _queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rv.review_queue(Rv.pending_evidence(*_inputs(spark, tables_dir)), QUEUE_LIMIT)


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _queue(spark, tables_dir).select(
        "position", "id", "camera_id", "timestamp", "crop_path", "plate_text"
    )


def queue_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rv.queue_item(_queue(spark, tables_dir), 0)


def queue_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rv.queue_preview(_queue(spark, tables_dir), 10)


def review_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rv.review_status_counts(Rv.apply_reviews(*_inputs(spark, tables_dir)))


def accepted_evidence_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    evidence, reviews = _inputs(spark, tables_dir)
    path = f"{new_run_dir(spark, 'accepted_evidence_export')}/accepted"
    P.export_accepted(evidence, reviews, tables.plate_reads(spark, tables_dir), path)
    return read_csv(spark, path, P.ACCEPTED_EXPORT_SCHEMA)


def review_backlog_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rv.review_backlog_age(*_inputs(spark, tables_dir))


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rv.reviewer_activity(*_inputs(spark, tables_dir))


def repeat_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    evidence, reviews = _inputs(spark, tables_dir)
    return P.repeat_plates(evidence, reviews, tables.plate_reads(spark, tables_dir))


def reconcile_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'reconcile_evidence')}/items"
    return spark.read.parquet(P.write_reconciled(*_inputs(spark, tables_dir), path))

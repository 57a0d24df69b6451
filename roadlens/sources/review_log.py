"""The append-only review log: verdicts are recorded, never updated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions import ntz_literal
from roadlens.operators.review import VERDICTS
from roadlens.sources.reports import path_exists


def read_review_log(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.REVIEW_LOG)
    return spark.read.schema(schemas.REVIEW_LOG).parquet(path)


def append_verdicts(verdicts: DataFrame, path: str, reviewed_at: dt.datetime | None = None) -> None:
    """Record verdicts (``evidence_id, status, notes, plate_text, reviewer``)
    in the log at ``path``.

    Each status must be exactly 'accepted' or 'rejected'; anything else is
    refused before anything is written. A ``plate_text`` of null means no
    edit and '' clears the plate. Verdicts get ``review_seq`` values above
    every logged one, in the order of ``verdicts`` within each partition, and
    ``reviewed_at`` (now, in UTC, by default)."""
    spark = verdicts.sparkSession
    bad = verdicts.where(~F.coalesce(F.col("status").isin(VERDICTS), F.lit(False))).limit(1).collect()
    if bad:
        raise ValueError(f"status must be one of {VERDICTS}, got {bad[0]['status']!r}")
    if reviewed_at is None:
        reviewed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    logged = read_review_log(spark, path)
    top = logged.agg(F.coalesce(F.max("review_seq"), F.lit(0)).alias("__top"))
    staged = verdicts.select("evidence_id", "status", "notes", "plate_text", "reviewer").checkpoint(
        eager=True
    )
    rows = staged.crossJoin(F.broadcast(top)).select(
        (F.col("__top") + 1 + F.monotonically_increasing_id()).alias("review_seq"),
        F.col("evidence_id").cast("bigint"), "status", "notes", "plate_text", "reviewer",
        ntz_literal(reviewed_at).alias("reviewed_at"),
    )
    rows.write.mode("append").parquet(path)

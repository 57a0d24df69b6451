"""Stored summaries of the plates that each camera read on each day.

A summary is a sketch: a few kilobytes, however many vehicles pass, from which the
number of different plates is estimated. Sketches of any cameras and days can be
merged, and a plate in several of them counts once. So any span of days is answered
from the summaries alone. New sightings, late ones too, add summaries of their own
beside those of the same day; adding the same sightings again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from roadlens.functions import normalize_plate
from roadlens.sources.reports import path_exists

#: 2 ** 15 registers: a standard error of about half a percent, so 5 % is ten of them away.
REGISTERS_LOG2 = 15
SUMMARIES = StructType([StructField("camera_id", StringType()), StructField("day", DateType()), StructField("plates", BinaryType()), StructField("month", DateType())])


def add_sightings(sightings: DataFrame, path: str) -> None:
    """Summarise sightings by camera and day and add that to the summaries at ``path``.
    Sightings without a time or a plate don't count."""
    seen = sightings.where("seen_at is not null").select("camera_id", F.to_date("seen_at").alias("day"), normalize_plate("plate_text").alias("plate"))
    summaries = seen.where("plate <> ''").groupBy("camera_id", "day").agg(F.hll_sketch_agg("plate", REGISTERS_LOG2).alias("plates"))
    summaries.withColumn("month", F.trunc("day", "month")).hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(path)


def distinct_plates(spark: SparkSession, path: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Per camera, the estimated number of different plates from ``first_day`` to
    ``last_day``, both included; all days when not given."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "camera_id string, vehicles bigint")
    days = spark.read.schema(SUMMARIES).parquet(path)
    if first_day is not None:
        days = days.where((F.col("day") >= F.lit(first_day)) & (F.col("month") >= F.lit(first_day.replace(day=1))))
    if last_day is not None:
        days = days.where((F.col("day") <= F.lit(last_day)) & (F.col("month") <= F.lit(last_day)))
    return days.groupBy("camera_id").agg(F.hll_sketch_estimate(F.hll_union_agg("plates")).alias("vehicles"))

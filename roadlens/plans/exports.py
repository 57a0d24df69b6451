"""Loading the CSV files of a violation export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.operators.exports import parse_exports
from roadlens.sources.workspace import settled


def load_exports(files: DataFrame, table: str, quarantine: str) -> None:
    """Append the readable records of ``files`` to the violation table at
    ``table`` (with the file each came from) and the others to ``quarantine``
    with their file, the reason and their text. The files are parsed once."""
    parsed = settled(parse_exports(files))
    parsed.where(F.col("error").isNull()).select("file_path", *schemas.VIOLATION_COLUMNS).write.mode(
        "append").parquet(table)
    parsed.where(F.col("error").isNotNull()).select(
        "file_path", F.col("error").alias("reason"), F.col("record").alias("content")
    ).write.mode("append").parquet(quarantine)

"""Header-CSV reports: small aggregate tables written as one sorted file.

A report folder holds numbered versions (``v=1``, ``v=2``, ...); each write
adds the next version and readers take the newest complete one, so a rerun
replaces the report without deleting the earlier output. Nulls are written
as ``\\N`` so that a null text and an empty text read back as themselves; a
text that looks like this mark gets one more backslash. Every other value is
plain CSV, with quotes doubled and line breaks kept inside quotes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARK = "\\N"

# Spark's CSV writer trims leading and trailing white space unless told not
# to; text such as a place name with surrounding spaces must survive as is.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
    # A file whose texts may hold line breaks is read by one task.
    "maxRecordsPerFile": "1000000",
}


def _each_text(rows: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return rows.select(*[
        change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in rows.schema.fields
    ])


def write_csv_files(rows: DataFrame, folder: str) -> None:
    """Header CSV in ``folder`` that ``read_csv_files`` reads back unchanged."""
    marked = _each_text(rows, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.options(**CSV_OPTIONS).csv(folder)


def read_csv_files(spark: SparkSession, folder: str, schema: StructType, files: str = "*") -> DataFrame:
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("pathGlobFilter", files).csv(folder)
    return _each_text(rows, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substr(c, F.lit(2))).otherwise(c))


def write_report(report: DataFrame, path: str, order_by: Sequence = (),
                 single_file: bool = True) -> str:
    """Write the report as a new version of ``path``: header CSV sorted by
    ``order_by``. Returns the version folder.

    A report is an aggregate (hours, cells, types), so one file is cheap: the
    ``repartition(1)`` adds a shuffle boundary, which keeps the aggregation
    above it parallel instead of collapsing it into one task."""
    from roadlens.sources.versioned import next_version_dir

    out = report.repartition(1) if single_file else report
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    target = next_version_dir(report.sparkSession, path)
    write_csv_files(out, target)
    return target


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder holding a sink's current files: its newest complete
    version, or ``path`` itself when it holds files written without
    versions; None when nothing is there."""
    from roadlens.sources.versioned import latest_version_dir

    if not _exists(spark, path):
        return None
    return latest_version_dir(spark, path) or path


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every ``part-*.csv`` of the report's current version with declared
    types; an absent folder gives a typed empty table."""
    folder = current_folder(spark, path)
    if folder is None:
        return spark.createDataFrame([], schema)
    return read_csv_files(spark, folder, schema, "part-*.csv")


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)

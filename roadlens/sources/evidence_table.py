"""The evidence table: an append-only Parquet table of indexed detections.

It is partitioned by capture month, so reads by time prune whole folders and
the "is this detection already stored?" check of an append only reads the
months the new rows fall in. Months rather than days keep files large: a
day holds too little evidence for a Parquet file of useful size. Rows are only ever appended; nothing rewrites
existing files.

The highest id given out stands in the name of an empty file beside the data
(``_ids/top-<id>``), so an append need not read the stored ids. It is written
before the rows: an append that fails leaves a gap, never an id twice. Appends to
one table run one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from roadlens import schemas
from roadlens.sources.reports import path_exists

PARTITION = "capture_month"
STORED = StructType(schemas.EVIDENCE.fields + [StructField(PARTITION, DateType(), True)])


def capture_month(ts):
    """The first day of the capture month, the partition value."""
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")


def init_evidence_table(spark: SparkSession, path: str) -> None:
    """Create an empty table at ``path`` unless one exists."""
    if not path_exists(spark, path):
        spark.createDataFrame([], STORED).write.partitionBy(PARTITION).parquet(path)


def read_evidence(spark: SparkSession, path: str, with_partition: bool = False) -> DataFrame:
    """Every row of the table, with its declared schema."""
    df = spark.read.schema(STORED).parquet(path)
    return df if with_partition else df.drop(PARTITION)


def _ids_folder(spark: SparkSession, path: str):
    """The folder of id marks and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_ids")
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def top_id(spark: SparkSession, path: str) -> int:
    """The highest id given out so far. A table without a mark is read for it."""
    folder, fs = _ids_folder(spark, path)
    marks = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    found = [int(name.removeprefix("top-")) for name in marks if name.startswith("top-")]
    if found or not path_exists(spark, path):
        return max(found, default=0)
    return read_evidence(spark, path).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def mark_top_id(spark: SparkSession, path: str, top: int) -> None:
    """Give out all ids up to ``top``."""
    folder, fs = _ids_folder(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"top-{top}"), True).close()


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows with the ids that they carry."""
    spark = rows.sparkSession
    highest = rows.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    mark_top_id(spark, path, max(highest, top_id(spark, path)))
    _write_rows(rows, path)


def append_under_new_ids(rows: DataFrame, path: str) -> None:
    """Append rows under the next free ids. ``rows`` must be materialised (checkpointed)."""
    spark, count = rows.sparkSession, rows.count()
    if count:
        top = top_id(spark, path)
        mark_top_id(spark, path, top + count)
        _write_rows(new_ids(rows, top), path)


def _write_rows(rows: DataFrame, path: str) -> None:
    """Append rows holding the evidence columns (``capture_month`` is derived)."""
    (
        rows.select(*schemas.EVIDENCE_COLUMNS)
        .withColumn(PARTITION, capture_month("timestamp"))
        # Adaptive rebalancing: a few well-sized files per month, and a busy
        # month split across tasks rather than written by one.
        .hint("rebalance", PARTITION)
        .write.mode("append")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def existing_keys(spark: SparkSession, path: str, candidates: DataFrame) -> DataFrame:
    """Natural keys already stored in the capture months ``candidates`` touch.

    The months are few, so their names go to the driver and into the scan's
    partition filter; other month folders are not read."""
    months = candidates.select(capture_month("timestamp").alias(PARTITION)).distinct()
    stored = read_evidence(spark, path, with_partition=True)
    return stored.where(in_periods(PARTITION, months)).select(*schemas.EVIDENCE_KEY)


def in_periods(column: str, periods: DataFrame) -> Column:
    """A filter for the few values, null included, of a one-column table."""
    found = [r[0] for r in periods.collect()]
    listed = F.coalesce(F.col(column).isin([p for p in found if p is not None]), F.lit(False))
    return listed | F.col(column).isNull() if None in found else listed


def new_ids(rows: DataFrame, top: int) -> DataFrame:
    """Give ``rows`` the ids ``top`` + 1, + 2, ... (dense, unique).

    ``rows`` must be materialised (checkpointed) first, so that each row keeps
    its partition and position. Rows are counted per partition (one small
    row per partition), the running offsets are joined back by partition,
    and each row adds its position within the partition; no row moves
    between tasks."""
    placed = rows.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = placed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of ``rows``: small whatever the data size.
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return (
        placed.join(F.broadcast(offsets), "__pid")
        .withColumn("id", F.lit(top).cast("bigint") + 1 + F.col("__offset") + F.col("__pos"))
        .drop("__pid", "__pos", "__offset")
    )


def append_evidence(rows: DataFrame, path: str, skip_existing: bool = True) -> None:
    """Append evidence rows (the evidence columns, without ``id``) to the
    table under fresh ids.

    With ``skip_existing`` a detection (camera, time, frame, box) already in
    the table, or repeated within ``rows``, is added once at most, so running
    the same append twice adds nothing; without it every row is appended, as
    a plain insert would."""
    spark = rows.sparkSession
    init_evidence_table(spark, path)
    fields = [c for c in schemas.EVIDENCE_COLUMNS if c != "id"]
    fresh = rows.select(*fields)
    if skip_existing:
        fresh = fresh.dropDuplicates(schemas.EVIDENCE_KEY)
        fresh = fresh.join(existing_keys(spark, path, fresh), schemas.EVIDENCE_KEY, "left_anti")
    fresh = fresh.checkpoint(eager=True)
    append_under_new_ids(fresh, path)

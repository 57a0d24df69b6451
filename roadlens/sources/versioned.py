"""A table whose partitions are replaced by publishing new versions.

Each partition value holds numbered versions (``<col>=<value>/v=<n>``); a
writer publishes new versions of only the partitions it changed, and a
reader takes the newest version of every partition. Publishing version
``n`` again overwrites exactly that version, so a replayed micro-batch leaves
the same table. Nothing is deleted: superseded versions stay until an
operator removes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.sources.reports import path_exists


@contextmanager
def _adaptive(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution for what is planned and run inside.

    The session of a stream's batches has it off for the stream's own plan, and
    Spark then ignores the ``rebalance`` hint."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_partitions(df: DataFrame, base: str, part_col: str, number_col: str) -> None:
    """Replace the ``part_col``/``number_col`` folders under ``base`` that ``df`` has
    rows for. Rows are first gathered by ``part_col``, so that a folder gets a file per
    large chunk and not one from every task."""
    with _adaptive(df.sparkSession):
        (
            df.hint("rebalance", part_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(part_col, number_col)
            .parquet(base)
        )


def publish(df: DataFrame, base: str, part_col: str, version: int) -> None:
    """Write ``df`` as version ``version`` of each ``part_col`` value it holds."""
    write_partitions(df.withColumn("v", F.lit(version).cast("bigint")), base, part_col, "v")


def _listing(spark: SparkSession, base: str) -> dict[str, list[int]]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(conf)
    versions: dict[str, list[int]] = {}
    for part in fs.listStatus(root):
        name = part.getPath().getName()
        if not part.isDirectory() or "=" not in name:
            continue
        found = []
        for ver in fs.listStatus(part.getPath()):
            vname = ver.getPath().getName()
            if ver.isDirectory() and vname.startswith("v="):
                found.append(int(vname[2:]))
        versions[name] = sorted(found)
    return versions


def latest_paths(spark: SparkSession, base: str, below: int | None = None,
                 parts: set[str] | None = None) -> list[str]:
    """Folders of the newest version (under ``below``) of each partition,
    optionally only of the partition folder names in ``parts``."""
    if not path_exists(spark, base):
        return []
    out = []
    for part, versions in sorted(_listing(spark, base).items()):
        if parts is not None and part not in parts:
            continue
        eligible = [v for v in versions if below is None or v < below]
        if eligible:
            out.append(f"{base}/{part}/v={eligible[-1]}")
    return out


def read_latest(spark: SparkSession, base: str, schema: StructType, below: int | None = None,
                parts: set[str] | None = None) -> DataFrame:
    """The newest version of every partition as one table (``schema`` holds
    the partition column), empty when nothing is published."""
    paths = latest_paths(spark, base, below, parts)
    if not paths:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base)
        .parquet(*paths)
        .drop("v")
    )


def _version_numbers(spark: SparkSession, base: str) -> list[int]:
    if not path_exists(spark, base):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            found.append(int(name[2:]))
    return sorted(found)


def next_version_dir(spark: SparkSession, base: str) -> str:
    """A new, empty version folder under ``base`` (``base/v=<n>``, one above
    the newest). Writing there replaces the output for readers without
    removing the earlier version; versions assume one writer at a time."""
    found = _version_numbers(spark, base)
    return f"{base.rstrip('/')}/v={(found[-1] + 1) if found else 1}"


def latest_version_dir(spark: SparkSession, base: str) -> str | None:
    """The newest complete version folder under ``base`` (one holding
    ``_SUCCESS``), or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for n in reversed(_version_numbers(spark, base)):
        candidate = f"{base.rstrip('/')}/v={n}"
        marker = jvm.org.apache.hadoop.fs.Path(f"{candidate}/_SUCCESS")
        if marker.getFileSystem(conf).exists(marker):
            return candidate
    return None

"""Violations in the CSV files that field systems export.

A file is one row holding its whole text. Columns come in any order and some
may be missing, so every file is read by its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens import schemas

BAD_WIDTH = "bad_width"
BAD_NUMBER = "bad_number"

# A record runs to a line end outside quotes, a field to a comma outside quotes.
# A blank line matches nowhere. The quantifiers never give back, so that long
# texts need no stack.
RECORD = r'((?:[^"\r\n]++|\r(?!\n)|"[^"]*+")++)'
FIELD = r',((?:[^",]++|"[^"]*+")*+)'
QUOTED = r'(?s)\A".*"\z'
NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _fields(record: Column) -> Column:
    """The record's fields without their quotes. The comma put in front lets
    an empty first field match like any other."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.rlike(QUOTED), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def parse_exports(files: DataFrame) -> DataFrame:
    """Every record of every export file (``file_path``, ``content``).

    Read are files named ``*.csv`` that do not start with '_' or '.'. Returns
    ``file_path``, the violation columns, ``error`` and the ``record`` as written.
    ``error`` is 'bad_width' when the record and its header differ in length, else
    'bad_number' when a number is not plain digits; the violation columns are null
    then. Text stays as written, and an empty field is null."""
    name = F.regexp_extract("file_path", r"([^/]*)\z", 1)
    records = (
        files.where(name.endswith(".csv") & ~name.startswith("_") & ~name.startswith("."))
        .select("file_path", F.regexp_extract_all(
            F.regexp_replace("content", r"\A\uFEFF", ""), F.lit(RECORD), 1).alias("records"))
        .where(F.size("records") > 1)
        .select("file_path", _fields(F.get("records", F.lit(0))).alias("header"),
                F.explode(F.slice("records", F.lit(2), F.size("records"))).alias("record"))
        .withColumn("fields", _fields(F.col("record")))
    )
    # Position 0 (no such column) becomes -1, which holds null.
    texts = records.select("file_path", "record", (F.size("fields") != F.size("header")).alias("bad_width"), *[
        F.nullif(F.get("fields", (F.array_position("header", c) - 1).cast("int")), F.lit("")).alias(c)
        for c in schemas.VIOLATION_COLUMNS
    ])
    types = {f.name: f.dataType.simpleString() for f in schemas.VIOLATION_LOG.fields}
    numbers = [c for c, t in types.items() if t == "double"]
    bad_number = F.exists(F.array(*numbers), lambda x: x.isNotNull() & ~x.rlike(NUMBER))
    judged = texts.withColumn("error", F.when(F.col("bad_width"), BAD_WIDTH).when(bad_number, BAD_NUMBER))
    return judged.select(
        "file_path",
        *[F.when(F.col("error").isNull(), F.col(c).try_cast(t)).alias(c) for c, t in types.items()],
        "error", "record",
    )

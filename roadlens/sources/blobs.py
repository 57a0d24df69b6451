"""Writing one file per row (sidecar JSON, still frames, crops) from the
executors.

Each task opens the target file system once through PyArrow, so the same
code writes to a local disk, HDFS or an object store. Writes overwrite, so a
retried task leaves the same files; a failed write is reported in the
row's ``error`` instead of failing the job.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITTEN_SCHEMA = "path string, bytes bigint, error string"


def qualified(spark: SparkSession, base: str) -> str:
    """``base`` with the file system that Spark itself would use for it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _filesystem(base: str):
    """PyArrow's file system for a qualified path, and the path in it."""
    from pyarrow import fs

    if base.startswith("file:"):
        return fs.LocalFileSystem(), "/" + base[5:].lstrip("/")
    return fs.FileSystem.from_uri(base)


def check_written(written: DataFrame) -> None:
    """Write all rows of a ``write_blobs`` result; an error if a file could not
    be written. Rows with nothing to write, or refused for their path, are no
    such failure."""
    failed = F.col("error").isNotNull() & ~F.col("error").isin("nothing_to_write", "unsafe_path")
    count, path, error = written.agg(
        F.count_if(failed), F.min(F.when(failed, F.col("path"))), F.min(F.when(failed, F.col("error")))
    ).first()
    if count:
        raise OSError(f"{count} files could not be written, among them {path}: {error}")


def safe_target(base: str, rel: str) -> str | None:
    """``base/rel``, or None when ``rel`` would leave ``base`` (an absolute
    path, a drive or scheme, or a '..' segment): paths are built partly from
    data, and data must not choose where outside the output folder to write."""
    rel = rel.replace("\\", "/")
    parts = rel.split("/")
    if rel.startswith("/") or ":" in parts[0] or ".." in parts or not rel.strip("/"):
        return None
    return f"{base.rstrip('/')}/{rel}"


def write_blobs(rows: DataFrame, base_dir: str, path_col: str = "path",
                payload_col: str = "payload") -> DataFrame:
    """Write each row's binary ``payload_col`` to ``base_dir/<path_col>``.

    Returns one row per input row: the relative path, bytes written and an
    error message (null on success). Lazy: nothing is written until the
    result is evaluated."""

    base = qualified(rows.sparkSession, base_dir)

    def write(batches):
        import pandas as pd

        filesystem, root = _filesystem(base)
        made = set()
        for pdf in batches:
            out_bytes, errors = [], []
            for rel, payload in zip(pdf[path_col], pdf[payload_col]):
                if rel is None or payload is None:
                    out_bytes.append(None)
                    errors.append("nothing_to_write")
                    continue
                target = safe_target(root, rel)
                if target is None:
                    out_bytes.append(None)
                    errors.append("unsafe_path")
                    continue
                try:
                    parent = target.rsplit("/", 1)[0]
                    if parent not in made:
                        filesystem.create_dir(parent, recursive=True)
                        made.add(parent)
                    with filesystem.open_output_stream(target) as fh:
                        fh.write(bytes(payload))
                    out_bytes.append(len(payload))
                    errors.append(None)
                except Exception as exc:
                    out_bytes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": pdf[path_col], "bytes": out_bytes, "error": errors})

    return rows.select(F.col(path_col), F.col(payload_col)).mapInPandas(write, WRITTEN_SCHEMA)


def _png_chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def png_bytes(pixels: bytes, height: int, width: int, channels: int) -> bytes:
    """A lossless PNG of row-major BGR (or grey) pixel bytes."""
    img = np.frombuffer(pixels, dtype=np.uint8).reshape(height, width, channels)
    if channels == 3:
        img = img[:, :, ::-1]
        color_type = 2
    elif channels == 1:
        color_type = 0
    else:
        raise ValueError(f"unsupported channel count {channels}")
    rows = np.concatenate([np.zeros((height, 1), np.uint8), img.reshape(height, -1)], axis=1)
    header = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return (
        b"\x89PNG\r\n\x1a\n"
        + _png_chunk(b"IHDR", header)
        + _png_chunk(b"IDAT", zlib.compress(rows.tobytes(), 6))
        + _png_chunk(b"IEND", b"")
    )


def encode_images(df: DataFrame, path_col: str) -> DataFrame:
    """(path, payload) rows holding each image (height, width, channels,
    pixels columns) encoded losslessly."""

    def encode(batches):
        import pandas as pd

        for pdf in batches:
            payloads = [
                None if p is None or h is None or w is None or h * w == 0
                else png_bytes(p, int(h), int(w), int(c))
                for p, h, w, c in zip(pdf["pixels"], pdf["height"], pdf["width"], pdf["channels"])
            ]
            yield pd.DataFrame({"path": pdf[path_col], "payload": payloads})

    return df.select(F.col(path_col), "height", "width", "channels", "pixels").mapInPandas(
        encode, "path string, payload binary"
    )

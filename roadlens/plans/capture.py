"""Capturing detections as evidence: records, files and the evidence table.

``capture_evidence`` names each detection's evidence folder and files and
writes its sidecar (and crop image when frames are given);
``append_captured`` adds the records the evidence table lacks;
``index_detections`` also reads each crop's plate with a caller's model
before appending.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions import iso_text
from roadlens.operators import media as M
from roadlens.operators.plates import best_plate
from roadlens.operators.recognition import read_plates
from roadlens.sources import evidence_table as ET
from roadlens.sources.blobs import check_written, encode_images, safe_target, write_blobs

CAPTURE_COLUMNS = [f.name for f in schemas.CAPTURED.fields]


def record_crops(records: DataFrame, frames: DataFrame) -> DataFrame:
    """Each record's crop cut from its stored frame (see ``crop_detections``)."""
    return M.crop_detections(records.select("video_path", "frame_index", "bbox", "crop_path"), frames)


def write_crop_images(records: DataFrame, frames: DataFrame, out_base: str) -> None:
    """Write each record's crop, cut from its stored frame, at its
    ``crop_path`` as a lossless image. Records whose frame is not stored
    write nothing; a write that fails is an error."""
    write_cut_crops(record_crops(records, frames), out_base)


def write_cut_crops(crops: DataFrame, out_base: str) -> None:
    """Write already cut crops (``crop_path``, ``crop``, sizes) as images."""
    crops = crops.where(F.col("crop").isNotNull())
    images = crops.select(
        F.col("crop_path"),
        F.col("crop_height").alias("height"),
        F.col("crop_width").alias("width"),
        (F.length("crop") / (F.col("crop_height") * F.col("crop_width"))).cast("int").alias("channels"),
        F.col("crop").alias("pixels"),
    )
    check_written(write_blobs(encode_images(images, "crop_path"), out_base))


def cut_clips(records: DataFrame, cutter: Callable, out_base: str, clip_seconds: int = 2) -> DataFrame:
    """Run ``cutter(source_video, offset_seconds, clip_seconds, target)`` for
    each covered record; a failure is kept as the row's ``clip_error``."""

    def cut(batches):
        import pandas as pd

        for pdf in batches:
            errors = []
            for video, start, ts, clip in zip(pdf["source_video"], pdf["video_started_at"],
                                              pdf["timestamp"], pdf["clip_path"]):
                if clip is None:
                    errors.append(None)
                    continue
                offset = (pd.Timestamp(ts) - pd.Timestamp(start)).total_seconds()
                target = safe_target(out_base, clip)
                if target is None:
                    errors.append("unsafe_path")
                    continue
                try:
                    cutter(video, offset, clip_seconds, target)
                    errors.append(None)
                except Exception as exc:
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"clip_path": pdf["clip_path"], "cut_error": errors})

    return records.select("source_video", "video_started_at", "timestamp", "clip_path").mapInPandas(
        cut, "clip_path string, cut_error string"
    )


def capture_evidence(detections: DataFrame, videos: DataFrame, out_base: str,
                     root: str = "evidence", run_time: dt.datetime | None = None,
                     frames: DataFrame | None = None, cutter: Callable | None = None,
                     clip_seconds: int = 2) -> DataFrame:
    """Capture records for ``detections``, with their files written under
    ``out_base`` (paths in the records are relative to it). The records are
    checkpointed once, so naming, sidecars, crops and clips all see the same
    rows. Returns the records; a cutter's failures replace ``clip_path`` by
    ``clip_error`` without losing the record."""
    records = M.capture_records(detections, videos, root, run_time).checkpoint(eager=True)
    if cutter is not None:
        cuts = cut_clips(records, cutter, out_base, clip_seconds).where(F.col("cut_error").isNotNull())
        records = records.join(cuts, "clip_path", "left").select(
            *[c for c in records.columns if c not in ("clip_path", "clip_error")],
            F.when(F.col("cut_error").isNull(), F.col("clip_path")).alias("clip_path"),
            F.coalesce("cut_error", "clip_error").alias("clip_error"),
        ).checkpoint(eager=True)
    if frames is not None:
        write_crop_images(records, frames, out_base)
    # Last, so that a sidecar names no clip that could not be cut.
    check_written(write_blobs(M.sidecar_payloads(records), out_base))
    return records


def append_captured(records: DataFrame, table: str) -> None:
    """Append the records whose natural key the table lacks; among records
    sharing a new key, the most confident (then smallest crop path) wins.
    New rows get ids above every stored id."""
    spark = records.sparkSession
    ET.init_evidence_table(spark, table)
    others = [c for c in schemas.EVIDENCE_COLUMNS if c not in schemas.EVIDENCE_KEY and c != "id"]
    shaped = records.select(
        *schemas.EVIDENCE_KEY,
        *[F.col(c) if c in records.columns else F.lit(None).cast(schemas.EVIDENCE[c].dataType).alias(c)
          for c in others],
    )
    pick = F.min_by(F.struct(*others), F.struct(-F.col("detection_confidence"), F.col("crop_path")))
    candidates = shaped.groupBy(*schemas.EVIDENCE_KEY).agg(pick.alias("w")).select(
        *schemas.EVIDENCE_KEY, "w.*"
    )
    fresh = candidates.join(
        ET.existing_keys(spark, table, candidates), schemas.EVIDENCE_KEY, "left_anti"
    ).checkpoint(eager=True)
    ET.append_under_new_ids(fresh, table)


def index_detections(detections: DataFrame, frames: DataFrame, videos: DataFrame, table: str,
                     recognizer_factory: Callable, out_base: str, root: str = "evidence",
                     run_time: dt.datetime | None = None) -> DataFrame:
    """Capture detections, cut their crops, read each crop's plate with the
    caller's model, keep the best read per crop and append the records with
    their plates. Returns every candidate read (keyed by ``crop_path``).
    Each crop is cut once and checkpointed; the image files and the model
    both read that."""
    records = capture_evidence(detections, videos, out_base, root, run_time)
    crops = record_crops(records, frames).checkpoint(eager=True)
    write_cut_crops(crops, out_base)
    reads = read_plates(
        crops.withColumnRenamed("crop_path", "evidence_id"), recognizer_factory
    ).checkpoint(eager=True)
    best = best_plate(reads.where(F.col("error").isNull())).select(
        F.col("evidence_id").alias("crop_path"), "plate_text"
    )
    append_captured(records.join(best, "crop_path", "left"), table)
    return reads


def cut_requested_clips(requests: DataFrame, cutter: Callable, out_base: str) -> DataFrame:
    """Cut the clip of every ``clip_requests`` row that has a source video.

    ``cutter(source_video, offset_seconds, clip_seconds, target)`` runs on
    the executors; the target is ``out_base/<camera>/<time>_<frame>.mp4``.
    Rows are all kept: ``clip_path`` names the written clip, and a cutter
    failure becomes the row's ``clip_error``."""
    target = F.when(
        F.col("clip_error").isNull(),
        F.concat_ws("/", F.col("camera_id"),
                    F.concat(F.translate(iso_text("timestamp"), ":", "-"), F.lit("_"),
                             F.col("frame_index").cast("string"), F.lit(".mp4"))),
    )
    staged = requests.withColumn("clip_path", target)
    cols = staged.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in staged.schema.fields)

    def cut(batches):
        for pdf in batches:
            paths, errors = [], []
            for video, offset, seconds, rel, err in zip(
                pdf["source_video"], pdf["offset_seconds"], pdf["clip_seconds"],
                pdf["clip_path"], pdf["clip_error"],
            ):
                if rel is None:
                    paths.append(None)
                    errors.append(err)
                    continue
                target = safe_target(out_base, rel)
                if target is None:
                    paths.append(None)
                    errors.append("unsafe_path")
                    continue
                try:
                    cutter(video, float(offset), int(seconds), target)
                    paths.append(rel)
                    errors.append(None)
                except Exception as exc:
                    paths.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[cols].copy()
            out["clip_path"] = paths
            out["clip_error"] = errors
            yield out

    return staged.mapInPandas(cut, schema)

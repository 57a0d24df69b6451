"""Video and frame work as Spark jobs: choosing frames to sample, their
capture times, cutting detection crops from stored frames, finding the
recording that covers a detection, and naming capture files.

Pixel work runs in ``mapInPandas`` with NumPy slices; everything else
(choosing frames, pairing frames with boxes, matching recordings) is plain
DataFrame work.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions import (
    add_seconds,
    default_capture_time,
    format_bbox,
    iso_text,
    seconds_text,
    wall_clock_micros,
)

# Crop outcomes other than success.
FRAME_MISSING = "frame_missing"
BAD_BOX = "bad_box"
EMPTY_CROP = "empty_crop"

# Clip outcomes other than success.
NO_CAPTURE_TIME = "no_capture_time"
NO_COVERING_VIDEO = "no_covering_video"


def sample_frames(videos: DataFrame, target: int = 50) -> DataFrame:
    """Frames 0, s, 2s, ... below the frame count, s = max(1, count div
    target), numbered per video from 0, with offset and capture time.

    ``posexplode`` over a generated sequence numbers the frames without a
    shuffle or window."""
    n = F.col("total_frames")
    step = F.greatest(F.lit(1).cast("bigint"), F.floor(n / F.lit(target)).cast("bigint"))
    fps = F.col("fps")
    sampled = videos.where(n >= 1).select(
        "video_path", "camera_id", "fps", "started_at",
        F.posexplode(F.sequence(F.lit(0).cast("bigint"), n - 1, step)).alias("record_no", "frame_index"),
    )
    offset = F.when(fps > 0, F.col("frame_index") / fps)
    return sampled.select(
        "video_path", "camera_id",
        F.col("record_no").cast("bigint").alias("record_no"),
        "frame_index",
        offset.alias("offset_seconds"),
        add_seconds(F.col("started_at"), offset).alias("frame_time"),
        "fps", "started_at",
    )


def frame_times(sampled: DataFrame) -> DataFrame:
    """Forward time (start plus frame / fps) and the older rewinding time
    (start minus frame div whole fps seconds) of each sampled frame."""
    whole_fps = F.floor(F.col("fps"))
    k = F.floor(F.col("frame_index") / whole_fps)
    rewind = F.when(whole_fps != 0, F.timestamp_add("SECOND", -k, F.col("started_at")))
    return sampled.select(
        "video_path", "frame_index",
        F.col("frame_time").alias("forward_time"),
        rewind.alias("rewind_time"),
    )


def video_records(sampled: DataFrame, detections: DataFrame, image_dir: str = "images/") -> DataFrame:
    """Detections on sampled frames as numbered evidence-CSV rows."""
    frames = sampled.select("video_path", "frame_index", "record_no", "camera_id", "frame_time")
    dets = detections.select("video_path", "frame_index", "bbox", "detection_confidence")
    return frames.join(dets, ["video_path", "frame_index"]).select(
        "record_no", "camera_id",
        F.col("frame_index").alias("frame_id"),
        seconds_text("frame_time").alias("timestamp"),
        "detection_confidence",
        format_bbox("bbox").alias("bbox"),
        still_path(image_dir).alias("image_path"),
    )


def still_path(image_dir: str = "images/") -> Column:
    return F.concat(
        F.lit(image_dir), F.col("camera_id"), F.lit("_frame_"),
        F.col("frame_index").cast("string"), F.lit(".jpg"),
    )


CROP_SCHEMA = "crop_height int, crop_width int, crop binary, error string"

# Bytes of pixels that meet their detections in one task.
TASK_PIXELS = 16 << 20


def _pixel_parts(frames: DataFrame) -> int:
    """How many partitions the frames need for about ``TASK_PIXELS`` each.

    Still scenes compress to a fraction of their size, so the bytes Spark counts in
    files and shuffles say little about the memory their pixels take. The frames'
    sizes do, and are read without any pixels.

    There are never more partitions than a shuffle writes straight to files: beyond
    that, each task that reads frames holds all their pixels to sort them."""
    pixels = F.col("height").cast("double") * F.col("width") * F.col("channels")
    most = int(frames.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return max(1, min(most, int((frames.agg(F.sum(pixels)).first()[0] or 0) // TASK_PIXELS) + 1))


def _cut_columns(pdf):
    """Cut each row's columns x1c..x2c-1 out of its band of image rows."""
    crops = []
    for band, hb, w, c, x1, x2 in zip(
        pdf["__band"], pdf["crop_height"], pdf["__width"], pdf["__channels"], pdf["__x1"], pdf["__x2"]
    ):
        if band is None:
            crops.append(None)
            continue
        rows = np.frombuffer(band, dtype=np.uint8).reshape(int(hb), int(w), int(c))
        crops.append(rows[:, int(x1):int(x2), :].tobytes())
    return crops


def crop_detections(detections: DataFrame, frames: DataFrame) -> DataFrame:
    """Every detection row with its box cut from its stored frame.

    The box is clamped into the frame and the error decided in Spark
    expressions; Spark also cuts the band of image rows the box spans with a
    binary ``substring``, so only that band, not the whole frame, crosses to
    Python, where NumPy slices the box's columns out of it.

    Frames are dealt out by their pixels, so that no task holds more of them
    however many there are, and joined with an inner join. It is a merge join,
    since the small files of still scenes invite Spark to send all pixels to
    every task. Detections without a frame come from an anti join on the frame
    keys alone, which never reads pixels. Every detection column is kept,
    followed by ``crop_height``, ``crop_width``, ``crop`` and ``error``."""
    keys = ["video_path", "frame_index"]
    det_cols = detections.columns
    parts = _pixel_parts(frames)
    # One joint key: were a key column constant, the join would shuffle anew by the other, into fewer partitions.
    frame = F.struct(*keys).alias("__frame")
    f = frames.dropna(subset=keys).select(
        frame, F.col("height").alias("__height"), F.col("width").alias("__width"),
        F.col("channels").alias("__channels"), F.col("pixels").alias("__pixels"))
    boxes = detections.dropna(subset=keys).select(frame, *det_cols)
    matched = f.repartition(parts, "__frame").hint("merge").join(
        boxes.repartition(parts, "__frame"), "__frame", "inner"
    ).drop("__frame").withColumn("__matched", F.lit(True))
    missing = detections.join(frames.select(*keys), keys, "left_anti").select(
        *det_cols,
        F.lit(None).cast("int").alias("__height"), F.lit(None).cast("int").alias("__width"),
        F.lit(None).cast("int").alias("__channels"), F.lit(None).cast("binary").alias("__pixels"),
        F.lit(False).alias("__matched"),
    )
    rows = matched.unionByName(missing)
    h, w, c = F.col("__height"), F.col("__width"), F.col("__channels")
    box = F.col("bbox")
    good_box = (F.size(box) == 4) & F.forall(box, lambda v: v.isNotNull())

    def clamp(v, hi):
        return F.least(F.greatest(v, F.lit(0)), hi)

    x1, x2 = clamp(box[0], w), clamp(box[2], w)
    y1, y2 = clamp(box[1], h), clamp(box[3], h)
    error = (
        F.when(~F.col("__matched"), F.lit(FRAME_MISSING))
        .when(box.isNull() | ~good_box, F.lit(BAD_BOX))
        .when((x2 <= x1) | (y2 <= y1), F.lit(EMPTY_CROP))
    )
    ok = F.col("error").isNull()
    staged = rows.withColumn("error", error).select(
        *det_cols,
        F.when(ok, (y2 - y1).cast("int")).alias("crop_height"),
        F.when(ok, (x2 - x1).cast("int")).alias("crop_width"),
        F.when(ok, F.substring(F.col("__pixels"), (y1 * w * c + 1).cast("int"),
                               ((y2 - y1) * w * c).cast("int"))).alias("__band"),
        "__width", "__channels",
        F.when(ok, x1).alias("__x1"), F.when(ok, x2).alias("__x2"),
        "error",
    )
    out_schema = _ddl(detections) + ", " + CROP_SCHEMA

    def crop(batches):
        for pdf in batches:
            out = pdf[det_cols].copy()
            out["crop_height"] = pdf["crop_height"]
            out["crop_width"] = pdf["crop_width"]
            out["crop"] = _cut_columns(pdf)
            out["error"] = pdf["error"]
            yield out

    return staged.mapInPandas(crop, out_schema)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _hour_number(ts: Column) -> Column:
    """Whole wall-clock hours since 1970, with no time zone involved."""
    return F.floor(wall_clock_micros(ts) / 3600000000).cast("long")


def _hour_buckets(start: Column, end: Column) -> Column:
    """Every hour number a [start, end) span touches."""
    return F.sequence(_hour_number(start), _hour_number(end))


def covering_videos(detections: DataFrame, videos: DataFrame,
                    cluster_by: list[str] | None = None) -> DataFrame:
    """Each distinct detection row with ``__copies`` (how often it occurs)
    and the recording covering its time: ``source_video``,
    ``video_started_at`` and ``clip_error``.

    A camera's recordings are spread over hour buckets, and detections join
    on (camera, hour), so one busy camera does not land in one task; the
    exact time-range test is applied on the matches. The latest start, then
    the largest path, wins when recordings overlap. Repeated rows are folded
    in the same aggregation: a row present k times that matches m
    recordings yields k x m join rows, so k = rows / max(m, 1).

    ``cluster_by`` (a subset of the detection columns) repartitions the
    matches once so that later steps keyed by a superset of it (such as a
    window over one frame's boxes) need no further shuffle."""
    cols = detections.columns
    usable = videos.where(F.col("started_at").isNotNull() & (F.col("fps") > 0)).select(
        F.col("camera_id").alias("__cam"),
        F.col("video_path").alias("__video"),
        F.col("started_at").alias("__start"),
        add_seconds(F.col("started_at"), F.col("total_frames") / F.col("fps")).alias("__end"),
    )
    spans = usable.withColumn("__hour", F.explode(_hour_buckets(F.col("__start"), F.col("__end"))))
    # A detection without a time passes no range test, so any hour will do: a hash spreads them.
    keyed = detections.withColumn(
        "__hour", F.coalesce(_hour_number(F.col("timestamp")), F.xxhash64("frame_index", "bbox"))
    )
    cond = (
        (keyed["camera_id"] == spans["__cam"])
        & (keyed["__hour"] == spans["__hour"])
        & (spans["__start"] <= keyed["timestamp"])
        & (keyed["timestamp"] < spans["__end"])
    )
    matched = keyed.join(spans, cond, "left")
    if cluster_by:
        matched = matched.repartition(*cluster_by)
    best = F.max_by(
        F.struct(F.col("__video").alias("v"), F.col("__start").alias("s")),
        F.when(F.col("__video").isNotNull(), F.struct(F.col("__start"), F.col("__video"))),
    )
    picked = matched.groupBy(*cols).agg(
        best.alias("__w"),
        F.count(F.lit(1)).alias("__rows"),
        F.size(F.collect_set("__video")).alias("__videos"),
    )
    err = (
        F.when(F.col("timestamp").isNull(), F.lit(NO_CAPTURE_TIME))
        .when(F.col("__w.v").isNull(), F.lit(NO_COVERING_VIDEO))
    )
    return picked.select(
        *cols,
        (F.col("__rows") / F.greatest(F.col("__videos"), F.lit(1))).cast("long").alias("__copies"),
        F.when(err.isNull(), F.col("__w.v")).alias("source_video"),
        F.when(err.isNull(), F.col("__w.s")).alias("video_started_at"),
        err.alias("clip_error"),
    )


def clip_requests(detections: DataFrame, videos: DataFrame, clip_seconds: int = 2) -> DataFrame:
    """One row per detection row: the covering recording and the offset
    into it where the clip starts, or why there is none."""
    cov = covering_videos(detections, videos)
    offset = (wall_clock_micros("timestamp") - wall_clock_micros("video_started_at")) / 1e6
    return cov.select(
        "*",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__copies"))).alias("__n"),
    ).select(
        "camera_id", "frame_index", "timestamp", "bbox", "source_video",
        offset.alias("offset_seconds"),
        F.lit(clip_seconds).cast("int").alias("clip_seconds"),
        "clip_error",
        *[c for c in detections.columns if c not in ("camera_id", "frame_index", "timestamp", "bbox")],
    )


def evidence_paths(records: DataFrame, root: str = "evidence") -> DataFrame:
    """Add the folder and file names a capture is saved under.

    ``evidence_dir`` is ``root/<camera>/<ISO time>`` with ':' made '-'. Boxes
    of one frame (same camera, time and frame) are ranked by box, confidence,
    class and video path, nulls first; the first is named by the frame index
    (``n``), the others ``n_<rank>``, so no two records share a file. Adds
    ``crop_path``, ``meta_path`` and ``clip_path`` (only when a covering
    recording was found, i.e. ``clip_error`` is null). The window is
    partitioned by the frame key, so each holds one frame's boxes."""
    frame_key = Window.partitionBy("camera_id", "timestamp", "frame_index").orderBy(
        F.asc_nulls_first("bbox"), F.asc_nulls_first("detection_confidence"),
        F.asc_nulls_first("class"), F.asc_nulls_first("video_path"), F.asc_nulls_first("__raw_ts"),
    )
    ranked = records.withColumn("__r", F.row_number().over(frame_key))
    n = F.when(F.col("__r") == 1, F.col("frame_index").cast("string")).otherwise(
        F.concat(F.col("frame_index").cast("string"), F.lit("_"), F.col("__r").cast("string"))
    )
    ev_dir = F.concat_ws("/", F.lit(root.rstrip("/")), F.col("camera_id"),
                         F.translate(iso_text("timestamp"), ":", "-"))
    named = ranked.withColumn("evidence_dir", ev_dir).withColumn("__n", n)

    def file(prefix: str, ext: str) -> Column:
        return F.concat(F.col("evidence_dir"), F.lit(f"/{prefix}_"), F.col("__n"), F.lit(ext))

    return named.withColumn("crop_path", file("crop", ".jpg")).withColumn(
        "clip_path", F.when(F.col("clip_error").isNull(), file("clip", ".mp4"))
    ).withColumn("meta_path", file("meta", ".json")).drop("__r", "__n")


def capture_records(detections: DataFrame, videos: DataFrame, root: str = "evidence",
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Evidence records for detections: the folder, crop and clip paths each
    would be saved under (see ``evidence_paths``).

    Equal rows count once. A missing time becomes ``run_time``; the clip is
    looked up on the detection's own time."""
    cov = covering_videos(detections.select(*schemas.DETECTION_COLUMNS), videos,
                          cluster_by=["camera_id", "frame_index"])
    timed = cov.withColumn("__raw_ts", F.col("timestamp")).withColumn(
        "timestamp", default_capture_time("timestamp", run_time)
    )
    return evidence_paths(timed, root).select(
        "camera_id", "frame_index", "timestamp", "bbox", "detection_confidence", "class",
        "evidence_dir", "crop_path", "clip_path", "clip_error", "meta_path",
        "video_path", "source_video", "video_started_at",
    )


def sidecar_payloads(records: DataFrame) -> DataFrame:
    """(path, payload) rows: each record's metadata as a JSON object at its
    ``meta_path``; the time in ISO form with microseconds when non-zero."""
    meta = F.struct(
        "camera_id", "frame_index",
        iso_text("timestamp").alias("timestamp"),
        "bbox", "detection_confidence", "class", "crop_path", "evidence_dir",
        "clip_path", "clip_error",
    )
    return records.select(
        F.col("meta_path").alias("path"),
        F.encode(F.to_json(meta), "UTF-8").alias("payload"),
    )

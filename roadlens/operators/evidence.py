"""Evidence records: sidecar validation, camera choice, display cards,
duplicate detection and media availability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions import (
    file_name,
    parse_bbox,
    seconds_text,
    parse_event_time,
    parse_iso_time,
    same_file_key,
)

# Validation reasons, in the order they are checked.
BAD_JSON = "bad_json"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_FIELD = "missing_field"
UNKNOWN_KEY = "unknown_key"
REASONS = [BAD_JSON, BAD_TIMESTAMP, MISSING_FIELD, UNKNOWN_KEY]

KNOWN_KEYS = schemas.SIDECAR_REQUIRED_KEYS + schemas.SIDECAR_OPTIONAL_KEYS

# Text that Python's int() would read as an integer.
INTEGER_TEXT = r"\A\s*[+-]?\d+\s*\z"


def considered_file(file_path: Column, content: Column) -> Column:
    """A file is read when its name ends in '.json', does not start with
    '_' or '.', and it is not empty. Spark's own file readers skip '_' and
    '.' names and empty files the same way."""
    name = file_name(file_path)
    return (
        name.endswith(".json")
        & ~name.startswith("_")
        & ~name.startswith(".")
        & (F.length(content) > 0)
    )


def _kind(v: Column, key: str) -> Column:
    """The JSON kind of one field, as Spark's variant schema names it
    ('STRING', 'BIGINT', 'DECIMAL(2,2)', 'ARRAY<BIGINT>', 'VOID' for null);
    'ABSENT' when the key is missing, so that every check is true or false,
    never null."""
    return F.coalesce(
        F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant")), F.lit("ABSENT")
    )


def _get(v: Column, key: str, type_name: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", type_name)


def parse_sidecars(files: DataFrame) -> DataFrame:
    """Validate every considered sidecar file.

    Keeps ``file_path``, ``modified_at`` and ``content`` and adds ``error``
    (the first failing reason, or null) and the parsed fields (null when the
    file fails). Parsing is Spark's native JSON-to-VARIANT parser; a field's
    kind comes from the variant's schema, so a number written as text or a
    list holding a non-integer is told apart without Python. White space around
    the object is fine; anything else there, or a key given twice, is bad JSON."""
    content = F.col("content")
    v = F.col("__v")
    # Parsers stop after the first value. What follows it would have to fit
    # both a list and an object around it to pass, which only white space does.
    alone = (F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"x":'), content, F.lit("}")))) == 1
    )
    is_object = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT<") & F.coalesce(alone, F.lit(False))
    ts_kind = _kind(v, "timestamp")
    ts_text = _get(v, "timestamp", "string")
    parsed_ts = parse_iso_time(ts_text)
    bad_ts = (ts_kind == "STRING") & (F.length(ts_text) > 0) & parsed_ts.isNull()

    fi_kind = _kind(v, "frame_index")
    fi_text = _get(v, "frame_index", "string")
    frame_index = (
        F.when(fi_kind == "BIGINT", _get(v, "frame_index", "bigint"))
        .when((fi_kind == "STRING") & fi_text.rlike(INTEGER_TEXT), F.trim(fi_text).try_cast("bigint"))
    )
    bbox = F.when(
        _kind(v, "bbox").isin("ARRAY<BIGINT>", "ARRAY<VOID>"), _get(v, "bbox", "array<int>")
    )
    bbox_ok = bbox.isNotNull() & F.forall(bbox, lambda x: x.isNotNull())
    conf_kind = _kind(v, "detection_confidence")
    conf_ok = conf_kind.isin("BIGINT", "DOUBLE", "FLOAT") | conf_kind.startswith("DECIMAL")
    missing = ~(
        (_kind(v, "camera_id") == "STRING")
        & frame_index.isNotNull()
        & (ts_kind == "STRING") & (F.length(ts_text) > 0)
        & bbox_ok
        & conf_ok
        & (_kind(v, "class") == "STRING")
    )
    extra_keys = F.array_except(F.json_object_keys(content), F.array(*[F.lit(k) for k in KNOWN_KEYS]))
    unknown = F.size(extra_keys) > 0

    error = (
        F.when(~is_object, F.lit(BAD_JSON))
        .when(bad_ts, F.lit(BAD_TIMESTAMP))
        .when(missing, F.lit(MISSING_FIELD))
        .when(unknown, F.lit(UNKNOWN_KEY))
    )
    fields = {
        "camera_id": _get(v, "camera_id", "string"),
        "frame_index": frame_index,
        "timestamp": parsed_ts,
        "bbox": bbox,
        "detection_confidence": _get(v, "detection_confidence", "double"),
        "class": _get(v, "class", "string"),
        **{k: _get(v, k, "string") for k in schemas.SIDECAR_OPTIONAL_KEYS},
    }
    considered = files.where(considered_file(F.col("file_path"), content)).withColumn(
        "__v", F.try_parse_json(content)
    )
    with_error = considered.withColumn("error", error)
    ok = F.col("error").isNull()
    return with_error.select(
        "file_path", "modified_at", "content", "error",
        *[F.when(ok, expr).alias(name) for name, expr in fields.items()],
    )


def validate_evidence(files: DataFrame) -> DataFrame:
    """One row per considered file: ``file_path``, ``error`` and the parsed
    evidence fields."""
    cols = [f.name for f in schemas.VALIDATED_SIDECAR.fields]
    return parse_sidecars(files).select(*cols)


def ingest_summary(validated: DataFrame) -> DataFrame:
    """One row: files that passed (``processed``) and failed (``errors``)."""
    return validated.agg(
        F.count_if(F.col("error").isNull()).alias("processed"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
    )


def errors_by_reason(validated: DataFrame) -> DataFrame:
    """Failing files per first failing reason."""
    return (
        validated.where(F.col("error").isNotNull())
        .groupBy(F.col("error").alias("reason"))
        .agg(F.count(F.lit(1)).alias("files"))
    )


def type_evidence_records(records: DataFrame) -> DataFrame:
    """Evidence CSV rows to typed evidence columns: the time text parsed
    (exactly ``yyyy-MM-dd HH:mm:ss``) and the box text read as integers."""
    return records.select(
        F.col("id").alias("record_no"),
        "camera_id",
        F.col("frame_id").alias("frame_index"),
        parse_event_time("timestamp").alias("timestamp"),
        "violation_type",
        "detection_confidence",
        parse_bbox("bbox").alias("bbox"),
        "image_path",
    )


def filter_cameras(records: DataFrame,
                   cameras: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Rows of the chosen cameras; all rows when ``cameras`` is None, none
    for an empty list. Matching is exact. A long choice can be given as a
    one-column DataFrame of camera ids; it is then a semi join, which the
    planner broadcasts when the choice is small."""
    if cameras is None:
        return records
    if isinstance(cameras, DataFrame):
        chosen = cameras.select(F.col(cameras.columns[0]).alias("camera_id")).distinct()
        return records.join(chosen, "camera_id", "left_semi").select(*records.columns)
    return records.where(F.col("camera_id").isin(list(cameras)))


def evidence_count(records: DataFrame,
                   cameras: Sequence[str] | DataFrame | None = None) -> DataFrame:
    return filter_cameras(records, cameras).agg(F.count(F.lit(1)).alias("evidence_count"))


def evidence_per_camera(records: DataFrame) -> DataFrame:
    return records.groupBy("camera_id").agg(F.count(F.lit(1)).alias("records"))


def camera_list(records: DataFrame) -> DataFrame:
    """Distinct cameras, sorted by id."""
    return records.select("camera_id").distinct().orderBy("camera_id")


def evidence_cards(records: DataFrame, cameras: Sequence[str] | None = None) -> DataFrame:
    """Display fields of each record: caption '<type> @ <camera>', the time
    text, confidence with two decimals (half-even on the binary value), the
    box text and the image's file name."""
    chosen = filter_cameras(records, cameras)
    return chosen.select(
        "camera_id",
        "frame_id",
        F.concat(
            F.coalesce("violation_type", F.lit("")), F.lit(" @ "), F.coalesce("camera_id", F.lit(""))
        ).alias("caption"),
        F.col("timestamp").alias("time_text"),
        F.format_number("detection_confidence", 2).alias("confidence_text"),
        F.col("bbox").alias("box_text"),
        file_name("image_path").alias("image_name"),
    )


def duplicate_evidence(evidence: DataFrame) -> DataFrame:
    """Natural keys (camera, time, frame, box) held by two or more rows,
    with their ids ascending and the smallest as the one to keep."""
    return (
        evidence.groupBy(*schemas.EVIDENCE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("ids"),
             F.min("id").alias("keep_id"))
        .where(F.col("copies") > 1)
    )


def media_availability(evidence: DataFrame, media: DataFrame,
                       root: str = "/srv/enforcement/") -> DataFrame:
    """Whether each row's crop and clip appear in the media listing, paths
    compared after normalising separators, the 'file:' scheme and the root."""
    listed = media.select(same_file_key("path", root).alias("key")).distinct()
    rows = evidence.select(
        "id", "crop_path", "clip_path",
        F.when(F.length("crop_path") > 0, same_file_key("crop_path", root)).alias("crop_key"),
        F.when(F.length("clip_path") > 0, same_file_key("clip_path", root)).alias("clip_key"),
    )
    # Rows without a path match nothing; hashing their id spreads them over the join's tasks.
    for kind in ("crop", "clip"):
        key = f"{kind}_key"
        files = listed.select(F.col("key").alias(key), F.xxhash64("key").alias("spread"), F.lit(True).alias(f"{kind}_hit"))
        spread = F.when(F.col(key).isNull(), F.xxhash64("id")).otherwise(F.xxhash64(key))
        rows = rows.withColumn("spread", spread).join(files, [key, "spread"], "left").drop("spread")
    return (
        rows.select(
            "id", "crop_path", "clip_path",
            F.coalesce("crop_hit", F.lit(False)).alias("has_crop"),
            F.coalesce("clip_hit", F.lit(False)).alias("has_clip"),
        )
    )


def evidence_by_camera_hour(evidence: DataFrame) -> DataFrame:
    """Stored evidence per camera, capture date and hour of day (wall
    clock, no time zone): the load behind review staffing. Partial
    aggregation collapses a busy camera's rows before the shuffle."""
    return evidence.groupBy(
        "camera_id", F.to_date("timestamp").alias("capture_date"), F.hour("timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("records"))


def orphan_media(media: DataFrame, evidence: DataFrame, sidecars: DataFrame,
                 root: str = "/srv/enforcement/") -> DataFrame:
    """Listed media files that neither stored evidence nor a valid sidecar file
    still waiting to be loaded names as crop or clip. Paths are compared as in
    ``media_availability``; an empty path names nothing."""
    waiting = validate_evidence(sidecars).where(F.col("error").isNull())
    paths = [rows.select(F.explode(F.array("crop_path", "clip_path")).alias("named")) for rows in (evidence, waiting)]
    named = paths[0].union(paths[1]).where(F.length("named") > 0).select(same_file_key("named", root).alias("key"))
    key = F.when(F.length("path") > 0, same_file_key("path", root))
    return media.withColumn("key", key).join(named.distinct(), "key", "left_anti").select("path", "size", "modified_at")


def evidence_catalogue(exported: DataFrame, validated: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per detection, whichever sources hold it: typed CSV exports, validated
    sidecar files and the evidence table.

    Records are one detection when camera, frame, box and the time without its fraction
    of a second are equal, nulls included. Each source is counted; classes and violation
    types are listed as written."""
    def records(rows: DataFrame, source: str, kind: str, violation: str) -> DataFrame:
        held = [F.lit(int(source == name)).cast("bigint").alias(name) for name in ("exported", "sidecars", "stored")]
        return rows.select("camera_id", seconds_text("timestamp").cast("timestamp_ntz").alias("captured_at"), "frame_index", "bbox",
                           *held, F.expr(kind).alias("class"), F.expr(violation).alias("violation_type"))

    none = "cast(null as string)"
    every = records(exported, "exported", none, "violation_type").union(
        records(validated.where("error is null"), "sidecars", "class", none)).union(records(stored, "stored", "class", none))
    return every.groupBy("camera_id", "captured_at", "frame_index", "bbox").agg(
        *[F.sum(name).alias(name) for name in ("exported", "sidecars", "stored")],
        F.array_sort(F.collect_set("class")).alias("classes"), F.array_sort(F.collect_set("violation_type")).alias("violation_types"))

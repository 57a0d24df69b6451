"""Declared schemas for every table the engine reads or writes.

Readers always pass these instead of inferring types, which saves a full
pass over the input and pins column types across runs.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The column types used by the tables, by their SQL names.
_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
    "timestamp_ntz": TimestampNTZType(),
    "array<int>": ArrayType(IntegerType()),
    "array<bigint>": ArrayType(LongType()),
    "array<array<double>>": ArrayType(ArrayType(DoubleType())),
}


def _struct(columns: str) -> StructType:
    """A StructType from "name type, name type, ..." using the types above."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

VIOLATION_LOG = _struct(
    "violation_id string, timestamp string, latitude double, longitude double, "
    "location_name string, violation_type string, fine_amount double"
)

VIOLATION_COLUMNS = [f.name for f in VIOLATION_LOG.fields]

# Long form shared by the three written reports.
REPORT_LONG = _struct(
    "report string, hour int, lat_bin double, lon_bin double, area string, "
    "violation_type string, count bigint"
)

HOURLY_REPORT = _struct("hour int, count bigint")
HOTSPOT_REPORT = _struct(
    "lat_bin double, lon_bin double, violation_count bigint, area string"
)
HOTSPOT_REPORT_TEXT = _struct(
    "lat_bin string, lon_bin string, violation_count bigint, area string"
)
TYPE_REPORT = _struct("violation_type string, count bigint")

# Rows of evidence CSV exports (one row per sampled video frame detection).
FRAME_RECORDS = _struct(
    "id bigint, camera_id string, frame_id bigint, timestamp string, "
    "violation_type string, detection_confidence double, bbox string, image_path string"
)

EVIDENCE_CSV_TYPED = _struct(
    "record_no bigint, camera_id string, frame_index bigint, timestamp timestamp_ntz, "
    "violation_type string, detection_confidence double, bbox array<int>, image_path string"
)

# The evidence table: one row per indexed detection.
EVIDENCE = _struct(
    "id bigint, camera_id string, frame_index bigint, timestamp timestamp_ntz, "
    "bbox array<int>, detection_confidence double, class string, crop_path string, "
    "evidence_dir string, clip_path string, clip_error string, plate_text string"
)
EVIDENCE_COLUMNS = [f.name for f in EVIDENCE.fields]

# Natural key of a detection: the same camera, instant, frame and box.
EVIDENCE_KEY = ["camera_id", "timestamp", "frame_index", "bbox"]

# Evidence exported as CSV: time to the second and the box as text.
EVIDENCE_EXPORT = _struct(
    "id bigint, camera_id string, frame_index bigint, timestamp string, bbox string, "
    "detection_confidence double, class string, crop_path string"
)

SIDECAR_FILES = _struct(
    "file_path string, modified_at timestamp_ntz, content string"
)

# Keys a sidecar object may hold: required ones first, then optional ones.
SIDECAR_REQUIRED_KEYS = [
    "camera_id", "frame_index", "timestamp", "bbox", "detection_confidence", "class",
]
SIDECAR_OPTIONAL_KEYS = ["crop_path", "evidence_dir", "clip_path", "clip_error", "plate_text"]

VALIDATED_SIDECAR = _struct(
    "file_path string, error string, camera_id string, frame_index bigint, "
    "timestamp timestamp_ntz, bbox array<int>, detection_confidence double, class string, "
    "crop_path string, evidence_dir string, clip_path string, clip_error string, "
    "plate_text string"
)

VIOLATION_EXPORTS = _struct("file_path string, modified_at timestamp_ntz, content string")

# Violations loaded from export files, with the file each came from.
LOADED_VIOLATIONS = StructType([StructField("file_path", StringType(), True), *VIOLATION_LOG.fields])

QUARANTINE = _struct("file_path string, reason string, content string")

REVIEW_LOG = _struct(
    "review_seq bigint, evidence_id bigint, status string, notes string, "
    "plate_text string, reviewer string, reviewed_at timestamp_ntz"
)

REVIEW_STATE = _struct(
    "id bigint, camera_id string, timestamp timestamp_ntz, status string, notes string, "
    "reviewer string, review_seq bigint, reviewed_at timestamp_ntz, plate_text string"
)

PLATE_READS = _struct(
    "evidence_id bigint, pos int, box array<array<double>>, text string, prob double"
)

PLATE_SIGHTINGS = _struct(
    "sighting_id bigint, camera_id string, seen_at timestamp_ntz, latitude double, "
    "longitude double, plate_text string, prob double"
)

# Times in which a camera sent records without a long silence.
ACTIVE_SPANS = _struct("camera_id string, first_seen timestamp_ntz, last_seen timestamp_ntz")

MEDIA_FILES = _struct("path string, size bigint, modified_at timestamp_ntz")

VIDEOS = _struct(
    "video_path string, camera_id string, fps double, total_frames bigint, "
    "started_at timestamp_ntz, width int, height int"
)

FRAMES = _struct(
    "video_path string, frame_index bigint, height int, width int, channels int, "
    "pixels binary"
)

DETECTIONS = _struct(
    "video_path string, camera_id string, frame_index bigint, timestamp timestamp_ntz, "
    "bbox array<int>, detection_confidence double, class string"
)
DETECTION_COLUMNS = [f.name for f in DETECTIONS.fields]

CAPTURED = _struct(
    "camera_id string, frame_index bigint, timestamp timestamp_ntz, bbox array<int>, "
    "detection_confidence double, class string, evidence_dir string, crop_path string, "
    "clip_path string, clip_error string"
)

"""Sidecar validation against a brute-force Python validator, on generated
(made-up) sidecar documents."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadlens import schemas
from roadlens.operators.evidence import validate_evidence

REQUIRED = ["camera_id", "frame_index", "timestamp", "bbox", "detection_confidence", "class"]
OPTIONAL = ["crop_path", "evidence_dir", "clip_path", "clip_error", "plate_text"]
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def brute_force(content: str):
    try:
        obj = json.loads(content)
    except ValueError:
        return "bad_json"
    if not isinstance(obj, dict):
        return "bad_json"
    ts = obj.get("timestamp")
    if isinstance(ts, str) and ts != "":
        ok = ISO.fullmatch(ts) is not None
        if ok:
            try:
                dt.datetime.fromisoformat(ts)
            except ValueError:
                ok = False
        if not ok:
            return "bad_timestamp"

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    fi = obj.get("frame_index")
    checks = [
        isinstance(obj.get("camera_id"), str),
        is_int(fi) or (isinstance(fi, str) and re.fullmatch(r"\s*[+-]?\d+\s*", fi) is not None),
        isinstance(ts, str) and ts != "",
        isinstance(obj.get("bbox"), list) and all(is_int(v) for v in obj["bbox"]),
        isinstance(obj.get("detection_confidence"), (int, float))
        and not isinstance(obj.get("detection_confidence"), bool),
        isinstance(obj.get("class"), str),
    ]
    if not all(checks):
        return "missing_field"
    if any(k not in REQUIRED + OPTIONAL for k in obj):
        return "unknown_key"
    return None


ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)
values = st.one_of(
    st.none(), st.booleans(), ints, st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=6), st.sampled_from(["12", " 7 ", "-3", "1.5", "x"]),
    st.lists(ints, max_size=5), st.lists(st.one_of(ints, st.none(), st.text(max_size=2)), max_size=4),
)
times = st.sampled_from([
    "2025-09-23T15:45:58", "2025-09-23T15:45:58.123456", "2025-09-23T15:45:58.5",
    "2025-02-30T10:00:00", "2025-09-23T15:45:58Z", "20250923T154558", "2025", "",
    "2025-09-23 15:45:58", "2025-13-01T00:00:00", "2025-09-23T24:00:00",
])
keys = st.sampled_from(REQUIRED + OPTIONAL + ["speed_kmh"])


@st.composite
def documents(draw):
    doc = {}
    for key in draw(st.lists(keys, unique=True, max_size=12)):
        doc[key] = draw(times) if key == "timestamp" and draw(st.booleans()) else draw(values)
    text = json.dumps(doc, indent=draw(st.sampled_from([None, 2])))
    shape = draw(st.sampled_from(["object", "object", "object", "cut", "array", "garbage"]))
    if shape == "cut" and len(text) > 2:
        text = text[: draw(st.integers(min_value=1, max_value=len(text) - 1))]
    elif shape == "array":
        text = json.dumps([doc])
    elif shape == "garbage":
        text = text + " x"
    return text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(documents(), min_size=1, max_size=40))
def test_validation_matches_brute_force(spark, docs):
    when = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame(
        [(f"ev/cam/meta_{i}.json", when, d) for i, d in enumerate(docs) if d],
        schemas.SIDECAR_FILES,
    )
    got = {r.file_path: r.error for r in validate_evidence(files).collect()}
    want = {f"ev/cam/meta_{i}.json": brute_force(d) for i, d in enumerate(docs) if d}
    assert got == want

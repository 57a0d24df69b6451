"""Jobs return the package's declared schemas: names, order and types."""

import pytest

from roadlens import schemas
from roadlens.jobs import evidence, media, review, streams, violations

CASES = [
    (violations.dedupe_violations, schemas.VIOLATION_LOG),
    (violations.drop_incomplete, schemas.VIOLATION_LOG),
    (violations.violation_reports, schemas.REPORT_LONG),
    (violations.read_reports, schemas.REPORT_LONG),
    (violations.map_points, schemas.HOTSPOT_REPORT),
    (violations.hotspots, schemas.HOTSPOT_REPORT),
    (violations.cell_counts, schemas.HOTSPOT_REPORT),
    (streams.violation_reports_stream, schemas.REPORT_LONG),
    (evidence.validate_evidence, schemas.VALIDATED_SIDECAR),
    (evidence.ingest_evidence, schemas.EVIDENCE),
    (streams.ingest_evidence_stream, schemas.EVIDENCE),
    (evidence.read_evidence_csv, schemas.EVIDENCE_CSV_TYPED),
    (evidence.export_evidence_csv, schemas.EVIDENCE_EXPORT),
    (evidence.write_sidecars, schemas.EVIDENCE),
    (evidence.filter_cameras, schemas.FRAME_RECORDS),
    (review.apply_reviews, schemas.REVIEW_STATE),
    (streams.apply_reviews_stream, schemas.REVIEW_STATE),
    (review.pending_evidence, schemas.EVIDENCE),
    (media.capture_evidence, schemas.CAPTURED),
    (streams.capture_evidence_stream, schemas.CAPTURED),
    (media.append_captured_evidence, schemas.EVIDENCE),
]


def shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.mark.parametrize("job,schema", CASES, ids=[f"{c[0].__module__.rsplit('.', 1)[-1]}.{c[0].__name__}" for c in CASES])
def test_job_returns_declared_schema(spark, request, job, schema):
    import os

    tiny = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    assert shape(job(spark, tiny).schema) == shape(schema)

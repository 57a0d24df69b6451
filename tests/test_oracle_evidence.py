"""Evidence, plate, review and media jobs equal their reference SQL."""

import pytest

from roadlens.jobs import evidence, evidence_sql, media, media_sql, plates, plates_sql
from roadlens.jobs import review, review_sql, streams
from roadlens.jobs import violations_sql
from tests.oracle import assert_same

CASES = [
    (evidence.validate_evidence, evidence_sql.VALIDATE_EVIDENCE_SQL),
    (evidence.ingest_summary, evidence_sql.INGEST_SUMMARY_SQL),
    (evidence.ingest_errors_by_reason, evidence_sql.INGEST_ERRORS_BY_REASON_SQL),
    (evidence.read_evidence_csv, evidence_sql.READ_EVIDENCE_CSV_SQL),
    (evidence.export_evidence_csv, evidence_sql.EXPORT_EVIDENCE_CSV_SQL),
    (evidence.write_sidecars, evidence_sql.WRITE_SIDECARS_SQL),
    (evidence.media_availability, evidence_sql.MEDIA_AVAILABILITY_SQL),
    (evidence.duplicate_evidence, evidence_sql.DUPLICATE_EVIDENCE_SQL),
    (evidence.filter_cameras, evidence_sql.FILTER_CAMERAS_SQL),
    (evidence.evidence_count, evidence_sql.EVIDENCE_COUNT_SQL),
    (evidence.evidence_per_camera, evidence_sql.EVIDENCE_PER_CAMERA_SQL),
    (evidence.camera_list, evidence_sql.CAMERA_LIST_SQL),
    (evidence.evidence_cards, evidence_sql.EVIDENCE_CARDS_SQL),
    (evidence.evidence_by_camera_hour, evidence_sql.EVIDENCE_BY_CAMERA_HOUR_SQL),
    (plates.normalize_plate, plates_sql.NORMALIZE_PLATE_SQL),
    (plates.best_plate, plates_sql.BEST_PLATE_SQL),
    (plates.attach_plates, plates_sql.ATTACH_PLATES_SQL),
    (review.apply_reviews, review_sql.APPLY_REVIEWS_SQL),
    (review.pending_evidence, review_sql.PENDING_EVIDENCE_SQL),
    (review.review_queue, review_sql.REVIEW_QUEUE_SQL),
    (review.queue_item, review_sql.QUEUE_ITEM_SQL),
    (review.queue_preview, review_sql.QUEUE_PREVIEW_SQL),
    (review.review_status_counts, review_sql.REVIEW_STATUS_COUNTS_SQL),
    (review.accepted_evidence_export, review_sql.ACCEPTED_EVIDENCE_EXPORT_SQL),
    (media.sample_frames, media_sql.SAMPLE_FRAMES_SQL),
    (media.frame_time, media_sql.FRAME_TIME_SQL),
    (media.video_evidence_records, media_sql.VIDEO_EVIDENCE_RECORDS_SQL),
    (media.clip_requests, media_sql.CLIP_REQUESTS_SQL),
    (media.capture_evidence, media_sql.CAPTURE_EVIDENCE_SQL),
    (streams.capture_evidence_stream, media_sql.CAPTURE_EVIDENCE_SQL),
    (streams.violation_reports_stream, violations_sql.VIOLATION_REPORTS_SQL),
    (streams.apply_reviews_stream, review_sql.APPLY_REVIEWS_SQL),
    (review.review_backlog_age, review_sql.REVIEW_BACKLOG_AGE_SQL),
    (review.reviewer_activity, review_sql.REVIEWER_ACTIVITY_SQL),
    (evidence.orphan_media, evidence_sql.ORPHAN_MEDIA_SQL),
    (evidence.evidence_catalogue, evidence_sql.EVIDENCE_CATALOGUE_SQL),
    (review.reconcile_evidence, review_sql.RECONCILE_EVIDENCE_SQL),
    (plates.plate_read_accuracy, review_sql.PLATE_READ_ACCURACY_SQL),
    (review.repeat_plates, review_sql.REPEAT_PLATES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, query)


@pytest.mark.parametrize("job", [evidence.ingest_evidence, streams.ingest_evidence_stream],
                         ids=["batch", "stream"])
def test_ingest_rows_match_reference_sql(spark, sf001, job):
    """Ingest output without the ids, whose values are open."""
    table = job(spark, sf001).drop("id")
    assert_same(table, sf001, evidence_sql.INGESTED_ROWS_SQL)


def test_appended_capture_rows_match_reference_sql(spark, sf001):
    from roadlens.jobs import media_sql

    table = media.append_captured_evidence(spark, sf001).drop("id")
    assert_same(table, sf001, media_sql.APPENDED_CAPTURE_ROWS_SQL)

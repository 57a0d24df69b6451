"""Hand-written rows for merged evidence, unused media, plate accuracy and trends."""

import datetime as dt

from roadlens import schemas
from roadlens.operators import evidence as E
from roadlens.operators import plates as Pl
from roadlens.operators import review as Rv
from roadlens.operators import violations as V

T = dt.datetime(2025, 5, 1)


def evidence(spark, *rows):
    """Rows of (id, frame, crop, clip, plate)."""
    return spark.createDataFrame(
        [(i, "cam", frame, T, [0, 0, 1, 1], 0.5, "car", crop, None, clip, None, plate)
         for i, frame, crop, clip, plate in rows], schemas.EVIDENCE)


def reviews(spark, *rows):
    """Rows of (review_seq, evidence_id, status, plate)."""
    return spark.createDataFrame([(seq, i, status, "", plate, f"r{seq}", T) for seq, i, status, plate in rows],
                                 schemas.REVIEW_LOG)


def test_a_verdict_on_any_copy_counts_for_all(spark):
    stored = evidence(spark, (7, 1, "late.jpg", None, "P7"), (3, 1, "", "c.mp4", None), (5, 1, "first.jpg", "", "P5"),
                      (4, 2, None, None, "P4"), (9, 3, None, None, "P9"))
    log = reviews(spark, (1, 7, "accepted", "AB1"), (2, 3, "rejected", None), (2, 3, "rejected", None),
                  (3, 5, "Accepted", "no"), (4, 9, "accepted", ""))
    got = {r.id: r for r in Rv.reconcile_evidence(stored, log).collect()}
    assert set(got) == {3, 4, 9}
    assert tuple(got[3])[1:2] + tuple(got[3])[6:] == (
        [5, 7], "first.jpg", "c.mp4", "rejected", "r2", 2, "AB1")
    assert tuple(got[4])[1:2] + tuple(got[4])[6:] == ([], None, None, "pending", None, None, "P4")
    assert (got[9].status, got[9].plate_text) == ("accepted", "")


def test_media_that_nothing_names(spark):
    stored = evidence(spark, (1, 1, r"ev\a.jpg", "", None), (2, 2, None, "file:/srv/enforcement/ev/b.mp4", None))
    waiting = ('{"camera_id": "c", "frame_index": 1, "timestamp": "2025-05-01T00:00:00", "bbox": [0, 0, 1, 1],'
               ' "detection_confidence": 0.5, "class": "car", "crop_path": "ev/%s.jpg"%s}')
    sidecars = spark.createDataFrame(
        [("x/ok.json", T, waiting % ("c", "")), ("x/bad.json", T, waiting % ("d", ', "speed": 1'))], schemas.SIDECAR_FILES)
    paths = ["/srv/enforcement/ev/a.jpg", "ev/b.mp4", r"file:ev\c.jpg", "ev/d.jpg", "ev/A.jpg", ""]
    media = spark.createDataFrame([(p, 1, T) for p in paths], schemas.MEDIA_FILES)
    assert {r.path for r in E.orphan_media(media, stored, sidecars).collect()} == {"ev/d.jpg", "ev/A.jpg", ""}


def test_plate_accuracy_by_band(spark):
    stored = evidence(spark, *[(i, i, None, None, None) for i in range(1, 6)])
    reads = spark.createDataFrame(
        [(i, 0, [], text, prob) for i, text, prob in
         [(1, "ab-12", 0.7), (2, "AB13", 0.79), (3, "", 1.0), (4, "X", 0.1), (6, "ZZ", 0.7)]], schemas.PLATE_READS)
    log = reviews(spark, (1, 1, "accepted", "AB 12"), (2, 2, "rejected", "AC1"), (3, 3, "accepted", "Q"),
                  (4, 4, "accepted", None), (5, 5, "accepted", "A"), (6, 6, "accepted", "ZZ"))
    rows = Pl.plate_read_accuracy(stored, Pl.best_plate(reads), log).collect()
    assert sorted(map(tuple, rows)) == [(7, 2, 1, 2, 7), (10, 1, 0, 1, 1)]


def test_trend_shows_silent_months(spark):
    times = ["2025-12-31 23:59:59", "2025-12-01 00:00:00", "2026-01-05 10:00:00", "2026-05-05 10:00:00"]
    log = spark.createDataFrame(
        [(str(i), t, 52.0, 4.0, "Bridge", None, None) for i, t in enumerate(times)]
        + [("x", times[0], 53.0, 4.0, "Quiet", None, None)], schemas.VIOLATION_LOG)
    rows = V.hotspot_trend(V.clean_violations(log), threshold=3).collect()
    assert sorted((r.month.isoformat()[:7], *r[3:]) for r in rows) == [
        ("2025-12", "Bridge", 2, 0, 2), ("2026-01", "Bridge", 1, 2, -1), ("2026-02", "Bridge", 0, 1, -1),
        ("2026-05", "Bridge", 1, 0, 1), ("2026-06", "Bridge", 0, 1, -1)]

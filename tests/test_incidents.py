"""Incidents of detections equal those of a comparison of all pairs."""

import datetime as dt
from itertools import combinations

import pytest

from roadlens import schemas
from roadlens.operators.incidents import detection_incidents, vehicle_incidents
from roadlens.sources import tables

T = dt.datetime(2025, 5, 1, 12)


def linked(a, b, max_gap, min_overlap):
    def real(r):
        return r.timestamp is not None and len(r.bbox) == 4 and r.bbox[0] < r.bbox[2] and r.bbox[1] < r.bbox[3]

    if a.camera_id != b.camera_id or not (real(a) and real(b)):
        return False
    wide = min(a.bbox[2], b.bbox[2]) - max(a.bbox[0], b.bbox[0])
    high = min(a.bbox[3], b.bbox[3]) - max(a.bbox[1], b.bbox[1])
    shared = max(wide, 0) * max(high, 0)
    total = sum((r.bbox[2] - r.bbox[0]) * (r.bbox[3] - r.bbox[1]) for r in (a, b)) - shared
    return abs(a.timestamp - b.timestamp) <= dt.timedelta(seconds=max_gap) and shared >= min_overlap * total


def by_all_pairs(rows, max_gap, min_overlap):
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if group[i] != group[j] and linked(rows[i], rows[j], max_gap, min_overlap):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    out = []
    for g in set(group):
        members = [r for r, of in zip(rows, group) if of == g]
        times = [r.timestamp for r in members if r.timestamp]
        out.append((members[0].camera_id, min(times, default=None), max(times, default=None),
                    len(members), max(r.detection_confidence for r in members)))
    return sorted(out, key=str)


def found(detections, max_gap=2.0, min_overlap=0.5):
    return sorted(map(tuple, vehicle_incidents(detection_incidents(detections, max_gap, min_overlap)).collect()), key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("max_gap,min_overlap", [(2.0, 0.5), (600.0, 0.1)])
def test_equals_all_pairs(spark, request, which, max_gap, min_overlap):
    detections = tables.detections(spark, request.getfixturevalue(which))
    assert found(detections, max_gap, min_overlap) == by_all_pairs(
        detections.distinct().collect(), max_gap, min_overlap)


def test_chain_limits_and_odd_rows(spark):
    def row(seconds, box, camera="a", confidence=0.5):
        at = None if seconds is None else T + dt.timedelta(seconds=seconds)
        return ("v", camera, 1, at, box, confidence, "car")

    rows = [
        row(0, [0, 0, 10, 10]), row(2, [0, 0, 10, 10]), row(4, [0, 0, 10, 5], confidence=0.9),  # a chain at both limits
        row(4, [0, 0, 10, 5], confidence=0.9),  # an exact copy
        row(6.000001, [0, 0, 10, 5]),  # just too late
        row(0, [0, 0, 10, 10], camera="b"),
        row(None, [0, 0, 10, 10]), row(1, [5, 5, 5, 9]), row(1, [1, 2, 3]),
    ]
    detections = spark.createDataFrame(rows, schemas.DETECTIONS)
    result = found(detections)
    assert ("a", T, T + dt.timedelta(seconds=4), 3, 0.9) in result
    assert len(result) == 6 and sum(r[3] for r in result) == 8
    assert found(detections.limit(0)) == []

"""Plate-sighting jobs equal their reference SQL and hand-written rows."""

import datetime as dt

import pytest

from roadlens import schemas
from roadlens.jobs import sightings, sightings_sql, streams
from roadlens.operators import sightings as S
from roadlens.sources import tables, traffic
from roadlens.streaming import pipelines
from tests.helpers import split_table
from tests.oracle import assert_same, duck

CASES = [
    (sightings.plate_journeys, sightings_sql.PLATE_JOURNEYS_SQL),
    (sightings.plate_matches, sightings_sql.PLATE_MATCHES_SQL),
    (sightings.cloned_plates, sightings_sql.CLONED_PLATES_SQL),
    (sightings.violation_vehicles, sightings_sql.VIOLATION_VEHICLES_SQL),
    (streams.camera_silence_stream, sightings_sql.CAMERA_SILENCES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, query)


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2026, 3, day, hour, minute, second)


def seen(spark, rows):
    """(camera, time, latitude, longitude, plate), one sighting each."""
    return spark.createDataFrame([(k, c, t, lat, lon, p, 0.9) for k, (c, t, lat, lon, p) in enumerate(rows)], schemas.PLATE_SIGHTINGS)


def test_a_journey_goes_on_over_days_and_stays(spark):
    rows = [("b", at(1, 23), 0.0, 0.0, "ab-12x"), ("b", at(1, 23, 5), 0.0, 0.0, "AB12X"), ("c", at(4), 0.0, 0.0, "AB 12X"), ("a", at(4), 0.0, 0.0, "AB12X"),
            ("c", at(9), 0.0, 0.0, "AB12X"), ("d", None, 0.0, 0.0, "AB12X"), ("d", at(2), 0.0, 0.0, "--"), ("d", at(2), 0.0, 0.0, "OTHER")]
    found = S.plate_journeys(seen(spark, rows).union(seen(spark, rows))).orderBy("left_at", "from_camera").collect()
    assert [tuple(r)[1:] for r in found] == [("b", at(1, 23, 5), "a", at(4), 2 * 86400 + 3300.0), ("a", at(4), "c", at(4), 0.0)]


def test_plates_one_character_apart_match(spark):
    plates = ["AAB", "AB", "AAAB", "ABA", "BAB", "A", "B", "AACB", "", None]
    rows = [("ab"[k % 2], at(1 + k), 0.0, 0.0, p) for k, p in enumerate(plates)]
    found = {(r.plate_a, r.plate_b) for r in S.plate_matches(seen(spark, rows)).collect()}
    # AAB and AAAB, A and B, ... stand one apart; pairs read by one camera only are left out.
    apart = {("AAAB", "AAB"), ("AAB", "AB"), ("AAB", "BAB"), ("AACB", "AAB"), ("AAAB", "AACB"), ("AB", "ABA"), ("AB", "BAB"), ("A", "AB"), ("AB", "B"), ("A", "B")}
    camera = {p: "ab"[k % 2] for k, p in enumerate(plates)}
    assert found == {tuple(sorted(p)) for p in apart if camera[p[0]] != camera[p[1]]}


def test_clones_are_counted_in_pairs_across_time_slots(spark):
    far = [("a", at(1, 10), 52.0, 5.0, "X1"), ("b", at(1, 10, 30), 53.5, 5.0, "X1"), ("b", at(1, 9, 50), 53.5, 5.0, "X1"), ("b", at(1, 11), 53.5, 5.0, "X1"),
           ("c", at(1, 10), 52.0, 5.0, "Y1"), ("c", at(1, 10, 0, 1), 52.005, 5.0, "Y1"), ("c", at(1, 10), None, 5.0, "Y1"), ("c", at(1, 10), float("nan"), 5.0, "Y1")]
    assert [tuple(r) for r in S.cloned_plates(seen(spark, far)).collect()] == [("X1", 2, at(1, 9, 50), at(1, 10, 30))]
    assert S.cloned_plates(seen(spark, far), max_kmh=900).count() == 1 and S.cloned_plates(seen(spark, far), slack_km=200).count() == 0
    assert S.cloned_plates(seen(spark, far), max_kmh=0).first().conflicts == 3


def test_nearest_sighting_names_the_vehicle_also_at_the_date_line(spark):
    event = spark.createDataFrame([("v1", at(5, 12), "speed", 90.0, 10.0, 179.9999), ("v2", at(5, 13), None, None, 10.0, 0.0)],
                                  "violation_id string, event_time timestamp_ntz, violation_type string, fine_amount double, latitude double, longitude double")
    rows = [("a", at(5, 12, 0, 4), 10.0, 179.9999, "FAR1"), ("b", at(5, 12, 0, 2), 10.0, -179.9999, "NEAR1"), ("c", at(5, 11, 59, 58), 10.0, 179.9998, "NEAR2"),
            ("d", at(5, 12), 10.001, 179.9999, "OFF1"), ("d", at(5, 12, 0, 6), 10.0, 179.9999, "LATE1")]
    found = S.violation_vehicles(event, seen(spark, rows)).orderBy("violation_id").collect()
    assert [tuple(r) for r in found] == [("v1", at(5, 12), "speed", 90.0, 1, "b", "NEAR1", 3), ("v2", at(5, 13), None, None, None, None, None, 0)]


EVENTS = "violation_id string, event_time timestamp_ntz, violation_type string, fine_amount double, latitude double, longitude double, location_name string"


def test_violations_of_one_place_and_time_all_get_the_vehicle(spark):
    """Also those alike in all that is returned, and copies of a sighting count once."""
    event = spark.createDataFrame([("v1", at(5, 12), None, None, 10.0, 0.0, "a"), ("v1", at(5, 12), None, None, 10.0, 0.0, "b"), ("v2", at(5, 12), "speed", 90.0, 10.0, -0.0, None),
                                   ("v3", at(5, 12, 1), "speed", 90.0, 10.0, 0.0, None), ("v4", None, "speed", 90.0, 10.0, 0.0, None)], EVENTS)
    rows = seen(spark, [("a", at(5, 12, 0, 1), 10.0, 0.0, "AB1"), ("b", at(5, 12, 0, 1), 10.0, 0.0, "ab-1"), ("c", None, 10.0, 0.0, "AB2"), ("c", at(5, 12), 10.0, None, "AB3"), ("c", at(5, 12), 10.0, 0.0, None)])
    found = S.violation_vehicles(event, rows.union(rows)).select("violation_id", "sighting_id", "camera_id", "plate", "candidates").collect()
    assert sorted(map(tuple, found), key=str) == [("v1", 0, "a", "AB1", 1)] * 2 + [("v2", 0, "a", "AB1", 1), ("v3", None, None, None, 0), ("v4", None, None, None, 0)]


def test_whole_violations_are_dealt_out_once_to_find_their_vehicles(spark):
    found = S.violation_vehicles(spark.createDataFrame([], EVENTS), seen(spark, [("a", at(1), 0.0, 0.0, "AB1")]))
    steps = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted").split("\n\n")
    assert len([step for step in steps if ") Exchange" in step and "violation_id" in step]) == 1


def test_silences_are_reported_while_they_last_and_late_rows_mend_them(spark, sf001, scratch):
    """Rows arrive in the order of their ids, then a restart goes on with the rest."""
    query = lambda: pipelines.camera_silence_stream(
        tables.stream_table(spark, scratch, "plate_sightings", schemas.PLATE_SIGHTINGS, files_per_batch=1), f"{scratch}/spans", f"{scratch}/ckpt")
    for first, last in ((0, 2), (2, 5)):
        split_table(sf001, "plate_sightings", scratch, 5, "plate_text", first, last)
        query().awaitTermination()
        so_far = duck(sf001)
        so_far.execute(f"CREATE OR REPLACE VIEW plate_sightings AS SELECT * FROM '{scratch}/plate_sightings_*.parquet'")
        want = set(so_far.execute(sightings_sql.CAMERA_SILENCES_SQL).fetchall())
        assert {tuple(r) for r in pipelines.read_silences(spark, f"{scratch}/spans").collect()} == want


@pytest.mark.parametrize("span", [(None, None), (dt.date(2025, 3, 5), dt.date(2025, 9, 1)), (dt.date(2026, 1, 31), dt.date(2026, 1, 31))])
def test_vehicles_of_any_span_are_estimated_from_summaries(spark, sf001, scratch, span):
    rows = tables.plate_sightings(spark, sf001)
    for part in (rows.where("sighting_id % 3 = 0"), rows.where("sighting_id % 3 > 0"), rows.where("sighting_id % 5 = 0")):
        traffic.add_sightings(part, f"{scratch}/summaries")
    seen = S.read_plates_once(rows).where("seen_at is not null")
    for day, sign in zip(span, (">=", "<=")):
        seen = seen.where(f"date(seen_at) {sign} date'{day}'") if day else seen
    exact = {r.camera_id: r.n for r in seen.select("camera_id", "plate").distinct().groupBy("camera_id").count().withColumnRenamed("count", "n").collect()}
    found = {r.camera_id: r.vehicles for r in traffic.distinct_plates(spark, f"{scratch}/summaries", *span).collect()}
    assert found.keys() == exact.keys() and exact
    assert all(abs(found[c] - n) <= max(1, 0.05 * n) for c, n in exact.items())
    assert traffic.distinct_plates(spark, f"{scratch}/none").count() == 0

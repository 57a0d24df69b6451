"""Properties over generated (made-up) violation logs and verdict logs."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadlens import schemas
from pyspark.sql import functions as F

from roadlens.functions import normalize_plate
from roadlens.operators import violations as V

times = st.one_of(
    st.none(),
    st.sampled_from(["2025-01-01 00:00:00", "2025-03-09 02:30:00", "2025-12-31 23:59:59",
                     "2025-02-30 10:00:00", "n/a", "2025-01-01T08:00:00"]),
)
coords = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([52.305, 52.3, 4.815, -73.995]))
names = st.one_of(st.none(), st.sampled_from(["A", "B", " a", "Central"]))
rows = st.lists(
    st.tuples(st.sampled_from(["x", "y", "z"]), times, coords, coords, names, names,
              st.one_of(st.none(), st.sampled_from([1.0, 2.5]))),
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_counts_sum_to_clean_rows(spark, data):
    log = spark.createDataFrame(data, schemas.VIOLATION_LOG)
    clean = V.clean_violations(log)
    n = clean.count()
    for counts, col in ((V.hourly_counts(clean), "count"), (V.type_counts(clean), "count"),
                        (V.cell_counts(clean), "violation_count")):
        assert sum(r[col] for r in counts.collect()) == n
    assert V.clean_violations(V.dedupe_violations(log)).count() == n
    assert V.clean_violations(log.repartition(3)).count() == n


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(alphabet=string.ascii_letters + string.digits + " -\tßÖ０", max_size=12),
                      min_size=1, max_size=20))
def test_plate_normalisation_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(normalize_plate("t").alias("p"))
    twice = once.select(normalize_plate("p").alias("q"))
    a = [r.p for r in once.collect()]
    b = [r.q for r in twice.collect()]
    assert a == b
    assert all(ch in string.ascii_uppercase + string.digits for p in a for ch in p)


statuses = st.sampled_from(["accepted", "rejected", "Accepted", " rejected", "pending", None])
plates = st.one_of(st.none(), st.sampled_from(["", "AB12", "XY 9"]))
verdict_rows = st.lists(
    st.tuples(st.integers(1, 60), st.integers(1, 6), statuses, plates, st.sampled_from(["r1", "r2"])),
    max_size=30, unique_by=lambda r: r[0],
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=verdict_rows)
def test_review_state_partitions_items_and_ignores_order(spark, rows):
    import datetime as dt

    from roadlens.operators import review as Rv

    when = dt.datetime(2025, 6, 1)
    evidence = spark.createDataFrame(
        [(i, "c", i, when, [0, 0, 1, 1], 0.5, "car", "", None, None, None, None) for i in range(1, 6)],
        schemas.EVIDENCE,
    )
    log = spark.createDataFrame(
        [(seq, item, status, "", plate, who, when) for seq, item, status, plate, who in rows],
        schemas.REVIEW_LOG,
    )
    state = Rv.apply_reviews(evidence, log)
    counts = {r.status: r.items for r in Rv.review_status_counts(state).collect()}
    assert sum(counts.values()) == 5
    assert counts["pending"] == Rv.pending_evidence(evidence, log).count()
    shuffled = Rv.apply_reviews(evidence, log.repartition(3).orderBy(F.rand(7)))
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, shuffled.collect()))

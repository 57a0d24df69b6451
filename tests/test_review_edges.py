"""Review state, queue and counts on made-up verdict logs."""

import datetime as dt

import pytest

from roadlens import schemas
from roadlens.operators import review as Rv
from roadlens.sources import tables
from roadlens.streaming import pipelines as S
from tests.helpers import split_table

T = dt.datetime(2025, 5, 1)


def evidence(spark):
    def row(i, ts, plate):
        return (i, f"cam_{i}", i, ts, [0, 0, 1, 1], 0.5, "car", f"ev/c\\crop_{i}.jpg", None, None,
                None, plate)

    return spark.createDataFrame(
        [row(1, T, "OLD1"), row(2, T, None), row(3, T + dt.timedelta(seconds=1), "P3"),
         row(4, T - dt.timedelta(days=1), None)],
        schemas.EVIDENCE,
    )


def reviews(spark):
    late = dt.datetime(2026, 1, 1)
    early = dt.datetime(2025, 6, 1)
    return spark.createDataFrame(
        [
            (1, 1, "accepted", "looks fine", "AB1", "r1", early),
            (3, 1, "rejected", "blurred", None, "r2", early),  # latest by seq, no plate edit
            (2, 1, "accepted", "logged late", "", "r3", late),  # clears the plate
            (2, 1, "accepted", "logged late", "", "r3", late),  # exact replay
            (4, 2, "Accepted", "", None, "r1", early),  # not a verdict
            (5, 2, "pending", "", None, "r1", early),
            (6, 2, None, "", None, "r1", early),
            (7, 99, "accepted", "", "ZZ", "r1", early),  # unknown evidence
            (8, 3, "accepted", None, None, "r4", early),
        ],
        schemas.REVIEW_LOG,
    )


def test_state_follows_review_seq_and_plate_edits(spark):
    state = {r.id: r for r in Rv.apply_reviews(evidence(spark), reviews(spark)).collect()}
    assert set(state) == {1, 2, 3, 4}
    one = state[1]
    assert (one.status, one.notes, one.reviewer, one.review_seq, one.plate_text) == (
        "rejected", "blurred", "r2", 3, "")
    assert (state[2].status, state[2].notes, state[2].plate_text) == ("pending", None, None)
    assert (state[3].status, state[3].plate_text) == ("accepted", "P3")


def test_pending_queue_and_counts(spark):
    pending = Rv.pending_evidence(evidence(spark), reviews(spark))
    assert sorted(r.id for r in pending.collect()) == [2, 4]
    queue = Rv.review_queue(pending, 25).collect()
    assert [(r.position, r.id) for r in queue] == [(0, 4), (1, 2)]
    item = Rv.queue_item(Rv.review_queue(pending, 25), 1).collect()
    assert [(r.id, r.crop_name, r.plate_text) for r in item] == [(2, "crop_2.jpg", "")]
    assert Rv.queue_item(Rv.review_queue(pending, 25), 2).count() == 0
    assert Rv.queue_item(Rv.review_queue(pending, 25), -1).count() == 0
    assert Rv.review_queue(pending, 1).count() == 1
    counts = {r.status: r.items for r in Rv.review_status_counts(
        Rv.apply_reviews(evidence(spark), reviews(spark))).collect()}
    assert counts == {"pending": 2, "accepted": 1, "rejected": 1}


def test_backlog_age_counts_full_days(spark):
    ages = lambda **at: sorted(map(tuple, Rv.review_backlog_age(evidence(spark), reviews(spark), **at).collect()))
    assert ages() == [(0, 1), (1, 1)]  # ids 2 and 4, seen from id 3's capture
    assert ages(as_of=T + dt.timedelta(days=1, microseconds=-1)) == [(0, 1), (1, 1)]
    assert ages(as_of=T + dt.timedelta(days=1)) == [(1, 1), (2, 1)]
    assert ages(as_of=T - dt.timedelta(seconds=1)) == [(0, 1)]


def test_activity_and_preview_rows(spark):
    rows = sorted(map(tuple, Rv.reviewer_activity(evidence(spark), reviews(spark)).collect()))
    # reviewer, verdicts, accepted, rejected, items, standing
    assert rows == [("r1", 1, 1, 0, 1, 0), ("r2", 1, 0, 1, 1, 1), ("r3", 1, 1, 0, 1, 0), ("r4", 1, 1, 0, 1, 1)]
    queue = Rv.review_queue(Rv.pending_evidence(evidence(spark), reviews(spark)))
    assert [tuple(r) for r in Rv.queue_preview(queue, 1).collect()] == [(0, 4, "cam_4", T - dt.timedelta(days=1), "")]


@pytest.mark.parametrize("limit", [0, 501, -3, 2.5, True])
def test_queue_limit_is_checked(spark, limit):
    with pytest.raises(ValueError):
        Rv.review_queue(evidence(spark), limit)


def test_queue_accepts_limit_bounds(spark):
    assert Rv.review_queue(evidence(spark), 500).count() == 4


def test_stream_state_equals_batch(spark, sf001, scratch):
    src = f"{scratch}/src"
    split_table(sf001, "review_log", src, 5, order_by="reviewed_at", last=3)
    store = tables.evidence_store(spark, sf001)
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"

    def run():
        stream = tables.stream_table(spark, src, "review_log", schemas.REVIEW_LOG, 1)
        S.apply_reviews_stream(stream, store, state, ckpt).awaitTermination()

    run()
    split_table(sf001, "review_log", src, 5, order_by="reviewed_at", first=3)
    run()
    streamed = sorted(map(tuple, S.read_review_state(spark, state).collect()), key=str)
    batch = sorted(map(tuple, Rv.apply_reviews(store, tables.review_log(spark, sf001)).collect()), key=str)
    assert streamed == batch


def test_recorded_verdicts_feed_the_state(spark, scratch):
    from roadlens.sources.review_log import append_verdicts, read_review_log

    log = f"{scratch}/review_log"
    first = spark.createDataFrame([(1, "accepted", "ok", "AB12", "r1"), (2, "rejected", "", None, "r2")],
                                  "evidence_id bigint, status string, notes string, plate_text string, reviewer string")
    append_verdicts(first, log, dt.datetime(2026, 1, 1))
    second = spark.createDataFrame([(1, "rejected", "second look", None, "r3")],
                                   "evidence_id bigint, status string, notes string, plate_text string, reviewer string")
    append_verdicts(second, log, dt.datetime(2026, 1, 2))
    rows = read_review_log(spark, log).collect()
    assert len({r.review_seq for r in rows}) == 3
    state = {r.id: r for r in Rv.apply_reviews(evidence(spark), read_review_log(spark, log)).collect()}
    assert (state[1].status, state[1].notes, state[1].plate_text) == ("rejected", "second look", "AB12")
    assert state[2].status == "rejected"
    with pytest.raises(ValueError):
        append_verdicts(spark.createDataFrame(
            [(3, "approve", "", None, "r1")],
            "evidence_id bigint, status string, notes string, plate_text string, reviewer string"), log)
    assert read_review_log(spark, log).count() == 3


def test_command_line_lists_and_runs(capsys, spark, sf001, scratch):
    from roadlens.__main__ import main

    assert main(["list"]) == 0
    assert "violation_reports" in capsys.readouterr().out
    assert main(["run", "review_status_counts", sf001, "--out", f"{scratch}/counts"]) == 0
    assert spark.read.parquet(f"{scratch}/counts").count() == 3


def test_daily_state_equals_batch(spark, sf001, scratch):
    src = f"{scratch}/src"
    split_table(sf001, "review_log", src, 3, order_by="reviewed_at")
    store = tables.evidence_store(spark, sf001)
    stream = tables.stream_table(spark, src, "review_log", schemas.REVIEW_LOG, 1)
    S.apply_reviews_stream(stream, store, f"{scratch}/state", f"{scratch}/ckpt", grain="day").awaitTermination()
    streamed = sorted(map(tuple, S.read_review_state(spark, f"{scratch}/state").collect()), key=str)
    batch = sorted(map(tuple, Rv.apply_reviews(store, tables.review_log(spark, sf001)).collect()), key=str)
    assert streamed == batch

"""The streaming pipelines.

State lives in Spark's state store (exact-row deduplication, per-item
aggregates); outputs are rewritten per micro-batch from that state, so
late rows (times years apart, verdicts logged late) are never dropped: there
is no watermark. The deduplication state holds one entry per distinct row,
so for very large streams run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) to keep it off the heap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from roadlens import schemas
from roadlens.functions import default_capture_time, ntz_literal
from roadlens.operators import media as M
from roadlens.operators import review as Rv
from roadlens.operators import violations as V
from roadlens.operators.silences import active_spans, silences
from roadlens.plans.ingest import ingest_files
from roadlens.plans.reports import ReportFolders
from roadlens.sources.blobs import check_written, write_blobs
from roadlens.sources.evidence_table import in_periods
from roadlens.sources.reports import path_exists, write_report
from roadlens.sources.versioned import latest_paths, publish, read_latest, write_partitions


def _start(df: DataFrame, batch_fn, checkpoint: str, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def violation_reports_stream(log: DataFrame, out_root: str, checkpoint: str,
                             threshold: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Keep the three violation reports current as log rows arrive.

    Clean rows are deduplicated across all batches in the state store, then
    counted into the (hour, cell, place, type) pre-aggregate, whose complete
    current value is small; every batch rewrites the three reports from it."""
    folders = ReportFolders(out_root)
    cube = V.violation_cube(V.clean_violations(log))

    def write(batch: DataFrame, batch_id: int) -> None:
        current = batch.checkpoint(eager=True)
        write_report(V.hourly_counts(current, "n"), folders.hourly, ["hour"])
        write_report(
            V.hotspots(V.cell_counts(current, "n"), threshold).select(
                "lat_bin", "lon_bin", "violation_count", "area"
            ),
            folders.hotspots,
            [F.desc("violation_count"), "lat_bin", "lon_bin"],
        )
        write_report(V.type_counts(current, "n"), folders.types,
                     [F.desc("count"), F.asc_nulls_first("violation_type")])

    return _start(cube, write, checkpoint, "complete", available_now)


def ingest_evidence_stream(files: DataFrame, table: str, quarantine: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Ingest sidecar files (file_path, modified_at, content) as they arrive.

    Each batch goes through the batch ingest, which skips detections already
    in the table; so a file's copy in a later batch, or a replayed batch,
    appends nothing."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_files(batch, table, quarantine)

    return _start(files, ingest, checkpoint, "append", available_now)


STATE_MONTH = "capture_month"
STATE_STORED = StructType(schemas.REVIEW_STATE.fields + [StructField(STATE_MONTH, DateType(), True)])


def _period(ts, grain: str):
    """The partition a capture time falls in: its day or its month."""
    if grain == "day":
        return F.to_date(ts)
    if grain == "month":
        return F.trunc(ts, "month")
    raise ValueError(f"grain must be 'day' or 'month', got {grain!r}")


def _with_month(df: DataFrame, grain: str = "month") -> DataFrame:
    return df.withColumn(STATE_MONTH, _period(F.col("timestamp"), grain))


def apply_reviews_stream(reviews: DataFrame, evidence: DataFrame, state_path: str,
                         checkpoint: str, available_now: bool = True,
                         grain: str = "month") -> StreamingQuery:
    """Keep the review state table current as verdicts arrive.

    The latest verdict and latest plate edit per evidence id are a streaming
    aggregate ordered by ``review_seq``, so a verdict that arrives late
    cannot override a later one that arrived first. The state table is
    partitioned by the evidence's capture month and starts with every item
    pending; each batch receives only the items whose aggregate changed and
    republishes just the months (or days, with ``grain="day"``) those items
    belong to. A state folder keeps the grain it was started with."""
    spark = evidence.sparkSession
    if not latest_paths(spark, state_path):
        no_verdicts = spark.createDataFrame([], schemas.REVIEW_LOG)
        publish(_with_month(Rv.apply_reviews(evidence, no_verdicts), grain), state_path, STATE_MONTH, 0)
    latest = Rv.latest_verdicts(reviews)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changed = _with_month(Rv.current_state(
            evidence.join(batch.select(F.col("evidence_id").alias("id")), "id", "left_semi"), batch
        ), grain).checkpoint(eager=True)
        # A batch's items fall in a bounded set of capture months.
        months = {f"{STATE_MONTH}={r[0]}" for r in changed.select(STATE_MONTH).distinct().collect()}
        if not months:
            return
        previous = read_latest(spark, state_path, STATE_STORED, below=version, parts=months)
        kept = previous.join(changed.select("id"), "id", "left_anti")
        publish(kept.unionByName(changed.select(*kept.columns)), state_path, STATE_MONTH, version)

    return _start(latest, write, checkpoint, "update", available_now)


def read_review_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The review state ``apply_reviews_stream`` maintains."""
    return read_latest(spark, state_path, STATE_STORED).drop(STATE_MONTH)


RECORD_KEY = ["camera_id", "timestamp", "frame_index"]
RECORD_MONTH = "month"
RECORDS_STORED = StructType(schemas.CAPTURED.fields + [StructField(RECORD_MONTH, DateType(), True)])


def _stable_run_time(spark: SparkSession, work_dir: str, run_time: dt.datetime | None) -> dt.datetime:
    """The run time the stream started with, kept in ``work_dir`` so that a
    restart names time-less detections exactly as before; the first start
    records ``run_time`` (now, in UTC, when not given)."""
    path = f"{work_dir}/run_time"
    if path_exists(spark, path):
        return spark.read.parquet(path).first()[0]
    if run_time is None:
        run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    spark.range(1).select(ntz_literal(run_time).alias("run_time")).write.parquet(path)
    return run_time


def capture_evidence_stream(detections: DataFrame, videos: DataFrame, work_dir: str,
                            out_base: str, checkpoint: str, root: str = "evidence",
                            run_time: dt.datetime | None = None,
                            available_now: bool = True, grain: str = "month") -> StreamingQuery:
    """Capture detections as they arrive.

    Distinct detections are logged per batch, partitioned by capture month
    (a replayed batch rewrites only its own files). The boxes of one frame
    are ranked over every box of that frame seen so far, so a batch
    recomputes the records of just the frames it touches (a semi join on the
    frame key, whose month lets dynamic partition pruning skip the rest of
    the log), writes their sidecars, and publishes new versions of only the
    capture months (or days, with ``grain="day"``) it touched: each one's
    previous records minus those frames, plus their new records. Untouched
    periods are not rewritten. A work folder keeps the grain it was started
    with."""
    run_time = _stable_run_time(detections.sparkSession, work_dir, run_time)
    log_path = f"{work_dir}/detections"
    versions_path = f"{work_dir}/records"
    fixed_ts = default_capture_time("timestamp", run_time)

    def capture(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.withColumn("__ts", fixed_ts).withColumn(RECORD_MONTH, _period(F.col("__ts"), grain))
        write_partitions(keyed.drop("__ts").withColumn("batch", F.lit(batch_id)), log_path, RECORD_MONTH, "batch")
        log = spark.read.parquet(log_path).withColumn("__ts", fixed_ts)
        # Read from the log, since every use of the batch itself repeats its deduplication.
        touched = log.where(F.col("batch") == batch_id).select(
            RECORD_MONTH, "camera_id", F.col("__ts").alias("timestamp"), "frame_index"
        ).distinct().checkpoint(eager=True)
        logged = log.where(
            (F.col("batch") <= batch_id) & in_periods(RECORD_MONTH, touched.select(RECORD_MONTH).distinct())
        )
        frames_rows = logged.join(
            touched.withColumnRenamed("timestamp", "__ts"),
            [RECORD_MONTH, "camera_id", "__ts", "frame_index"], "left_semi",
        ).select(*schemas.DETECTION_COLUMNS)
        fresh = M.capture_records(frames_rows, videos, root, run_time).withColumn(
            RECORD_MONTH, _period(F.col("timestamp"), grain)
        ).checkpoint(eager=True)
        # Months touched by one batch are few, so their names fit on the driver.
        months = {f"{RECORD_MONTH}={r[0]}" for r in touched.select(RECORD_MONTH).distinct().collect()}
        previous = read_latest(spark, versions_path, RECORDS_STORED, below=batch_id, parts=months)
        kept = previous.join(touched.drop(RECORD_MONTH), RECORD_KEY, "left_anti")
        publish(kept.unionByName(fresh.select(*kept.columns)), versions_path, RECORD_MONTH, batch_id)
        check_written(write_blobs(M.sidecar_payloads(fresh), out_base))

    return _start(detections.dropDuplicates(), capture, checkpoint, "append", available_now)


def latest_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current record set ``capture_evidence_stream`` maintains: the
    newest published version of every capture month."""
    return read_latest(spark, f"{work_dir}/records", RECORDS_STORED).drop(RECORD_MONTH)


SPANS_STORED = StructType([*schemas.ACTIVE_SPANS.fields, StructField("part", IntegerType(), True)])


def camera_silence_stream(sightings: DataFrame, state_path: str, checkpoint: str,
                          max_silence: dt.timedelta = dt.timedelta(days=2),
                          available_now: bool = True) -> StreamingQuery:
    """Keep track of when each camera sent records, as they arrive in any order.

    The state is a small table of spans without a silence. Each batch is summed up to
    such spans and merged with those of the batch before into a new version, so a late
    record may split or remove a silence, and a replayed batch changes nothing.
    ``read_silences`` reports the silences at any time, those that last included."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        before = read_latest(batch.sparkSession, state_path, SPANS_STORED, below=batch_id).drop("part")
        new = batch.where("seen_at is not null").select("camera_id", F.col("seen_at").alias("first_seen"), F.col("seen_at").alias("last_seen"))
        publish(active_spans(before.unionByName(new), max_silence).withColumn("part", F.lit(0)), state_path, "part", batch_id)

    return _start(sightings.select("camera_id", "seen_at"), merge, checkpoint, "append", available_now)


def read_silences(spark: SparkSession, state_path: str, max_silence: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """The silences known so far: camera_id, silent_from, and resumed_at or null."""
    return silences(read_latest(spark, state_path, SPANS_STORED).drop("part"), max_silence)

"""Reference SQL (DuckDB dialect) for the media jobs.

Times are compared to the microsecond: the forward frame time adds
round(frame / fps * 1e6) microseconds to the recording start."""

SAMPLED_FRAMES = """
WITH steps AS (
  SELECT *, greatest(1, total_frames // 50) AS step FROM videos WHERE total_frames >= 1
), frames AS (
  SELECT video_path, camera_id, fps, started_at,
    step, unnest(range(0, total_frames, step)) AS frame_index
  FROM steps
)
SELECT video_path, camera_id, (frame_index // step)::BIGINT AS record_no, frame_index::BIGINT AS frame_index,
  CASE WHEN fps > 0 THEN frame_index / fps END AS offset_seconds,
  CASE WHEN fps > 0 THEN started_at
       + to_microseconds(round(frame_index / fps * 1000000)::BIGINT) END AS frame_time,
  fps, started_at
FROM frames
"""

SAMPLE_FRAMES_SQL = f"""
SELECT video_path, camera_id, record_no, frame_index, offset_seconds, frame_time
FROM ({SAMPLED_FRAMES}) s
"""

FRAME_TIME_SQL = f"""
SELECT video_path, frame_index, frame_time AS forward_time,
  CASE WHEN floor(fps) <> 0 THEN started_at
       - to_seconds((floor(frame_index / floor(fps)))::BIGINT) END AS rewind_time
FROM ({SAMPLED_FRAMES}) s
"""

VIDEO_EVIDENCE_RECORDS_SQL = f"""
SELECT s.record_no, s.camera_id, s.frame_index AS frame_id,
  strftime(s.frame_time, '%Y-%m-%d %H:%M:%S') AS timestamp,
  d.detection_confidence, '[' || array_to_string(d.bbox, ', ') || ']' AS bbox,
  'images/' || s.camera_id || '_frame_' || s.frame_index::VARCHAR || '.jpg' AS image_path
FROM ({SAMPLED_FRAMES}) s JOIN detections d USING (video_path, frame_index)
"""

CLIP_REQUESTS_SQL = """
WITH spans AS (
  SELECT camera_id, video_path, started_at,
    started_at + to_microseconds(round(total_frames / fps * 1000000)::BIGINT) AS ended_at
  FROM videos WHERE started_at IS NOT NULL AND fps > 0
), matched AS (
  SELECT d.*, (SELECT arg_max(s.video_path, (s.started_at, s.video_path)) FROM spans s
               WHERE s.camera_id = d.camera_id AND s.started_at <= d.timestamp
                 AND d.timestamp < s.ended_at) AS source_video
  FROM detections d
)
SELECT m.camera_id, m.frame_index, m.timestamp, m.bbox,
  CASE WHEN m.timestamp IS NOT NULL THEN m.source_video END AS source_video,
  CASE WHEN m.timestamp IS NOT NULL AND m.source_video IS NOT NULL
       THEN (epoch_us(m.timestamp) - epoch_us(v.started_at)) / 1e6 END AS offset_seconds,
  2 AS clip_seconds,
  CASE WHEN m.timestamp IS NULL THEN 'no_capture_time'
       WHEN m.source_video IS NULL THEN 'no_covering_video' END AS clip_error
FROM matched m LEFT JOIN videos v ON v.video_path = m.source_video
"""

# Capture with the run time the job uses: the latest detection time.
CAPTURE_EVIDENCE_SQL = """
WITH dets AS (SELECT DISTINCT * FROM detections),
spans AS (
  SELECT camera_id, video_path, started_at,
    started_at + to_microseconds(round(total_frames / fps * 1000000)::BIGINT) AS ended_at
  FROM videos WHERE started_at IS NOT NULL AND fps > 0
),
timed AS (
  SELECT d.*, coalesce(d.timestamp, (SELECT max(timestamp) FROM detections)) AS ts,
    (SELECT arg_max(s.video_path, (s.started_at, s.video_path)) FROM spans s
     WHERE s.camera_id = d.camera_id AND s.started_at <= d.timestamp
       AND d.timestamp < s.ended_at) AS source_video
  FROM dets d
),
named AS (
  SELECT *,
    'evidence/' || camera_id || '/' || replace(
      strftime(ts, '%Y-%m-%dT%H:%M:%S')
      || CASE WHEN strftime(ts, '%f') = '000000' THEN '' ELSE '.' || strftime(ts, '%f') END,
      ':', '-') AS evidence_dir,
    row_number() OVER (PARTITION BY camera_id, ts, frame_index
                       ORDER BY bbox ASC NULLS FIRST, detection_confidence ASC NULLS FIRST,
                                class ASC NULLS FIRST, video_path ASC NULLS FIRST,
                                timestamp ASC NULLS FIRST) AS r
  FROM timed
)
SELECT camera_id, frame_index, ts AS timestamp, bbox, detection_confidence, class, evidence_dir,
  evidence_dir || '/crop_' || frame_index::VARCHAR
    || CASE WHEN r = 1 THEN '' ELSE '_' || r::VARCHAR END || '.jpg' AS crop_path,
  CASE WHEN timestamp IS NOT NULL AND source_video IS NOT NULL THEN
    evidence_dir || '/clip_' || frame_index::VARCHAR
    || CASE WHEN r = 1 THEN '' ELSE '_' || r::VARCHAR END || '.mp4' END AS clip_path,
  CASE WHEN timestamp IS NULL THEN 'no_capture_time'
       WHEN source_video IS NULL THEN 'no_covering_video' END AS clip_error
FROM named
"""

# The evidence table after appending captured records, without the (open)
# ids of new rows: one record per new natural key, most confident first,
# then smallest crop path.
APPENDED_CAPTURE_ROWS_SQL = f"""
WITH cap AS ({CAPTURE_EVIDENCE_SQL}),
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY camera_id, timestamp, frame_index, bbox
                                 ORDER BY detection_confidence DESC, crop_path) AS rn
    FROM cap) WHERE rn = 1
),
fresh AS (
  SELECT p.* FROM picked p WHERE NOT EXISTS (
    SELECT 1 FROM evidence_store e WHERE e.camera_id = p.camera_id AND e.timestamp = p.timestamp
      AND e.frame_index = p.frame_index AND e.bbox = p.bbox)
)
SELECT camera_id, frame_index, timestamp, bbox, detection_confidence, class, crop_path,
       evidence_dir, clip_path, clip_error, plate_text FROM evidence_store
UNION ALL
SELECT camera_id, frame_index, timestamp, bbox, detection_confidence, class, crop_path,
       evidence_dir, clip_path, clip_error, NULL::VARCHAR FROM fresh
"""

"""Reference SQL (DuckDB dialect) for the evidence jobs, over views named
after the input tables. Tests compare these with the Spark jobs."""

VALIDATE_EVIDENCE_SQL = r"""
WITH considered AS (
  SELECT file_path, content FROM sidecar_files
  WHERE regexp_extract(file_path, '[^/]*$') LIKE '%.json'
    AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '_')
    AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '.')
    AND length(content) > 0
), shaped AS (
  SELECT file_path, content,
    coalesce(json_valid(content), false) AND starts_with(trim(content), '{')
      AND ends_with(trim(content), '}') AS is_obj
  FROM considered
), typed AS (
  SELECT file_path, content, is_obj,
    CASE WHEN is_obj THEN json_type(content, '$.camera_id') END AS cam_t,
    CASE WHEN is_obj THEN json_type(content, '$.frame_index') END AS fi_t,
    CASE WHEN is_obj THEN json_extract_string(content, '$.frame_index') END AS fi_s,
    CASE WHEN is_obj THEN json_type(content, '$.timestamp') END AS ts_t,
    CASE WHEN is_obj THEN json_extract_string(content, '$.timestamp') END AS ts_s,
    CASE WHEN is_obj THEN json_type(content, '$.bbox') END AS bbox_t,
    CASE WHEN is_obj AND json_type(content, '$.bbox') = 'ARRAY'
         THEN list_bool_and(list_transform(
                json_extract(content, '$.bbox[*]'), lambda x: json_type(x) IN ('UBIGINT', 'BIGINT')))
    END AS bbox_ints,
    CASE WHEN is_obj THEN json_type(content, '$.detection_confidence') END AS conf_t,
    CASE WHEN is_obj THEN json_type(content, '$.class') END AS class_t,
    CASE WHEN is_obj THEN len(list_filter(json_keys(content), lambda k: k NOT IN (
      'camera_id', 'frame_index', 'timestamp', 'bbox', 'detection_confidence', 'class',
      'crop_path', 'evidence_dir', 'clip_path', 'clip_error', 'plate_text'))) END AS n_unknown
  FROM shaped
), judged AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'bad_json'
         WHEN ts_t = 'VARCHAR' AND length(ts_s) > 0 AND NOT (
              regexp_full_match(ts_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              AND try_cast(ts_s AS TIMESTAMP) IS NOT NULL) THEN 'bad_timestamp'
         WHEN NOT (
              coalesce(cam_t = 'VARCHAR', false)
              AND coalesce(fi_t IN ('UBIGINT', 'BIGINT')
                   OR (fi_t = 'VARCHAR' AND regexp_full_match(fi_s, '\s*[+-]?\d+\s*')), false)
              AND coalesce(ts_t = 'VARCHAR' AND length(ts_s) > 0, false)
              AND coalesce(bbox_t = 'ARRAY' AND coalesce(bbox_ints, true), false)
              AND coalesce(conf_t IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)
              AND coalesce(class_t = 'VARCHAR', false)) THEN 'missing_field'
         WHEN n_unknown > 0 THEN 'unknown_key'
    END AS error
  FROM typed
)
SELECT file_path, error,
  CASE WHEN error IS NULL THEN json_extract_string(content, '$.camera_id') END AS camera_id,
  CASE WHEN error IS NULL THEN trim(fi_s)::BIGINT END AS frame_index,
  CASE WHEN error IS NULL THEN ts_s::TIMESTAMP END AS timestamp,
  CASE WHEN error IS NULL THEN json_extract(content, '$.bbox')::INTEGER[] END AS bbox,
  CASE WHEN error IS NULL THEN json_extract(content, '$.detection_confidence')::DOUBLE END
    AS detection_confidence,
  CASE WHEN error IS NULL THEN json_extract_string(content, '$.class') END AS class,
  CASE WHEN error IS NULL THEN json_extract_string(content, '$.crop_path') END AS crop_path,
  CASE WHEN error IS NULL THEN json_extract_string(content, '$.evidence_dir') END AS evidence_dir,
  CASE WHEN error IS NULL THEN json_extract_string(content, '$.clip_path') END AS clip_path,
  CASE WHEN error IS NULL THEN json_extract_string(content, '$.clip_error') END AS clip_error,
  CASE WHEN error IS NULL THEN json_extract_string(content, '$.plate_text') END AS plate_text
FROM judged
"""

INGEST_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE error IS NULL)::BIGINT AS processed,
       count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS errors
FROM ({VALIDATE_EVIDENCE_SQL}) v
"""

INGEST_ERRORS_BY_REASON_SQL = f"""
SELECT error AS reason, count(*)::BIGINT AS files
FROM ({VALIDATE_EVIDENCE_SQL}) v WHERE error IS NOT NULL GROUP BY error
"""

# The evidence table after an ingest, without the (open) ids of new rows.
INGESTED_ROWS_SQL = f"""
WITH valid AS (
  SELECT v.*, s.modified_at FROM ({VALIDATE_EVIDENCE_SQL}) v
  JOIN sidecar_files s USING (file_path) WHERE v.error IS NULL
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY camera_id, timestamp, frame_index, bbox
                                 ORDER BY modified_at, file_path) AS rn
    FROM valid) WHERE rn = 1
), fresh AS (
  SELECT f.* FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM evidence_store e
                    WHERE e.camera_id = f.camera_id AND e.timestamp = f.timestamp
                      AND e.frame_index = f.frame_index AND e.bbox = f.bbox)
)
SELECT camera_id, frame_index, timestamp, bbox, detection_confidence, class, crop_path,
       evidence_dir, clip_path, clip_error, plate_text FROM evidence_store
UNION ALL
SELECT camera_id, frame_index, timestamp, bbox, detection_confidence, class, crop_path,
       evidence_dir, clip_path, clip_error, plate_text FROM fresh
"""

READ_EVIDENCE_CSV_SQL = r"""
SELECT id AS record_no, camera_id, frame_id AS frame_index,
  CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')::TIMESTAMP END AS timestamp,
  violation_type, detection_confidence,
  CASE WHEN regexp_full_match(bbox, '\[\s*(-?\d+(\s*,\s*-?\d+)*)?\s*\]')
       THEN try_cast(bbox AS INTEGER[]) END AS bbox,
  image_path
FROM frame_records
"""

EXPORT_EVIDENCE_CSV_SQL = """
SELECT id, camera_id, frame_index, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp,
  '[' || array_to_string(bbox, ', ') || ']' AS bbox, detection_confidence, class, crop_path
FROM evidence_store
"""

WRITE_SIDECARS_SQL = "SELECT * FROM evidence_store"

MEDIA_AVAILABILITY_SQL = r"""
WITH listed AS (
  SELECT DISTINCT regexp_replace(regexp_replace(replace(path, '\', '/'), '^file:', ''),
                                 '^/srv/enforcement/', '') AS k
  FROM media_files
), ev AS (
  SELECT id, crop_path, clip_path,
    CASE WHEN length(crop_path) > 0 THEN regexp_replace(regexp_replace(
      replace(crop_path, '\', '/'), '^file:', ''), '^/srv/enforcement/', '') END AS crop_k,
    CASE WHEN length(clip_path) > 0 THEN regexp_replace(regexp_replace(
      replace(clip_path, '\', '/'), '^file:', ''), '^/srv/enforcement/', '') END AS clip_k
  FROM evidence_store
)
SELECT id, crop_path, clip_path,
  coalesce(crop_k IN (SELECT k FROM listed), false) AS has_crop,
  coalesce(clip_k IN (SELECT k FROM listed), false) AS has_clip
FROM ev
"""

DUPLICATE_EVIDENCE_SQL = """
SELECT camera_id, timestamp, frame_index, bbox, count(*)::BIGINT AS copies,
  list_sort(list(id)) AS ids, min(id) AS keep_id
FROM evidence_store GROUP BY camera_id, timestamp, frame_index, bbox HAVING count(*) > 1
"""

FILTER_CAMERAS_SQL = "SELECT * FROM frame_records"

EVIDENCE_COUNT_SQL = "SELECT count(*)::BIGINT AS evidence_count FROM frame_records"

EVIDENCE_PER_CAMERA_SQL = """
SELECT camera_id, count(*)::BIGINT AS records FROM frame_records GROUP BY camera_id
"""

CAMERA_LIST_SQL = "SELECT DISTINCT camera_id FROM frame_records"

EVIDENCE_CARDS_SQL = r"""
SELECT camera_id, frame_id,
  coalesce(violation_type, '') || ' @ ' || coalesce(camera_id, '') AS caption,
  timestamp AS time_text,
  printf('%.2f', detection_confidence) AS confidence_text,
  bbox AS box_text,
  regexp_extract(image_path, '[^/\\]*$') AS image_name
FROM frame_records
"""

EVIDENCE_BY_CAMERA_HOUR_SQL = """
SELECT camera_id, timestamp::DATE AS capture_date, hour(timestamp)::INT AS hour,
  count(*)::BIGINT AS records
FROM evidence_store GROUP BY ALL
"""

ORPHAN_MEDIA_SQL = rf"""
WITH named AS (
  SELECT unnest([crop_path, clip_path]) AS p FROM evidence_store
  UNION ALL SELECT unnest([crop_path, clip_path]) FROM ({VALIDATE_EVIDENCE_SQL}) v WHERE error IS NULL
), keys AS (
  SELECT regexp_replace(regexp_replace(replace(p, '\', '/'), '^file:', ''), '^/srv/enforcement/', '') AS k
  FROM named WHERE length(p) > 0
)
SELECT path, size, modified_at FROM media_files
WHERE path = '' OR regexp_replace(regexp_replace(replace(path, '\', '/'), '^file:', ''),
                                  '^/srv/enforcement/', '') NOT IN (SELECT k FROM keys)
"""

EVIDENCE_CATALOGUE_SQL = f"""
SELECT camera_id, date_trunc('second', timestamp) AS captured_at, frame_index, bbox,
  count(*) FILTER (source = 1), count(*) FILTER (source = 2), count(*) FILTER (source = 3),
  coalesce(list_sort(list(DISTINCT class) FILTER (class IS NOT NULL)), []) AS classes,
  coalesce(list_sort(list(DISTINCT violation_type) FILTER (violation_type IS NOT NULL)), []) AS violation_types
FROM (
  SELECT camera_id, timestamp, frame_index, bbox, 1 AS source, NULL::VARCHAR AS class, violation_type FROM ({READ_EVIDENCE_CSV_SQL})
  UNION ALL SELECT camera_id, timestamp, frame_index, bbox, 2, class, NULL FROM ({VALIDATE_EVIDENCE_SQL}) WHERE error IS NULL
  UNION ALL SELECT camera_id, timestamp, frame_index, bbox, 3, class, NULL FROM evidence_store
) GROUP BY 1, 2, 3, 4
"""

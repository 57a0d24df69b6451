"""Reference SQL (DuckDB dialect) for the review jobs."""

from roadlens.jobs.plates_sql import BEST_PLATE_SQL, normalized_plate_sql

LATEST_VERDICTS = """
WITH verdicts AS (
  SELECT DISTINCT * FROM review_log WHERE status IN ('accepted', 'rejected')
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY evidence_id
                                              ORDER BY review_seq DESC) AS rn FROM verdicts)
  WHERE rn = 1
), plates AS (
  SELECT evidence_id, plate_text AS edited FROM (
    SELECT *, row_number() OVER (PARTITION BY evidence_id ORDER BY review_seq DESC) AS rn
    FROM verdicts WHERE plate_text IS NOT NULL) WHERE rn = 1
)
"""

APPLY_REVIEWS_SQL = LATEST_VERDICTS + """
SELECT e.id, e.camera_id, e.timestamp, coalesce(l.status, 'pending') AS status,
  l.notes, l.reviewer, l.review_seq, l.reviewed_at,
  coalesce(p.edited, e.plate_text) AS plate_text
FROM evidence_store e
LEFT JOIN last l ON e.id = l.evidence_id
LEFT JOIN plates p ON e.id = p.evidence_id
"""

PENDING_EVIDENCE_SQL = """
SELECT * FROM evidence_store e WHERE NOT EXISTS (
  SELECT 1 FROM review_log r
  WHERE r.evidence_id = e.id AND r.status IN ('accepted', 'rejected'))
"""

REVIEW_QUEUE_FULL = f"""
SELECT (row_number() OVER (ORDER BY timestamp, id) - 1)::INT AS position, * FROM (
  SELECT * FROM ({PENDING_EVIDENCE_SQL}) p ORDER BY timestamp, id LIMIT 25)
"""

REVIEW_QUEUE_SQL = f"""
SELECT position, id, camera_id, timestamp, crop_path, plate_text FROM ({REVIEW_QUEUE_FULL}) q
"""

QUEUE_ITEM_SQL = rf"""
SELECT position, id, camera_id, timestamp, detection_confidence, bbox, clip_path,
  CASE WHEN length(crop_path) > 0 THEN regexp_extract(crop_path, '[^/\\]*$') ELSE '' END
    AS crop_name,
  coalesce(plate_text, '') AS plate_text
FROM ({REVIEW_QUEUE_FULL}) q WHERE position = 0
"""

QUEUE_PREVIEW_SQL = f"""
SELECT position, id, camera_id, timestamp, coalesce(plate_text, '') AS plate_text
FROM ({REVIEW_QUEUE_FULL}) q WHERE position < 10
"""

REVIEW_STATUS_COUNTS_SQL = f"""
SELECT s.status, coalesce(c.items, 0)::BIGINT AS items
FROM (VALUES ('pending'), ('accepted'), ('rejected')) s(status)
LEFT JOIN (SELECT status, count(*) AS items FROM ({APPLY_REVIEWS_SQL}) a GROUP BY status) c
  USING (status)
"""

ACCEPTED_EVIDENCE_EXPORT_SQL = f"""
SELECT a.id, a.camera_id, strftime(a.timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp,
  '[' || array_to_string(e.bbox, ', ') || ']' AS bbox, e.class,
  coalesce(a.plate_text, b.plate_text, '') AS plate_text, a.notes, a.reviewer
FROM ({APPLY_REVIEWS_SQL}) a
JOIN evidence_store e ON e.id = a.id
LEFT JOIN ({BEST_PLATE_SQL}) b ON b.evidence_id = a.id
WHERE a.status = 'accepted'
"""

REVIEW_BACKLOG_AGE_SQL = f"""
SELECT floor(epoch(n.latest - p.timestamp) / 86400)::BIGINT AS age_days, count(*)::BIGINT AS items
FROM ({PENDING_EVIDENCE_SQL}) p, (SELECT max(timestamp) AS latest FROM evidence_store) n
WHERE p.timestamp <= n.latest
GROUP BY age_days
"""

REVIEWER_ACTIVITY_SQL = """
WITH given AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_seq) AS copy FROM review_log
    WHERE status IN ('accepted', 'rejected')
      AND evidence_id IN (SELECT id FROM evidence_store)) WHERE copy = 1
), latest AS (
  SELECT evidence_id, max(review_seq) AS review_seq FROM given GROUP BY evidence_id
)
SELECT g.reviewer, count(*)::BIGINT AS verdicts,
  count(*) FILTER (WHERE g.status = 'accepted')::BIGINT AS accepted,
  count(*) FILTER (WHERE g.status = 'rejected')::BIGINT AS rejected,
  count(DISTINCT g.evidence_id)::BIGINT AS items,
  count(l.review_seq)::BIGINT AS standing
FROM given g LEFT JOIN latest l USING (evidence_id, review_seq)
GROUP BY g.reviewer
"""

REPEAT_PLATES_SQL = f"""
SELECT x.plate AS plate_text, count(*)::BIGINT AS items,
  count(DISTINCT e.camera_id)::BIGINT AS cameras,
  min(e.timestamp) AS first_seen, max(e.timestamp) AS last_seen
FROM (SELECT id, {normalized_plate_sql('plate_text')} AS plate
      FROM ({ACCEPTED_EVIDENCE_EXPORT_SQL}) a) x
JOIN evidence_store e ON e.id = x.id
WHERE length(x.plate) > 0
GROUP BY x.plate HAVING count(*) >= 2
"""

RECONCILE_EVIDENCE_SQL = """
WITH items AS (
  SELECT camera_id, timestamp, frame_index, bbox, min(id) AS item, list_sort(list(id)) AS ids,
    first(crop_path ORDER BY id) FILTER (WHERE crop_path <> '') AS crop_path,
    first(clip_path ORDER BY id) FILTER (WHERE clip_path <> '') AS clip_path,
    first(plate_text ORDER BY id) FILTER (WHERE plate_text IS NOT NULL) AS stored
  FROM evidence_store GROUP BY camera_id, timestamp, frame_index, bbox
), copies AS (SELECT item, unnest(ids) AS id FROM items
), given AS (
  SELECT c.item,
    first(r.status ORDER BY r.review_seq DESC) AS status,
    first(r.reviewer ORDER BY r.review_seq DESC) AS reviewer,
    max(r.review_seq) AS review_seq,
    first(r.plate_text ORDER BY r.review_seq DESC) FILTER (WHERE r.plate_text IS NOT NULL) AS edited
  FROM copies c JOIN review_log r ON r.evidence_id = c.id AND r.status IN ('accepted', 'rejected')
  GROUP BY c.item
)
SELECT i.item AS id, i.ids[2:] AS merged_ids, camera_id, timestamp, frame_index, bbox, crop_path, clip_path,
  coalesce(status, 'pending') AS status, reviewer, review_seq, coalesce(edited, stored) AS plate_text
FROM items i LEFT JOIN given g ON g.item = i.item
"""

PLATE_READ_ACCURACY_SQL = f"""
WITH truth AS (
  SELECT p.evidence_id, {normalized_plate_sql('p.edited')} AS plate
  FROM ({LATEST_VERDICTS} SELECT * FROM plates) p
)
SELECT floor(b.prob::VARCHAR::DECIMAL(38, 18) * 10)::INT AS band, count(*)::BIGINT AS compared,
  count(*) FILTER (WHERE b.plate_text = t.plate)::BIGINT AS exact,
  sum(levenshtein(b.plate_text, t.plate))::BIGINT AS char_errors, sum(length(t.plate))::BIGINT AS characters
FROM ({BEST_PLATE_SQL}) b JOIN truth t USING (evidence_id)
WHERE b.evidence_id IN (SELECT id FROM evidence_store)
GROUP BY band
"""

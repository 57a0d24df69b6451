"""Reference SQL (DuckDB dialect) for the plate-sighting jobs. It compares all pairs,
so it suits small tables."""

from roadlens.jobs.plates_sql import normalized_plate_sql
from roadlens.jobs.violations_sql import CLEAN_VIOLATIONS_SQL

SEEN = f"""
WITH seen AS (
  SELECT * FROM (SELECT DISTINCT *, {normalized_plate_sql('plate_text')} AS plate FROM plate_sightings) WHERE plate <> ''
), placed AS (
  SELECT * FROM seen WHERE seen_at IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
)"""


def _distance_km(a: str, b: str) -> str:
    return (f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) "
            f"+ cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))")


PLATE_JOURNEYS_SQL = SEEN + """
SELECT plate, from_camera, left_at, camera_id AS to_camera, seen_at AS arrived_at, (epoch_us(seen_at) - epoch_us(left_at)) / 1e6 AS travel_seconds
FROM (
  SELECT *, lag(camera_id) OVER w AS from_camera, lag(seen_at) OVER w AS left_at FROM seen WHERE seen_at IS NOT NULL
  WINDOW w AS (PARTITION BY plate ORDER BY seen_at, camera_id)
) WHERE from_camera <> camera_id
"""

PLATE_MATCHES_SQL = SEEN + """, plates AS (
  SELECT plate, count(*) AS n, min(seen_at) AS first_seen, max(seen_at) AS last_seen, list(DISTINCT camera_id) AS cameras FROM seen GROUP BY plate
)
SELECT a.plate, b.plate, a.n, b.n, least(a.first_seen, b.first_seen), greatest(a.last_seen, b.last_seen)
FROM plates a JOIN plates b ON a.plate < b.plate AND abs(length(a.plate) - length(b.plate)) <= 1 AND levenshtein(a.plate, b.plate) = 1
WHERE len(list_distinct(list_concat(a.cameras, b.cameras))) > 1
"""

CLONED_PLATES_SQL = SEEN + f"""
SELECT a.plate, count(*), min(least(a.seen_at, b.seen_at)), max(greatest(a.seen_at, b.seen_at))
FROM placed a JOIN placed b ON a.plate = b.plate AND a.sighting_id < b.sighting_id
WHERE {_distance_km('a', 'b')} > 1 + 250 * abs(epoch_us(a.seen_at) - epoch_us(b.seen_at)) / 3.6e9
GROUP BY a.plate
"""

VIOLATION_VEHICLES_SQL = SEEN + f""", clean AS (
  SELECT row_number() OVER () AS n, * FROM ({CLEAN_VIOLATIONS_SQL.strip().rstrip(';')})
), fits AS (
  SELECT n, arg_min(struct_pack(sighting_id, camera_id, plate), struct_pack(apart := abs(epoch_us(seen_at) - epoch_us(event_time)), id := sighting_id)) AS nearest,
         count(DISTINCT plate) AS candidates
  FROM clean v JOIN placed s ON s.seen_at BETWEEN v.event_time - INTERVAL 5 SECOND AND v.event_time + INTERVAL 5 SECOND
  WHERE {_distance_km('v', 's')} <= 0.05 GROUP BY n
)
SELECT violation_id, event_time, violation_type, fine_amount, nearest.sighting_id, nearest.camera_id, nearest.plate, coalesce(candidates, 0)
FROM clean LEFT JOIN fits USING (n)
"""

CAMERA_SILENCES_SQL = """
WITH seen AS (SELECT DISTINCT camera_id, seen_at FROM plate_sightings WHERE seen_at IS NOT NULL)
SELECT camera_id, seen_at AS silent_from, resumed_at FROM (
  SELECT *, lead(seen_at) OVER (PARTITION BY camera_id ORDER BY seen_at) AS resumed_at, max(seen_at) OVER () AS latest FROM seen
) WHERE coalesce(resumed_at, latest) - seen_at > INTERVAL 2 DAY
"""

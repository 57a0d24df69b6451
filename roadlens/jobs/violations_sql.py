"""Reference SQL (DuckDB dialect) for the violation jobs, over views named
after the input tables. Tests run these and compare them with the Spark jobs.

DuckDB differs from Spark in three places handled here: its weekday starts at
Sunday = 0, its ``round`` on a double judges the binary value (so the
coordinate goes through DECIMAL first), and its integer sums are HUGEINT.
"""

CLEAN_VIOLATIONS_SQL = r"""
WITH kept AS (
  SELECT DISTINCT * FROM violation_log
  WHERE latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT *,
  try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS event_time,
  hour(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'))::INT AS hour,
  (dayofweek(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')) + 1)::INT AS day_of_week,
  round(latitude::DECIMAL(18, 6), 2)::DOUBLE AS lat_bin,
  round(longitude::DECIMAL(18, 6), 2)::DOUBLE AS lon_bin
FROM kept
"""

PARSE_EVENT_TIME_SQL = r"""
SELECT violation_id, timestamp,
  CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')::TIMESTAMP END AS event_time
FROM violation_log
"""

DEDUPE_VIOLATIONS_SQL = "SELECT DISTINCT * FROM violation_log"

DROP_INCOMPLETE_SQL = """
SELECT * FROM violation_log
WHERE timestamp IS NOT NULL
  AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude)
"""

GRID_BINS_SQL = """
SELECT violation_id, latitude, longitude,
  CASE WHEN isnan(latitude) THEN latitude
       ELSE round(try_cast(latitude AS DECIMAL(18, 6)), 2)::DOUBLE END AS lat_bin,
  CASE WHEN isnan(longitude) THEN longitude
       ELSE round(try_cast(longitude AS DECIMAL(18, 6)), 2)::DOUBLE END AS lon_bin
FROM violation_log
"""

TIME_FEATURES_SQL = f"""
SELECT violation_id, event_time, hour(event_time)::INT AS hour,
  (dayofweek(event_time) + 1)::INT AS day_of_week
FROM ({PARSE_EVENT_TIME_SQL}) t
WHERE event_time IS NOT NULL
"""

HOURLY_COUNTS_SQL = f"""
SELECT hour, count(*)::BIGINT AS count FROM ({CLEAN_VIOLATIONS_SQL}) c GROUP BY hour
"""

CELL_COUNTS_SQL = f"""
WITH per_name AS (
  SELECT lat_bin, lon_bin, location_name, count(*) AS n
  FROM ({CLEAN_VIOLATIONS_SQL}) c GROUP BY ALL
)
SELECT lat_bin, lon_bin, sum(n)::BIGINT AS violation_count,
  first(location_name ORDER BY n DESC, location_name)
    FILTER (WHERE location_name IS NOT NULL) AS area
FROM per_name GROUP BY lat_bin, lon_bin
"""

HOTSPOTS_SQL = f"SELECT * FROM ({CELL_COUNTS_SQL}) t WHERE violation_count > 1000"

TYPE_COUNTS_SQL = f"""
SELECT violation_type, count(*)::BIGINT AS count
FROM ({CLEAN_VIOLATIONS_SQL}) c GROUP BY violation_type
"""

TYPE_SHARES_SQL = f"""
SELECT violation_type, count, count / sum(count) OVER () AS share FROM ({TYPE_COUNTS_SQL}) t
"""

TOTAL_VIOLATIONS_SQL = f"SELECT count(*)::BIGINT AS total_violations FROM ({CLEAN_VIOLATIONS_SQL}) c"

PEAK_HOUR_SQL = f"""
SELECT (SELECT hour FROM ({HOURLY_COUNTS_SQL}) h ORDER BY count DESC, hour LIMIT 1) AS peak_hour,
  coalesce((SELECT max(count) FROM ({HOURLY_COUNTS_SQL}) h), 0)::BIGINT AS peak_count
"""

HOTSPOT_ZONES_SQL = f"SELECT count(*)::BIGINT AS hotspot_zones FROM ({HOTSPOTS_SQL}) t"

VIOLATION_REPORTS_SQL = f"""
SELECT 'hourly' AS report, hour, NULL::DOUBLE AS lat_bin, NULL::DOUBLE AS lon_bin,
  NULL::VARCHAR AS area, NULL::VARCHAR AS violation_type, count
FROM ({HOURLY_COUNTS_SQL}) h
UNION ALL
SELECT 'hotspots', NULL::INT, lat_bin, lon_bin, area, NULL::VARCHAR, violation_count
FROM ({HOTSPOTS_SQL}) s
UNION ALL
SELECT 'types', NULL::INT, NULL::DOUBLE, NULL::DOUBLE, NULL::VARCHAR, violation_type, count
FROM ({TYPE_COUNTS_SQL}) t
"""

DASHBOARD_KPIS_SQL = f"""
SELECT ({TOTAL_VIOLATIONS_SQL}) AS total_violations,
  (SELECT peak_hour FROM ({PEAK_HOUR_SQL}) p) AS peak_hour,
  ({HOTSPOT_ZONES_SQL}) AS hotspot_zones
"""

MAP_POINTS_SQL = HOTSPOTS_SQL

WEEKDAY_HOUR_COUNTS_SQL = f"""
SELECT day_of_week, hour, count(*)::BIGINT AS count
FROM ({CLEAN_VIOLATIONS_SQL}) c GROUP BY day_of_week, hour
"""

HOTSPOT_TYPE_MIX_SQL = f"""
WITH mix AS (
  SELECT lat_bin, lon_bin, violation_type, count(*)::BIGINT AS count
  FROM ({CLEAN_VIOLATIONS_SQL}) c GROUP BY lat_bin, lon_bin, violation_type
)
SELECT m.lat_bin, m.lon_bin, h.area, m.violation_type, m.count,
  m.count / h.violation_count AS share
FROM mix m JOIN ({HOTSPOTS_SQL}) h USING (lat_bin, lon_bin)
"""

HOTSPOT_TREND_SQL = f"""
WITH months AS (
  SELECT lat_bin, lon_bin, date_trunc('month', event_time)::DATE AS month, count(*)::BIGINT AS n
  FROM ({CLEAN_VIOLATIONS_SQL}) c GROUP BY ALL
), shown AS (
  SELECT lat_bin, lon_bin, month FROM months
  UNION SELECT lat_bin, lon_bin, (month + INTERVAL 1 MONTH)::DATE FROM months
)
SELECT s.lat_bin, s.lon_bin, s.month, h.area, coalesce(m.n, 0) AS violation_count,
  coalesce(p.n, 0) AS previous_count, coalesce(m.n, 0) - coalesce(p.n, 0) AS change
FROM shown s JOIN ({HOTSPOTS_SQL}) h USING (lat_bin, lon_bin)
LEFT JOIN months m ON (m.lat_bin, m.lon_bin, m.month) = (s.lat_bin, s.lon_bin, s.month)
LEFT JOIN months p ON (p.lat_bin, p.lon_bin) = (s.lat_bin, s.lon_bin)
  AND p.month = (s.month - INTERVAL 1 MONTH)::DATE
"""

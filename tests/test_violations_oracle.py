"""Every violation job equals its reference SQL on the sf0.01 and odd tables."""

import pytest

from roadlens.jobs import violations as jobs
from roadlens.jobs import violations_sql as sql
from tests.oracle import assert_same

CASES = [
    ("dedupe_violations", sql.DEDUPE_VIOLATIONS_SQL),
    ("parse_event_time", sql.PARSE_EVENT_TIME_SQL),
    ("drop_incomplete", sql.DROP_INCOMPLETE_SQL),
    ("grid_bins", sql.GRID_BINS_SQL),
    ("time_features", sql.TIME_FEATURES_SQL),
    ("clean_violations", sql.CLEAN_VIOLATIONS_SQL),
    ("hourly_counts", sql.HOURLY_COUNTS_SQL),
    ("cell_counts", sql.CELL_COUNTS_SQL),
    ("hotspots", sql.HOTSPOTS_SQL),
    ("type_counts", sql.TYPE_COUNTS_SQL),
    ("type_shares", sql.TYPE_SHARES_SQL),
    ("total_violations", sql.TOTAL_VIOLATIONS_SQL),
    ("peak_hour", sql.PEAK_HOUR_SQL),
    ("hotspot_zones", sql.HOTSPOT_ZONES_SQL),
    ("violation_reports", sql.VIOLATION_REPORTS_SQL),
    ("read_reports", sql.VIOLATION_REPORTS_SQL),
    ("dashboard_kpis", sql.DASHBOARD_KPIS_SQL),
    ("map_points", sql.MAP_POINTS_SQL),
    ("weekday_hour_counts", sql.WEEKDAY_HOUR_COUNTS_SQL),
    ("hotspot_trend", sql.HOTSPOT_TREND_SQL),
    ("hotspot_type_mix", sql.HOTSPOT_TYPE_MIX_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, query):
    tables_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, tables_dir), tables_dir, query)

"""The hourly forecast: shape, independence of later rows, and error."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.operators.forecast import violation_forecast
from roadlens.operators.violations import clean_violations
from roadlens.sources import tables


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return clean_violations(tables.violation_log(spark, sf001.replace("sf0.01", "sf0.1"))).cache()


@pytest.mark.parametrize("start", [dt.datetime(2026, 12, 1), dt.datetime(2026, 3, 29, 5), dt.datetime(2025, 8, 1)])
def test_better_than_each_cells_mean(clean, start):
    days = 28
    forecast = violation_forecast(clean, start, days, threshold=500)
    rows = {(r.lat_bin, r.lon_bin, r.hour_start): r.expected for r in forecast.collect()}
    cells = {k[:2] for k in rows}
    assert cells and len(rows) == len(cells) * days * 24
    assert {k[2] for k in rows} == {start + dt.timedelta(hours=h) for h in range(days * 24)}
    assert all(v >= 0 for v in rows.values())
    begin, end, year = (F.lit(str(t)).cast("timestamp_ntz") for t in (
        start, start + dt.timedelta(days=days), start - dt.timedelta(days=364)))
    hour = F.date_format("event_time", "yyyy-MM-dd HH")
    actual = {
        (r.lat_bin, r.lon_bin, dt.datetime.strptime(r.hour, "%Y-%m-%d %H")): r["count"]
        for r in clean.where((F.col("event_time") >= begin) & (F.col("event_time") < end))
        .groupBy("lat_bin", "lon_bin", hour.alias("hour")).count().collect()
    }
    means = {
        (r.lat_bin, r.lon_bin): r["count"] / (364 * 24)
        for r in clean.where((F.col("event_time") >= year) & (F.col("event_time") < begin))
        .groupBy("lat_bin", "lon_bin").count().collect()
    }
    ours = sum((v - actual.get(k, 0)) ** 2 for k, v in rows.items())
    flat = sum((means.get(k[:2], 0) - actual.get(k, 0)) ** 2 for k in rows)
    assert ours < 0.95 * flat


def test_later_rows_change_nothing(clean):
    start = dt.datetime(2026, 6, 1)
    before = clean.where(F.col("event_time") < F.lit(str(start)).cast("timestamp_ntz"))
    one, other = (sorted(map(tuple, violation_forecast(c, start, 1, 500).collect())) for c in (clean, before))
    assert one and [r[:3] for r in one] == [r[:3] for r in other]
    assert [r[3] for r in one] == pytest.approx([r[3] for r in other])


def test_no_rows_and_bad_parameters(clean):
    assert violation_forecast(clean.limit(0), dt.datetime(2026, 6, 1)).count() == 0
    with pytest.raises(ValueError):
        violation_forecast(clean, dt.datetime(2026, 6, 1, 0, 30))
    with pytest.raises(ValueError):
        violation_forecast(clean, dt.datetime(2026, 6, 1), days=0)

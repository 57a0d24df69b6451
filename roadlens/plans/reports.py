"""The violation reports and the dashboard figures computed from them.

``violation_reports`` cleans the log once, counts it once into a small
pre-aggregate (hour x cell x place x type) that is checkpointed to the shared
folder, and derives the hourly, hotspot and type reports from that, so the
log is scanned and deduplicated a single time however many reports there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.operators import violations as V
from roadlens.sources.reports import read_report, write_report


@dataclass(frozen=True)
class ReportFolders:
    """Where the three reports of one run live."""

    root: str

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_patterns"

    @property
    def hotspots(self) -> str:
        return f"{self.root}/hotspots"

    @property
    def types(self) -> str:
        return f"{self.root}/violation_types"


def build_reports(log: DataFrame, threshold: int = 1000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The hourly, hotspot and type reports over one shared, checkpointed
    pre-aggregate of the cleaned log."""
    cube = V.violation_cube(V.clean_violations(log)).checkpoint(eager=True)
    hourly = V.hourly_counts(cube, weight="n")
    hot = V.hotspots(V.cell_counts(cube, weight="n"), threshold)
    types = V.type_counts(cube, weight="n")
    return hourly, hot, types


def violation_reports(log: DataFrame, out_root: str, threshold: int = 1000) -> ReportFolders:
    """Write the three reports as single header-CSV files, replacing earlier
    runs: hours ascending; hotspots and types by count descending, then key."""
    folders = ReportFolders(out_root)
    hourly, hot, types = build_reports(log, threshold)
    write_report(hourly, folders.hourly, ["hour"])
    write_report(
        hot.select("lat_bin", "lon_bin", "violation_count", "area"),
        folders.hotspots,
        [F.desc("violation_count"), "lat_bin", "lon_bin"],
    )
    write_report(types, folders.types, [F.desc("count"), F.asc_nulls_first("violation_type")])
    return folders


def read_hourly(spark: SparkSession, folders: ReportFolders) -> DataFrame:
    return read_report(spark, folders.hourly, schemas.HOURLY_REPORT)


def read_hotspots(spark: SparkSession, folders: ReportFolders) -> DataFrame:
    return read_report(spark, folders.hotspots, schemas.HOTSPOT_REPORT)


def read_hotspots_text(spark: SparkSession, folders: ReportFolders) -> DataFrame:
    """The hotspot report with its bins kept as the text in the file."""
    return read_report(spark, folders.hotspots, schemas.HOTSPOT_REPORT_TEXT)


def read_types(spark: SparkSession, folders: ReportFolders) -> DataFrame:
    return read_report(spark, folders.types, schemas.TYPE_REPORT)


def long_form(hourly: DataFrame, hot: DataFrame, types: DataFrame) -> DataFrame:
    """The three reports in one table keyed by ``report``; columns a report
    does not use are null."""
    cols = [f.name for f in schemas.REPORT_LONG.fields]
    parts = [
        hourly.select(F.lit("hourly").alias("report"), "hour", "count"),
        hot.select(
            F.lit("hotspots").alias("report"), "lat_bin", "lon_bin", "area",
            F.col("violation_count").alias("count"),
        ),
        types.select(F.lit("types").alias("report"), "violation_type", "count"),
    ]
    out = None
    for part in parts:
        part = part.select(
            *[
                F.col(c) if c in part.columns else F.lit(None).cast(schemas.REPORT_LONG[c].dataType).alias(c)
                for c in cols
            ]
        )
        out = part if out is None else out.unionByName(part)
    return out


def read_reports(spark: SparkSession, folders: ReportFolders) -> DataFrame:
    """Every part file of every report folder, in long form; an absent
    folder contributes no rows."""
    return long_form(
        read_hourly(spark, folders), read_hotspots(spark, folders), read_types(spark, folders)
    )


def dashboard_kpis(hourly: DataFrame, hotspot_rows: DataFrame) -> DataFrame:
    """One row: total violations, peak hour and hotspot zone count. Each
    input aggregates to exactly one row, so the cross join is one by one."""
    total = V.total_violations(hourly)
    peak = V.peak_hour(hourly).select("peak_hour")
    zones = V.hotspot_zones(hotspot_rows)
    return total.crossJoin(peak).crossJoin(zones)

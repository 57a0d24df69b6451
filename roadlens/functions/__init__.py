"""Column expressions: every function here maps Columns to a Column and runs
inside Spark's generated code, with no Python on the executors."""

from roadlens.functions.boxes import format_bbox, parse_bbox
from roadlens.functions.geo import cell_of, cells_within, distance_km, grid_bin
from roadlens.functions.plates import normalize_plate
from roadlens.functions.times import (
    add_seconds,
    default_capture_time,
    iso_text,
    ntz_literal,
    parse_event_time,
    parse_iso_time,
    seconds_text,
    wall_clock_micros,
)

__all__ = [
    "add_seconds",
    "cell_of",
    "cells_within",
    "default_capture_time",
    "distance_km",
    "format_bbox",
    "grid_bin",
    "iso_text",
    "normalize_plate",
    "ntz_literal",
    "parse_bbox",
    "parse_event_time",
    "parse_iso_time",
    "seconds_text",
    "wall_clock_micros",
]

"""Physical-plan checks: Python runs only in the pixel and model steps, and
no window collects unbounded input into one partition."""

import inspect

import pytest
from pyspark.sql import DataFrame

from roadlens.jobs import evidence, media, plates, review, streams, violations

PYTHON_NODES = ("MapInPandas", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")
PIXEL_JOBS = {"crop_detections"}


def jobs():
    for module in (violations, evidence, plates, review, media, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == module.__name__ and params == ["spark", "tables_dir"]
                    and not name.startswith("_") and returns in ("DataFrame", DataFrame)):
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


CASES = list(jobs())


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny():
    import os

    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_python_only_in_pixel_steps(spark, tiny, name, job):
    plan = plan_of(job(spark, tiny))
    if name.split(".")[-1] in PIXEL_JOBS:
        assert "MapInPandas" in plan
    else:
        assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_single_partition_windows_are_bounded(spark, tiny, name, job):
    plan = plan_of(job(spark, tiny))
    if "Window [" in plan and "SinglePartition" in plan:
        assert "TakeOrderedAndProject" in plan, plan


def test_report_scan_prunes_and_pushes_filters(spark, tiny):
    from roadlens.operators import violations as V
    from roadlens.sources import tables

    plan = plan_of(V.hourly_counts(V.clean_violations(tables.violation_log(spark, tiny))))
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(latitude), IsNotNull(longitude)]" in plan


def test_crop_join_lets_the_planner_pick_either_side(spark, tiny):
    """Frames meet detections in an inner join, which keeps no rows of either
    side alone, and the missing-frame check reads only keys."""
    plan = plan_of(media.crop_detections(spark, tiny))
    assert "RightOuter" not in plan and "LeftOuter" not in plan
    assert "Inner" in plan and "LeftAnti" in plan
    key_only_scans = [line for line in plan.splitlines()
                      if "FileScan parquet [video_path" in line and "frame_index" in line
                      and "pixels" not in line and "camera_id" not in line]
    assert key_only_scans

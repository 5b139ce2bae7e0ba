"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from slotwise.operators import merge as M
from slotwise.plans import booking, merging, overview, reporting
from slotwise.plans.tables import Tables, history_as_of
from slotwise.sources.tables import SILVER_SCHEMA, conform

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delta_filter_reaches_the_scan(spark, small):
    plan = plan_of(merging.read_delta(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "snapshots" in line][0]
    assert "scraped_at" in scan.split("PushedFilters:")[1].split("]")[0]


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(reporting.summary_by_source(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: ")[1]
    assert "raw_data" not in read and "class_name" not in read


@pytest.mark.parametrize(
    "job",
    [overview.source_fill_overview, merging.latest_per_class, reporting.fill_heatmap,
     booking.full_observations],
)
def test_no_python_outside_page_parsing(spark, small, job):
    plan = plan_of(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_merge_reads_the_wide_state_once_without_shuffling_it(spark, small):
    t = Tables(spark, small)
    as_of = history_as_of(t)
    delta = M.read_delta(t.snapshots, t.runs, M.high_water_mark_value(t.log), as_of, upper_bound=True)
    latest = M.newest_delta_per_class(delta, t.profiles).limit(100).checkpoint()
    plan = plan_of(M.merge_plan(conform(t.silver, SILVER_SCHEMA), latest, as_of))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "raw_data" in line]
    assert len(scans) == 1
    assert "SortMergeJoin" not in plan


def test_backfill_drops_wide_rows_before_any_shuffle(spark, tiny):
    from slotwise.plans.incremental import backfill_plan

    t = Tables(spark, tiny)
    snapshots = spark.read.parquet(t.path("snapshots"))
    lines = plan_of(backfill_plan(conform(t.silver, SILVER_SCHEMA), snapshots, t.runs, t.profiles, "2025-04-01")).splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-*()0123456789"))
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "raw#" in line and "snapshots.parquet" in line]
    assert len(scans) == 1
    above, at = [], depth(lines[scans[0]])
    for line in reversed(lines[: scans[0]]):
        if depth(line) < at:
            at = depth(line)
            above.append(line)
    steps = [next(i for i, line in enumerate(above) if word in line) for word in ("BroadcastHashJoin [_bucket", "Exchange")]
    assert steps == sorted(steps)


def test_grid_pages_are_searched_within_their_row(spark, tiny):
    from slotwise.plans import ingest

    t = Tables(spark, tiny)
    pages = spark.read.parquet(t.path("schedule_pages"))
    plan = plan_of(ingest.grid_items(pages, t.profiles))
    assert plan.count("ArrowEvalPython") == 1 and "Window" not in plan and "Exchange hashpartitioning" not in plan

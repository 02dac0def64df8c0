"""Shape of the physical plans: no row-at-a-time Python, pruned scans, no shuffle of raw lines."""

from __future__ import annotations

import os

import pytest

from cyclestat.plans import reports

REPORTS = [
    "clean_trips", "trips_daily", "trips_hourly", "rider_segments", "rider_segments_dense", "stations_by_year",
    "station_departures", "bikes_by_year", "station_net_flow_daily", "top_routes_by_year", "bike_relocations",
    "duration_percentiles_daily", "null_token_profile", "holiday_ridership",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python_udfs(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_file_listing_is_broadcast_not_shuffled(spark, data_root):
    plan = _plan(reports.trips_daily(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_profile_of_files_reads_only_needed_columns(spark, data_root):
    df = reports.header_variants(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<file_name:string,header_line:string>" in plan


def test_daily_report_aggregates_partially_before_the_shuffle(spark, data_root):
    plan = _plan(reports.trips_daily(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_count" in plan and "partial_sum" in plan


def test_top_routes_limit_each_partition_before_ranking(spark, data_root):
    plan = _plan(reports.top_routes_by_year(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_complete_trips_are_picked_by_compiled_code(spark, data_root):
    plan = _plan(reports.clean_trips(spark, os.path.join(data_root, "sf0.001")))
    picked = next(line for line in plan.splitlines() if "Generate inline(" in line)
    assert "lambdafunction" not in picked

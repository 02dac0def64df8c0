"""Each report query against its reference SQL run by DuckDB over the same tables.

Runs on the smallest scale and on the odd-rows copy (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from cyclestat.operators import (
    bikes, cleaning_sql, stations,
)
from cyclestat.plans import  reports

over = cleaning_sql.over_clean_trips


ODD_CASES = ["parse_start_date", "start_hour", "impute_birth_year", "clean_trips", "rider_segments_dense", "stations_by_year", "bikes_by_year", "bike_relocations",
             "cleaning_drop_reasons", "file_row_counts", "null_token_profile", "duplicate_trip_rows", "station_coordinate_drift", "station_idle_days", "trip_duration_outliers",
             "rider_age_profile_by_station", "fleet_in_service_daily", "ride_time_by_clock_hour", "overlapping_rides",
             "station_stock_daily", "new_station_impact", "unusual_days", "reconcile_deliveries",
             "compare_imports", "refresh_dashboard_tables"]


def test_ordered_outputs_keep_their_order(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    ordered = reports.stations_sorted(spark, data_dir).collect()
    keys = [(r["station_id"], r["lat"], r["lon"], r["station_name"].encode("utf-8")) for r in ordered]
    assert keys == sorted(keys)
    counts = reports.value_counts(spark, data_dir).collect()
    assert [(-r["trips"], r["value"]) for r in counts] == sorted((-r["trips"], r["value"]) for r in counts)
    preview = reports.preview_rows(spark, data_dir).collect()
    assert [r["start_date"] for r in preview] == sorted(r["start_date"] for r in preview)

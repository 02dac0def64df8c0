"""Hand-computed results for the nine-trip landing area of :mod:`golden`."""

from __future__ import annotations

import datetime as dt

import pytest

from cyclestat.config import CleaningConfig
from cyclestat.operators import bikes, cleaning, ridership, segments, stations

import golden

D = dt.date


@pytest.fixture(scope="module")
def trips(spark):
    return cleaning.clean_trips(golden.records(spark), golden.files(spark)).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_seven_of_nine_lines_survive(trips):
    assert trips.count() == 7


def test_trips_daily(trips):
    got = rows(ridership.trips_daily(trips), "start_date", "trips", "total_minutes")
    assert got == [(D(2014, 12, 30), 3, 16.5), (D(2014, 12, 31), 1, 2.0), (D(2015, 1, 1), 2, 21.0), (D(2015, 1, 2), 1, 4.0)]


def test_trips_hourly(trips):
    got = rows(ridership.trips_hourly(trips), "start_date", "start_hour", "trips", "total_minutes")
    assert got == [
        (D(2014, 12, 30), 8, 2, 15.0),
        (D(2014, 12, 30), 17, 1, 1.5),
        (D(2014, 12, 31), 0, 1, 2.0),
        (D(2015, 1, 1), 9, 2, 21.0),
        (D(2015, 1, 2), 10, 1, 4.0),
    ]


def test_rider_segments_sparse(trips):
    got = rows(segments.rider_segments(trips), "start_date", "gender", "age_bracket", "user_type", "trips")
    assert got == [
        (D(2014, 12, 30), 0, "(-1, 1]", "Customer", 1),
        (D(2014, 12, 30), 1, "(25, 45]", "Subscriber", 1),
        (D(2014, 12, 30), 2, "(45, 65]", "Subscriber", 1),
        (D(2014, 12, 31), 0, "(-1, 1]", "Customer", 1),
        (D(2015, 1, 1), 1, "(100, 1000]", "Subscriber", 1),
        (D(2015, 1, 1), 2, "(1, 18]", "Subscriber", 1),
    ]


def test_rider_segments_dense_grid(trips):
    dense = segments.rider_segments_dense(trips).collect()
    assert len(dense) == 2 * 3 * 7 * 2 + 2 * 2 * 7 * 1
    assert sum(r["trips"] for r in dense) == 6


def test_station_lists(trips):
    got = rows(stations.stations(trips), "station_id", "lat", "lon", "station_name")
    assert got == [
        (0, 40.8, -73.9, "Depot, North"),
        (72, 40.766, -73.994, "Alder Plaza"),
        (72, 40.766, -73.994, "Alder St"),
        (79, 40.719, -74.007, "Birch St"),
        (116, 40.742, -74.002, "Cedar St"),
    ]
    start_only = rows(stations.distinct_station_role(trips, "start"), "station_id")
    assert (116,) not in start_only
    ordered = [r["station_id"] for r in stations.ordered_stations(stations.stations(trips)).collect()]
    assert ordered == sorted(ordered)


def test_station_departures(trips):
    got = rows(stations.station_departures(trips), "start_date", "start_station_id", "trips")
    assert got == [
        (D(2014, 12, 30), 72, 2),
        (D(2014, 12, 30), 79, 1),
        (D(2014, 12, 31), 0, 1),
        (D(2015, 1, 1), 72, 1),
        (D(2015, 1, 1), 79, 1),
        (D(2015, 1, 2), 79, 1),
    ]


def test_bikes_by_year_and_lifetime(trips):
    got = rows(bikes.bikes_by_year(trips), "source_year", "bike_id", "first_date", "last_date", "trips", "total_minutes")
    assert got == [
        (2014, 100, D(2014, 12, 30), D(2014, 12, 30), 2, 15.0),
        (2014, 101, D(2014, 12, 30), D(2014, 12, 31), 2, 3.5),
        (2015, 100, D(2015, 1, 1), D(2015, 1, 1), 1, 20.0),
        (2015, 102, D(2015, 1, 1), D(2015, 1, 2), 2, 5.0),
    ]
    life = rows(bikes.bikes_lifetime(trips), "bike_id", "first_date", "last_date", "trips", "total_minutes")
    assert life == [
        (100, D(2014, 12, 30), D(2015, 1, 1), 3, 35.0),
        (101, D(2014, 12, 30), D(2014, 12, 31), 2, 3.5),
        (102, D(2015, 1, 1), D(2015, 1, 2), 2, 5.0),
    ]
    merged = rows(bikes.merge_bike_years(bikes.bikes_by_year(trips)), "bike_id", "first_date", "last_date", "trips", "total_minutes")
    assert merged == life


def test_quarantine_reasons(spark):
    q = cleaning.quarantined_lines(golden.records(spark), golden.files(spark))
    # The missing end id is filled with 0, so the first failing field is the name.
    assert rows(q, "reason") == [("end_station_name",), ("user_type",)]


def test_missing_end_station_variant_drops_only_missing_ids(spark):
    dropped = cleaning.clean_trips(golden.records(spark), golden.files(spark), CleaningConfig(missing_end_station="drop"))
    assert dropped.count() == 7

"""Reports that use the same summary of the trips several times read the trips once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclestat.operators import graph, ridership, segments, stations
from cyclestat.plans import imports


@pytest.fixture
def trips(spark, scratch):
    day = dt.date(2019, 1, 1)
    rows = [(i % 4, (i + 1) % 3, day + dt.timedelta(i), i % 24, 40.7 + i % 4 / 1000, -74.0) for i in range(400)]
    names = "start_station_id long, end_station_id long, start_date date, start_hour int, start_lat double, start_lon double"
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/trips")
    return spark.read.parquet(f"{scratch}/trips")


def reads(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count(" parquet")


@pytest.mark.parametrize("report", [
    ridership.weekday_hour_profile, ridership.rolling_7day_trips,
])
def test_summaries(trips, report):
    assert reads(trips) == 1 and reads(report(trips)) <= 1


def test_segment_grid(trips):
    riders = trips.selectExpr("*", "2018 AS source_year", "start_hour % 3 AS gender", "'(25, 45]' AS age_bracket", "'Customer' AS user_type")
    grid = segments.rider_segments_dense(riders)
    assert reads(grid) <= 1 and grid.count() == 400 * 3 * 7


def test_appended_years(spark, trips, scratch, monkeypatch):
    written, write = [], imports.summary.write_table
    monkeypatch.setattr(imports.summary, "write_table", lambda df, *args, **how: written.append(reads(df)) or write(df, *args, **how))
    by_year = trips.selectExpr("*", "2014 + start_hour % 3 AS source_year", "60L AS duration_s")
    table = imports.append_summary(by_year, 2014, 2015, f"{scratch}/daily", spark)
    assert sum(written) <= 1 and table.count() == 267


@pytest.mark.parametrize("report", [lambda trips: graph.pagerank(trips, tolerance=0.5), graph.hops_from, graph.connected_components])
def test_networks(trips, report, monkeypatch):
    found = []
    monkeypatch.setattr(graph, "_checkpointed", lambda df: found.append(reads(df)) or df.checkpoint())
    report(trips)
    assert sum(found) == 1


def test_rebalancing_needs(spark, trips):
    days = spark.range(400).selectExpr("date_add(DATE'2019-01-01', int(id)) AS day", "false AS is_weekend", "string(null) AS holiday_name")
    needs = stations.station_rebalancing_needs(trips.withColumn("stop_time", F.lit("2019-01-01 10:20:30")), days)
    assert reads(needs) == 0 and needs.first().workdays == 400

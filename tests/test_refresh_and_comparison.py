"""Dashboard tables refreshed file by file, and two sets of tables compared."""

from __future__ import annotations

import os

import pytest
from cyclestat.plans import comparison
from cyclestat.sources import tables


@pytest.fixture(scope="module")
def delivered(spark, small_dir):
    return tables.trip_records(spark, small_dir).cache(), tables.trip_files(spark, small_dir).cache()


def rows(table):
    return sorted(map(tuple, table.select(*sorted(table.columns)).collect()))


def test_matched_rows(spark):
    schema = "k int, user string, trips long, total_minutes double"
    first = spark.createDataFrame([(1, "a", 5, 1.0), (2, "a", 5, 1.0), (3, None, 1, None), (4, "a", 1, 2.0), (4, "A", 1, 2.0)], schema)
    second = spark.createDataFrame([(1, "a", 5, 1.001), (2, "a", 5, 1.02), (3, None, 1, None), (4, "a ", 1, 2.0), (4, "A", 2, 2.0)], schema)
    got = {(r.k, r.user): (r.status, r.first_trips, r.second_trips) for r in comparison.matched_rows(first, second, ["k", "user"]).collect()}
    assert got == {
        (1, "a"): ("same", 5, 5), (2, "a"): ("changed", 5, 5), (3, None): ("same", 1, 1),
        (4, "a"): ("only_first", 1, None), (4, "a "): ("only_second", None, 1), (4, "A"): ("changed", 1, 2),
    }

"""Publishing by month, the sorted export, the dry run and profiles of written tables,
station ids and the station dimension, and usage clusters."""

from __future__ import annotations

import csv
import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from cyclestat.operators import cleaning, clusters, station_identity, stations
from cyclestat.plans import published, reports
from cyclestat.session import checkpoint_dir, staged
from cyclestat.sources import tables

import golden
import landing


def all_files(folder):
    """Content of every file below a folder, by relative path."""
    found = {}
    for top, _, names in os.walk(folder):
        for name in names:
            path = os.path.join(top, name)
            with open(path, "rb") as fh:
                found[os.path.relpath(path, folder)] = fh.read()
    return found


# Publishing


@pytest.fixture(scope="module")
def delivered(spark, small_dir):
    return tables.trip_records(spark, small_dir).cache(), tables.trip_files(spark, small_dir).cache()


def test_published_file_by_file(spark, delivered, scratch):
    records, files = delivered
    table = os.path.join(scratch, "trips")
    assert published.publish_trips(records, files, table, max_files=30) == 30
    before = all_files(table)
    assert published.publish_trips(records, files, table, max_files=1) == 1
    after = all_files(table)
    new = {path for path in after if path not in before and "month=" in path}
    last = published.published_files(spark, table).orderBy(F.desc("landed_at"), F.desc("file_path")).first()
    months = {str(r[0]) for r in cleaning.clean_trips(records, files.where(F.col("file_path") == last.file_path)).select(F.trunc("start_date", "month")).distinct().collect()}
    assert {path.split("/")[0].split("=")[1] for path in new} == months
    assert all(after[path] == content for path, content in before.items() if "month=" in path)

    published.publish_trips(records, files, table)
    expected = cleaning.clean_trips(records, files)
    assert published.read_published(spark, table).drop("month").exceptAll(expected).isEmpty()
    assert published.read_published(spark, table).count() == expected.count()
    done = all_files(table)
    assert published.publish_trips(records, files, table) == 0
    assert all_files(table) == done


def test_stopped_run_is_repeated(spark, delivered, scratch, monkeypatch):
    records, files = delivered
    table = os.path.join(scratch, "trips")
    published.publish_trips(records, files, table, max_files=5)
    months = sorted(map(tuple, published.published_months(spark, table).collect()))

    def stop(*_):
        raise RuntimeError("stopped before the files were entered")

    with monkeypatch.context() as m:
        m.setattr(published, "_enter", stop)
        with pytest.raises(RuntimeError):
            published.publish_trips(records, files, table, max_files=5)
    assert sorted(map(tuple, published.published_months(spark, table).collect())) == months  # half a run is not shown
    published.publish_trips(records, files, table)
    assert published.read_published(spark, table).count() == cleaning.clean_trips(records, files).count()


# Export


# Dry run and profiles


# Station ids


def ends_as_trips(spark, ends):
    """Trips whose start is the given (id, name, lat, lon, date) and whose end is elsewhere."""
    rows = [(i, name, lat, lon, 900, "Elsewhere", 50.0, 5.0, dt.date.fromisoformat(day)) for i, name, lat, lon, day in ends]
    return spark.createDataFrame(
        rows, "start_station_id long, start_station_name string, start_lat double, start_lon double, "
        "end_station_id long, end_station_name string, end_lat double, end_lon double, start_date date"
    )


def test_recovered_ids(spark):
    day = "2015-01-01"
    trips = ends_as_trips(spark, [
        (0, " ÉCOLE St ", 40.0, -74.0, day), (0, " ÉCOLE St ", 40.0, -74.0, day), (0, "Unknown", 40.0, -74.0, day), (0, "École St", 41.0, -74.0, day),
        (7, "école st", 40.002, -74.0, day), (5, "École St", 39.998, -74.0, day), (9, "École St", 41.001, -74.0, day), (1, "Next door", 40.0, -74.0, day),
    ])
    recovered = station_identity.recovered_station_ids(trips)
    assert {(r.station_name, r.lat): (r.recovered_id, r.trip_ends) for r in recovered.collect()} == {
        (" ÉCOLE St ", 40.0): (5, 2),  # 5 and 7 are equally far
        ("École St", 41.0): (9, 1), ("Unknown", 40.0): (None, 1),
    }
    fixed = station_identity.with_recovered_ids(trips, recovered)
    assert fixed.columns == trips.columns
    assert sorted(r.start_station_id for r in fixed.collect()) == [0, 1, 5, 5, 5, 7, 9, 9]


def test_dimension_has_one_row_per_trip_end(spark, small_dir):
    trips = reports.cleaned(spark, small_dir)
    ends = stations.station_ends(trips, carry=("start_date",)).where("station_id <> 0").select("station_id", "start_date")
    dimension = station_identity.station_dimension(trips)
    matched = ends.join(dimension, (ends.station_id == dimension.station_id) & (ends.start_date >= F.col("valid_from")) & (ends.start_date <= F.coalesce("valid_to", F.lit("9999-12-31").cast("date"))))
    assert matched.count() == ends.count()


def test_dimension_runs(spark):
    a, b = ("A St", 40.0, -74.0), ("B St", 40.0, -74.0)
    months = {"2015-01": [a, a, b], "2015-02": [a], "2015-04": [a, b], "2015-05": [b, b, a], "2015-07": [a]}
    trips = ends_as_trips(spark, [(3, *v, f"{m}-15") for m, versions in months.items() for v in versions] + [(0, *a, "2015-01-01")])
    got = station_identity.station_dimension(trips).where("station_id = 3").orderBy("valid_from").collect()
    assert [(str(r.valid_from), str(r.valid_to), r.station_name) for r in got] == [
        ("2015-01-01", "2015-04-30", "A St"), ("2015-05-01", "2015-06-30", "B St"), ("2015-07-01", "None", "A St"),
    ]


# Clusters


def _plain_kmeans(x, k, rng):
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(200):
        group = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.stack([x[group == i].mean(axis=0) if (group == i).any() else centres[i] for i in range(k)])
        if np.allclose(moved, centres):
            break
        centres = moved
    return ((x - centres[group]) ** 2).sum()


def test_clusters_are_close_to_the_best_of_ten_runs(spark, small_dir):
    trips = reports.cleaned(spark, small_dir).cache()
    profiles = {r.start_station_id: np.array(r.profile) for r in clusters.hourly_profiles(trips).collect()}
    got = clusters.station_usage_clusters(trips).collect()
    assert {r.start_station_id for r in got} == set(profiles) and {r.cluster for r in got} <= set(range(4))
    groups = defaultdict(list)
    for r in got:
        groups[r.cluster].append(profiles[r.start_station_id])
    cost = sum(((np.array(g) - np.mean(g, axis=0)) ** 2).sum() for g in groups.values())
    rng, x = np.random.default_rng(0), np.array(list(profiles.values()))
    assert cost <= 1.05 * min(_plain_kmeans(x, 4, rng) for _ in range(10))


def test_few_different_profiles(spark):
    trips = spark.createDataFrame([(i, h) for i in range(1, 7) for h in (8, 8 + i % 3)] + [(0, 5)], "start_station_id long, start_hour int")
    groups = defaultdict(set)
    for r in clusters.station_usage_clusters(trips).collect():
        groups[r.cluster].add(r.start_station_id)
    assert sorted(map(sorted, groups.values())) == [[1, 4], [2, 5], [3, 6]]


# Session folders


def test_staged_folder_goes_away(spark):
    with staged(spark.range(5), "test") as df:
        folder = df.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
        assert df.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_checkpoint_folder_without_the_setting():
    class Context:
        master, folder = "local[2]", None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, folder):
            self.folder = folder

    class Session:
        sparkContext = Context()

        class conf:
            get = staticmethod(lambda key, default=None: default)

    assert checkpoint_dir(Session) == checkpoint_dir(Session) == Session.sparkContext.folder
    Session.sparkContext = Context()
    Session.sparkContext.master = "spark://somewhere:7077"
    with pytest.raises(ValueError):
        checkpoint_dir(Session)

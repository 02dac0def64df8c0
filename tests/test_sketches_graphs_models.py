"""Queries without an exact SQL statement, checked against brute-force versions,
their stated error bounds or held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from cyclestat.operators import graph
from cyclestat.plans import reports


@pytest.fixture(scope="module")
def mid_trips(spark, data_root):
    return reports.cleaned(spark, os.path.join(data_root, "sf0.01")).cache()


def _edges(trips):
    return [(r[0], r[1]) for r in trips.select("start_station_id", "end_station_id").collect() if r[0] != 0 and r[1] != 0]


def _vertices(trips):
    vs = set()
    for r in trips.select("start_station_id", "end_station_id").collect():
        vs.update(x for x in r if x != 0)
    return vs


def test_components_against_union_find(mid_trips):
    parent = {v: v for v in _vertices(mid_trips)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _edges(mid_trips):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r[0]: (r[1], r[2]) for r in graph.connected_components(mid_trips).collect()}
    assert got == expected


def test_components_on_made_up_islands(spark):
    rows = [(1, 2), (2, 3), (10, 11), (20, 20), (0, 5), (30, 31), (31, 30)]
    trips = spark.createDataFrame(rows, "start_station_id long, end_station_id long")
    got = {r[0]: (r[1], r[2]) for r in graph.connected_components(trips).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 10: (10, 2), 11: (10, 2), 20: (20, 1), 5: (5, 1), 30: (30, 2), 31: (30, 2)}


def test_pagerank_against_power_iteration(mid_trips):
    vs = sorted(_vertices(mid_trips))
    idx = {v: i for i, v in enumerate(vs)}
    n = len(vs)
    w = np.zeros((n, n))
    for a, b in _edges(mid_trips):
        if a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        new = (1 - 0.85) / n + 0.85 * (dangling / n + (r[out > 0] / out[out > 0]) @ w[out > 0])
        done = np.abs(new - r).sum() < 1e-12
        r = new
        if done:
            break
    got = {row[0]: row[1] for row in graph.pagerank(mid_trips).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[idx[v]]) for v in vs) < 1e-9


def test_hops_on_made_up_graph(spark):
    rows = [(1, 2), (2, 3), (3, 1), (4, 1), (2, 0), (5, 5)]
    trips = spark.createDataFrame(rows, "start_station_id long, end_station_id long")
    got = {r[0]: r[1] for r in graph.hops_from(trips, hub=1).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: None, 5: None}


def test_classifier_beats_majority_and_auc(spark, data_root):
    res = reports.user_type_classifier(spark, os.path.join(data_root, "sf0.01")).collect()
    trips = reports.cleaned(spark, os.path.join(data_root, "sf0.01"))
    for r in res:
        year = trips.where(f"source_year = {r['source_year']} AND user_type IN ('Subscriber', 'Customer')")
        n = year.count()
        customers = year.where("user_type = 'Customer'").count()
        assert r["trips"] == n
        assert r["auc"] >= 0.75
        assert r["accuracy"] >= max(customers, n - customers) / n
    assert sorted(r["source_year"] for r in res) == [2019, 2020]


def test_rebalancing_against_brute_force(spark, data_root):
    from cyclestat.functions.columns import parse_start_date, start_hour
    from cyclestat.sources import tables

    data_dir = os.path.join(data_root, "sf0.001")
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in reports.station_rebalancing_needs(spark, data_dir).collect()}
    trips = reports.cleaned(spark, data_dir, keep=("stop_time",)).select(
        "start_station_id", "end_station_id", "start_date", "start_hour",
        parse_start_date("stop_time").alias("stop_date"), start_hour("stop_time").alias("stop_hour"),
    ).collect()
    cal = {r["day"]: (r["is_weekend"], r["holiday_name"]) for r in tables.calendar_days(spark, data_dir).collect()}
    workday = {d for d, (weekend, holiday) in cal.items() if not weekend and holiday is None}
    days = {r["start_date"] for r in trips} & workday
    dep, arr = Counter(), Counter()
    for r in trips:
        if r["start_station_id"] != 0 and r["start_date"] in workday:
            dep[(r["start_station_id"], r["start_hour"])] += 1
        if r["end_station_id"] != 0 and r["stop_date"] in workday and r["stop_hour"] is not None:
            arr[(r["end_station_id"], r["stop_hour"])] += 1
    n = len(days)
    expected = {
        k: (n, dep[k] / n, arr[k] / n, arr[k] / n - dep[k] / n) for k in set(dep) | set(arr)
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k][0] == v[0]
        assert all(abs(a - b) < 1e-12 for a, b in zip(got[k][1:], v[1:]))

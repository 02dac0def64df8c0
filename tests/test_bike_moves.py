"""Nightly bike moves: least distance against all plans, and every gain undone."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from cyclestat.operators import bike_moves
from cyclestat.plans import reports


def test_least_distance_of_all_plans():
    rng = np.random.default_rng(3)
    for _ in range(150):
        spare, short = (np.bincount(rng.integers(0, n, 6), minlength=n) for n in rng.integers(1, 5, 2))
        spare, short = spare[spare > 0], short[short > 0]
        km = rng.integers(0, 9, (len(spare), len(short))).astype(float)  # many ties
        moved = bike_moves.cheapest_moves(spare, short, km)
        assert (moved >= 0).all() and (moved.sum(1) == spare).all() and (moved.sum(0) == short).all()
        givers, takers = np.repeat(np.arange(len(spare)), spare), np.repeat(np.arange(len(short)), short)
        assert (moved * km).sum() == min(km[givers, list(p)].sum() for p in set(permutations(takers)))


def test_every_gain_is_undone(spark, small_dir):
    trips = reports.cleaned(spark, small_dir).select("start_date", "start_station_id", "end_station_id").collect()
    gains = Counter()
    for day, start, end in trips:
        if start and end:
            gains[day, end] += 1
            gains[day, start] -= 1
    moves = reports.plan_bike_moves_daily(spark, small_dir).collect()
    assert moves and len({(m.start_date, m.from_station_id, m.to_station_id) for m in moves}) == len(moves)
    for m in moves:
        assert m.bikes >= 1 and gains[m.start_date, m.from_station_id] > 0 > gains[m.start_date, m.to_station_id] - m.bikes
        gains[m.start_date, m.from_station_id] -= m.bikes
        gains[m.start_date, m.to_station_id] += m.bikes
    assert not any(gains.values())


def test_position_and_days_without_gains(spark):
    schema = "start_date date, start_station_id long, start_lat double, start_lon double, start_station_name string, end_station_id long, end_lat double, end_lon double, end_station_name string"
    trip = lambda day, a, b: f"DATE'{day}', {a}L, {a}D, 0D, 's', {b}L, {b}D, 0D, 's'"
    rows = [trip("2020-01-01", 1, 2), trip("2020-01-02", 1, 2), trip("2020-01-02", 2, 1), trip("2020-01-03", 0, 2), trip("2020-01-04", 3, 3)]
    names = ", ".join(c.split()[0] for c in schema.split(", "))
    trips = spark.sql(f"SELECT * FROM VALUES {', '.join(f'({r})' for r in rows)} AS t({names})")
    (move,) = bike_moves.plan_bike_moves_daily(trips).collect()
    assert (str(move.start_date), move.from_station_id, move.to_station_id, move.bikes) == ("2020-01-01", 2, 1, 1)
    assert move.km == pytest.approx(6371.0088 * np.pi / 180)
    assert bike_moves.plan_bike_moves_daily(trips.limit(0)).isEmpty()

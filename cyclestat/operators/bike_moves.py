"""Nightly truck moves that bring every station back to the bikes it started the day with."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.config import EARTH_RADIUS_KM
from cyclestat.operators.stations import station_ends

# Executors need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVES_SCHEMA = "start_date date, from_station_id bigint, to_station_id bigint, bikes bigint, km double"


def daily_gains(trips: DataFrame) -> DataFrame:
    """Bikes each station gained (or lost, below 0) on each day, with its mean position.

    Trips without a station id at either end are left out, and so are stations whose
    arrivals and departures balance.
    """
    known = trips.where((F.col("start_station_id") != 0) & (F.col("end_station_id") != 0))
    return (
        station_ends(known, carry=("start_date",))
        .groupBy("start_date", "station_id")
        .agg(F.sum(F.when(F.col("side") == "end", 1).otherwise(-1)).alias("gain"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
        .where(F.col("gain") != 0)
    )


def distances_km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle distance from each position of ``a`` to each of ``b``."""
    lat_a, lon_a = np.radians(a[["lat", "lon"]].to_numpy().T)[:, :, None]
    lat_b, lon_b = np.radians(b[["lat", "lon"]].to_numpy().T)[:, None, :]
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def cheapest_moves(spare: np.ndarray, short: np.ndarray, km: np.ndarray) -> np.ndarray:
    """Bikes to move from each giver to each taker so that the sum of bikes times km is least.

    Givers send their bikes one after another along the shortest path to a taker that is
    still short; a path may redirect bikes that were planned before. ``spare`` and
    ``short`` add up to the same number.
    """
    spare, short, moved = spare.copy(), short.copy(), np.zeros(km.shape, dtype=np.int64)
    price_from, price_to = np.zeros(len(spare)), np.zeros(len(short))
    for giver in range(len(spare)):
        while spare[giver]:
            reached = np.full(len(spare), np.inf)
            reached[giver] = 0.0
            redirected = np.full(len(spare), -1)
            length, sender, done = km[giver] - price_from[giver] - price_to, np.full(len(short), giver), np.zeros(len(short), bool)
            while True:
                taker = int(np.argmin(np.where(done, np.inf, length)))
                done[taker] = True
                if short[taker]:
                    break
                for other in np.flatnonzero((moved[:, taker] > 0) & np.isinf(reached)):
                    reached[other], redirected[other] = length[taker], taker
                    through = length[taker] + km[other] - price_from[other] - price_to
                    nearer = ~done & (through < length)
                    length[nearer], sender[nearer] = through[nearer], other
            end = length[taker]
            on_path = np.isfinite(reached)
            price_from[on_path] += end - reached[on_path]
            price_to[done] -= end - length[done]
            path = [(sender[taker], taker)]
            while path[-1][0] != giver:
                back = redirected[path[-1][0]]
                path.append((sender[back], back))
            taken_back = [(path[i][0], path[i + 1][1]) for i in range(len(path) - 1)]
            bikes = min(spare[giver], short[taker], *(moved[step] for step in taken_back))
            for step in path:
                moved[step] += bikes
            for step in taken_back:
                moved[step] -= bikes
            spare[giver] -= bikes
            short[taker] -= bikes
    return moved


def _plan_day(stations: pd.DataFrame) -> pd.DataFrame:
    stations = stations.sort_values("station_id")
    givers, takers = stations[stations.gain > 0], stations[stations.gain < 0]
    km = distances_km(givers, takers)
    moved = cheapest_moves(givers.gain.to_numpy(), -takers.gain.to_numpy(), km)
    a, b = np.nonzero(moved)
    return pd.DataFrame({
        "start_date": stations.start_date.iloc[0], "from_station_id": givers.station_id.to_numpy()[a],
        "to_station_id": takers.station_id.to_numpy()[b], "bikes": moved[a, b], "km": km[a, b],
    })


def plan_bike_moves_daily(trips: DataFrame) -> DataFrame:
    """The least bike-kilometres that undo each day's gains: start_date, from_station_id,
    to_station_id, bikes and km, one row per day and pair of stations.

    Spark counts the gains, so a day's plan gets one row per station, however many trips
    there were. Days are planned side by side. They are dealt to a set number of tasks, as
    adaptive execution would put these few but costly rows into one.
    """
    gains = daily_gains(trips)
    tasks = int(gains.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return gains.repartition(tasks, "start_date").groupBy("start_date").applyInPandas(_plan_day, MOVES_SCHEMA)

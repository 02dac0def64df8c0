"""Station lists, station traffic and route rankings.

A station version is the whole tuple (station_id, lat, lon, station_name): a
renamed or moved station has several versions, so joining on id alone can
match several rows. Both trip ends are read in one scan by turning each trip
into its two ends with ``inline``; distinct and grouped results then go
through one partially-aggregated shuffle, so a hot station (one id may start
a large share of all trips) only ever sends its per-partition partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.config import EARTH_RADIUS_KM
from cyclestat.functions.columns import parse_start_date, start_hour
from cyclestat.operators.joins import join_small
from cyclestat.session import computed_once

VERSION_KEYS = ("station_id", "lat", "lon", "station_name")


def _end(prefix: str) -> F.Column:
    return F.struct(
        F.col(f"{prefix}_station_id").alias("station_id"),
        F.col(f"{prefix}_lat").alias("lat"),
        F.col(f"{prefix}_lon").alias("lon"),
        F.col(f"{prefix}_station_name").alias("station_name"),
        F.lit(prefix).alias("side"),
    )


def station_ends(trips: DataFrame, sides: tuple[str, ...] = ("start", "end"), carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per trip end: station_id, lat, lon, station_name and side.

    ``carry`` names trip columns copied onto every end (such as source_year).
    """
    return trips.select(*carry, F.inline(F.array(*[_end(s) for s in sides])))


def station_role(trips: DataFrame, role: str = "start") -> DataFrame:
    """The start or end station columns of each trip under one shape."""
    return trips.select(
        F.col(f"{role}_station_id").alias("station_id"),
        F.col(f"{role}_lat").alias("lat"),
        F.col(f"{role}_lon").alias("lon"),
        F.col(f"{role}_station_name").alias("station_name"),
    )


def stations_by_year(trips: DataFrame) -> DataFrame:
    """Distinct station versions per source year, start and end sides together."""
    return station_ends(trips, carry=("source_year",)).select("source_year", *VERSION_KEYS).distinct()


def stations(trips: DataFrame) -> DataFrame:
    """Distinct station versions over all trips, start and end sides together."""
    return station_ends(trips).select(*VERSION_KEYS).distinct()


def merge_station_years(by_year: DataFrame) -> DataFrame:
    """Consolidate yearly station lists into one list of distinct versions."""
    return by_year.select(*VERSION_KEYS).distinct()


def distinct_station_role(trips: DataFrame, side: str = "start") -> DataFrame:
    """Distinct station versions from one side of the trips only."""
    if side not in ("start", "end"):
        raise ValueError("side must be 'start' or 'end'")
    return station_role(trips, side).distinct()


def ordered_stations(station_list: DataFrame) -> DataFrame:
    """Stations in ascending id, then lat, lon and name (code point order)."""
    return station_list.orderBy(
        F.asc_nulls_first("station_id"), F.asc("lat"), F.asc("lon"), F.asc("station_name")
    )


STATIONS_BY_YEAR_SQL = """
SELECT DISTINCT source_year, start_station_id AS station_id, start_lat AS lat, start_lon AS lon, start_station_name AS station_name FROM clean_trips
UNION
SELECT DISTINCT source_year, end_station_id, end_lat, end_lon, end_station_name FROM clean_trips
"""

STATIONS_SQL = """
SELECT start_station_id AS station_id, start_lat AS lat, start_lon AS lon, start_station_name AS station_name FROM clean_trips
UNION
SELECT end_station_id, end_lat, end_lon, end_station_name FROM clean_trips
"""

DISTINCT_START_STATIONS_SQL = """
SELECT DISTINCT start_station_id AS station_id, start_lat AS lat, start_lon AS lon, start_station_name AS station_name
FROM clean_trips
"""


def station_versions(trips: DataFrame) -> DataFrame:
    """Each station version with the first and last start date it was used and its trip ends."""
    return (
        station_ends(trips, carry=("start_date",))
        .groupBy(*VERSION_KEYS)
        .agg(
            F.min("start_date").alias("first_seen"),
            F.max("start_date").alias("last_seen"),
            F.count(F.lit(1)).alias("trips"),
        )
    )


STATION_VERSIONS_SQL = """
WITH e AS (
  SELECT start_station_id AS station_id, start_lat AS lat, start_lon AS lon, start_station_name AS station_name, start_date FROM clean_trips
  UNION ALL
  SELECT end_station_id, end_lat, end_lon, end_station_name, start_date FROM clean_trips)
SELECT station_id, lat, lon, station_name, min(start_date) AS first_seen, max(start_date) AS last_seen, count(*) AS trips
FROM e GROUP BY ALL
"""


def station_coordinate_drift(trips: DataFrame, radius_m: float = EARTH_RADIUS_KM * 1000.0) -> DataFrame:
    """Stations (id not 0) with two or more rounded positions and the largest distance between them.

    Positions are first reduced to the distinct set per station (bounded by the
    rounding grid, not by trip volume); the farthest pair is then found inside
    that one array with higher-order functions, on the JVM, without producing
    a row per pair.
    """
    positions = (
        station_ends(trips)
        .where(F.col("station_id") != 0)
        .select("station_id", "lat", "lon")
        .distinct()
        .groupBy("station_id")
        .agg(F.collect_list(F.struct("lat", "lon")).alias("pos"))
        .where(F.size("pos") >= 2)
    )
    r = radius_m

    def hav(p, q):
        rad = F.lit(3.141592653589793 / 180.0)
        dphi = (q["lat"] - p["lat"]) * rad
        dlmb = (q["lon"] - p["lon"]) * rad
        a = F.pow(F.sin(dphi / 2), 2) + F.cos(p["lat"] * rad) * F.cos(q["lat"] * rad) * F.pow(F.sin(dlmb / 2), 2)
        return F.lit(2.0 * r) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))

    farthest = F.array_max(
        F.transform("pos", lambda p: F.array_max(F.transform("pos", lambda q: hav(p, q))))
    )
    return positions.select(
        "station_id", F.size("pos").cast("long").alias("positions"), farthest.alias("max_metres")
    )


STATION_COORDINATE_DRIFT_SQL = """
WITH p AS (
  SELECT DISTINCT start_station_id AS station_id, start_lat AS lat, start_lon AS lon FROM clean_trips WHERE start_station_id <> 0
  UNION
  SELECT DISTINCT end_station_id, end_lat, end_lon FROM clean_trips WHERE end_station_id <> 0),
n AS (SELECT station_id, count(*) AS positions FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT n.station_id, n.positions,
  max(2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS max_metres
FROM n JOIN p a ON a.station_id = n.station_id JOIN p b ON b.station_id = n.station_id
GROUP BY n.station_id, n.positions
"""


def station_departures(trips: DataFrame, with_coords: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Departures per start date and start station, keyed by id and rounded position or by id only."""
    keys = [*by, "start_date", "start_station_id"] + (["start_lat", "start_lon"] if with_coords else [])
    return trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))


STATION_DEPARTURES_SQL = """
SELECT start_date, start_station_id, start_lat, start_lon, count(*) AS trips FROM clean_trips GROUP BY ALL
"""

STATION_DEPARTURES_BY_ID_SQL = """
SELECT start_date, start_station_id, count(*) AS trips FROM clean_trips GROUP BY ALL
"""


def station_arrivals(trips: DataFrame) -> DataFrame:
    """Arrivals per start date and end station id."""
    return trips.groupBy("start_date", "end_station_id").agg(F.count(F.lit(1)).alias("trips"))


STATION_ARRIVALS_SQL = """
SELECT start_date, end_station_id, count(*) AS trips FROM clean_trips GROUP BY ALL
"""


def station_net_flow_daily(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net gain per start date and station id (0 included).

    Each trip becomes a departure row and an arrival row in the same stage, so
    the whole report is one aggregation.
    """
    ends = trips.select(
        "start_date",
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ),
    )
    return (
        ends.groupBy("start_date", "station_id")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


STATION_NET_FLOW_DAILY_SQL = """
WITH e AS (
  SELECT start_date, start_station_id AS station_id, 1 AS dep, 0 AS arr FROM clean_trips
  UNION ALL
  SELECT start_date, end_station_id, 0, 1 FROM clean_trips)
SELECT start_date, station_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM e GROUP BY ALL
"""


def station_flows(trips: DataFrame) -> DataFrame:
    """Origin-destination matrix per source year: trips and ride minutes per ordered station pair."""
    return trips.groupBy("source_year", "start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"), (F.sum("duration_s") / F.lit(60.0)).alias("total_minutes")
    )


STATION_FLOWS_SQL = """
SELECT source_year, start_station_id, end_station_id, count(*) AS trips,
       CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes
FROM clean_trips GROUP BY ALL
"""


def _top_by_year(counts: DataFrame, keys: list[str], measure: str, k: int) -> DataFrame:
    # rank() <= k lets Spark insert a per-partition group limit before the
    # shuffle, so each year's ranking only receives each task's local top rows.
    w = Window.partitionBy("source_year").orderBy(F.desc(measure))
    return (
        counts.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("source_year", *keys, measure, "rank")
    )


def top_routes_by_year(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest routes (start id, end id, both not 0) of each year; ties at rank k kept."""
    counts = (
        trips.where((F.col("start_station_id") != 0) & (F.col("end_station_id") != 0))
        .groupBy("source_year", "start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return _top_by_year(counts, ["start_station_id", "end_station_id"], "trips", k)


TOP_ROUTES_BY_YEAR_SQL = """
WITH c AS (SELECT source_year, start_station_id, end_station_id, count(*) AS trips FROM clean_trips
           WHERE start_station_id <> 0 AND end_station_id <> 0 GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY source_year ORDER BY trips DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def busiest_stations_by_year(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k start stations (id not 0) with the most departures each year; ties at rank k kept."""
    counts = (
        trips.where(F.col("start_station_id") != 0)
        .groupBy("source_year", "start_station_id")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    return _top_by_year(counts, ["start_station_id"], "departures", k)


BUSIEST_STATIONS_BY_YEAR_SQL = """
WITH c AS (SELECT source_year, start_station_id, count(*) AS departures FROM clean_trips
           WHERE start_station_id <> 0 GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY source_year ORDER BY departures DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def station_rebalancing_needs(trips_with_stop: DataFrame, calendar: DataFrame) -> DataFrame:
    """Average hourly departures, arrivals and net gain of bikes per station on working days.

    Takes cleaned trips carrying the raw ``stop_time`` text. A departure counts
    in its start date and hour, an arrival in the date and hour of its stop
    time (trips whose stop time cannot be read add no arrival). Working days
    are calendar days that are neither weekend nor holiday; averages divide by
    the number of working days that have any trip. Station id 0 is left out.
    Stations that lose bikes in an hour (negative net) need refilling before it.
    """
    ends = trips_with_stop.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"), F.col("start_date").alias("day"),
                    F.col("start_hour").alias("hour"), F.lit(1).alias("dep"), F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"), parse_start_date("stop_time").alias("day"),
                    start_hour("stop_time").alias("hour"), F.lit(0).alias("dep"), F.lit(1).alias("arr"),
                ),
            )
        )
    ).where(F.col("day").isNotNull() & F.col("hour").isNotNull())
    # Stored with station 0, whose departures count for the days with any trip.
    cells = computed_once(ends.groupBy("station_id", "day", "hour").agg(F.sum("dep").alias("dep"), F.sum("arr").alias("arr")))
    workdays = calendar.where(~F.col("is_weekend") & F.col("holiday_name").isNull()).select(F.col("day"))
    on_workdays = join_small(cells.where("station_id <> 0"), workdays, "day", "inner")
    active_days = join_small(cells.where("dep > 0").select("day").distinct(), workdays, "day", "inner").count()
    n = float(max(active_days, 1))
    return (
        on_workdays.groupBy("station_id", "hour")
        .agg((F.sum("dep") / F.lit(n)).alias("avg_departures"), (F.sum("arr") / F.lit(n)).alias("avg_arrivals"))
        .withColumn("avg_net", F.col("avg_arrivals") - F.col("avg_departures"))
        .withColumn("workdays", F.lit(int(n)).cast("long"))
        .select("station_id", "hour", "workdays", "avg_departures", "avg_arrivals", "avg_net")
    )

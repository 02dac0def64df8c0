"""Which station a trip end belongs to: lost ids and one version at a time.

Both jobs first reduce the trips to their distinct station versions, whose number is
bounded by stations, names and the position grid, and work on those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.functions.columns import haversine
from cyclestat.operators.joins import join_small
from cyclestat.operators.stations import VERSION_KEYS, station_ends
from cyclestat.session import checkpoint_dir

LOST_KEYS = ("station_name", "lat", "lon")


def match_name(name: Column | str) -> Column:
    """A station name as it is compared: without blanks at its ends, in lower case."""
    return F.lower(F.trim(name))


def recovered_station_ids(trips: DataFrame) -> DataFrame:
    """One row per name and position of the trip ends that lost their station id:
    station_name, lat, lon, recovered_id and trip_ends.

    The id is that of the nearest trip end with a matching name; distances that agree
    to the millimetre are equal, and the smallest id wins. It is null when no end with
    an id has such a name.
    """
    checkpoint_dir(trips.sparkSession)
    # Stored, as lost and known ends would otherwise clean all trips twice.
    versions = station_ends(trips).groupBy(*VERSION_KEYS).agg(F.count(F.lit(1)).alias("trip_ends")).checkpoint()
    named = versions.withColumn("match", match_name("station_name"))
    lost = named.where(F.col("station_id") == 0).drop("station_id")
    known = named.where(F.col("station_id") != 0).select("match", "station_id", F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon")).distinct()
    distance = F.round(haversine("lat", "lon", "at_lat", "at_lon"), 6)
    nearest = F.min(F.when(F.col("station_id").isNotNull(), F.struct(distance.alias("km"), "station_id")))
    return (
        lost.join(known, "match", "left")
        .groupBy(*LOST_KEYS)
        .agg(nearest["station_id"].alias("recovered_id"), F.first("trip_ends").alias("trip_ends"))
    )


def with_recovered_ids(trips: DataFrame, recovered: DataFrame) -> DataFrame:
    """The trips with recovered ids in place of 0, on both ends. An id that could not be
    recovered stays 0; every other column stays as it is."""
    found = recovered.where(F.col("recovered_id").isNotNull())
    columns = trips.columns
    for side in ("start", "end"):
        lost = F.col(f"{side}_station_id") == 0
        lookup = found.select(*(F.col(c).alias(f"_{c}") for c in LOST_KEYS), F.col("recovered_id").alias("_id"))
        on = [F.when(lost, F.col(f"{side}_{c}")) == F.col(f"_{c}") for c in LOST_KEYS]
        trips = join_small(trips, lookup, on, "left").withColumn(f"{side}_station_id", F.coalesce("_id", f"{side}_station_id")).select(*columns)
    return trips


RECOVERED_STATION_IDS_SQL = """
WITH e AS (
  SELECT start_station_id AS id, start_lat AS lat, start_lon AS lon, start_station_name AS station_name FROM clean_trips
  UNION ALL
  SELECT end_station_id, end_lat, end_lon, end_station_name FROM clean_trips),
k AS (SELECT DISTINCT id, lat AS klat, lon AS klon, lower(trim(station_name)) AS name FROM e WHERE id <> 0),
l AS (SELECT station_name, lat, lon, count(*) AS trip_ends FROM e WHERE id = 0 GROUP BY ALL),
d AS (
  SELECT l.*, k.id, round(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(klat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(klat)) * pow(sin(radians(klon - lon) / 2), 2)))), 6) AS km
  FROM l LEFT JOIN k ON k.name = lower(trim(l.station_name)))
SELECT station_name, lat, lon, id AS recovered_id, trip_ends FROM d
QUALIFY row_number() OVER (PARTITION BY station_name, lat, lon ORDER BY km, id) = 1
"""


def station_dimension(trips: DataFrame) -> DataFrame:
    """One name and position per station at any time: station_id, valid_from, valid_to,
    lat, lon and station_name.

    A month's version is the one that most of its trip ends show; ties go to the
    smallest lat, lon and name. A row covers an unbroken run of months with one version
    and ends the day before the next; the latest row has no end. Months without trip
    ends keep the version before. Id 0 is left out.
    """
    ends = station_ends(trips, carry=("start_date",)).where(F.col("station_id") != 0)
    month = F.trunc("start_date", "month").alias("valid_from")
    counts = ends.groupBy(month, *VERSION_KEYS).agg(F.count(F.lit(1)).alias("n"))
    version = F.min(F.struct((-F.col("n")).alias("order"), "lat", "lon", "station_name")).alias("v")
    monthly = counts.groupBy("station_id", "valid_from").agg(version).select("station_id", "valid_from", F.struct("v.lat", "v.lon", "v.station_name").alias("v"))
    by_month = Window.partitionBy("station_id").orderBy("valid_from")
    changed = monthly.withColumn("before", F.lag("v").over(by_month)).where(F.col("before").isNull() | (F.col("v") != F.col("before")))
    return changed.select("station_id", "valid_from", F.date_sub(F.lead("valid_from").over(by_month), 1).alias("valid_to"), "v.lat", "v.lon", "v.station_name")


STATION_DIMENSION_SQL = """
WITH e AS (
  SELECT start_station_id AS station_id, start_lat AS lat, start_lon AS lon, start_station_name AS station_name, start_date FROM clean_trips
  UNION ALL
  SELECT end_station_id, end_lat, end_lon, end_station_name, start_date FROM clean_trips),
c AS (
  SELECT station_id, CAST(date_trunc('month', start_date) AS DATE) AS valid_from, lat, lon, station_name, count(*) AS n
  FROM e WHERE station_id <> 0 GROUP BY ALL),
m AS (
  SELECT * EXCLUDE (n) FROM c
  QUALIFY row_number() OVER (PARTITION BY station_id, valid_from ORDER BY n DESC, lat, lon, station_name) = 1),
r AS (
  SELECT * FROM m
  QUALIFY lag(struct_pack(lat, lon, station_name)) OVER (PARTITION BY station_id ORDER BY valid_from)
    IS DISTINCT FROM struct_pack(lat, lon, station_name))
SELECT station_id, valid_from,
  CAST(lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to, lat, lon, station_name
FROM r
"""

"""Per-bike usage: yearly and lifetime service, idle gaps and staff relocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.functions.columns import time_of_day_seconds


def bike_usage(trips: DataFrame) -> DataFrame:
    """Trips and ride minutes per bike within each source year."""
    return trips.groupBy("source_year", "bike_id").agg(
        F.count(F.lit(1)).alias("trips"), (F.sum("duration_s") / F.lit(60.0)).alias("total_minutes")
    )


BIKE_USAGE_SQL = """
SELECT source_year, bike_id, count(*) AS trips, CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes
FROM clean_trips GROUP BY ALL
"""


def bike_service_dates(trips: DataFrame) -> DataFrame:
    """First and last start date of each bike within each source year."""
    return trips.groupBy("source_year", "bike_id").agg(
        F.min("start_date").alias("first_date"), F.max("start_date").alias("last_date")
    )


BIKE_SERVICE_DATES_SQL = """
SELECT source_year, bike_id, min(start_date) AS first_date, max(start_date) AS last_date
FROM clean_trips GROUP BY ALL
"""


def bikes_by_year(trips: DataFrame) -> DataFrame:
    """Service dates, trips and ride time per bike and source year in one aggregation.

    Usage and service dates share input and keys, so one four-measure
    aggregate replaces a join of two grouped tables.
    """
    return (
        trips.groupBy("source_year", "bike_id")
        .agg(
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
            F.count(F.lit(1)).alias("trips"),
            F.sum("duration_s").alias("total_seconds"),
        )
        .withColumn("total_minutes", F.col("total_seconds") / F.lit(60.0))
    )


BIKES_BY_YEAR_SQL = """
SELECT source_year, bike_id, min(start_date) AS first_date, max(start_date) AS last_date, count(*) AS trips,
       CAST(sum(duration_s) AS BIGINT) AS total_seconds, CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes
FROM clean_trips GROUP BY ALL
"""


def bikes_lifetime(trips: DataFrame) -> DataFrame:
    """Service dates, trips and ride time per bike over all years."""
    return (
        trips.groupBy("bike_id")
        .agg(
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
            F.count(F.lit(1)).alias("trips"),
            F.sum("duration_s").alias("total_seconds"),
        )
        .withColumn("total_minutes", F.col("total_seconds") / F.lit(60.0))
    )


def merge_bike_years(by_year: DataFrame) -> DataFrame:
    """Lifetime rows from yearly bike rows: minimum, maximum and sums."""
    return (
        by_year.groupBy("bike_id")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("trips").alias("trips"),
            F.sum("total_seconds").alias("total_seconds"),
        )
        .withColumn("total_minutes", F.col("total_seconds") / F.lit(60.0))
    )


BIKES_LIFETIME_SQL = """
SELECT bike_id, min(start_date) AS first_date, max(start_date) AS last_date, count(*) AS trips,
       CAST(sum(duration_s) AS BIGINT) AS total_seconds, CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes
FROM clean_trips GROUP BY ALL
"""


def bike_idle_gaps(trips: DataFrame) -> DataFrame:
    """Active days per bike and the longest gap in days between consecutive active days.

    Trips are reduced to distinct (bike, day) pairs first, so the ordered
    window per bike holds at most one row per calendar day.
    """
    days = trips.select("bike_id", "start_date").distinct()
    w = Window.partitionBy("bike_id").orderBy("start_date")
    gaps = days.withColumn("gap", F.datediff("start_date", F.lag("start_date").over(w)))
    return gaps.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("active_days"), F.max("gap").cast("int").alias("max_gap_days")
    )


BIKE_IDLE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT bike_id, start_date FROM clean_trips),
g AS (SELECT bike_id, start_date, start_date - lag(start_date) OVER (PARTITION BY bike_id ORDER BY start_date) AS gap FROM d)
SELECT bike_id, count(*) AS active_days, CAST(max(gap) AS INTEGER) AS max_gap_days FROM g GROUP BY bike_id
"""


def start_instant_seconds(trips_with_text: DataFrame) -> F.Column:
    """Start instant in seconds since the epoch day: start_date plus the time of day in start_time."""
    return F.unix_date("start_date").cast("double") * F.lit(86400.0) + time_of_day_seconds("start_time")


def bike_relocations(trips_with_text: DataFrame) -> DataFrame:
    """Trips per bike and how often its next ride started elsewhere than its last ride ended.

    Takes cleaned trips carrying the raw ``start_time`` text. Identical trips
    count once. Each bike's trips are ordered by start instant, ties by end
    then start station id; a relocation is a consecutive pair where the later
    start id differs from the earlier end id, neither being 0.

    Since the instant starts with the date, consecutive pairs either share a
    day or join the last trip of one active day to the first of the next. Pairs
    within a day are ordered in windows keyed by (bike, day), so a bike with a
    very large share of all trips is still spread over its days; each day's
    first start and last end are kept with ``min_by``/``max_by``, and only
    these per-day rows (at most one per calendar day) are ordered per bike.
    """
    trips = trips_with_text.distinct().withColumn("instant", start_instant_seconds(trips_with_text))
    order = F.struct("instant", "end_station_id", "start_station_id")

    def moved(start_id: F.Column, prev_end: F.Column) -> F.Column:
        return (start_id != prev_end) & (start_id != 0) & (prev_end != 0)

    within = Window.partitionBy("bike_id", "start_date").orderBy("instant", "end_station_id", "start_station_id")
    days = (
        trips.withColumn("prev_end", F.lag("end_station_id").over(within))
        .groupBy("bike_id", "start_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(moved(F.col("start_station_id"), F.col("prev_end"))).alias("within_day"),
            F.min_by("start_station_id", order).alias("first_start"),
            F.max_by("end_station_id", order).alias("last_end"),
        )
    )
    across = Window.partitionBy("bike_id").orderBy("start_date")
    return (
        days.withColumn("prev_day_end", F.lag("last_end").over(across))
        .groupBy("bike_id")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("within_day") + F.count_if(moved(F.col("first_start"), F.col("prev_day_end")))).alias("relocations"),
        )
    )


BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM clean_trips),
i AS (
  SELECT bike_id, start_station_id, end_station_id,
    epoch(CAST(start_date AS TIMESTAMP))
    + TRY_CAST(regexp_extract(start_time, '^[^ ]* ([0-9]+):([0-9]+)', 1) AS INTEGER) * 3600
    + TRY_CAST(regexp_extract(start_time, '^[^ ]* ([0-9]+):([0-9]+)', 2) AS INTEGER) * 60
    + coalesce(TRY_CAST(NULLIF(regexp_extract(start_time, '^[^ ]* [0-9]+:[0-9]+:([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE), 0) AS instant
  FROM t),
l AS (
  SELECT bike_id, start_station_id,
    lag(end_station_id) OVER (PARTITION BY bike_id ORDER BY instant, end_station_id, start_station_id) AS prev_end
  FROM i)
SELECT bike_id, count(*) AS trips,
       count_if(start_station_id <> prev_end AND start_station_id <> 0 AND prev_end <> 0) AS relocations
FROM l GROUP BY bike_id
"""

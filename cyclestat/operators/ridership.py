"""Ridership summaries over cleaned trips.

All are single-level aggregates: Spark plans them as a partial aggregate in
the scan stage and one hash-partitioned final aggregate, so only per-key
partial rows cross the shuffle. Derived series (rolling totals, growth,
shares) are computed on the already-aggregated rows, which are small (one row
per day or month), and never on the trip rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.config import EARTH_RADIUS_KM
from cyclestat.functions.columns import haversine
from cyclestat.operators.joins import join_small
from cyclestat.session import computed_once


def _minutes(seconds_col: str = "duration_s") -> F.Column:
    # Sum whole seconds, divide once: the result does not depend on partitioning.
    return (F.sum(seconds_col) / F.lit(60.0)).alias("total_minutes")


def trips_daily(trips: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Trips and total ride minutes per start date; days without trips are absent.

    ``by`` adds leading keys, such as source_year for a per-year slice.
    """
    return trips.groupBy(*by, "start_date").agg(F.count(F.lit(1)).alias("trips"), _minutes())


TRIPS_DAILY_SQL = """
SELECT start_date, count(*) AS trips, CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes
FROM clean_trips GROUP BY start_date
"""


def trips_hourly(trips: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Trips and total ride minutes per start date and start hour."""
    return trips.groupBy(*by, "start_date", "start_hour").agg(
        F.count(F.lit(1)).alias("trips"), _minutes()
    )


TRIPS_HOURLY_SQL = """
SELECT start_date, start_hour, count(*) AS trips, CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes
FROM clean_trips GROUP BY start_date, start_hour
"""


def monthly_ridership(trips: DataFrame) -> DataFrame:
    """Trips, minutes and average minutes per calendar month of start and user type."""
    return (
        trips.groupBy(
            F.year("start_date").alias("year"), F.month("start_date").alias("month"), "user_type"
        )
        .agg(F.count(F.lit(1)).alias("trips"), _minutes())
        .withColumn("avg_minutes", F.col("total_minutes") / F.col("trips"))
    )


MONTHLY_RIDERSHIP_SQL = """
SELECT CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month, user_type,
       count(*) AS trips, CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes,
       CAST(sum(duration_s) AS DOUBLE) / 60.0 / count(*) AS avg_minutes
FROM clean_trips GROUP BY ALL
"""


def yearly_growth(trips: DataFrame) -> DataFrame:
    """Trips per calendar year of start, with the previous year's trips and the growth rate.

    The previous year comes from an equi-join of the yearly totals with
    themselves shifted by one year, so a year without trips gives null rather
    than the last year that had trips.
    """
    yearly = trips.groupBy(F.year("start_date").alias("year")).agg(F.count(F.lit(1)).alias("trips"))
    prev = yearly.select((F.col("year") + 1).alias("year"), F.col("trips").alias("prev_trips"))
    return (
        yearly.join(prev, "year", "left")
        .withColumn("growth", F.col("trips") / F.col("prev_trips") - F.lit(1.0))
        .select("year", "trips", "prev_trips", "growth")
    )


YEARLY_GROWTH_SQL = """
WITH y AS (SELECT CAST(year(start_date) AS INTEGER) AS year, count(*) AS trips FROM clean_trips GROUP BY 1)
SELECT a.year, a.trips, b.trips AS prev_trips, a.trips / b.trips - 1 AS growth
FROM y a LEFT JOIN y b ON b.year = a.year - 1
"""


def rolling_7day_trips(trips: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips and the trailing total over the ``days`` calendar days ending each day.

    Each day's count is sent to the ``days`` days whose window holds it and
    summed there, so days without trips count 0 and no global ordered window
    (a single partition) is needed.
    """
    daily = computed_once(trips.groupBy("start_date").agg(F.count(F.lit(1)).alias("trips")))
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("lag"), "start_date", "trips"
    ).select(F.date_add("start_date", F.col("lag")).alias("start_date"), F.col("trips").alias("t"))
    window_sums = spread.groupBy("start_date").agg(F.sum("t").alias("trips_7d"))
    return daily.join(window_sums, "start_date", "inner").select("start_date", "trips", "trips_7d")


ROLLING_7DAY_TRIPS_SQL = """
WITH d AS (SELECT start_date, count(*) AS trips FROM clean_trips GROUP BY 1)
SELECT a.start_date, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d
FROM d a JOIN d b ON b.start_date BETWEEN a.start_date - INTERVAL 6 DAY AND a.start_date
GROUP BY a.start_date, a.trips
"""


def iso_day_of_week(c) -> F.Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(c) + 1


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips per weekday and hour, with the weekday's active days and the average per day."""
    by_date_hour = trips.groupBy("start_date", "start_hour").agg(F.count(F.lit(1)).alias("n"))
    # Each day counts in the cell of its first hour; so the trips are read once.
    first = F.row_number().over(Window.partitionBy("start_date").orderBy("start_hour")) == 1
    with_dow = by_date_hour.where("start_date is not null").select("*", iso_day_of_week("start_date").alias("day_of_week"), first.alias("first"))
    cells = with_dow.groupBy("day_of_week", "start_hour").agg(F.sum("n").alias("trips"), F.count_if("first").alias("days"))
    return (
        cells.withColumn("days", F.sum("days").over(Window.partitionBy("day_of_week")))
        .withColumn("avg_trips", F.col("trips") / F.col("days"))
        .select("day_of_week", "start_hour", "trips", "days", "avg_trips")
    )


WEEKDAY_HOUR_PROFILE_SQL = """
WITH c AS (SELECT CAST(isodow(start_date) AS INTEGER) AS day_of_week, start_hour, count(*) AS trips
           FROM clean_trips GROUP BY 1, 2),
     d AS (SELECT CAST(isodow(start_date) AS INTEGER) AS day_of_week, count(DISTINCT start_date) AS days
           FROM clean_trips GROUP BY 1)
SELECT c.day_of_week, c.start_hour, c.trips, d.days, c.trips / d.days AS avg_trips
FROM c JOIN d USING (day_of_week)
"""


def holiday_ridership(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Days, trips and trips per day by year and day kind (holiday, weekend, workday, unknown).

    Trips are reduced to one row per date before the calendar lookup, so the
    join only ever sees as many rows as there are days.
    """
    daily = trips.groupBy("start_date").agg(F.count(F.lit(1)).alias("trips"))
    cal = calendar.select(F.col("day").alias("start_date"), "holiday_name", "is_weekend")
    kinds = join_small(daily, cal, "start_date", "left").withColumn(
        "day_kind",
        F.when(F.col("holiday_name").isNotNull(), "holiday")
        .when(F.col("is_weekend").isNull(), "unknown")
        .when(F.col("is_weekend"), "weekend")
        .otherwise("workday"),
    )
    return (
        kinds.groupBy(F.year("start_date").alias("year"), "day_kind")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("trips").alias("trips"))
        .withColumn("avg_trips", F.col("trips") / F.col("days"))
    )


HOLIDAY_RIDERSHIP_SQL = """
WITH d AS (SELECT start_date, count(*) AS trips FROM clean_trips GROUP BY 1),
k AS (
  SELECT d.start_date, d.trips,
    CASE WHEN c.day IS NULL THEN 'unknown' WHEN c.holiday_name IS NOT NULL THEN 'holiday'
         WHEN c.is_weekend THEN 'weekend' ELSE 'workday' END AS day_kind
  FROM d LEFT JOIN calendar_days c ON c.day = d.start_date)
SELECT CAST(year(start_date) AS INTEGER) AS year, day_kind, count(*) AS days,
       CAST(sum(trips) AS BIGINT) AS trips, sum(trips) / count(*) AS avg_trips
FROM k GROUP BY 1, 2
"""


def gender_mix_monthly(trips: DataFrame, genders: DataFrame) -> DataFrame:
    """Trips and share of the month's trips per gender label and start month (yyyymm)."""
    by_code = trips.groupBy(
        (F.year("start_date") * 100 + F.month("start_date")).alias("yyyymm"), "gender"
    ).agg(F.count(F.lit(1)).alias("trips"))
    labels = genders.select(F.col("gender_code").alias("gender"), "gender_label")
    labelled = join_small(by_code, labels, "gender", "left")
    cells = labelled.groupBy("yyyymm", "gender_label").agg(F.sum("trips").alias("trips"))
    month_total = cells.groupBy("yyyymm").agg(F.sum("trips").alias("month_trips"))
    return (
        cells.join(month_total, "yyyymm")
        .withColumn("share", F.col("trips") / F.col("month_trips"))
        .select("yyyymm", "gender_label", "trips", "share")
    )


GENDER_MIX_MONTHLY_SQL = """
WITH c AS (
  SELECT CAST(year(t.start_date) * 100 + month(t.start_date) AS INTEGER) AS yyyymm, g.gender_label, count(*) AS trips
  FROM clean_trips t LEFT JOIN gender_codes g ON g.gender_code = t.gender GROUP BY 1, 2)
SELECT yyyymm, gender_label, trips, trips / sum(trips) OVER (PARTITION BY yyyymm) AS share FROM c
"""


def subscriber_share_daily(trips: DataFrame) -> DataFrame:
    """Trips per day and the share taken by user type exactly 'Subscriber'."""
    return (
        trips.groupBy("start_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("user_type") == "Subscriber").alias("subscriber_trips"),
        )
        .withColumn("share", F.col("subscriber_trips") / F.col("trips"))
    )


SUBSCRIBER_SHARE_DAILY_SQL = """
SELECT start_date, count(*) AS trips, count_if(user_type = 'Subscriber') AS subscriber_trips,
       count_if(user_type = 'Subscriber') / count(*) AS share
FROM clean_trips GROUP BY 1
"""


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Trips per day and the share that end at their start station (id not 0)."""
    is_round = (F.col("start_station_id") == F.col("end_station_id")) & (F.col("start_station_id") != 0)
    return (
        trips.groupBy("start_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(is_round).alias("round_trips"))
        .withColumn("share", F.col("round_trips") / F.col("trips"))
    )


ROUND_TRIP_SHARE_SQL = """
SELECT start_date, count(*) AS trips,
       count_if(start_station_id = end_station_id AND start_station_id <> 0) AS round_trips,
       count_if(start_station_id = end_station_id AND start_station_id <> 0) / count(*) AS share
FROM clean_trips GROUP BY 1
"""


def trip_distance_daily(trips: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Straight-line kilometres ridden per day between rounded station positions.

    Trips with station id 0 at either end have no trusted position and are left out.
    """
    known = trips.where((F.col("start_station_id") != 0) & (F.col("end_station_id") != 0))
    km = haversine("start_lat", "start_lon", "end_lat", "end_lon", radius_km)
    return (
        known.groupBy("start_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(km).alias("total_km"))
        .withColumn("avg_km", F.col("total_km") / F.col("trips"))
    )


TRIP_DISTANCE_DAILY_SQL = """
WITH k AS (
  SELECT start_date,
    2 * 6371.0088 * asin(sqrt(least(1.0,
      pow(sin(radians(end_lat - start_lat) / 2), 2)
      + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lon - start_lon) / 2), 2)))) AS km
  FROM clean_trips WHERE start_station_id <> 0 AND end_station_id <> 0)
SELECT start_date, count(*) AS trips, sum(km) AS total_km, sum(km) / count(*) AS avg_km FROM k GROUP BY 1
"""


def duration_percentiles_daily(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of ride minutes per day (linear interpolation).

    Spark's exact percentile keeps a count per distinct value and merges
    partial counts across the shuffle; durations are whole seconds, so the
    state per day is bounded by the number of distinct durations.
    """
    return trips.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile("duration_min", F.lit(0.5)).alias("p50_minutes"),
        F.percentile("duration_min", F.lit(0.9)).alias("p90_minutes"),
    )


DURATION_PERCENTILES_DAILY_SQL = """
SELECT start_date, count(*) AS trips, quantile_cont(duration_min, 0.5) AS p50_minutes,
       quantile_cont(duration_min, 0.9) AS p90_minutes
FROM clean_trips GROUP BY 1
"""


def unusual_days(trips: DataFrame, calendar: DataFrame, factor: float = 2) -> DataFrame:
    """Days with over ``factor`` times more or fewer trips than usual for their weekday.

    Usual is the median of the same weekday in the four weeks before and after. Each
    day's count is handed to the days it is compared with, so no window spans all days.
    """
    counts = trips.groupBy(F.col("start_date").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    days = (
        calendar.where(F.col("day").between(F.lit(span["first"]), F.lit(span["last"]))).select("day", "holiday_name")
        .join(counts, "day", "left").na.fill(0, ["trips"])
    )
    weeks = F.array(*(F.lit(7 * w) for w in range(-4, 5) if w))
    usual = days.select(F.explode(F.transform(weeks, lambda n: F.date_add("day", n))).alias("day"), "trips").groupBy("day").agg(
        F.percentile("trips", F.lit(0.5)).alias("expected")
    )
    broken = (F.col("trips") > F.col("expected") * factor) | (F.col("trips") < F.col("expected") / factor)
    return days.join(usual, "day").where(broken).select("day", "trips", "expected", "holiday_name")


UNUSUAL_DAYS_SQL = """
WITH t AS (SELECT start_date AS day, count(*) AS n FROM clean_trips GROUP BY 1),
d AS (SELECT day, coalesce(n, 0) AS trips, holiday_name FROM calendar_days LEFT JOIN t USING (day)
      WHERE day BETWEEN (SELECT min(day) FROM t) AND (SELECT max(day) FROM t)),
e AS (SELECT a.day, a.trips, a.holiday_name, median(b.trips) AS expected
      FROM d a JOIN d b ON abs(b.day - a.day) IN (7, 14, 21, 28) GROUP BY ALL)
SELECT day, trips, expected, holiday_name FROM e WHERE trips > 2 * expected OR trips < expected / 2
"""

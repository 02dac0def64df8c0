"""Rider segments: trips per day by gender, age bracket and user type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.config import AGE_EDGES, age_bracket_labels
from cyclestat.session import computed_once

SEGMENT_KEYS = ("start_date", "gender", "age_bracket", "user_type")


def rider_segments(trips: DataFrame) -> DataFrame:
    """Trips per (start_date, gender, age_bracket, user_type) that occur.

    Trips without an age bracket are left out; user types compare exactly.
    """
    return (
        trips.where(F.col("age_bracket").isNotNull())
        .groupBy(*SEGMENT_KEYS)
        .agg(F.count(F.lit(1)).alias("trips"))
    )


RIDER_SEGMENTS_SQL = """
SELECT start_date, gender, age_bracket, user_type, count(*) AS trips
FROM clean_trips WHERE age_bracket IS NOT NULL GROUP BY ALL
"""


def rider_segments_dense(trips: DataFrame, edges: tuple[int, ...] = AGE_EDGES) -> DataFrame:
    """Full segment grid per source year, empty cells holding 0 trips.

    For each year the grid is every start date x gender x user type seen in
    that year's trips, times every age bracket.

    One aggregation over the trips feeds both the occupied cells and the
    per-year domains (trips without a bracket still contribute their date,
    gender and user type), so the trips are scanned and cleaned once.
    """
    return segment_grid(computed_once(trips.groupBy("source_year", *SEGMENT_KEYS).agg(F.count(F.lit(1)).alias("trips"))), edges)


def segment_grid(counted: DataFrame, edges: tuple[int, ...] = AGE_EDGES) -> DataFrame:
    """The full grid from trips counted by source year and segment, each segment once.

    Each year's domains are small sets bounded by the calendar and the code lists
    (not by trip volume); the grid is their ``explode`` product per year, so
    no join pairs rows, and it meets the occupied cells in one keyed join.
    """
    cells = counted.where(F.col("age_bracket").isNotNull())
    domains = counted.groupBy("source_year").agg(
        F.array_distinct(F.collect_list("start_date")).alias("dates"),
        F.array_distinct(F.collect_list("gender")).alias("genders"),
        F.array_distinct(F.collect_list("user_type")).alias("user_types"),
    )
    labels = F.array(*[F.lit(x) for x in age_bracket_labels(edges)])
    grid = (
        domains.select("source_year", F.explode("dates").alias("start_date"), "genders", "user_types")
        .select("source_year", "start_date", F.explode("genders").alias("gender"), "user_types")
        .select("source_year", "start_date", "gender", F.explode("user_types").alias("user_type"))
        .select("source_year", "start_date", "gender", "user_type", F.explode(labels).alias("age_bracket"))
    )
    keys = ["source_year", *SEGMENT_KEYS]
    return grid.join(cells, keys, "left").select(
        *keys, F.coalesce(F.col("trips"), F.lit(0).cast("long")).alias("trips")
    )


RIDER_SEGMENTS_DENSE_SQL = """
WITH d AS (SELECT DISTINCT source_year, start_date FROM clean_trips),
g AS (SELECT DISTINCT source_year, gender FROM clean_trips),
u AS (SELECT DISTINCT source_year, user_type FROM clean_trips),
b AS (SELECT unnest(['(-1, 1]', '(1, 18]', '(18, 25]', '(25, 45]', '(45, 65]', '(65, 100]', '(100, 1000]']) AS age_bracket),
c AS (SELECT source_year, start_date, gender, age_bracket, user_type, count(*) AS trips
      FROM clean_trips WHERE age_bracket IS NOT NULL GROUP BY ALL)
SELECT d.source_year, d.start_date, g.gender, b.age_bracket, u.user_type, coalesce(c.trips, 0) AS trips
FROM d JOIN g USING (source_year) JOIN u USING (source_year) CROSS JOIN b
LEFT JOIN c ON c.source_year = d.source_year AND c.start_date = d.start_date AND c.gender = g.gender
  AND c.age_bracket = b.age_bracket AND c.user_type = u.user_type
"""

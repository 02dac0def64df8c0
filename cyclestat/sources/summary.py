"""Summary tables on disk: CSV folders with a header line in every part file.

Writers keep text verbatim (no trimming of leading or trailing blanks) so
station names survive a round trip. Yearly tables are partitioned by
``source_year`` and rewritten with dynamic partition overwrite, so a reload of
one year replaces only that year's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: str | None = None,
) -> None:
    """Write ``df`` as a CSV table with a header line.

    mode 'overwrite' with ``partition_by`` replaces only the partitions present
    in ``df``; 'append' adds a batch without touching earlier files.
    """
    writer = df.write.mode(mode).options(**_CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV table back by its header, with a known schema or inferred types.

    Header lines are dropped from every part file. With a schema, partition
    columns found in folder names (such as source_year=2014) are appended.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


# Schemas of the written dashboard tables (partition columns excluded).
TABLE_SCHEMAS = {
    "trips_daily": "start_date date, trips bigint, total_minutes double",
    "trips_hourly": "start_date date, start_hour int, trips bigint, total_minutes double",
    "rider_segments_dense": "start_date date, gender int, age_bracket string, user_type string, trips bigint",
    "stations_by_year": "station_id bigint, lat double, lon double, station_name string",
    "station_departures": "start_date date, start_station_id bigint, start_lat double, start_lon double, trips bigint",
    "bikes_by_year": "bike_id bigint, first_date date, last_date date, trips bigint, total_seconds bigint, total_minutes double",
    "stations": "station_id bigint, lat double, lon double, station_name string",
}

"""Report jobs: each takes a session and the folder holding the landing tables.

A job reads ``trip_records`` and ``trip_files`` (plus a lookup table where it
needs one), cleans the trips with the shared rules and applies one summary.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.config import DEFAULT_CONFIG, CleaningConfig
from cyclestat.functions import columns
from cyclestat.operators import (
    bike_moves,
    bikes,
    cleaning,
    cleaning_sql,
    clusters,
    deliveries,
    graph,
    learning,
    operations,
    profiling,
    ridership,
    segments,
    sketches,
    station_activity,
    station_identity,
    stations,
)
from cyclestat.plans import comparison, dashboard, imports, published, refresh
from cyclestat.session import checkpoint_dir
from cyclestat.sources import files as delivered
from cyclestat.sources import tables

REFRESH_CUTOFF = "2020-01-01 00:00:00"


def cleaned(spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT_CONFIG, keep=()) -> DataFrame:
    """Cleaned trips of the landing tables in ``data_dir``."""
    return cleaning.clean_trips(
        tables.trip_records(spark, data_dir), tables.trip_files(spark, data_dir), config, keep
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir)


def trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.trips_daily(cleaned(spark, data_dir))


def trips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.trips_hourly(cleaned(spark, data_dir))


def monthly_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.monthly_ridership(cleaned(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.yearly_growth(cleaned(spark, data_dir))


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.rolling_7day_trips(cleaned(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.weekday_hour_profile(cleaned(spark, data_dir))


def holiday_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.holiday_ridership(cleaned(spark, data_dir), tables.calendar_days(spark, data_dir))


def gender_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.gender_mix_monthly(cleaned(spark, data_dir), tables.gender_codes(spark, data_dir))


def subscriber_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.subscriber_share_daily(cleaned(spark, data_dir))


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.round_trip_share(cleaned(spark, data_dir))


def trip_distance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.trip_distance_daily(cleaned(spark, data_dir))


def duration_percentiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.duration_percentiles_daily(cleaned(spark, data_dir))


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rider_segments(cleaned(spark, data_dir))


def rider_segments_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rider_segments_dense(cleaned(spark, data_dir))


def stations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.stations_by_year(cleaned(spark, data_dir))


def stations_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.stations(cleaned(spark, data_dir))


def distinct_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.distinct_station_role(cleaned(spark, data_dir), "start")


def stations_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.ordered_stations(stations.stations(cleaned(spark, data_dir)))


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_versions(cleaned(spark, data_dir))


def station_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_coordinate_drift(cleaned(spark, data_dir))


def station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_departures(cleaned(spark, data_dir), with_coords=True)


def station_departures_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_departures(cleaned(spark, data_dir), with_coords=False)


def station_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_arrivals(cleaned(spark, data_dir))


def station_net_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_net_flow_daily(cleaned(spark, data_dir))


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_flows(cleaned(spark, data_dir))


def top_routes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.top_routes_by_year(cleaned(spark, data_dir))


def busiest_stations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.busiest_stations_by_year(cleaned(spark, data_dir))


def bike_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.bike_usage(cleaned(spark, data_dir))


def bike_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.bike_service_dates(cleaned(spark, data_dir))


def bikes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.bikes_by_year(cleaned(spark, data_dir))


def bikes_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.bikes_lifetime(cleaned(spark, data_dir))


def bike_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.bike_idle_gaps(cleaned(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.bike_relocations(cleaned(spark, data_dir, keep=("start_time",)))


def value_counts(spark: SparkSession, data_dir: str, column: str = "birth_year") -> DataFrame:
    return profiling.value_counts(cleaned(spark, data_dir), column)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = cleaning.considered_lines(tables.trip_records(spark, data_dir), tables.trip_files(spark, data_dir))
    return profiling.null_counts(lines.where(F.col("overflow").isNull()))


def null_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_token_profile(tables.trip_records(spark, data_dir))


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_format_profile(tables.trip_records(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_trip_rows(tables.trip_records(spark, data_dir))


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_trip_rows(cleaned(spark, data_dir))


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.header_variants(tables.trip_files(spark, data_dir))


def duplicate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_source_files(tables.trip_files(spark, data_dir))


def late_file_deliveries(spark: SparkSession, data_dir: str, days: int = 31) -> DataFrame:
    return profiling.late_file_deliveries(tables.trip_files(spark, data_dir), days)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return profiling.preview(ridership.trips_daily(cleaned(spark, data_dir)), ["start_date"], n)


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.file_row_counts(tables.trip_records(spark, data_dir), tables.trip_files(spark, data_dir))


def drop_missing_end_station(spark: SparkSession, data_dir: str) -> DataFrame:
    config = CleaningConfig(missing_end_station="drop")
    return cleaning.trips_per_year(cleaned(spark, data_dir, config))


def cleaning_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_reasons(
        cleaning.quarantined_lines(tables.trip_records(spark, data_dir), tables.trip_files(spark, data_dir))
    )


def clean_trips_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned trips and quarantined lines (with reasons) to ``out_dir``; return the quarantine.

    The typed lines are computed once and persisted, then split into the two
    tables, so the raw input is read a single time.
    """
    out_dir = out_dir or fresh_output_dir(spark, "quarantine")
    records, files = tables.trip_records(spark, data_dir), tables.trip_files(spark, data_dir)
    return cleaning.write_clean_and_quarantine(records, files, out_dir, spark)


def dry_run_sample_folder(spark: SparkSession, data_dir: str, folder: str = "9999") -> DataFrame:
    """Daily summary over the sample folder's trips only; writes nothing."""
    config = CleaningConfig(folders=(folder,))
    return ridership.trips_daily(cleaned(spark, data_dir, config))


def append_summary(
    spark: SparkSession, data_dir: str, first_year: int = 2014, second_year: int = 2015, table_path: str | None = None
) -> DataFrame:
    """Create a daily summary table from one year's files, append a second year's, read it back."""
    table_path = table_path or fresh_output_dir(spark, "append-summary")
    return imports.append_summary(cleaned(spark, data_dir), first_year, second_year, table_path, spark)


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's checkpoint folder for a job's own output."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def recover_station_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all cleaned trips to ``out_dir``, with lost station ids found again by name
    and position; return what each lost name and position was taken for."""
    trips = cleaned(spark, data_dir)
    recovered = station_identity.recovered_station_ids(trips).checkpoint()
    station_identity.with_recovered_ids(trips, recovered).write.mode("overwrite").parquet(out_dir or fresh_output_dir(spark, "recovered"))
    return recovered


def build_station_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the station dimension to ``out_dir``, replacing an earlier one; return it as written."""
    out_dir = out_dir or fresh_output_dir(spark, "station-dimension")
    dimension = station_identity.station_dimension(cleaned(spark, data_dir))
    dimension.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(dimension.schema).parquet(out_dir)


def publish_trips_by_month(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Add the trips of new files to the published trip table; return its months."""
    table_dir = table_dir or fresh_output_dir(spark, "published")
    published.publish_trips(tables.trip_records(spark, data_dir), tables.trip_files(spark, data_dir), table_dir)
    return published.published_months(spark, table_dir)


def export_dashboard_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the seven dashboard tables as sorted CSV files."""
    return dashboard.export_dashboard_tables(cleaned(spark, data_dir), out_dir or fresh_output_dir(spark, "export"))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by the shape of their day."""
    return clusters.station_usage_clusters(cleaned(spark, data_dir))


def approx_distinct_bikes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_bikes_daily(cleaned(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_duration_quantiles(cleaned(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_routes(cleaned(spark, data_dir))


def sample_trips_by_year(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sketches.sample_trips_by_year(cleaned(spark, data_dir), fraction, seed)


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return graph.connected_components(cleaned(spark, data_dir))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return graph.pagerank(cleaned(spark, data_dir))


def station_hops_from_hub(spark: SparkSession, data_dir: str, hub: int = 3006) -> DataFrame:
    checkpoint_dir(spark)
    return graph.hops_from(cleaned(spark, data_dir), hub)


def user_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.user_type_classifier(spark, cleaned(spark, data_dir))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.station_demand_forecast(cleaned(spark, data_dir))


def scan_year_range(
    spark: SparkSession, data_dir: str, first_year: int = 2013, last_year: int = 2020, pattern: str = "*bikeshare*"
) -> DataFrame:
    """Files of the listing an import of first..last would read (year folders only, name glob)."""
    return delivered.scan_year_range(tables.trip_files(spark, data_dir), first_year, last_year, pattern)


def station_rebalancing_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average hourly departures, arrivals and net gain per station on working days."""
    trips = cleaned(spark, data_dir, keep=("stop_time",))
    return stations.station_rebalancing_needs(trips, tables.calendar_days(spark, data_dir))


def station_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.station_idle_days(cleaned(spark, data_dir))


def trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.trip_duration_outliers(cleaned(spark, data_dir))


def rider_age_profile_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.rider_age_profile_by_station(cleaned(spark, data_dir))


def fleet_in_service_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.fleet_in_service_daily(cleaned(spark, data_dir), tables.calendar_days(spark, data_dir))


def ride_time_by_clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = cleaned(spark, data_dir, keep=("start_time",))
    return operations.ride_time_by_clock_hour(trips, tables.calendar_days(spark, data_dir))


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.overlapping_rides(cleaned(spark, data_dir, keep=("start_time",)))


def station_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes standing at each station through each day."""
    return station_activity.station_stock_daily(cleaned(spark, data_dir, keep=("start_time",)), tables.calendar_days(spark, data_dir))


def new_station_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether new stations bring rides or take them from their neighbours."""
    return station_activity.new_station_impact(cleaned(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which ridership broke from its pattern."""
    return ridership.unusual_days(cleaned(spark, data_dir), tables.calendar_days(spark, data_dir))


def reconcile_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare delivered files with their delivery notes. The rows are written to
    ``<out_dir>/reconciled`` and those of complete files, which an import may load, to
    ``<out_dir>/released``."""
    out_dir = (out_dir or fresh_output_dir(spark, "deliveries")).rstrip("/")
    checked = deliveries.reconciled_deliveries(
        tables.trip_records(spark, data_dir), tables.trip_files(spark, data_dir), tables.read_table(spark, data_dir, "delivery_notes")
    )
    checked.write.parquet(f"{out_dir}/reconciled")
    checked = spark.read.parquet(f"{out_dir}/reconciled")
    checked.where("status = 'complete'").select("file_path").write.parquet(f"{out_dir}/released")
    return checked


def released_trips(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Cleaned trips of the files that ``reconcile_deliveries`` released into ``out_dir``."""
    released = spark.read.parquet(f"{out_dir.rstrip('/')}/released")
    files = tables.trip_files(spark, data_dir).join(released, "file_path", "left_semi")
    return cleaning.clean_trips(tables.trip_records(spark, data_dir), files)


def plan_bike_moves_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each night's truck moves between stations, with the least distance."""
    return bike_moves.plan_bike_moves_daily(cleaned(spark, data_dir))


def compare_imports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What it does to the dashboard tables to leave out trips without an end station
    instead of booking them on station 0. Both sets of tables go to ``<out_dir>/filled``
    and ``<out_dir>/dropped``, the differing rows to ``<out_dir>/differences``."""
    out_dir = (out_dir or fresh_output_dir(spark, "comparison")).rstrip("/")
    filled = comparison.write_tables(cleaned(spark, data_dir), f"{out_dir}/filled")
    dropped = comparison.write_tables(cleaned(spark, data_dir, CleaningConfig(missing_end_station="drop")), f"{out_dir}/dropped")
    return comparison.compare_tables(filled, dropped, f"{out_dir}/differences")


def refresh_dashboard_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Build the dashboard tables from the files landed up to ``cutoff``, then bring them up
    to date from the later files alone; returns what the second step changed."""
    store_dir = store_dir or fresh_output_dir(spark, "dashboard-store")
    records, files = tables.trip_records(spark, data_dir), tables.trip_files(spark, data_dir)
    refresh.refresh_tables(records, files.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz")), store_dir)
    return refresh.refresh_tables(records, files, store_dir)


# Column rules applied to the distinct raw values of the considered lines, one
# report per rule: what each spelling found in the delivered data turns into.


def _considered(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = cleaning.considered_lines(tables.trip_records(spark, data_dir), tables.trip_files(spark, data_dir))
    return lines.where(F.col("overflow").isNull())


def _rule_values(spark: SparkSession, data_dir: str, source: str, rules: dict) -> DataFrame:
    values = _considered(spark, data_dir).select(F.col(source).alias("raw_text")).distinct()
    text = columns.null_if_missing(F.col("raw_text"))
    return values.select("raw_text", *[rule(text).alias(name) for name, rule in rules.items()])


def fill_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each start station id spelling and the id it becomes (missing or unreadable: 0)."""
    return _rule_values(
        spark, data_dir, "start_station_id", {"station_id": lambda t: F.coalesce(columns.lenient_long(t), F.lit(0).cast("long"))}
    )


def cast_lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bike id spelling read as a decimal truncated toward zero (null when unreadable)."""
    return _rule_values(spark, data_dir, "bike_id", {"value": columns.lenient_long})


def round_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each start latitude spelling rounded half-to-even at three decimals."""
    return _rule_values(spark, data_dir, "start_lat", {"value": lambda t: columns.round_coord(t, 3)})


def impute_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each birth year spelling and its value after the fill (missing or \\N: 2020)."""
    raw = F.col("raw_text")
    values = _considered(spark, data_dir).select(F.col("birth_year").alias("raw_text")).distinct()
    sentinel = columns.is_missing(raw) | raw.isin(list(DEFAULT_CONFIG.birth_year_sentinels))
    filled = F.when(sentinel, F.lit(DEFAULT_CONFIG.default_birth_year)).otherwise(columns.lenient_int(raw))
    return values.select("raw_text", filled.alias("birth_year"))


def split_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each start time spelling cut into the date text and the hour digits."""
    return _rule_values(spark, data_dir, "start_time", {"date_text": columns.date_text, "hour_text": columns.hour_digits})


def parse_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each start time spelling and the date parsed from it (null when unreadable)."""
    return _rule_values(spark, data_dir, "start_time", {"start_date": columns.parse_start_date})


def start_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each start time spelling and its hour 0-23 (null when unreadable)."""
    return _rule_values(spark, data_dir, "start_time", {"start_hour": columns.start_hour})


def file_yearmonth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded file and the yyyyMM taken from the first six characters of its name."""
    files = _considered(spark, data_dir).select("source_file").distinct()
    return files.select("source_file", columns.file_yearmonth("source_file").alias("yearmonth"))


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip length in seconds among cleaned trips and the same in minutes."""
    return cleaned(spark, data_dir).select("duration_s", "duration_min").distinct()


def rider_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each birth year among cleaned trips, the rider age it gives and its age bracket."""
    return cleaned(spark, data_dir).select("birth_year", "rider_age", "age_bracket").distinct()


def _rule_sql(source: str, exprs: str) -> str:
    return f"""
WITH l AS ({cleaning_sql.CONSIDERED_LINES_SQL}),
v AS (SELECT DISTINCT {source} AS raw_text FROM l),
t AS (SELECT raw_text, {cleaning_sql.missing_to_null_sql("raw_text")} AS txt FROM v)
SELECT raw_text, {exprs} FROM t
"""


FILL_STATION_IDS_SQL = _rule_sql("start_station_id", "coalesce(TRY_CAST(trunc(TRY_CAST(txt AS DOUBLE)) AS BIGINT), 0) AS station_id")
CAST_LENIENT_INT_SQL = _rule_sql("bike_id", "TRY_CAST(trunc(TRY_CAST(txt AS DOUBLE)) AS BIGINT) AS value")
ROUND_COORDINATES_SQL = _rule_sql("start_lat", "round_even(TRY_CAST(txt AS DOUBLE) * 1000, 0) / 1000 AS value")
IMPUTE_BIRTH_YEAR_SQL = _rule_sql(
    "birth_year",
    "CASE WHEN txt IS NULL OR txt = '\\N' THEN 2020 ELSE TRY_CAST(trunc(TRY_CAST(txt AS DOUBLE)) AS INTEGER) END AS birth_year",
)
SPLIT_START_TIME_SQL = _rule_sql(
    "start_time",
    "split_part(txt, ' ', 1) AS date_text, "
    "CASE WHEN position(' ' IN txt) > 0 AND position(':' IN substr(txt, position(' ' IN txt) + 1)) > 0 "
    "THEN substr(substr(txt, position(' ' IN txt) + 1), 1, position(':' IN substr(txt, position(' ' IN txt) + 1)) - 1) END AS hour_text",
)
PARSE_START_DATE_SQL = _rule_sql(
    "start_time",
    "CAST(coalesce(try_strptime(split_part(txt, ' ', 1), '%Y-%m-%d'), try_strptime(split_part(txt, ' ', 1), '%m/%d/%Y')) AS DATE) AS start_date",
)
START_HOUR_SQL = _rule_sql(
    "start_time",
    "CASE WHEN TRY_CAST(NULLIF(regexp_extract(txt, '^[^ ]* ([0-9]+):', 1), '') AS INTEGER) BETWEEN 0 AND 23 "
    "THEN TRY_CAST(NULLIF(regexp_extract(txt, '^[^ ]* ([0-9]+):', 1), '') AS INTEGER) END AS start_hour",
)
FILE_YEARMONTH_SQL = f"""
SELECT DISTINCT source_file, TRY_CAST(substr(source_file, 1, 6) AS INTEGER) AS yearmonth
FROM ({cleaning_sql.CONSIDERED_LINES_SQL}) l
"""
DURATION_MINUTES_SQL = cleaning_sql.over_clean_trips("SELECT DISTINCT duration_s, duration_min FROM clean_trips")
RIDER_AGE_SQL = cleaning_sql.over_clean_trips("SELECT DISTINCT birth_year, rider_age, age_bracket FROM clean_trips")
REFRESHED_TABLES_SQL = refresh.refreshed_tables_sql(REFRESH_CUTOFF)

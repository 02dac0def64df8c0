"""Yearly import of delivered trip files into the dashboard tables.

Layout of an output folder:

* ``rider_segments_dense``, ``stations_by_year``, ``bikes_by_year``: keyed by
  source year, stored partitioned by ``source_year``.
* ``trips_daily``, ``trips_hourly``, ``station_departures``: keyed by date over
  all years. Their per-year slices live in ``<output folder>.ledger/<table>/source_year=Y``
  (a date can appear in two years' files through late rows), and the table
  itself is the slices merged by key, rebuilt after every load.
* ``stations``: the consolidated station list, sorted by station id.
* ``<output folder>.ledger/rejects``: files and lines that could not be loaded.

Every write replaces only the years being loaded (dynamic partition
overwrite), and the consolidated tables are rebuilt from stored data, so a
rerun or a one-year reload never appends twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.config import DEFAULT_CONFIG, CleaningConfig
from cyclestat.operators import bikes, cleaning, ridership, segments, stations
from cyclestat.session import computed_once
from cyclestat.sources import files as delivered
from cyclestat.sources import summary

ALL_YEARS = tuple(range(2013, 2021))

# Tables keyed by date over all years, with their keys and additive measures.
DATE_KEYED = {
    "trips_daily": (["start_date"], True),
    "trips_hourly": (["start_date", "start_hour"], True),
    "station_departures": (["start_date", "start_station_id", "start_lat", "start_lon"], False),
}

YEARLY_TABLES = ("trips_daily", "trips_hourly", "rider_segments_dense", "stations_by_year", "station_departures", "bikes_by_year")
IMPORT_TABLES = YEARLY_TABLES + ("stations",)


def _path(out_dir: str, *parts: str) -> str:
    return os.path.join(out_dir, *parts)


def decoded_lines(spark: SparkSession, landing_root: str, years: Sequence[int] = ALL_YEARS, name_glob: str = "*") -> DataFrame:
    """Decoded lines of every trip file in the given year folders (see :mod:`cyclestat.sources.files`)."""
    listing = delivered.list_files(spark, landing_root, years, name_glob)
    return delivered.read_delivered_lines(spark, listing)


def load_raw_files(spark: SparkSession, landing_root: str, years: Sequence[int] = ALL_YEARS) -> DataFrame:
    """One raw text row per loadable line of the delivered files, stamped with file and year."""
    return delivered.raw_lines(decoded_lines(spark, landing_root, years))


def scan_rejects(spark: SparkSession, landing_root: str, years: Sequence[int] = ALL_YEARS) -> DataFrame:
    """Files and lines an import cannot load: damaged archives and over-long lines."""
    return delivered.scan_rejects(decoded_lines(spark, landing_root, years))


def yearly_slices(trips: DataFrame) -> dict[str, DataFrame]:
    """Each yearly table computed per source year over the given trips."""
    return {
        "trips_daily": ridership.trips_daily(trips, by=("source_year",)),
        "trips_hourly": ridership.trips_hourly(trips, by=("source_year",)),
        "rider_segments_dense": segments.rider_segments_dense(trips),
        "stations_by_year": stations.stations_by_year(trips),
        "station_departures": stations.station_departures(trips, True, by=("source_year",)),
        "bikes_by_year": bikes.bikes_by_year(trips),
    }


def _table_dir(out_dir: str, name: str) -> str:
    return _path(_ledger_dir(out_dir), name) if name in DATE_KEYED else _path(out_dir, name)


def _ledger_dir(out_dir: str) -> str:
    """Per-year slices and rejects, beside the output folder so that it holds tables only."""
    return out_dir.rstrip("/") + ".ledger"


def _empty_years(spark: SparkSession, path: str, years: set[int], written: DataFrame) -> None:
    """Empty the partitions of requested years for which this run wrote no rows."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for year in years:
        partition = f"{path}/source_year={year}"
        if fs.exists(fs_path(partition)):
            summary.write_table(written.drop("source_year").limit(0), partition, mode="overwrite")


def merge_date_slices(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A date-keyed table over all years, merged from its stored per-year slices."""
    keys, has_minutes = DATE_KEYED[name]
    slices = summary.read_table(spark, _table_dir(out_dir, name), summary.TABLE_SCHEMAS[name])
    aggs = [F.sum("trips").alias("trips")]
    if has_minutes:
        # Slices hold seconds / 60; rounding back to whole seconds keeps the
        # merged minutes exactly equal to one division of the total.
        aggs.append((F.sum(F.round(F.col("total_minutes") * 60).cast("long")) / F.lit(60.0)).alias("total_minutes"))
    return slices.groupBy(*keys).agg(*aggs)


def consolidate_stations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rebuild the final station list from the stored yearly station table.

    Distinct versions over all years, written in ascending id, then position
    and name, replacing the previous list. Returns the written list.
    """
    by_year = summary.read_table(spark, _path(out_dir, "stations_by_year"), summary.TABLE_SCHEMAS["stations_by_year"])
    final = stations.ordered_stations(stations.merge_station_years(by_year)).coalesce(1)
    summary.write_table(final, _path(out_dir, "stations"), mode="overwrite")
    return read_output(spark, out_dir, "stations")


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one written dashboard table back with its schema."""
    return summary.read_table(spark, _path(out_dir, name), summary.TABLE_SCHEMAS[name])


def run_concurrently(actions: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions as concurrent jobs (one driver thread each).

    Small summary writes are short jobs; submitted together they share the
    cluster instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        return [f.result() for f in [pool.submit(a) for a in actions]]


def _rebuild_consolidated(spark: SparkSession, out_dir: str) -> None:
    def rebuild(name: str):
        return lambda: summary.write_table(merge_date_slices(spark, out_dir, name), _path(out_dir, name), mode="overwrite")

    run_concurrently([rebuild(name) for name in DATE_KEYED] + [lambda: consolidate_stations(spark, out_dir)])


def _load_years(
    spark: SparkSession,
    landing_root: str,
    out_dir: str,
    years: Sequence[int],
    config: CleaningConfig,
) -> None:
    # Each delivered line is decoded and typed once; rejects and trips both
    # come from this one cached table.
    stamped = delivered.stamped_lines(decoded_lines(spark, landing_root, years))
    typed = cleaning.typed_lines(stamped, config, keep=("source_path", "file_error"))
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        year = F.element_at(F.split("file_path", "/"), -2).try_cast("int")
        rejects = delivered.scan_rejects(typed).withColumn("source_year", year)
        trips = cleaning.complete_trips(typed.where(F.col("file_error").isNull()), config)
        rejects_dir, tables = _path(_ledger_dir(out_dir), "rejects"), yearly_slices(trips)
        writes = [lambda: summary.write_table(rejects, rejects_dir, mode="overwrite", partition_by="source_year")]
        for name, table in tables.items():
            writes.append(
                lambda name=name, table=table: summary.write_table(
                    table, _table_dir(out_dir, name), mode="overwrite", partition_by="source_year"
                )
            )
        run_concurrently(writes)
        absent = lambda df: set(years) - {r.source_year for r in df.select("source_year").distinct().collect()}
        _empty_years(spark, rejects_dir, absent(rejects), rejects)
        if gone := absent(trips):
            for name, table in tables.items():
                _empty_years(spark, _table_dir(out_dir, name), gone, table)
    finally:
        typed.unpersist()
    _rebuild_consolidated(spark, out_dir)


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def import_trips(
    spark: SparkSession,
    landing_root: str,
    out_dir: str,
    years: Sequence[int] = ALL_YEARS,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Read every listed year folder's files, clean the trips once and write the seven tables.

    Returns one row per written table with its row count.
    """
    _load_years(spark, landing_root, out_dir, years, config)
    counted = run_concurrently([lambda name=name: read_output(spark, out_dir, name).count() for name in IMPORT_TABLES])
    return _counts(spark, list(zip(IMPORT_TABLES, counted)))


def import_trip_year(
    spark: SparkSession,
    landing_root: str,
    out_dir: str,
    year: int,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reload one year: replace only its partition of each yearly table, then rebuild the
    consolidated tables. Returns each yearly table's row count in that year's partition."""
    _load_years(spark, landing_root, out_dir, [year], config)
    def count_year(name: str):
        table = summary.read_table(spark, _table_dir(out_dir, name), summary.TABLE_SCHEMAS[name])
        return lambda: table.where(F.col("source_year") == year).count()

    counted = run_concurrently([count_year(name) for name in YEARLY_TABLES])
    return _counts(spark, list(zip(YEARLY_TABLES, counted)))


def _list_items(spark: SparkSession, folder: str) -> list[tuple[str, bool, list[str]]]:
    """(name, is_directory, data file names) of the items directly in a folder."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    items = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory():
            found = fs.listFiles(status.getPath(), True)
            names = []
            while found.hasNext():
                names.append(found.next().getPath().getName())
            items.append((name, True, names))
        else:
            items.append((name, False, [name] if status.getLen() > 0 else []))
    return items


def validate_output_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each item in an output folder: whether it reads as a CSV table with a header, and its rows.

    A table is a folder (or a single file) holding non-empty ``.csv`` data
    files whose first lines are identical headers; its rows are the data lines.
    Every item is reported, hidden and stray ones too.
    """
    results = []
    for name, is_dir, data_files in sorted(_list_items(spark, out_dir)):
        path = _path(out_dir, name)
        csv_files = [f for f in data_files if f.endswith(".csv") and not f.startswith(("_", "."))]
        readable, rows = False, None
        if csv_files:
            try:
                table = spark.read.option("header", True).csv(path)
                if table.columns and all(c and not c.startswith("_c") for c in table.columns):
                    readable, rows = True, table.count()
            except PySparkException:
                readable, rows = False, None
        results.append((name, readable, rows))
    return spark.createDataFrame(results, "table_name string, readable boolean, rows bigint")


def append_summary(trips: DataFrame, first_year: int, second_year: int, table_path: str, spark: SparkSession) -> DataFrame:
    """Create a daily summary table from one year's trips, append another year's, read it back.

    Rows of both batches are kept: a date present in both years' files
    appears twice. The trips are read once for both.
    """
    both = trips.where(F.col("source_year").isin(first_year, second_year))
    daily = computed_once(ridership.trips_daily(both, by=("source_year",)))
    for year, mode in ((first_year, "overwrite"), (second_year, "append")):
        summary.write_table(daily.where(F.col("source_year") == year).drop("source_year"), table_path, mode=mode)
    return summary.read_table(spark, table_path, summary.TABLE_SCHEMAS["trips_daily"])

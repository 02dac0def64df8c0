"""Incremental load of newly landed trip files with a restart-safe ledger.

Each run lists the year folders, takes the files not yet in the ledger (the
oldest first), cleans their trips and writes them into the trip table, then
records the files in the ledger.

Exactly-once without transactions: the trip table is partitioned by
(source_year, source_file) and written with dynamic partition overwrite, so
re-running a file (after a crash between the table write and the ledger
append) replaces that file's partition instead of adding to it. The ledger is
append-only and read back de-duplicated by file path. Damaged and cut-short files are
never ledgered, so they are retried on the next run.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cyclestat.config import DEFAULT_CONFIG, CleaningConfig
from cyclestat.operators import cleaning
from cyclestat.sources import files as delivered

LEDGER_SCHEMA = "file_path string, landed_at timestamp_ntz, raw_rows bigint"
ALL_YEARS = tuple(range(2013, 2021))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger, one row per loaded file (the first record of a file wins)."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    w = Window.partitionBy("file_path").orderBy("landed_at")
    return ledger.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def read_trip_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended trip table with the cleaned-trip column order."""
    try:
        table = spark.read.parquet(table_dir)
    except AnalysisException:
        return None
    return table.select(*cleaning.CLEAN_TRIP_COLUMNS)


def _utc_wall_time(ts: F.Column, spark: SparkSession) -> F.Column:
    # A file's modification instant as a zone-less UTC timestamp.
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts.cast("timestamp_ntz"))


def ingest_new_files(
    spark: SparkSession,
    landing_root: str,
    table_dir: str,
    ledger_dir: str,
    years: Sequence[int] = ALL_YEARS,
    max_files: int | None = None,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load the files not yet in the ledger; return the ledger after the run."""
    listing = delivered.list_files(spark, landing_root, years)
    done = read_ledger(spark, ledger_dir).select("file_path")
    pending = listing.join(done, "file_path", "left_anti").orderBy("modification_time", "file_path")
    if max_files is not None:
        pending = pending.limit(max_files)
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if pending.isEmpty():
            return read_ledger(spark, ledger_dir)
        decoded = delivered.read_delivered_lines(spark, pending).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trips = cleaning.clean_lines(delivered.raw_lines(decoded, normalise=False), config)
            (
                trips.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("source_year", "source_file")
                .parquet(table_dir)
            )
            per_file = (
                decoded.groupBy(F.col("source_path").alias("file_path"))
                .agg(
                    F.count_if(F.col("file_error").isNull()).alias("raw_rows"),
                    F.count_if(F.col("file_error").isNotNull()).alias("errors"),
                )
            )
            # A readable file without data lines has no decoded rows: ledger it with 0.
            entries = (
                pending.select("file_path", _utc_wall_time(F.col("modification_time"), spark).alias("landed_at"))
                .join(per_file, "file_path", "left")
                .where(F.coalesce(F.col("errors"), F.lit(0)) == 0)
                .select("file_path", "landed_at", F.coalesce(F.col("raw_rows"), F.lit(0).cast("long")).alias("raw_rows"))
            )
            append_ledger(entries, ledger_dir)
        finally:
            decoded.unpersist()
    finally:
        pending.unpersist()
    return read_ledger(spark, ledger_dir)


def append_ledger(entries: DataFrame, ledger_dir: str) -> None:
    """Record loaded files; the last step of a run, after their trips are stored."""
    entries.write.mode("append").parquet(ledger_dir)


def ledger_paths(base: str) -> tuple[str, str]:
    """Trip table and ledger folders under one base folder."""
    return os.path.join(base, "trips"), os.path.join(base, "ledger")

"""Readers for the landing-area tables.

``trip_records`` holds the raw delivered trip lines as text, ``trip_files`` the
listing of delivered files, and ``calendar_days`` / ``gender_codes`` are small
lookup tables. All are Parquet, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def trip_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trip_records")


def trip_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trip_files")


def calendar_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "calendar_days")


def gender_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gender_codes")

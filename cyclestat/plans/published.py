"""The published trip table: cleaned trips stored by the month they started in.

A file mostly holds trips of the month it covers, and some of earlier and later ones. Its
trips of each month lie in a folder of their own, ``month=.../source_year=.../source_file=...``,
so a new file adds folders to the months it has trips for and touches no other file.

Each run writes its trips first and then enters its files in a ledger beside the table.
Readers see the trips of entered files only. A run that stops in between is repeated by
the next one, which replaces the same folders: nothing is lost, shown half or added twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.config import DEFAULT_CONFIG, CleaningConfig
from cyclestat.operators import cleaning
from cyclestat.operators.joins import join_small

LEDGER_SCHEMA = "file_path string, source_year int, source_file string, landed_at timestamp_ntz"
FILE_KEYS = ["source_year", "source_file"]


def _ledger_dir(table_dir: str) -> str:
    return table_dir.rstrip("/") + ".ledger"


def published_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files whose trips the table holds: file_path, source_year, source_file, landed_at."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(_ledger_dir(table_dir)).dropDuplicates(["file_path"])
    except AnalysisException:  # nothing published so far
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _enter(files: DataFrame, table_dir: str) -> None:
    files.write.mode("append").parquet(_ledger_dir(table_dir))


def publish_trips(
    records: DataFrame, files: DataFrame, table_dir: str, max_files: int | None = None, config: CleaningConfig = DEFAULT_CONFIG
) -> int:
    """Add the trips of the files that are not in the table yet; returns their number.

    Files are taken in the order they landed in, ``max_files`` of them at most. Damaged
    files are left for a later delivery. A run without new files changes nothing.
    """
    spark = records.sparkSession
    new = cleaning.eligible_files(files, config).join(files.select("file_path", "landed_at"), "file_path")
    new = new.join(published_files(spark, table_dir), "file_path", "left_anti").orderBy("landed_at", "file_path")
    chosen = (new if max_files is None else new.limit(max_files)).select("file_path", *FILE_KEYS, "landed_at").collect()  # names of files only
    if not chosen:
        return 0
    batch = spark.createDataFrame(chosen, LEDGER_SCHEMA)
    trips = cleaning.clean_trips(records, files.join(F.broadcast(batch.select("file_path")), "file_path", "left_semi"), config)
    (
        trips.withColumn("month", F.trunc("start_date", "month"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", *FILE_KEYS).parquet(table_dir)
    )
    _enter(batch.coalesce(1), table_dir)
    return len(chosen)


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """All published trips with the columns of cleaned trips, and ``month``."""
    trips = join_small(spark.read.parquet(table_dir), published_files(spark, table_dir).select(*FILE_KEYS), FILE_KEYS, "left_semi")
    return trips.select("month", *cleaning.CLEAN_TRIP_COLUMNS)


def published_months(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per stored month: month, trips, source_files (the files they came from) and
    last_landed_at (when the latest of these landed)."""
    per_file = read_published(spark, table_dir).groupBy("month", *FILE_KEYS).agg(F.count(F.lit(1)).alias("trips"))
    return (
        per_file.join(published_files(spark, table_dir), FILE_KEYS)
        .groupBy("month")
        .agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("source_files"), F.max("landed_at").alias("last_landed_at"))
    )


PUBLISHED_MONTHS_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS trips,
  count(DISTINCT struct_pack(f.folder, f.file_name)) AS source_files, max(f.landed_at) AS last_landed_at
FROM clean_trips t JOIN trip_files f ON f.file_name = t.source_file AND TRY_CAST(f.folder AS INTEGER) = t.source_year
GROUP BY 1
"""

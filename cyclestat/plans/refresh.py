"""Dashboard tables kept up to date from the trips of new files alone.

Sums, first and last days and lists of distinct stations can be carried on from the stored
tables, so trips loaded earlier are never read again, and the files may come in any order.

A store folder has two slots. Each holds one version of all seven tables and the list of
the files that are in them. A refresh writes the next version into the slot that readers
don't use and its list of files last, which makes it the current one. So the tables and
the list change together: a refresh that stops halfway changes nothing, and the next one
adds the same files once. Run one refresh of a store at a time. A reader has until the
refresh after the next to finish.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.config import DEFAULT_CONFIG, CleaningConfig
from cyclestat.operators import cleaning, segments
from cyclestat.operators.cleaning_sql import CLEAN_TRIPS_SQL, clean_trips_sql, considered_lines_sql
from cyclestat.plans.comparison import comparison_sql, count_by_status, matched_rows
from cyclestat.plans.dashboard import TABLE_KEYS, dashboard_tables
from cyclestat.plans.imports import run_concurrently
from cyclestat.session import staged

SLOTS = ("a", "b")
FILES_SCHEMA = "file_path string, version bigint"


def _merged(column: str) -> Column:
    """The value of a measure for a key, from its values in two tables."""
    if column == "total_minutes":  # whole seconds divided by 60: adding up the seconds keeps them exact
        return F.sum(F.round(F.col(column) * 60).cast("bigint")) / F.lit(60.0)
    return {"first_date": F.min, "last_date": F.max}.get(column, F.sum)(column)


def _files(spark: SparkSession, slot: str) -> DataFrame:
    try:
        return spark.read.schema(FILES_SCHEMA).parquet(f"{slot}/files")
    except AnalysisException:  # the slot was never filled
        return spark.createDataFrame([], FILES_SCHEMA)


def _slots(spark: SparkSession, store_dir: str) -> tuple[str, str, int]:
    """The slot to read, the slot to write next, and the version to read (0: none so far)."""
    versions = {}
    for name in SLOTS:
        slot = f"{store_dir.rstrip('/')}/{name}"
        versions[slot] = _files(spark, slot).agg(F.max("version")).first()[0] or 0
    free, current = sorted(versions, key=versions.get)
    return current, free, versions[current]


def _enter(files: DataFrame, version: int, slot: str) -> None:
    """Make ``slot`` the current one. A single file, so that the list is there whole or not at all."""
    files.select("file_path", F.lit(version).cast("bigint").alias("version")).coalesce(1).write.mode("overwrite").parquet(f"{slot}/files")


def merge_table(name: str, stored: DataFrame, added: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """A dashboard table over all trips, from the same table over two parts of them."""
    keys = TABLE_KEYS[name]
    measures = [_merged(c).alias(c) for c in added.columns if c not in keys]
    both = stored.unionByName(added)
    merged = both.groupBy(*keys).agg(*measures).select(*added.columns) if measures else both.distinct()
    # New dates, genders or user types also open cells with those that were there before.
    return segments.segment_grid(merged, config.age_edges) if name == "rider_segments_dense" else merged


def read_tables(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The current tables by name; none before the first refresh."""
    current, _, version = _slots(spark, store_dir)
    return {name: spark.read.parquet(f"{current}/{name}") for name in TABLE_KEYS} if version else {}


def refresh_tables(records: DataFrame, files: DataFrame, store_dir: str, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the trips of all files that are not in the stored tables yet.

    Returns per table: table_name, rows_before, rows_added (new keys), rows_changed
    (earlier rows with another value now) and rows_after. The first refresh creates the
    tables. One without new files changes nothing. Damaged files are left for a later
    delivery; repeated trips count each time.
    """
    spark = records.sparkSession
    current, free, version = _slots(spark, store_dir)
    stored, known = read_tables(spark, store_dir), _files(spark, current)

    def update(name: str, added: DataFrame) -> tuple:
        before = stored.get(name, added.limit(0))
        merge_table(name, before, added, config).write.mode("overwrite").parquet(f"{free}/{name}")
        n = count_by_status(matched_rows(before, spark.read.schema(added.schema).parquet(f"{free}/{name}"), TABLE_KEYS[name]))
        unchanged = n["same"] + n["changed"]
        return name, unchanged, n["only_second"], n["changed"], unchanged + n["only_second"]

    def count(name: str) -> tuple:
        rows = stored[name].count() if stored else 0
        return name, rows, 0, 0, rows

    new = files.join(cleaning.eligible_files(files, config), "file_path", "left_semi").join(known, "file_path", "left_anti")
    with staged(new, "refresh-files") as batch:  # files that land from now on are for the next refresh
        if batch.isEmpty():
            rows = run_concurrently([lambda name=name: count(name) for name in TABLE_KEYS])
        else:
            with staged(cleaning.clean_trips(records, batch, config), "refresh-trips") as trips:
                rows = run_concurrently([lambda n=n, t=t: update(n, t) for n, t in dashboard_tables(trips).items()])
            _enter(known.select("file_path").union(batch.select("file_path")), version + 1, free)
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_changed bigint, rows_after bigint")


def refreshed_tables_sql(cutoff: str) -> str:
    """Reference SQL of a refresh of tables that held the files landed up to ``cutoff``."""
    earlier = clean_trips_sql(f"{considered_lines_sql()} AND f.landed_at <= TIMESTAMP '{cutoff}'")
    return f"""{comparison_sql(earlier, CLEAN_TRIPS_SQL)}
SELECT table_name, n_first AS rows_before, n_second - n_matched AS rows_added, n_matched - n_same AS rows_changed, n_second AS rows_after
FROM compared
"""

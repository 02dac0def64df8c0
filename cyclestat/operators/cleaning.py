"""Raw trip lines to typed trips.

The cleaning is one projection and one filter over the raw scan joined to the
(small) file listing, so it runs inside the scan's stage with no shuffle. Every
report reads its trips from :func:`clean_trips`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestat.config import DEFAULT_CONFIG, RAW_TRIP_COLUMNS, CleaningConfig
from cyclestat.functions.columns import (
    age_bracket,
    date_text,
    file_yearmonth,
    hour_digits,
    hour_from_digits,
    is_missing,
    lenient_int,
    lenient_long,
    null_if_missing,
    parse_date_text,
    round_coord,
)
from cyclestat.operators.joins import join_small

# Output columns of the cleaned trip table, in order.
CLEAN_TRIP_COLUMNS: tuple[str, ...] = (
    "source_file",
    "source_year",
    "yearmonth",
    "duration_s",
    "duration_min",
    "start_date",
    "start_hour",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lon",
    "end_station_id",
    "end_station_name",
    "end_lat",
    "end_lon",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
    "rider_age",
    "age_bracket",
)


def folder_in_scope(folder: Column, config: CleaningConfig = DEFAULT_CONFIG) -> Column:
    """True for the folders an import reads: listed folders, or year folders in range."""
    if config.folders is not None:
        return folder.isin(list(config.folders))
    year = folder.try_cast("int")
    return folder.rlike("^[0-9]{4}$") & year.between(config.first_year, config.last_year)


def eligible_files(files: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Files the import reads: in scope and received whole (no truncated archive).

    Returns file_path, source_file (base name) and source_year (folder as int).
    """
    return files.where(
        folder_in_scope(F.col("folder"), config) & (F.col("bytes_received") == F.col("size_bytes"))
    ).select(
        "file_path",
        F.col("file_name").alias("source_file"),
        F.col("folder").try_cast("int").alias("source_year"),
    )


def considered_lines(
    records: DataFrame, files: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Raw lines of eligible files, over-long lines included, stamped with file and year.

    The file listing is joined by broadcast behind a size check, so the join
    does not shuffle the raw lines.
    """
    listing = eligible_files(files, config).withColumnRenamed("file_path", "source_path")
    return join_small(records, listing, "source_path", "inner")


def _typed_fields(config: CleaningConfig) -> dict[str, Column]:
    """Typed value of every field after the fills; null means missing or unreadable."""
    tokens = config.missing_tokens

    def nim(name: str) -> Column:
        return null_if_missing(F.col(name), tokens)

    def given(name: str, rule: Callable[[Column], Column]) -> Column:
        # Asked once for each field, not wherever the rule mentions its text.
        return F.when(~is_missing(F.col(name), tokens), rule(F.col(name)))

    def station_id(name: str, drop_missing: bool) -> Column:
        filled = F.coalesce(given(name, lenient_long), F.lit(0).cast("long"))
        if drop_missing:
            return F.when(~is_missing(F.col(name), tokens), filled)
        return filled

    # A lambda keeps this projection out of whole-stage code generation. There it would be
    # one method of over 20,000 bytecodes, and the JVM only interprets those over 8,000;
    # outside, Spark generates small methods.
    birth_raw = F.col("birth_year")
    sentinel = F.exists(F.array(*map(F.lit, config.birth_year_sentinels)), lambda text: text == birth_raw)
    birth = F.when(
        is_missing(birth_raw, tokens) | sentinel,
        F.lit(config.default_birth_year),
    ).otherwise(lenient_int(birth_raw))

    def position(text: Column) -> Column:
        return round_coord(text, config.coord_decimals)

    return {
        "duration_s": given("duration_s", lenient_long),
        "start_date": parse_date_text(F.col("_date_text")),
        "start_hour": hour_from_digits(F.col("_hour_digits")),
        "stop_time": nim("stop_time"),
        "start_station_id": station_id("start_station_id", False),
        "start_station_name": nim("start_station_name"),
        "start_lat": given("start_lat", position),
        "start_lon": given("start_lon", position),
        "end_station_id": station_id("end_station_id", config.missing_end_station == "drop"),
        "end_station_name": nim("end_station_name"),
        "end_lat": given("end_lat", position),
        "end_lon": given("end_lon", position),
        "bike_id": given("bike_id", lenient_long),
        "user_type": nim("user_type"),
        "birth_year": birth,
        "gender": given("gender", lenient_int),
    }


# Typed fields whose null drops the line, with the raw column each comes from.
_REQUIRED = (
    ("duration_s", "duration_s"),
    ("start_date", "start_time"),
    ("start_hour", "start_time"),
    ("stop_time", "stop_time"),
    ("start_station_name", "start_station_name"),
    ("start_lat", "start_lat"),
    ("start_lon", "start_lon"),
    ("end_station_id", "end_station_id"),
    ("end_station_name", "end_station_name"),
    ("end_lat", "end_lat"),
    ("end_lon", "end_lon"),
    ("bike_id", "bike_id"),
    ("user_type", "user_type"),
    ("birth_year", "birth_year"),
    ("gender", "gender"),
)


def typed_lines(lines: DataFrame, config: CleaningConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields of each considered line, before any line is dropped.

    ``keep`` names raw columns carried along unchanged (for example start_time);
    a name that is also a typed field (stop_time) is carried as that field.
    """
    typed = _typed_fields(config)
    start_text = F.col("start_time")
    given = ~is_missing(start_text, config.missing_tokens)
    # The start time's date and hour texts are cut out once, in their own
    # projection, and reused by the typed fields.
    texts = lines.select(
        "*",
        F.when(given, date_text(start_text)).alias("_date_text"),
        F.when(given, hour_digits(start_text)).alias("_hour_digits"),
    )
    return texts.select(
        "source_file",
        "source_year",
        *[F.col(k) for k in keep if k not in typed],
        *[expr.alias(name) for name, expr in typed.items()],
        F.col("overflow"),
    )


def _finish(typed: DataFrame, config: CleaningConfig, keep: tuple[str, ...]) -> DataFrame:
    return typed.select(
        "source_file",
        "source_year",
        file_yearmonth("source_file").alias("yearmonth"),
        "duration_s",
        (F.col("duration_s") / F.lit(60.0)).alias("duration_min"),
        "start_date",
        "start_hour",
        "start_station_id",
        "start_station_name",
        "start_lat",
        "start_lon",
        "end_station_id",
        "end_station_name",
        "end_lat",
        "end_lon",
        "bike_id",
        "user_type",
        "birth_year",
        "gender",
        F.try_subtract(F.lit(config.as_of_year), F.col("birth_year")).alias("rider_age"),
        age_bracket(F.try_subtract(F.lit(config.as_of_year), F.col("birth_year")), config.age_edges).alias("age_bracket"),
        *[F.col(k) for k in keep],
    )


def clean_lines(
    lines: DataFrame, config: CleaningConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Clean already-scoped raw lines (source_file, source_year and the raw fields)."""
    if "overflow" not in lines.columns:
        lines = lines.withColumn("overflow", F.lit(None).cast("string"))
    return complete_trips(typed_lines(lines, config, keep), config, keep)


def complete_trips(typed: DataFrame, config: CleaningConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed lines to cleaned trips: keep lines without extra fields whose required fields are all present.

    The drop is expressed as ``inline`` of a one-element array that is null
    for a dropped line, rather than as a Filter: Catalyst would push a Filter
    below the typed projection and evaluate every typed expression a second
    time inside it, doubling the generated code of the scan stage.
    """
    typed = typed.where(F.col("overflow").isNull())
    typed_names = list(_typed_fields(config).keys())
    fields = ["source_file", "source_year", *[k for k in keep if k not in typed_names], *typed_names]
    kept = typed.select(F.inline(F.when(_complete(), F.array(F.struct(*fields)))))
    return _finish(kept, config, keep)


def _complete() -> Column:
    """True when no required field is null."""
    return reduce(and_, [F.col(name).isNotNull() for name, _ in _REQUIRED])


def clean_trips(
    records: DataFrame,
    files: DataFrame,
    config: CleaningConfig = DEFAULT_CONFIG,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed trips from raw trip lines.

    Keeps lines of whole, in-scope files without extra fields; fills missing
    station ids with 0 and missing birth years with the default; rounds
    positions half-to-even; derives date, hour, age and bracket; drops every
    line with another missing or unreadable field. Repeated lines stay.
    """
    return clean_lines(considered_lines(records, files, config), config, keep)


def quarantined_lines(
    records: DataFrame, files: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every considered line that cleaning drops, with the reason it failed.

    The reason is 'too_many_fields' for a line with extra fields, otherwise
    the first raw column in file order whose value is missing or unreadable.
    Returns source_path, source_year, start_time (the raw text) and reason.
    """
    lines = considered_lines(records, files, config).withColumn("raw_start_time", F.col("start_time"))
    typed = typed_lines(lines, config, keep=("source_path", "raw_start_time"))
    # As in complete_trips, kept lines are removed with inline of a null array
    # rather than a Filter, so the typed fields are not re-evaluated in it.
    reasoned = typed.select("source_path", "source_year", "raw_start_time", _reason().alias("reason"))
    dropped = F.struct(
        "source_path", "source_year", F.col("raw_start_time").alias("start_time"), "reason"
    )
    return reasoned.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(dropped))))


def _reason() -> Column:
    """'too_many_fields', else the first raw column (file order) that fails; null if the line is kept."""
    first_bad = F.coalesce(
        *[
            F.when(F.col(typed_name).isNull(), F.lit(raw_name))
            for raw_name in RAW_TRIP_COLUMNS
            for typed_name, rn in _REQUIRED
            if rn == raw_name
        ]
    )
    return F.when(F.col("overflow").isNotNull(), F.lit("too_many_fields")).otherwise(first_bad)


def drop_reasons(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines per source year and reason."""
    return quarantine.groupBy("source_year", "reason").agg(F.count(F.lit(1)).alias("lines"))


def file_row_counts(
    records: DataFrame, files: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Lines received and trips kept per delivered file of the in-scope folders.

    Truncated files are listed with the lines they delivered and 0 kept. Both
    counts come from one pass: each line is typed once and flagged as kept.
    """
    listing = files.where(folder_in_scope(F.col("folder"), config)).select(
        F.col("file_path").alias("source_path"),
        F.col("file_name").alias("source_file"),
        F.col("folder").try_cast("int").alias("source_year"),
        (F.col("bytes_received") == F.col("size_bytes")).alias("whole"),
    )
    lines = join_small(records, listing, "source_path", "inner")
    typed = typed_lines(lines, config, keep=("whole",))
    kept = F.col("whole") & F.col("overflow").isNull() & _complete()
    return typed.groupBy("source_file", "source_year").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(kept).alias("kept_rows")
    )


def trips_per_year(trips: DataFrame) -> DataFrame:
    """Trips kept and ride minutes per source year."""
    return trips.groupBy("source_year").agg(
        F.count(F.lit(1)).alias("trips"), (F.sum("duration_s") / F.lit(60.0)).alias("total_minutes")
    )


def write_clean_and_quarantine(records: DataFrame, files: DataFrame, out_dir: str, spark) -> DataFrame:
    """Write ``<out_dir>/trips`` (cleaned trips, Parquet) and ``<out_dir>/quarantine``
    (dropped lines with their reason); return the quarantine as written."""
    config = DEFAULT_CONFIG
    lines = considered_lines(records, files, config).withColumn("raw_start_time", F.col("start_time"))
    typed = typed_lines(lines, config, keep=("source_path", "raw_start_time")).withColumn("reason", _reason())
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = typed.where(F.col("reason").isNull())
        _finish(kept, config, ()).write.mode("overwrite").parquet(f"{out_dir}/trips")
        typed.where(F.col("reason").isNotNull()).select(
            "source_path", F.col("raw_start_time").alias("start_time"), "reason", "source_year"
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        typed.unpersist()
    return spark.read.parquet(f"{out_dir}/quarantine").select("source_path", "start_time", "reason")

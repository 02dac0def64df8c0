"""Reference SQL (DuckDB dialect) for the cleaned trip table.

It restates the rules of :mod:`cyclestat.operators.cleaning` over the tables
``trip_records`` and ``trip_files`` so tests can compare the Spark result with
an independent engine. Report queries use it as the ``clean_trips`` CTE through
:func:`over_clean_trips`.
"""

from __future__ import annotations

from cyclestat.config import AGE_EDGES, MISSING_TOKENS, RAW_TRIP_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing_to_null_sql(c: str) -> str:
    """SQL expression: the text, or NULL when it is a missing-value token."""
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _whole(c: str, typ: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS {typ})"


def _round3(c: str) -> str:
    number = f"TRY_CAST({c} AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN round_even({number} * 1000, 0) / 1000 END"


def _bracket(c: str) -> str:
    parts = [
        f"WHEN {c} > {lo} AND {c} <= {hi} THEN '({lo}, {hi}]'"
        for lo, hi in zip(AGE_EDGES[:-1], AGE_EDGES[1:])
    ]
    return "CASE " + " ".join(parts) + " END"


def considered_lines_sql(folder_filter: str = "regexp_full_match(folder, '[0-9]{4}') AND TRY_CAST(folder AS INTEGER) BETWEEN 2013 AND 2020") -> str:
    """Raw lines of whole files in scope, over-long lines included."""
    return f"""
    SELECT f.file_name AS source_file, TRY_CAST(f.folder AS INTEGER) AS source_year, r.*
    FROM trip_records r
    JOIN trip_files f ON r.source_path = f.file_path
    WHERE {folder_filter} AND f.bytes_received = f.size_bytes
    """


def typed_lines_sql(lines_sql: str, missing_end: str = "fill") -> str:
    """Typed fields per line; null marks a missing or unreadable value."""
    nulled = ",\n        ".join(_nulled(c) for c in RAW_TRIP_COLUMNS)
    end_id = f"coalesce({_whole('end_station_id', 'BIGINT')}, 0)"
    if missing_end == "drop":
        end_id = f"CASE WHEN end_station_id IS NULL THEN NULL ELSE {end_id} END"
    return f"""
    WITH lines AS ({lines_sql}),
    nulled AS (
      SELECT source_path, source_file, source_year, overflow, start_time AS raw_start_time,
        {nulled}
      FROM lines
    )
    SELECT source_path, source_file, source_year, overflow, raw_start_time,
      {_whole('duration_s', 'BIGINT')} AS duration_s,
      CAST(coalesce(try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d'),
                    try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y')) AS DATE) AS start_date,
      CASE WHEN TRY_CAST(NULLIF(regexp_extract(start_time, '^[^ ]* ([0-9]+):', 1), '') AS INTEGER) BETWEEN 0 AND 23
           THEN TRY_CAST(NULLIF(regexp_extract(start_time, '^[^ ]* ([0-9]+):', 1), '') AS INTEGER) END AS start_hour,
      stop_time,
      coalesce({_whole('start_station_id', 'BIGINT')}, 0) AS start_station_id,
      start_station_name,
      {_round3('start_lat')} AS start_lat,
      {_round3('start_lon')} AS start_lon,
      {end_id} AS end_station_id,
      end_station_name,
      {_round3('end_lat')} AS end_lat,
      {_round3('end_lon')} AS end_lon,
      {_whole('bike_id', 'BIGINT')} AS bike_id,
      user_type,
      CASE WHEN birth_year IS NULL OR birth_year = '\\N' THEN 2020
           ELSE {_whole('birth_year', 'INTEGER')} END AS birth_year,
      {_whole('gender', 'INTEGER')} AS gender
    FROM nulled
    """


_REQUIRED = (
    "duration_s", "start_date", "start_hour", "stop_time", "start_station_name", "start_lat",
    "start_lon", "end_station_id", "end_station_name", "end_lat", "end_lon", "bike_id",
    "user_type", "birth_year", "gender",
)


def clean_trips_sql(lines_sql: str | None = None, missing_end: str = "fill", with_start_time: bool = False) -> str:
    lines_sql = lines_sql or considered_lines_sql()
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in _REQUIRED)
    extra = ", raw_start_time AS start_time" if with_start_time else ""
    return f"""
    SELECT source_file, source_year, TRY_CAST(substr(source_file, 1, 6) AS INTEGER) AS yearmonth,
      duration_s, duration_s / 60.0 AS duration_min, start_date, start_hour,
      start_station_id, start_station_name, start_lat, start_lon,
      end_station_id, end_station_name, end_lat, end_lon,
      bike_id, user_type, birth_year, gender,
      TRY_CAST(2020::BIGINT - birth_year AS INTEGER) AS rider_age,
      {_bracket('(2020 - birth_year)')} AS age_bracket{extra}
    FROM ({typed_lines_sql(lines_sql, missing_end)}) t
    WHERE overflow IS NULL AND {not_null}
    """


# The cleaned trip table over trip_records and trip_files.
CLEAN_TRIPS_SQL = clean_trips_sql()

# Lines cleaning drops, with the first failing column as the reason.
_REASON = "CASE WHEN overflow IS NOT NULL THEN 'too_many_fields' " + " ".join(
    f"WHEN {typed} IS NULL THEN '{raw}'"
    for raw, typed in (
        ("duration_s", "duration_s"), ("start_time", "start_date"), ("start_time", "start_hour"),
        ("stop_time", "stop_time"), ("start_station_name", "start_station_name"),
        ("start_lat", "start_lat"), ("start_lon", "start_lon"), ("end_station_id", "end_station_id"),
        ("end_station_name", "end_station_name"), ("end_lat", "end_lat"), ("end_lon", "end_lon"),
        ("bike_id", "bike_id"), ("user_type", "user_type"), ("birth_year", "birth_year"),
        ("gender", "gender"),
    )
) + " END"

QUARANTINED_LINES_SQL = f"""
SELECT source_path, raw_start_time AS start_time, reason FROM (
  SELECT source_path, source_year, raw_start_time, {_REASON} AS reason
  FROM ({typed_lines_sql(considered_lines_sql())}) t
) q WHERE reason IS NOT NULL
"""

CLEANING_DROP_REASONS_SQL = f"""
SELECT source_year, reason, count(*) AS lines FROM (
  SELECT source_year, {_REASON} AS reason
  FROM ({typed_lines_sql(considered_lines_sql())}) t
) q WHERE reason IS NOT NULL GROUP BY source_year, reason
"""


# Cleaned trips that also carry the raw start_time text.
CLEAN_TRIPS_WITH_START_TIME_SQL = clean_trips_sql(with_start_time=True)

# Cleaning variant that drops trips without an end station id.
CLEAN_TRIPS_DROP_MISSING_END_SQL = clean_trips_sql(missing_end="drop")

# Lines the cleaning considers, before any fill, without over-long lines.
CONSIDERED_LINES_SQL = f"SELECT * FROM ({considered_lines_sql()}) l WHERE overflow IS NULL"

FILE_ROW_COUNTS_SQL = f"""
WITH f AS (SELECT file_path, file_name, TRY_CAST(folder AS INTEGER) AS source_year FROM trip_files
           WHERE regexp_full_match(folder, '[0-9]{{4}}') AND TRY_CAST(folder AS INTEGER) BETWEEN 2013 AND 2020),
raw AS (SELECT f.file_name AS source_file, f.source_year, count(*) AS raw_rows
        FROM trip_records r JOIN f ON r.source_path = f.file_path GROUP BY ALL),
kept AS (SELECT source_file, source_year, count(*) AS kept_rows FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL)
SELECT raw.source_file, raw.source_year, raw.raw_rows, coalesce(kept.kept_rows, 0) AS kept_rows
FROM raw LEFT JOIN kept USING (source_file, source_year)
"""

DROP_MISSING_END_STATION_SQL = f"""
SELECT source_year, count(*) AS trips, CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes
FROM ({CLEAN_TRIPS_DROP_MISSING_END_SQL}) c GROUP BY 1
"""


# Daily summary over the sample folder only.
DRY_RUN_SAMPLE_FOLDER_SQL = f"""
SELECT start_date, count(*) AS trips, CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes
FROM ({clean_trips_sql(considered_lines_sql("folder = '9999'"))}) c GROUP BY 1
"""

# Daily summaries of two years' files stacked, as the append job stores them.
APPEND_SUMMARY_SQL = f"""
SELECT start_date, count(*) AS trips, CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes
FROM ({CLEAN_TRIPS_SQL}) c WHERE source_year = 2014 GROUP BY 1
UNION ALL
SELECT start_date, count(*) AS trips, CAST(sum(duration_s) AS DOUBLE) / 60.0 AS total_minutes
FROM ({CLEAN_TRIPS_SQL}) c WHERE source_year = 2015 GROUP BY 1
"""


def over_clean_trips(body: str, clean_sql: str = CLEAN_TRIPS_SQL) -> str:
    """Prefix a query over ``clean_trips`` with the cleaning CTE."""
    body = body.strip()
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE clean_trips AS ({clean_sql}),\n{body[14:]}"
    if body[:4].upper() == "WITH":
        return f"WITH clean_trips AS ({clean_sql}),\n{body[4:]}"
    return f"WITH clean_trips AS ({clean_sql})\n{body}"

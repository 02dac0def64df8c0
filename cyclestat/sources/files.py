"""Delivered trip files: listing, plain CSV and zipped CSV readers, and rejects.

A landing area holds ``raw/<folder>/<yyyyMM>-<name>.<csv|zip|csv.zip>``.
Columns bind by position, whatever the file's header says.

* Plain CSV is read by Spark's CSV reader, which splits large files across
  tasks and drops each file's header line. Each line is kept whole so that
  lines with more than fifteen fields can be told apart (the CSV parser would
  silently drop the extra fields); fields are then parsed with ``from_csv``.
* Archives cannot be split or decoded by Spark, so executors open them in the
  store and inflate them piece by piece, one archive per task and bounded output
  batches, whatever their size. A damaged archive yields one reject row and no
  trip lines.
* A plain file that broke off within a line is told by its end: the last line
  has too few fields. It yields one reject row, and its whole lines load. One that
  broke off between two lines, or within the last field, looks whole.

Stores that only Spark can open have no check of file ends, and archives there are
loaded whole with the ``binaryFile`` source, which takes up to 2 GiB.

Both branches produce the same columns and meet with ``unionByName``; missing
value tokens are normalised once, after they meet.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cyclestat.config import MISSING_TOKENS, RAW_TRIP_COLUMNS
from cyclestat.functions.columns import base_name, glob_to_regex, null_if_missing

FIELD_COUNT = len(RAW_TRIP_COLUMNS)

# The archive decoder runs in Python workers; shipping this module's functions
# by value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns of decoded lines: landing-relative path, the fifteen fields as text,
# the text after the fifteenth field (null for well-formed lines) and, for
# reject rows only, the reason the file could not be read.
LINE_SCHEMA = (
    "source_path string, "
    + ", ".join(f"{c} string" for c in RAW_TRIP_COLUMNS)
    + ", overflow string, file_error string"
)

_BATCH_ROWS = 50_000


def relative_path(path_col: F.Column) -> F.Column:
    """'raw/<folder>/<file>' from a full file URI."""
    return F.concat_ws("/", F.slice(F.split(path_col, "/"), -3, 3))


def year_folders_glob(landing_root: str, years: Sequence[int | str]) -> str:
    """Glob of the given folders directly under ``<landing_root>/raw`` (one level, no recursion)."""
    names = ",".join(str(y) for y in years)
    return f"{landing_root.rstrip('/')}/raw/{{{names}}}/*"


def list_files(
    spark: SparkSession, landing_root: str, folders: Sequence[int | str], name_glob: str = "*"
) -> DataFrame:
    """Files directly inside the given folders whose names match ``name_glob``.

    Uses the binaryFile source without its content column, so only file
    metadata is read. Returns path (full URI), file_path (landing-relative),
    file_name, folder, kind, length and modification_time.
    """
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", name_glob)
            .load(year_folders_glob(landing_root, folders))
            .select("path", "length", "modificationTime")
        )
    except AnalysisException:
        return spark.createDataFrame(
            [],
            "path string, file_path string, file_name string, folder string, kind string, "
            "length bigint, modification_time timestamp",
        )
    name = base_name(F.col("path"))
    kind = (
        F.when(name.endswith(".csv.zip"), "csv.zip")
        .when(name.endswith(".zip"), "zip")
        .when(name.endswith(".csv"), "csv")
    )
    return listing.select(
        "path",
        relative_path(F.col("path")).alias("file_path"),
        name.alias("file_name"),
        F.element_at(F.split("path", "/"), -2).alias("folder"),
        kind.alias("kind"),
        "length",
        F.col("modificationTime").alias("modification_time"),
    ).where(F.col("kind").isNotNull() & (F.element_at(F.split("path", "/"), -3) == "raw"))


def scan_year_range(
    files: DataFrame, first_year: int = 2013, last_year: int = 2020, pattern: str = "*bikeshare*"
) -> DataFrame:
    """Entries of a file listing that an import of years first..last would read.

    Only four-digit year folders in range count (a sample folder such as 9999
    never does); the file name must match the glob ``pattern`` (case-sensitive).
    """
    folder = F.col("folder")
    return files.where(
        folder.rlike("^[0-9]{4}$")
        & folder.try_cast("int").between(first_year, last_year)
        & F.col("file_name").rlike(glob_to_regex(pattern))
    ).select("file_path", folder.try_cast("int").alias("source_year"))


def _field_count(line: F.Column) -> F.Column:
    """Fields of a CSV line: commas outside quoted sections, plus one.

    Lines without a quote (nearly all) count commas directly; only quoted
    lines pay for the regular expression that removes quoted sections.
    """

    def commas(text: F.Column) -> F.Column:
        return F.length(text) - F.length(F.translate(text, ",", ""))

    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "")
    return F.when(F.instr(line, '"') > 0, commas(unquoted)).otherwise(commas(line)) + 1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Fields of raw CSV lines (source_path, line, file_error) in the decoded-line layout.

    Fields bind by position through ``from_csv``; a line with more than
    fifteen fields keeps its text in ``overflow``. Reject rows (file_error set)
    pass through with null fields.
    """
    schema = ", ".join(f"{c} string" for c in RAW_TRIP_COLUMNS)
    parsed = lines.select(
        "source_path",
        F.from_csv("line", schema, {"escape": '"', "mode": "PERMISSIVE"}).alias("f"),
        F.when(_field_count(F.col("line")) > FIELD_COUNT, F.col("line")).alias("overflow"),
        "file_error",
    )
    return parsed.select(
        "source_path", *[F.col(f"f.{c}").alias(c) for c in RAW_TRIP_COLUMNS], "overflow", "file_error"
    )


def read_plain_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of plain CSV files (header dropped) in the decoded-line layout.

    Spark's CSV reader splits large files across tasks and drops each file's
    header; every line is kept whole (no quoting, an unused separator) and
    parsed by :func:`parse_lines`.
    """
    if not paths:
        return spark.createDataFrame([], LINE_SCHEMA)
    lines = (
        spark.read.schema("line string")
        .option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(list(paths))
        .select(
            # The metadata writes special characters in a path as %xx.
            relative_path(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))).alias("source_path"),
            F.col("line"),
            F.lit(None).cast("string").alias("file_error"),
        )
    )
    return parse_lines(lines)


def _is_data_member(name: str) -> bool:
    leaf = name.rsplit("/", 1)[-1]
    return (
        name.lower().endswith(".csv")
        and not name.startswith("__MACOSX/")
        and not leaf.startswith("._")
    )


def _open_stored(location: str):
    """A delivered file opened where it lies, for reading any part of it."""
    from pyarrow import fs

    store, authority, path = re.fullmatch(r"(?:([\w+.-]+):(?://([^/]*))?)?(/.*)", location).groups()
    if store in (None, "file"):
        return fs.LocalFileSystem().open_input_file(path)
    system, top = fs.FileSystem.from_uri(f"{store}://{authority or ''}/")
    return system.open_input_file(top.rstrip("/") + path)


def _can_open(location: str) -> bool:
    """Whether executors can open files of this store by themselves."""
    try:
        _open_stored(location).close()
    except (ValueError, NotImplementedError, AttributeError, ImportError, OSError):
        return False
    return True


def _line_batch(paths, lines, errors):
    import pyarrow as pa

    return pa.RecordBatch.from_arrays(
        [pa.array(paths, pa.string()), pa.array(lines, pa.string()), pa.array(errors, pa.string())],
        ["source_path", "line", "file_error"],
    )


def _check_members(archive: zipfile.ZipFile, members: list[str]) -> None:
    """Inflate the members once without keeping them; a wrong checksum is an error."""
    for member in members:
        with archive.open(member) as raw:
            while raw.read(1 << 20):
                pass


def _archive_lines(batches):
    """Inflate each archive and yield its CSV members' lines (header dropped) as Arrow batches.

    Archives come as their location, or as their content. A damaged or encrypted one
    yields one row with ``file_error`` set and no lines.
    """
    for record_batch in batches:
        for path, source in zip(record_batch.column(0).to_pylist(), record_batch.column(1).to_pylist()):
            with _open_stored(source) if isinstance(source, str) else io.BytesIO(source) as stored:
                try:
                    archive = zipfile.ZipFile(stored)
                    members = [m for m in archive.namelist() if _is_data_member(m)]
                    _check_members(archive, members)
                except (zipfile.BadZipFile, zlib.error, EOFError, ValueError, OSError, RuntimeError) as exc:
                    yield _line_batch([path], [None], [f"unreadable_file: {exc}"])
                    continue
                for member in members:
                    with archive.open(member) as raw:
                        text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline=None)
                        next(text, None)
                        out: list[str] = []
                        for line in text:
                            line = line.rstrip("\n")
                            if line:
                                out.append(line)
                            if len(out) >= _BATCH_ROWS:
                                yield _line_batch([path] * len(out), out, [None] * len(out))
                                out = []
                        if out:
                            yield _line_batch([path] * len(out), out, [None] * len(out))


def _one_per_task(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(source_path, location) of files, dealt out to as many tasks, up to 10,000."""
    listed = spark.createDataFrame([(p,) for p in paths], "location string").repartition(min(len(paths), 10_000))
    return listed.select(relative_path(F.col("location")).alias("source_path"), "location")


def read_zipped_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of the CSV members of zip archives, plus one reject row per damaged archive.

    Archives cannot be split, so each is inflated by one Python task (``mapInArrow``),
    once to check it and once for its lines, and never held whole; only raw lines cross
    back to the JVM, where :func:`parse_lines` binds fields exactly as for plain files.
    Members that are not CSV data (such as ``__MACOSX/._*`` entries) are ignored.
    """
    if not paths:
        return spark.createDataFrame([], LINE_SCHEMA)
    if _can_open(paths[0]):
        archives = _one_per_task(spark, paths)
    else:
        archives = spark.read.format("binaryFile").load(list(paths)).select(relative_path(F.col("path")).alias("source_path"), "content")
    return parse_lines(archives.mapInArrow(_archive_lines, "source_path string, line string, file_error string"))


def _last_line(stored, reach: int = 1 << 16) -> bytes:
    """The last line that is not empty, read backwards from the end of the file."""
    size = stored.size()
    while True:
        stored.seek(max(size - reach, 0))
        end = stored.read(reach).rstrip(b"\r\n")
        if b"\n" in end or reach >= size:
            return end.rsplit(b"\n", 1)[-1]
        reach *= 4


def _unfinished_files(batches):
    for record_batch in batches:
        for path, location in zip(record_batch.column(0).to_pylist(), record_batch.column(1).to_pylist()):
            with _open_stored(location) as stored:
                line = _last_line(stored).decode("utf-8", "replace")
            fields = len(next(csv.reader([line]), []))
            if 0 < fields < FIELD_COUNT:
                yield _line_batch([path], [None], [f"cut_short: the last line has {fields} fields"])


def unfinished_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One reject row for every plain CSV file that ends within a line. Only the ends of
    the files are read."""
    if not paths or not _can_open(paths[0]):
        return spark.createDataFrame([], LINE_SCHEMA)
    return parse_lines(_one_per_task(spark, paths).mapInArrow(_unfinished_files, "source_path string, line string, file_error string"))


def normalise_missing(lines: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Missing-value tokens in the fifteen trip fields become null; other text stays verbatim."""
    return lines.select(
        *[null_if_missing(F.col(c), tokens).alias(c) if c in RAW_TRIP_COLUMNS else F.col(c) for c in lines.columns]
    )


def read_delivered_lines(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Decoded lines (and archive reject rows) of the files in a listing from :func:`list_files`.

    Only the file paths are brought to the driver to route each file to its
    reader; file contents are read and decoded by executors.
    """
    routes = listing.select("path", "kind").collect()
    plain = [r["path"] for r in routes if r["kind"] == "csv"]
    zipped = [r["path"] for r in routes if r["kind"] in ("zip", "csv.zip")]
    return read_plain_csv(spark, plain).unionByName(unfinished_csv(spark, plain)).unionByName(read_zipped_csv(spark, zipped))


def raw_lines(decoded: DataFrame, normalise: bool = True) -> DataFrame:
    """Loadable lines: from readable files, with at most fifteen fields.

    Adds source_file (base name) and source_year (folder as an integer).
    With ``normalise`` missing-value tokens become null; the cleaning applies
    the same rule itself, so it can take the lines without it.
    """
    good = decoded.where(F.col("file_error").isNull() & F.col("overflow").isNull()).select(
        base_name(F.col("source_path")).alias("source_file"),
        F.element_at(F.split("source_path", "/"), -2).try_cast("int").alias("source_year"),
        *RAW_TRIP_COLUMNS,
    )
    return normalise_missing(good) if normalise else good


def stamped_lines(decoded: DataFrame) -> DataFrame:
    """Every decoded row with source_file (base name) and source_year (folder as an integer)."""
    return decoded.select(
        "source_path",
        base_name(F.col("source_path")).alias("source_file"),
        F.element_at(F.split("source_path", "/"), -2).try_cast("int").alias("source_year"),
        *RAW_TRIP_COLUMNS,
        "overflow",
        "file_error",
    )


def scan_rejects(decoded: DataFrame) -> DataFrame:
    """Files that could not be read ('unreadable_file', lines null), plain files that end
    within a line ('cut_short', lines null) and files with over-long lines
    ('too_many_fields', lines = their count)."""
    unreadable = decoded.where(F.col("file_error").isNotNull()).select(
        F.col("source_path").alias("file_path"),
        F.split("file_error", ":")[0].alias("reason"),
        F.lit(None).cast("long").alias("lines"),
    )
    too_long = (
        decoded.where(F.col("file_error").isNull() & F.col("overflow").isNotNull())
        .groupBy(F.col("source_path").alias("file_path"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("file_path", F.lit("too_many_fields").alias("reason"), "lines")
    )
    return unreadable.unionByName(too_long)


SCAN_YEAR_RANGE_SQL = """
SELECT file_path, CAST(folder AS INTEGER) AS source_year FROM trip_files
WHERE regexp_full_match(folder, '[0-9]{4}') AND CAST(folder AS INTEGER) BETWEEN 2013 AND 2020
  AND file_name LIKE '%bikeshare%'
"""

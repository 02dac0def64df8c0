"""Delivered-file readers, the yearly import, reloads, validation and incremental loads."""

from __future__ import annotations

import os
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cyclestat.config import RAW_TRIP_COLUMNS
from cyclestat.operators import cleaning, ridership
from cyclestat.plans import imports, ingest
from cyclestat.sources import files as delivered

import golden
import landing


@pytest.fixture(scope="module")
def land(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    return root, landing.build(root)


def _fields(rows):
    return Counter(tuple(r[c] for c in RAW_TRIP_COLUMNS) for r in rows)


def test_raw_lines_by_position_from_every_format(spark, land):
    root, paths = land
    raw = imports.load_raw_files(spark, root).collect()
    by_file = {}
    for r in raw:
        by_file.setdefault(r["source_file"], []).append(r)
    assert set(by_file) == {"201412-bikeshare-trips.csv", "201501-bikeshare-trips.zip", "201601-bikeshare-copy.csv.zip"}
    assert _fields(by_file["201412-bikeshare-trips.csv"]) == _fields(by_file["201601-bikeshare-copy.csv.zip"])
    assert len(by_file["201412-bikeshare-trips.csv"]) == len(golden.LINES_2014)
    assert len(by_file["201501-bikeshare-trips.zip"]) == len(golden.LINES_2015)
    sample = next(r for r in by_file["201412-bikeshare-trips.csv"] if r["start_station_name"] == "Depot, North")
    assert sample["start_station_id"] is None and sample["birth_year"] is None
    assert {r["source_year"] for r in raw} == {2014, 2015, 2016}


def test_rejects_name_damaged_archives_and_long_lines(spark, land):
    root, paths = land
    got = sorted((r["file_path"], r["reason"], r["lines"]) for r in imports.scan_rejects(spark, root).collect())
    assert got == sorted([
        (paths["plain"], "too_many_fields", 1),
        (paths["csvzip"], "too_many_fields", 1),
        (paths["truncated"], "unreadable_file", None),
    ])


def test_year_range_listing_skips_sample_folder(spark, land):
    root, paths = land
    listing = delivered.list_files(spark, root, range(2013, 2021))
    got = sorted(r["file_path"] for r in delivered.scan_year_range(listing, 2013, 2020, "*bikeshare*").collect())
    assert paths["sample"] not in got
    assert got == sorted(p for k, p in paths.items() if k != "sample")


def _expected_counts(spark, root):
    trips = cleaning.clean_lines(imports.load_raw_files(spark, root))
    return trips


def test_import_writes_tables_equal_to_their_queries_and_reruns_cleanly(spark, land, tmp_path):
    root, _ = land
    out = str(tmp_path / "out")
    first = {r["table_name"]: r["rows"] for r in imports.import_trips(spark, root, out).collect()}
    trips = _expected_counts(spark, root)
    assert first["trips_daily"] == ridership.trips_daily(trips).count()
    assert first["stations"] == 5
    daily = imports.read_output(spark, out, "trips_daily")
    expected = {(r[0], r[1], r[2]) for r in ridership.trips_daily(trips).collect()}
    assert {(r[0], r[1], r[2]) for r in daily.collect()} == expected
    second = {r["table_name"]: r["rows"] for r in imports.import_trips(spark, root, out).collect()}
    assert first == second
    listed = [r["station_id"] for r in imports.consolidate_stations(spark, out).collect()]
    assert listed == sorted(listed) and len(listed) == 5


def test_reload_replaces_only_one_year(spark, land, tmp_path):
    root, _ = land
    out = str(tmp_path / "out")
    imports.import_trips(spark, root, out)
    bikes_before = imports.read_output(spark, out, "bikes_by_year").where("source_year = 2014").collect()
    counts = {r["table_name"]: r["rows"] for r in imports.import_trip_year(spark, root, out, 2015).collect()}
    again = {r["table_name"]: r["rows"] for r in imports.import_trip_year(spark, root, out, 2015).collect()}
    assert counts == again
    assert counts["bikes_by_year"] == 2
    bikes_after = imports.read_output(spark, out, "bikes_by_year").where("source_year = 2014").collect()
    assert sorted(map(tuple, bikes_before)) == sorted(map(tuple, bikes_after))


def test_reload_empties_a_year_whose_only_file_is_damaged(spark, tmp_path):
    root, out = str(tmp_path / "landing"), str(tmp_path / "out")
    landing.write(root, "raw/2014/201412-bikeshare-trips.csv", landing.csv_text(golden.HEADER_2014, golden.LINES_2014))
    landing.write(root, "raw/2015/201501-bikeshare-trips.csv", landing.csv_text(golden.HEADER_2015, golden.LINES_2015))
    imports.import_trips(spark, root, out)
    kept = sorted(map(tuple, imports.read_output(spark, out, "bikes_by_year").where("source_year = 2014").collect()))
    os.remove(os.path.join(root, "raw/2015/201501-bikeshare-trips.csv"))
    landing.write(root, "raw/2015/201501-bikeshare-trips.zip", b"PK made-up damaged archive")
    counts = {r["table_name"]: r["rows"] for r in imports.import_trip_year(spark, root, out, 2015).collect()}
    assert set(counts.values()) == {0}
    assert sorted(map(tuple, imports.read_output(spark, out, "bikes_by_year").collect())) == kept


def test_validation_flags_items_that_are_not_tables(spark, land, tmp_path):
    root, _ = land
    out = str(tmp_path / "out")
    counts = {r["table_name"]: r["rows"] for r in imports.import_trips(spark, root, out).collect()}
    with open(os.path.join(out, "notes.txt"), "w") as fh:
        fh.write("made-up stray note\n")
    os.makedirs(os.path.join(out, "empty_folder"))
    got = {r["table_name"]: (r["readable"], r["rows"]) for r in imports.validate_output_tables(spark, out).collect()}
    assert got["notes.txt"] == (False, None)
    assert got["empty_folder"] == (False, None)
    for name, rows in counts.items():
        assert got[name] == (True, rows)


def test_ingest_loads_each_file_once_across_waves_and_a_crash(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "landing")
    table_dir, ledger_dir = ingest.ledger_paths(str(tmp_path / "ingest"))
    landing.write(root, "raw/2014/201412-bikeshare-trips.csv", landing.csv_text(golden.HEADER_2014, golden.LINES_2014))
    ingest.ingest_new_files(spark, root, table_dir, ledger_dir)
    landing.write(root, "raw/2015/201501-bikeshare-trips.csv", landing.csv_text(golden.HEADER_2015, golden.LINES_2015))

    def crash(entries, path):
        raise RuntimeError("simulated stop before the ledger append")

    monkeypatch.setattr(ingest, "append_ledger", crash)
    with pytest.raises(RuntimeError):
        ingest.ingest_new_files(spark, root, table_dir, ledger_dir)
    monkeypatch.undo()
    ledger = ingest.ingest_new_files(spark, root, table_dir, ledger_dir)
    ledger = ingest.ingest_new_files(spark, root, table_dir, ledger_dir)
    assert sorted((r["file_path"], r["raw_rows"]) for r in ledger.collect()) == [
        ("raw/2014/201412-bikeshare-trips.csv", 5),
        ("raw/2015/201501-bikeshare-trips.csv", 4),
    ]
    table = ingest.read_trip_table(spark, table_dir)
    assert table.count() == 7
    assert table.groupBy("source_file").count().where(F.col("count") > 4).count() == 0


def test_plain_file_that_ends_within_a_line_is_reported(spark, tmp_path):
    """The files are made up: one broke off in a line, one between lines, one lacks the last line break."""
    whole = landing.csv_text(golden.HEADER_2014, golden.LINES_2014)
    names = {n: landing.write(str(tmp_path), f"raw/2014/20140{i}-bikeshare {n}.csv", b"")[len(str(tmp_path)) + 1 :] for i, n in enumerate(("cut", "short", "unended", "empty"), 1)}
    landing.write(str(tmp_path), names["cut"], whole[:-60])
    landing.write(str(tmp_path), names["short"], whole[: whole.rstrip().rindex(b"\n") + 1])
    landing.write(str(tmp_path), names["unended"], whole.rstrip())
    rejects = imports.scan_rejects(spark, str(tmp_path)).collect()
    assert [(r.file_path, r.reason, r.lines) for r in rejects] == [(names["cut"], "cut_short", None)]
    trips = cleaning.clean_lines(imports.load_raw_files(spark, str(tmp_path)))
    counts = {r.source_file.split()[1]: r["count"] for r in trips.groupBy("source_file").count().collect()}
    assert counts == {"cut.csv": 4, "short.csv": 4, "unended.csv": 4}  # the last line has no end station


def test_last_line_is_found_however_long():
    import io

    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    for text, last in ((b"", b""), (b"one", b"one"), (b"a\nb" + b"x" * 500 + b"\n\n", b"b" + b"x" * 500), (b"a\r\nb\r\n", b"b")):
        assert delivered._last_line(File(text), reach=4) == last


def test_archive_over_two_gib(spark, tmp_path):
    """Too large for one value; most of it is a member that holds no trips."""
    path = landing.write(str(tmp_path), "raw/2014/201412-bikeshare-trips.zip", b"")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as archive:
        with archive.open("photo.bin", "w", force_zip64=True) as member:
            for _ in range(33):
                member.write(bytes(1 << 26))
        archive.writestr("trips.csv", landing.csv_text(golden.HEADER_2014, golden.LINES_2014))
    assert os.path.getsize(path) > 1 << 31
    try:
        assert imports.load_raw_files(spark, str(tmp_path)).count() == len(golden.LINES_2014)
    finally:
        os.truncate(path, 0)

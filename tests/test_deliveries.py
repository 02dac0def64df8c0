"""Only complete files are released for an import."""

import os

from cyclestat.plans import reports


def test_released_trips_come_from_complete_files(spark, data_root, tmp_path):
    data_dir, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "deliveries")
    status = {r.file_path: r.status for r in reports.reconcile_deliveries(spark, data_dir, out).collect()}
    complete = {p for p, s in status.items() if s == "complete"}
    assert 0 < len(complete) < len(status)
    loaded = {(r.source_year, r.source_file) for r in reports.released_trips(spark, data_dir, out).select("source_year", "source_file").distinct().collect()}
    assert loaded and loaded <= {(int(p.split("/")[1]), p.split("/")[-1]) for p in complete}

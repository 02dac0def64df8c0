"""Builds a small landing area of delivered trip files for the file tests.

All files are made up for the tests: plain, zipped and csv.zip copies of the
same lines, an archive with a resource-fork member, a truncated archive, a
line with too many fields and a sample-folder copy that imports must ignore.
"""

from __future__ import annotations

import csv
import io
import os
import zipfile

import golden


def csv_text(header: str, lines: list[list[str]], extra: list[str] | None = None) -> bytes:
    buf = io.StringIO()
    buf.write(header + "\n")
    w = csv.writer(buf, lineterminator="\n")
    for line in lines:
        w.writerow(line)
    for raw in extra or []:
        buf.write(raw + "\n")
    return buf.getvalue().encode("utf-8")


def write(root: str, rel: str, payload: bytes) -> str:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(payload)
    return path


def zipped(member: str, payload: bytes, junk: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(member, payload)
        if junk:
            zf.writestr(f"__MACOSX/._{member}", b"\x00\x05\x16\x07 resource fork")
    return buf.getvalue()


OVERLONG = ",".join(golden.LINES_2014[0]) + ",,note"


def build(root: str) -> dict[str, str]:
    """Write the landing area; returns the relative path of each file by role."""
    plain = csv_text(golden.HEADER_2014, golden.LINES_2014, extra=[OVERLONG])
    lines_2015 = csv_text(golden.HEADER_2015, golden.LINES_2015)
    paths = {
        "plain": "raw/2014/201412-bikeshare-trips.csv",
        "zip": "raw/2015/201501-bikeshare-trips.zip",
        "csvzip": "raw/2016/201601-bikeshare-copy.csv.zip",
        "truncated": "raw/2015/201502-bikeshare-trips.zip",
        "sample": "raw/9999/201412-bikeshare-trips.csv",
    }
    write(root, paths["plain"], plain)
    write(root, paths["zip"], zipped("201501-bikeshare-trips.csv", lines_2015, junk=True))
    write(root, paths["csvzip"], zipped("201601-bikeshare-copy.csv", plain))
    whole = zipped("201502-bikeshare-trips.csv", lines_2015)
    write(root, paths["truncated"], whole[: len(whole) // 2])
    write(root, paths["sample"], plain)
    return paths

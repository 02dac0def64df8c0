"""A hand-made nine-trip landing area covering the cleaning rules.

The rows are made up for the tests. They cover a '72.0' id, coordinate ties,
'\\N' and empty birth years, a missing start id, a quoted comma in a name, an
end-only station, a renamed station, unpadded hours, ages on bracket edges, an
age with no bracket and a bike used in two years. Two of the nine lines are
dropped: one has no end station at all, one has no user type.
"""

from __future__ import annotations

import datetime as dt

from cyclestat.config import RAW_TRIP_COLUMNS

FILE_2014 = "raw/2014/201412-bikeshare-trips.csv"
FILE_2015 = "raw/2015/201501-bikeshare-trips.csv"

LINES_2014 = [
    ["600", "2014-12-30 08:05:00", "2014-12-30 08:15:00", "72", "Alder St", "40.7665", "-73.9939", "79", "Birch St", "40.7191", "-74.0067", "100", "Subscriber", "1975", "1"],
    ["300", "2014-12-30 08:40:00", "2014-12-30 08:45:00", "72.0", "Alder St", "40.7661", "-73.9941", "79", "Birch St", "40.7191", "-74.0067", "100", "Subscriber", "1974.0", "2"],
    ["90", "2014-12-30 17:00:00", "2014-12-30 17:01:30", "79", "Birch St", "40.7191", "-74.0067", "72", "Alder St", "40.7665", "-73.9939", "101", "Customer", "\\N", "0"],
    ["120", "12/31/2014 0:01", "12/31/2014 0:03", "", "Depot, North", "40.8", "-73.9", "116", "Cedar St", "40.7418", "-74.0015", "101", "Customer", "", "0"],
    ["900", "12/31/2014 23:59:00", "1/1/2015 00:14:00", "72", "Alder St", "40.7665", "-73.9939", "NULL", "NULL", "NULL", "NULL", "100", "Subscriber", "1980", "1"],
]

LINES_2015 = [
    ["1200", "1/1/2015 9:30", "1/1/2015 9:50", "72", "Alder Plaza", "40.7665", "-73.9939", "79", "Birch St", "40.7191", "-74.0067", "100", "Subscriber", "2002", "2"],
    ["60", "2015-01-01 09:45:10.1230", "2015-01-01 09:46:10.1230", "79", "Birch St", "40.7191", "-74.0067", "79", "Birch St", "40.7191", "-74.0067", "102", "Subscriber", "1899", "1"],
    ["180", "2015-01-01 10:00:00", "2015-01-01 10:03:00", "79", "Birch St", "40.7191", "-74.0067", "79", "Birch St", "40.7191", "-74.0067", "102", "", "1990", "1"],
    ["240", "2015-01-02 10:00:00", "2015-01-02 10:04:00", "79", "Birch St", "40.7191", "-74.0067", "79", "Birch St", "40.7191", "-74.0067", "102", "Subscriber", "2021", "1"],
]

HEADER_2014 = "tripduration,starttime,stoptime,start station id,start station name,start station latitude,start station longitude,end station id,end station name,end station latitude,end station longitude,bikeid,usertype,birth year,gender"
HEADER_2015 = "Trip Duration,Start Time,Stop Time,Start Station ID,Start Station Name,Start Station Latitude,Start Station Longitude,End Station ID,End Station Name,End Station Latitude,End Station Longitude,Bike ID,User Type,Birth Year,Gender"

RECORD_SCHEMA = "source_path string, landed_at timestamp_ntz, " + ", ".join(
    f"{c} string" for c in RAW_TRIP_COLUMNS
) + ", overflow string"

FILE_SCHEMA = (
    "file_path string, folder string, file_name string, kind string, members array<string>, "
    "size_bytes bigint, bytes_received bigint, header_line string, landed_at timestamp_ntz, content_md5 string"
)


def records(spark):
    landed = dt.datetime(2015, 2, 3, 10, 0, 0)
    rows = [(FILE_2014, landed, *line, None) for line in LINES_2014]
    rows += [(FILE_2015, landed, *line, None) for line in LINES_2015]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def files(spark):
    landed = dt.datetime(2015, 2, 3, 10, 0, 0)
    rows = [
        (FILE_2014, "2014", FILE_2014.split("/")[-1], "csv", None, 1000, 1000, HEADER_2014, landed, "a"),
        (FILE_2015, "2015", FILE_2015.split("/")[-1], "csv", None, 1000, 1000, HEADER_2015, landed, "b"),
    ]
    return spark.createDataFrame(rows, FILE_SCHEMA)

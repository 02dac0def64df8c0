"""Column rules on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
from pyspark.sql import functions as F

from cyclestat.config import AGE_EDGES, RAW_TRIP_COLUMNS
from cyclestat.functions import columns as C
from cyclestat.operators.cleaning import clean_lines


def _one_col(spark, values, expr_fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    values = [None, "", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "Null", " NA", "x"]
    got = _one_col(spark, values, C.is_missing)
    assert got == [True] * 9 + [False, False, False]


def test_lenient_whole_numbers_truncate(spark):
    values = ["72", "72.0", "72.9", "-3.7", "abc", None, "1e3"]
    assert _one_col(spark, values, C.lenient_long) == [72, 72, 72, -3, None, None, 1000]


def test_round_coord_is_half_even_on_the_scaled_double(spark):
    values = ["40.7665", "40.7661", "-73.9939", "40.0005", "40.0015", "abc"]
    got = _one_col(spark, values, lambda c: C.round_coord(c, 3))
    expected = [float(np.rint(float(v) * 1000.0) / 1000.0) for v in values[:-1]] + [None]
    assert got == expected


def test_dates_in_both_spellings_and_impossible_ones(spark):
    values = [
        "2013-06-18 08:49:27",
        "9/29/2016 7:57",
        "12/31/2014 0:01",
        "2019-04-17 17:46:50.3270",
        "2015-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "junk",
        "13/01/2015 1:00",
        "2015-6-1 1:00",
        None,
    ]
    got = _one_col(spark, values, C.parse_start_date)
    assert got == [
        dt.date(2013, 6, 18),
        dt.date(2016, 9, 29),
        dt.date(2014, 12, 31),
        dt.date(2019, 4, 17),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_start_hour_digits_before_colon(spark):
    values = ["9/29/2016 7:57", "2013-06-18 08:49:27", "2013-06-18 24:00:00", "junk", "2013-06-18", "1/1/2015  7:00", None]
    assert _one_col(spark, values, C.start_hour) == [7, 8, None, None, None, None, None]


def test_time_of_day_seconds(spark):
    values = ["9/29/2016 7:57", "2013-06-18 08:49:27", "2019-04-17 17:46:50.3270"]
    got = _one_col(spark, values, C.time_of_day_seconds)
    assert got == [7 * 3600 + 57 * 60, 8 * 3600 + 49 * 60 + 27, 17 * 3600 + 46 * 60 + 50.327]


def test_age_brackets_are_open_left_closed_right(spark):
    ages = [-1, 0, 1, 2, 18, 19, 25, 26, 45, 46, 65, 66, 100, 101, 1000, 1001]
    got = _one_col(spark, ages, C.age_bracket, "int")

    def brute(a):
        for lo, hi in zip(AGE_EDGES[:-1], AGE_EDGES[1:]):
            if lo < a <= hi:
                return f"({lo}, {hi}]"
        return None

    assert got == [brute(a) for a in ages]
    assert got[0] is None and got[-1] is None


def test_haversine_against_numpy(spark):
    rows = [(40.766, -73.994, 40.719, -74.007), (40.7, -73.9, 40.7, -73.9)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(C.haversine("a", "b", "c", "d")).collect()]
    for (a, b, c, d), g in zip(rows, got):
        p1, p2 = np.radians(a), np.radians(c)
        h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(d - b) / 2) ** 2
        assert abs(g - 2 * 6371.0088 * np.arcsin(np.sqrt(h))) < 1e-9


def test_glob_to_regex():
    import re

    rx = re.compile(C.glob_to_regex("*bikeshare*"))
    assert rx.match("201306-bikeshare-tripdata_1.csv")
    assert not rx.match("201306-Bikeshare.csv")


def test_only_finite_decimal_text_is_a_number(spark):
    texts = ["72", " 72.9", "-1e2", "72f", "72d", "0x1p3", "Infinity", "NAN", "1e999", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(C.lenient_long("t"), C.round_coord("t")).collect()
    assert [tuple(r) for r in rows] == [(72, 72.0), (72, 72.9), (-100, -100.0)] + [(None, None)] * 8


def test_cleaning_compiles_to_methods_that_the_jvm_compiles_too(spark):
    raw = spark.createDataFrame([("1",) * len(RAW_TRIP_COLUMNS)], ", ".join(f"{c} string" for c in RAW_TRIP_COLUMNS)).repartition(1)
    trips = clean_lines(raw.selectExpr("*", "'201401.csv' AS source_file", "2014 AS source_year"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", trips._jdf.queryExecution().explainString(mode))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(map(int, sizes)) < 8000


def test_odd_spellings_of_dates_hours_and_numbers(spark):
    dates = ["1/2/2015", "01/02/2015", "1/2/15", "1/2/2015/", "2015-01-02\n", "2015-01-02T/", "001/2/2015", "2/30/2015", ""]
    assert _one_col(spark, dates, C.parse_date_text) == [dt.date(2015, 1, 2)] * 2 + [None] * 7
    times = ["x 7:57", "x 007:5", "x 24:00", "x  7:57", "x 7", "7:57", "x :5", "x 23:1:1"]
    assert _one_col(spark, times, C.start_hour) == [7, 7, None, None, None, None, None, 23]
    assert _one_col(spark, times, C.hour_digits) == ["7", "007", "24", " 7", None, None, "", "23"]
    numbers = ["1e999", "-1e999", "9223372036854775808000", "72f", "Infinity", "7\n", "", " 5 "]
    assert _one_col(spark, numbers, C.lenient_long) == [None] * 7 + [5]
    assert _one_col(spark, numbers[:2], C.round_coord) == [None, None]


def test_numbers_a_cast_would_take_but_are_no_decimals(spark):
    texts = ["0x1p3", "0X1P3", "12d", "1f", "12\t", "\t12", "Infinity", "-73.9d", "12", "-7.9", "9" * 9, "9" * 20, "1e3"]
    assert _one_col(spark, texts, C.lenient_long) == [None] * 8 + [12, -7, 999999999, None, 1000]
    assert _one_col(spark, texts, C.decimal) == [None] * 8 + [12.0, -7.9, 999999999.0, 1e20, 1000.0]

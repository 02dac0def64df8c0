"""Column expressions for the trip cleaning rules.

Every function returns a Spark ``Column`` built from built-in functions, so the
rules compile into whole-stage generated code next to the scan; nothing here
calls back into Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclestat.config import AGE_EDGES, EARTH_RADIUS_KM, MISSING_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when the text is null or exactly one of the missing-value tokens.

    The membership test runs as a loop over a literal array, which keeps the
    generated code small when it is applied to every raw column. Texts longer
    than every token skip the loop.
    """
    c = _col(c)
    longest = max((len(t.encode()) for t in tokens), default=0)
    return c.isNull() | ((F.octet_length(c) <= longest) & F.array_contains(F.array(*[F.lit(t) for t in tokens]), c))


def null_if_missing(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """The text itself, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def decimal(c: Column | str) -> Column:
    """Decimal text (sign, digits, point, exponent) as a finite double, anything else as null.

    A cast alone also takes words such as 'Infinity' and number suffixes such as '72f'.
    """
    number = _number(_col(c))
    return F.when(F.abs(number) < float("inf"), number)


def _ends_in_digit(c: Column) -> Column:
    return F.substring(c, -1, 1).isin(*"0123456789")


def _number(c: Column) -> Column:
    """Like :func:`decimal`, but infinite where the number is too large for a double.

    Most texts begin with a digit or a minus and end in a digit. Of these a cast takes
    none but decimals and hexadecimal numbers, so they need no regular expression.
    """
    plain = c.between("-", ":") & _ends_in_digit(c) & ~F.contains(c, F.lit("x")) & ~F.contains(c, F.lit("X"))
    return F.when(plain | c.rlike(r"^[-0-9+.eE ]*\z"), c.try_cast("double"))


def _whole_number(c: Column, kind: str) -> Column:
    """Decimal text truncated toward zero; short runs of digits are read without a double."""
    digits = (F.octet_length(c) <= 9) & c.between("0", ":") & _ends_in_digit(c) & ~F.contains(c, F.lit("."))
    return F.coalesce(F.when(digits, c.try_cast(kind)), _number(c).try_cast(kind))


def lenient_long(c: Column | str) -> Column:
    """Read decimal text such as '72', '72.0' or '72.9' as a whole number.

    The value is truncated toward zero; unreadable text gives null, as do numbers that
    don't fit, infinite ones among them.
    """
    return _whole_number(_col(c), "long")


def lenient_int(c: Column | str) -> Column:
    """Like :func:`lenient_long`, as a 32-bit integer."""
    return _whole_number(_col(c), "int")


def round_coord(c: Column | str, decimals: int = 3) -> Column:
    """Decimal text to a double rounded half-to-even at ``decimals`` places."""
    scale = float(10**decimals)
    return F.rint(decimal(c) * F.lit(scale)) / F.lit(scale)


def date_text(c: Column | str) -> Column:
    """The part of a timestamp text before its first blank."""
    return F.substring_index(_col(c), " ", 1)


def parse_date_text(text: Column | str) -> Column:
    """Parse a date written yyyy-MM-dd or M/d/yyyy (one or two digit month and day).

    Both spellings are checked for their exact shape; the second is rewritten as
    yyyy-M-d for Spark's string-to-date cast, which parses without a formatter object
    or exceptions. Impossible dates such as 2015-02-30 and any other spelling give null.
    """
    text = _col(text)
    rewritten = F.regexp_replace(text, r"^([0-9]+)/([0-9]+)/([0-9]+)$", "$3-$1-$2")
    year_first = F.when(F.contains(text, F.lit("/")), rewritten).otherwise(text)
    return F.when(text.rlike(r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\z"), year_first.try_cast("date"))


def parse_start_date(c: Column | str) -> Column:
    """Date of a start time text: the part before its first blank, parsed by :func:`parse_date_text`."""
    return parse_date_text(date_text(c))


def hour_digits(c: Column | str) -> Column:
    """The text between the first blank and the next colon of a start time.

    Null when there is no blank or no colon after it.
    """
    c = _col(c)
    time = F.substring(c, F.instr(c, " ") + 1, F.length(c))
    return F.when(F.contains(c, F.lit(" ")) & F.contains(time, F.lit(":")), F.substring_index(time, ":", 1))


def hour_from_digits(digits: Column | str) -> Column:
    """Hour 0-23 from its text, which must be digits only; null otherwise."""
    digits = _col(digits)
    return F.when(digits.rlike(r"^0*(1?[0-9]|2[0-3])\z"), digits.try_cast("int"))


def start_hour(c: Column | str) -> Column:
    """Hour of a start time: the digits between the first blank and the next colon.

    '7:57' and '07:57' both give 7; anything outside 0-23 gives null.
    """
    return hour_from_digits(hour_digits(c))


def time_of_day_seconds(c: Column | str) -> Column:
    """Seconds after midnight of a start time text 'date H:mm[:ss[.fff]]'.

    Missing seconds count as 0; a fraction of a second is kept.
    """
    m = r"^[^ ]* ([0-9]+):([0-9]+)(?::([0-9]+(?:\.[0-9]+)?))?"
    c = _col(c)
    h = F.regexp_extract(c, m, 1).try_cast("int")
    mi = F.regexp_extract(c, m, 2).try_cast("int")
    sec_text = F.regexp_extract(c, m, 3)
    s = F.when(sec_text == "", F.lit(0.0)).otherwise(sec_text.try_cast("double"))
    return h * 3600 + mi * 60 + s


def file_yearmonth(c: Column | str) -> Column:
    """First six characters of a file name (yyyyMM) as an integer."""
    return F.substring(_col(c), 1, 6).try_cast("int")


def base_name(c: Column | str) -> Column:
    """Last path component of a slash-separated path."""
    return F.substring_index(_col(c), "/", -1)


def age_bracket(age: Column | str, edges: Sequence[int] = AGE_EDGES) -> Column:
    """Label '(lo, hi]' of the bracket holding ``age``; null outside all brackets."""
    age = _col(age)
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (age > lo) & (age <= hi)
        label = F.lit(f"({lo}, {hi}]")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def haversine(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance between two positions given in degrees."""
    rad = math.pi / 180.0
    p1, p2 = _col(lat1) * rad, _col(lat2) * rad
    dphi = (_col(lat2) - _col(lat1)) * rad
    dlmb = (_col(lon2) - _col(lon1)) * rad
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex for a file-name glob where '*' is any text and '?' one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"

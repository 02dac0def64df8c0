"""Format-preserving pseudonyms for personal numbers and dates in texts.

A keyed Feistel network permutes the values of each format among themselves: a
card number becomes another valid card number, a date another date. Equal values
get equal pseudonyms in every document, and different values stay different.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.storage import read_table

ROUNDS = 8
#: Dates are permuted from this day on: the first twelve days of each of so many months
#: among themselves, and so many later days, as a square.
FIRST_DAY, MONTHS, LATE_DAYS_ROOT = "1900-01-01", 202 * 12, 211
#: Days after the twelfth in an average month. Counts over the years stray from it by under 13 days.
LATE_DAYS_A_MONTH = 18.437

# Every pattern starts at a fixed border and has bounded repeats, so a long run of
# letters or digits is passed over once.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ISO_DATE = r"(?<![\p{N}-])\d{4}-\d{2}-\d{2}(?![\p{N}-])"
DAY_DATE = r"(?<![\p{N}./])(?:\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\p{N}/])"
IP = r"(?<![\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\p{N})"
PHONE = r"(?<![\p{N}+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\p{N})"
SOCIAL = r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])"
CARD = (
    r"(?<![\p{N}-])(?:\d{13,19}|\d{4}(?: \d{4}){2} \d{1,7}|\d{4}(?:-\d{4}){2}-\d{1,7}"
    r"|\d{4} \d{6} \d{4,5}|\d{4}-\d{6}-\d{4,5})(?![\p{N}-])"
)
PERSONAL = "|".join((EMAIL, ISO_DATE, DAY_DATE, IP, PHONE, SOCIAL, CARD))


def _keyed(key: str, *parts: Column | str) -> Column:
    """Hex digest of the parts under the key, hashed twice so that digests can't be extended."""
    inner = F.sha2(F.concat_ws("|", F.lit(key), *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]), 256)
    return F.sha2(F.concat_ws("|", F.lit(key), inner), 256)


def permuted(x: Column, y: Column, x_size: Column | int, y_size: Column | int, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (x, y) with 0 <= x < x_size, 0 <= y < y_size.

    The halves take turns: one is shifted by a keyed function of the other, which
    can be undone, so different pairs stay different for any two sizes.
    """
    shift = lambda turn, half: F.conv(F.substring(_keyed(key, kind, turn, half), 1, 15), 16, 10).cast("long")
    pair = lambda a, b: F.struct(a.cast("long").alias("x"), b.cast("long").alias("y"))
    size = lambda n: F.lit(n) if isinstance(n, int) else n

    def step(s: Column, turn: Column) -> Column:
        return F.when(turn % 2 == 0, pair(F.pmod(s["x"] + shift(turn, s["y"]), size(x_size)), s["y"])).otherwise(
            pair(s["x"], F.pmod(s["y"] + shift(turn, s["x"]), size(y_size)))
        )

    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), pair(x, y), step)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out a single time, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Digit strings of one length (2 to 18) permuted among themselves."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    size = lambda k: F.pow(F.lit(10), k).cast("long")
    p = permuted(
        F.substring(digits, F.lit(1), left).cast("long"), F.substring(digits, left + 1, n - left).cast("long"),
        size(left), size(n - left), key, kind,
    )
    return _once(p, lambda q: F.concat(F.lpad(q["x"].cast("string"), left, "0"), F.lpad(q["y"].cast("string"), n - left, "0")))


def in_format_of(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    put = lambda s, c: F.when(
        c.between("0", "9"), F.struct(F.concat(s["out"], F.substring(digits, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next")))
    return F.aggregate(F.split(value, ""), start, put, lambda s: s["out"])


def check_digit(body: Column) -> Column:
    """The digit that makes ``body`` followed by it pass the Luhn check."""
    doubled = lambda c, i: F.when(i % 2 == 0, F.when(c > 4, 2 * c - 9).otherwise(2 * c)).otherwise(c)
    total = F.aggregate(
        F.transform(F.split(F.reverse(body), ""), lambda c, i: doubled(c.cast("int"), i)), F.lit(0), lambda a, b: a + b
    )
    return F.pmod(10 - total % 10, F.lit(10)).cast("string")


def _date(value: Column, key: str) -> Column:
    """Dates with slashes are read day first where that gives a date, else month first.

    Days up to the twelfth stay such days and later ones stay later ones. So a date
    with slashes can be read in as many ways as before, and the two spellings never
    give different dates the same text.
    """
    mark, first = F.substring(value, 3, 1), F.lit(FIRST_DAY).cast("date")
    form = (
        F.when((mark == "/") & (F.substring(value, 4, 2) > "12"), "MM/dd/yyyy").when(mark == "/", "dd/MM/yyyy")
        .when(mark == ".", "dd.MM.yyyy").otherwise("yyyy-MM-dd")
    )

    def moved(day: Column) -> Column:
        month = F.months_between(F.trunc(day, "month"), first).cast("int")
        late = F.datediff(day, first) - 12 * (month + 1)
        early = F.dayofmonth(day) <= 12
        either = lambda a, b: F.when(early, a).otherwise(b)
        p = permuted(
            either(month, F.floor(late / LATE_DAYS_ROOT)), either(F.dayofmonth(day) - 1, late % LATE_DAYS_ROOT),
            either(MONTHS, LATE_DAYS_ROOT), either(12, LATE_DAYS_ROOT), key, "date",
        )
        new = _once(p, lambda q: either(F.date_add(F.add_months(first, q["x"].cast("int")), q["y"].cast("int")), _late_day(q["x"] * LATE_DAYS_ROOT + q["y"])))
        return F.when(either(month.between(0, MONTHS - 1), late.between(0, LATE_DAYS_ROOT**2 - 1)), F.call_function("date_format", new, form))

    return F.coalesce(_once(F.try_to_timestamp(value, form).cast("date"), moved), value)


def _late_day(n: Column) -> Column:
    """The n-th of all days after the twelfth of their month."""
    first = F.lit(FIRST_DAY).cast("date")
    month = F.floor((n - 5) / LATE_DAYS_A_MONTH).cast("int") + 1  # the right one or the next
    too_late = F.datediff(F.add_months(first, month), first) - 12 * month > n
    return F.date_add(first, (n + 12 * (month + 1) - F.when(too_late, 12).otherwise(0)).cast("int"))


def _ip(value: Column, key: str) -> Column:
    o = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    p = permuted(F.get(o, F.lit(0)) * 256 + F.get(o, F.lit(1)), F.get(o, F.lit(2)) * 256 + F.get(o, F.lit(3)), 65536, 65536, key, "ip")
    text = F.concat_ws(".", *[F.floor(p[h] / 256).cast("string") if i == 0 else (p[h] % 256).cast("string") for h in "xy" for i in (0, 1)])
    return F.when(F.forall(o, lambda x: x < 256), text).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    country = F.coalesce(F.nullif(F.regexp_extract(value, r"^\+(\d{1,3})[ .(-]", 1), F.lit("")), F.substring(value, 2, 1))
    local = F.substring(_digits(value), F.length(country) + 1, F.lit(20))
    return in_format_of(value, F.concat(country, permuted_digits(local, key, "phone")))


def _social(value: Column, key: str) -> Column:
    """Areas 001-899 without 666, groups 01-99 and serials 0001-9999 are in use."""
    area, group, serial = (F.substring(value, *at).cast("int") for at in ((1, 3), (5, 2), (8, 4)))
    used = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    p = permuted((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1, serial - 1, 898 * 99, 9999, key, "social")
    new_area = F.floor(p["x"] / 99) + 1
    parts = ((new_area + F.when(new_area >= 666, 1).otherwise(0), 3), (p["x"] % 99 + 1, 2), (p["y"] + 1, 4))
    return F.when(used, F.concat_ws("-", *[F.lpad(c.cast("string"), n, "0") for c, n in parts])).otherwise(value)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = _once(permuted_digits(body, key, "card"), lambda b: F.concat(b, check_digit(b)))
    return F.when(check_digit(body) == F.substring(digits, -1, 1), in_format_of(value, new)).otherwise(value)


def _email(value: Column, key: str) -> Column:
    alias = F.translate(F.substring(_keyed(key, "email", F.lower(value)), 1, 16), "0123456789abcdef", "abcdefghijklmnop")
    return F.concat(alias, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one personal value, or the value itself if it fails validation."""
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(value.rlike(f"^(?:{ISO_DATE}|{DAY_DATE})$"), _date(value, key))
        .when(value.rlike(f"^{IP}$"), _ip(value, key))
        .when(F.startswith(value, F.lit("+")), _phone(value, key))
        .when(value.rlike(f"^{SOCIAL}$"), _social(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced, and the columns
    ``n_replaced`` and ``has_personal_data``.

    Replaced are card numbers that pass the Luhn check, existing calendar dates from
    1900 to 2100, IPv4 addresses, phone numbers with a country code and US social
    security numbers, each by another valid value written the same way. An email
    address keeps its domain and gets a keyed alias. Other numbers stay. A null
    text stays null; every row and every other column stays. Column names of the
    form ``_personal_*`` are reserved.
    """
    text = F.col(text_col)
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    new = F.when(F.size("_personal_old") > 0, F.transform("_personal_old", lambda v: pseudonym(v, key)))
    changed = F.size(F.filter(F.zip_with("_personal_old", "_personal_new", lambda a, b: a != b), lambda x: x))
    joined = F.array_join(F.zip_with(F.split(text, PERSONAL), "_personal_new", lambda p, v: F.concat(p, F.coalesce(v, F.lit("")))), "")
    return (
        docs.withColumn("_personal_old", found).withColumn("_personal_new", new)
        .withColumns({
            text_col: F.when(F.col("_personal_new").isNull(), text).otherwise(joined),
            "n_replaced": F.when(F.col("_personal_new").isNull(), 0).otherwise(changed),
        })
        .withColumn("has_personal_data", F.col("n_replaced") > 0)
        .drop("_personal_old", "_personal_new")
    )


def documents_with_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal values replaced. The secret key is the
    setting ``spark.cyclestat.pseudonymKey``; without it, a key for trial runs."""
    key = spark.conf.get("spark.cyclestat.pseudonymKey", None)
    if key is None:
        key = "trial runs only"
        logging.getLogger(__name__).warning("spark.cyclestat.pseudonymKey is not set: these pseudonyms can be undone by anyone")
    return pseudonymised(read_table(spark, sf_dir, "documents"), key).select("doc_id", "text", "n_replaced", "has_personal_data")

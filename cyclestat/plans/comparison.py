"""Two sets of dashboard tables compared row by row.

Shows what a changed cleaning rule, or a load of new files, does to the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestat.operators.cleaning_sql import CLEAN_TRIPS_SQL, clean_trips_sql, over_clean_trips
from cyclestat.plans.dashboard import TABLE_KEYS, TABLE_SQL, dashboard_tables
from cyclestat.plans.imports import run_concurrently
from cyclestat.session import staged


def _comparable(value: Column, name: str) -> Column:
    """Minutes are seconds divided by 60, so they are equal if their whole seconds are."""
    return F.round(value * 60).cast("bigint") if name == "total_minutes" else value


def matched_rows(first: DataFrame, second: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key of either table with ``status`` and its values in both.

    ``status`` is ``same``, ``changed``, ``only_first`` or ``only_second``; the values of
    column ``c`` are ``first_c`` and ``second_c``. A key stands once in each table. Null
    keys match each other. One shuffle brings the rows of a key together.
    """
    values = [c for c in first.columns if c not in keys]
    side = lambda table, name: table.select(*keys, F.struct(F.lit(True).alias("found"), *values).alias(name))
    both = (
        side(first, "first").unionByName(side(second, "second"), allowMissingColumns=True)
        .groupBy(*keys).agg(F.first("first", True).alias("first"), F.first("second", True).alias("second"))
    )
    equal = F.lit(True)
    for c in values:
        equal &= _comparable(F.col("first")[c], c).eqNullSafe(_comparable(F.col("second")[c], c))
    status = (
        F.when(F.col("second").isNull(), "only_first").when(F.col("first").isNull(), "only_second").when(equal, "same").otherwise("changed")
    )
    return both.select(*keys, status.alias("status"), *(F.col(s)[c].alias(f"{s}_{c}") for c in values for s in ("first", "second")))


def count_by_status(matched: DataFrame) -> dict[str, int]:
    counts = dict.fromkeys(("same", "changed", "only_first", "only_second"), 0)
    return counts | {r.status: r.n for r in matched.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}


def write_tables(trips: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the seven tables over ``trips`` as Parquet to ``out_dir``; returns them as written."""

    def write(name: str, table: DataFrame) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}"
        table.write.mode("overwrite").parquet(path)
        return trips.sparkSession.read.schema(table.schema).parquet(path)

    with staged(trips, "compared-trips") as cleaned:  # cleaned once for all tables
        tables = dashboard_tables(cleaned)
        return dict(zip(tables, run_concurrently([lambda n=n, t=t: write(n, t) for n, t in tables.items()])))


def compare_tables(first: dict[str, DataFrame], second: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Compare two sets of stored dashboard tables, given by name.

    Returns table_name, same_rows, changed_rows, only_first and only_second. Every row
    that is not the same in both sets is written to ``<out_dir>/<table>`` as Parquet, with
    the columns of :func:`matched_rows`. Rows match when all their key columns agree.
    """

    def compare(name: str) -> tuple:
        path, spark = f"{out_dir.rstrip('/')}/{name}", first[name].sparkSession
        differing = matched_rows(first[name], second[name], TABLE_KEYS[name]).where(F.col("status") != "same")
        differing.write.mode("overwrite").parquet(path)
        n = count_by_status(spark.read.schema(differing.schema).parquet(path))
        same = first[name].count() - n["changed"] - n["only_first"]
        return name, same, n["changed"], n["only_first"], n["only_second"]

    rows = run_concurrently([lambda name=name: compare(name) for name in first])
    spark = next(iter(first.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, same_rows bigint, changed_rows bigint, only_first bigint, only_second bigint")


def comparison_sql(first_trips: str, second_trips: str) -> str:
    """Reference SQL: both sets of tables over two queries for cleaned trips, compared."""
    tables, compared = [], []
    for name, sql in TABLE_SQL.items():
        a, b = f"first_{name}", f"second_{name}"
        tables += [f"{t} AS MATERIALIZED ({over_clean_trips(sql, f'SELECT * FROM {t.split("_")[0]}_trips')})" for t in (a, b)]
        compared.append(f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {a}) AS n_first, (SELECT count(*) FROM {b}) AS n_second,
  (SELECT count(*) FROM {a} JOIN {b} USING ({", ".join(TABLE_KEYS[name])})) AS n_matched,
  (SELECT count(*) FROM (SELECT * FROM {a} INTERSECT SELECT * FROM {b})) AS n_same""")
    return f"""
WITH first_trips AS MATERIALIZED ({first_trips}), second_trips AS MATERIALIZED ({second_trips}),
{", ".join(tables)},
compared AS ({" UNION ALL ".join(compared)})
"""


#: Tables with lost end stations booked on station 0, against tables without those trips.
COMPARED_END_STATION_RULES_SQL = f"""{comparison_sql(CLEAN_TRIPS_SQL, clean_trips_sql(missing_end="drop"))}
SELECT table_name, n_same AS same_rows, n_matched - n_same AS changed_rows, n_first - n_matched AS only_first, n_second - n_matched AS only_second
FROM compared
"""

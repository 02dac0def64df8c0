"""Removal of boilerplate lines that many sites share.

A HyperLogLog sketch per line counts the sites that carry it; sketches merge, so
a line on every page costs one small sketch per task. Lines whose estimate lies
near the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.storage import read_table, stored

#: A line on at least this many sites is boilerplate.
MIN_SITES = 8
#: log2 of the sketch's registers: 2048 registers, 2.3 % standard error.
SKETCH_LOG_K = 11
#: Estimates closer to the threshold than this share of it (over four standard
#: errors) are settled by exact counts.
NEAR = 0.1


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    """Hash of a line without outer white space; null for a blank line."""
    bare = F.trim(F.translate(line, "\t\r\f\x0b\xa0", "     "))
    return F.when(bare != "", F.xxhash64(bare))


def _line_keys(text: Column) -> Column:
    return F.array_compact(F.transform(_lines(text), _line_key))


def shared_lines(docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines that at least ``min_sites`` different sites carry, in at least as
    many different texts.

    The lines of a text that was copied to many sites are thus no boilerplate, but a
    menu around it is. A null site counts as no site.
    """
    keys = _line_keys(F.col("text"))
    lines = stored(
        docs.where(F.col(site_col).isNotNull() & F.col("text").isNotNull())
        .select(F.xxhash64(site_col).alias("site"), keys.alias("keys"))
        .select("site", F.xxhash64("keys").alias("whole"), F.explode(F.array_distinct("keys")).alias("line")),
        "lines",
    )
    # A line that fewer rows carry can't reach the threshold: no sketch needed.
    often = lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites).select("line")
    candidates = lines.join(often, "line")
    estimate = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_LOG_K)))
    spread = stored(
        candidates.groupBy("line").agg(F.least(estimate("site"), estimate("whole")).alias("spread")), "line-spread"
    )
    near = F.abs(F.col("spread") - min_sites) <= F.greatest(F.lit(NEAR * min_sites), F.lit(1.0))
    unsettled = candidates.join(spread.where(near).select("line"), "line")
    distinct = lambda c: unsettled.select("line", c).distinct().groupBy("line").agg(F.count("*").alias("spread"))
    exact = distinct("site").unionByName(distinct("whole")).groupBy("line").agg(F.min("spread").alias("spread"))
    return spread.where(~near).unionByName(exact).where(F.col("spread") >= min_sites).select("line")


def remove_shared_lines(docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and the columns
    ``n_lines`` and ``n_removed``, which replace given ones of these names.

    Every row and every other column stays. Lines are compared without outer
    white space; blank lines are never boilerplate. A null text stays null, with 0
    lines. Lines go however much of a document they make up. Repeated rows are
    each cleaned. Column names of the form ``_shared_*`` are reserved.
    """
    if not docs.columns:
        raise ValueError("no columns")
    shared = stored(shared_lines(docs, site_col, min_sites), "shared-lines")
    row = F.xxhash64("text")  # equal texts share their lines, so the text's hash is key enough
    hits = (
        docs.where(F.col("text").isNotNull())
        .select(row.alias("_shared_row"), F.explode(F.array_distinct(_line_keys(F.col("text")))).alias("line"))
        .join(shared, "line").groupBy("_shared_row").agg(F.collect_set("line").alias("_shared_lines"))
    )
    lines = _lines(F.col("text"))
    hit = lambda x: F.coalesce(F.array_contains("_shared_lines", _line_key(x)), F.lit(False))
    kept = F.filter(lines, lambda x: ~hit(x))
    return (
        docs.withColumn("_shared_row", row).join(hits.hint("shuffle_hash"), "_shared_row", "left")
        .withColumn("_shared_kept", F.when(F.col("_shared_lines").isNotNull(), kept))
        .withColumns({
            "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
            "n_removed": F.when(F.col("_shared_kept").isNull(), 0).otherwise(F.size(lines) - F.size("_shared_kept")),
            "text": F.when(F.col("_shared_kept").isNull(), F.col("text")).otherwise(F.array_join("_shared_kept", "\n")),
        })
        .drop("_shared_row", "_shared_lines", "_shared_kept")
    )


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return remove_shared_lines(read_table(spark, sf_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")

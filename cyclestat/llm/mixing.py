"""Mixing sources to target weights along a time-varying curriculum.

Each source gets a target number of words. Its documents stand in a fixed random
order; the mix walks along that order, starting over when the target exceeds the
source, until the target is met. A source's weight may change while training
goes on: its schedule is integrated to the share of its target that is due by
any time, and the inverse of that curve turns "so many words drawn so far" into
a training position between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cyclestat.llm.storage import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights given to the sources in order of their names, over and over.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MOST_REPEATS = 3
#: For each weight, the rate at which its sources are drawn: (time, rate) knots
#: from 0 to 1, straight lines between. Light sources fade out, heavy ones build up.
SCHEDULES = {1: ((0.0, 1.5), (1.0, 0.5)), 2: ((0.0, 1.0), (1.0, 1.0)), 3: ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5))}
#: Slices of the random order per source. Running totals over slices are added
#: to running totals inside one slice, so no task orders a whole source.
SLICE_BITS = 14


def time_of_share(share: Column, knots: Sequence[tuple[float, float]]) -> Column:
    """The time by which ``share`` (0 to 1) of a source's target is due."""
    pieces = [(t0, r0, t1, r1, (r0 + r1) / 2 * (t1 - t0)) for (t0, r0), (t1, r1) in zip(knots, knots[1:])]
    whole, before, out = sum(p[4] for p in pieces), 0.0, None
    for t0, r0, t1, r1, area in pieces:
        if area <= 0:
            continue
        due = F.greatest(share * whole - before, F.lit(0.0))
        slope = (r1 - r0) / (t1 - t0)
        # r0*x + slope*x**2/2 = due, in the form that also holds for slope 0
        x = 2 * due / (r0 + F.sqrt(F.greatest(r0 * r0 + 2 * slope * due, F.lit(0.0))))
        at = F.least(t0 + F.when(due > 0, x).otherwise(0.0), F.lit(float(t1)))
        before += area
        inside = share * whole <= before
        out = F.when(inside, at) if out is None else out.when(inside, at)
    return out.otherwise(float(knots[-1][0]))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target words per source from a table of (source, source_size).

    The words of all sources are shared out by weight. A source never gets more
    than ``most`` times its size; what it can't take goes to the others by
    weight. Sources are filled in order of size per weight, so one pass of
    running sums finds who is full. The table has one row per source.
    """
    in_order, everything = W.orderBy(F.asc_nulls_last("source")), W.partitionBy()
    weight = F.get(F.lit(list(weights)).cast("array<int>"), (F.row_number().over(in_order) - 1) % len(weights))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    filling = W.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = filling.rowsBetween(W.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    full = limited.withColumn("full", words_left * F.col("weight") >= F.col("limit") * weight_left)
    free = ~F.col("full")
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    per_weight = rest / F.sum(F.when(free, F.col("weight")).otherwise(0)).over(everything)
    target = F.when(F.col("full"), F.col("limit").cast("double")).otherwise(F.col("weight") * per_weight)
    return full.select("source", "weight", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, schedules: dict = SCHEDULES, seed: int = 17) -> DataFrame:
    """One row per document; sort by ``position`` for the order of training.

    Columns: doc_id, size (words of the text), source_size, target, taken (words
    the mix takes, repeats counted), position (time of the first copy, null when
    nothing is taken), copies (times of all copies), source, text_key (a hash of
    doc_id and text). The last document a source
    needs is taken in part, so that each source meets its target to the word.

    A null or blank text has size 0 and is never taken. A null source is a source
    of its own, last in order. Rows that are equal in id and text are
    interchangeable, so reruns agree. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    measured = stored(
        docs.select(
            F.col("doc_id"), F.col("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col("doc_id"), text).alias("turn"), F.xxhash64("doc_id", "text").alias("text_key"),
        ).withColumn("slice", F.shiftrightunsigned("turn", 64 - SLICE_BITS)),
        "mix-sizes",
    )
    slices = measured.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    targets = stored(source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mix-targets")
    slices = slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("slice_source"), F.col("slice").alias("slice_no"),
        "slice_start", "weight", "source_size", "target",
    )

    within = W.partitionBy("source", "slice").orderBy("turn", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    placed = (
        measured.withColumn("in_slice", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(slices, F.col("source").eqNullSafe(F.col("slice_source")) & (F.col("slice") == F.col("slice_no")))
        .withColumn("start", F.col("slice_start") + F.col("in_slice"))
    )
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    over = F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")
    part = F.least(F.col("size"), F.greatest(over - F.col("start"), F.lit(0)))
    placed = placed.withColumn("rounds", rounds).withColumn("part", part)

    drawn = lambda n: (n * F.col("source_size") + F.col("start")) / F.col("target")
    time = lambda n: _by_weight(drawn(n), schedules)
    copies = F.col("rounds") + F.when(F.col("part") > 0, 1).otherwise(0)
    times = F.when(
        (F.col("size") > 0) & (copies > 0),
        F.transform(F.sequence(F.lit(0).cast("long"), copies.cast("long") - 1), time),
    ).otherwise(F.array().cast("array<double>"))
    return placed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("rounds") * F.col("size") + F.col("part")).cast("long").alias("taken"),
        F.get(times, F.lit(0)).alias("position"), times.alias("copies"), "source", "text_key",
    )


def _by_weight(share: Column, schedules: dict) -> Column:
    out = None
    for weight, knots in schedules.items():
        is_weight, at = F.col("weight") == weight, time_of_share(share, knots)
        out = F.when(is_weight, at) if out is None else out.when(is_weight, at)
    return out.otherwise(share)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix over all documents, in order of training position."""
    return mix(read_table(spark, sf_dir, "documents")).orderBy(F.asc_nulls_last("position"), "doc_id")

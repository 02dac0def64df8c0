"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); component is the smallest
    id that can be reached.

    In each round every vertex joins the neighbour that comes first in a fixed
    random order, and the links between joined vertices form the next, smaller
    graph. The rounds end when no link is left, about the logarithm of the
    longest chain. Hubs are no burden: their neighbours are reduced before the
    shuffle. Null ids are left out.
    """
    turn = lambda c: F.struct(F.xxhash64(c).alias("turn"), F.col(c).alias("vertex"))
    given = stored(links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")), "links")
    edges = given.where("a <> b")
    own = given.select(F.col("a").alias("id")).union(given.select("b")).where("id is not null")
    rounds = []
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("id"), turn("b").alias("t")).union(edges.select(F.col("b"), turn("a")))
        first = both.groupBy("id").agg(F.min("t").alias("t"))
        joined = stored(first.select("id", F.least("t", turn("id"))["vertex"].alias("to")), "joined")
        rounds.append(joined)
        at = lambda c: joined.select(F.col("id").alias(c), F.col("to").alias(f"{c}_to"))
        edges = stored(
            edges.join(at("a"), "a").join(at("b"), "b")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).where("a <> b").distinct(),
            "links",
        )
    ends = own.distinct().withColumn("end", F.col("id"))
    for joined in rounds:
        ends = ends.join(joined.select(F.col("id").alias("end"), "to"), "end", "left").select("id", F.coalesce("to", "end").alias("end"))
    ends = stored(ends, "ends")
    return ends.join(ends.groupBy("end").agg(F.min("id").alias("component")), "end").select("id", "component")

"""Graph analytics on the station network built from trips.

Vertices are station ids other than 0; edges come from trips with both ids
known. Trips are first reduced to distinct (or weighted) station pairs, so
the graph is bounded by the station count, not by trip volume. Iterative
algorithms run as DataFrame joins and aggregations; each iteration's result
is checkpointed into the session's checkpoint folder so the plan does not
grow with the number of iterations and a lost executor only recomputes one
step. Only scalars (a change count, a probability mass) go to the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _known_ends() -> F.Column:
    return (F.col("start_station_id") != 0) & (F.col("end_station_id") != 0)


def station_vertices(trips: DataFrame) -> DataFrame:
    """Station ids other than 0 seen at either end of a trip."""
    ends = trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"))
    return ends.where(F.col("station_id") != 0).distinct()


def _pairs(trips: DataFrame, *more: str) -> DataFrame:
    return trips.where(_known_ends()).select(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"), *more)


def _flows(trips: DataFrame) -> DataFrame:
    """Number of trips between every two station ids, 0 included; the trips are read once."""
    return _checkpointed(trips.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("w")))


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(trips: DataFrame) -> DataFrame:
    """Undirected connected components: component_id is the smallest station id in it.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of that
    label's vertex, which roughly halves the remaining distance per round.
    """
    trips = _flows(trips)
    pairs = _pairs(trips).where(F.col("src") != F.col("dst"))
    edges = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    edges = _checkpointed(edges)
    labels = _checkpointed(station_vertices(trips).select(F.col("station_id").alias("id"), F.col("station_id").alias("label")))
    while True:
        neighbour_min = (
            labels.join(edges, labels["id"] == edges["src"])
            .groupBy(edges["dst"].alias("id"))
            .agg(F.min(labels["label"]).alias("m"))
        )
        stepped = _checkpointed(
            labels.join(neighbour_min, "id", "left").select(
                "id", F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label")
            )
        )
        parent = stepped.select(F.col("id").alias("lid"), F.col("label").alias("llabel"))
        new_labels = _checkpointed(
            stepped.join(parent, stepped["label"] == parent["lid"], "left").select(
                "id", F.least(F.col("label"), F.coalesce(F.col("llabel"), F.col("label"))).alias("label")
            )
        )
        changed = (
            new_labels.alias("n")
            .join(labels.alias("o"), "id")
            .where(F.col("n.label") != F.col("o.label"))
            .count()
        )
        labels = new_labels
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("station_id"), F.col("label").alias("component_id"), "component_size"
    )


def pagerank(trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Weighted PageRank over trip counts between different stations.

    A vertex passes its rank along out-edges in proportion to trips; the rank
    of vertices without out-edges is spread evenly over all vertices; teleport
    is uniform. Iterates until the total absolute change is below ``tolerance``.
    """
    flows = _flows(trips)
    vertices = _checkpointed(station_vertices(flows).select(F.col("station_id").alias("id")))
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("id").alias("station_id"), F.lit(0.0).alias("rank"))
    weights = _pairs(flows, "w").where(F.col("src") != F.col("dst"))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = _checkpointed(
        weights.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    sources = _checkpointed(out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out")))
    ranks = _checkpointed(vertices.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.join(sources, "id", "left_anti").agg(F.sum("rank")).first()[0] or 0.0
    while True:
        contrib = (
            ranks.join(transitions, ranks["id"] == transitions["src"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new_ranks = _checkpointed(
            vertices.join(contrib, "id", "left").select(
                "id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank")
            )
        )
        stats = (
            new_ranks.alias("n")
            .join(ranks.alias("o"), "id")
            .join(sources, "id", "left")
            .agg(
                F.sum(F.abs(F.col("n.rank") - F.col("o.rank"))).alias("delta"),
                F.sum(F.when(F.col("has_out").isNull(), F.col("n.rank")).otherwise(F.lit(0.0))).alias("dangling"),
            )
            .first()
        )
        ranks, dangling = new_ranks, stats["dangling"] or 0.0
        if stats["delta"] < tolerance:
            break
    return ranks.select(F.col("id").alias("station_id"), "rank")


def hops_from(trips: DataFrame, hub: int = 3006) -> DataFrame:
    """Fewest directed rides from the hub station to every station (null when unreachable).

    Breadth-first search as repeated joins of the frontier with the distinct
    edges, excluding stations already reached.
    """
    flows = _flows(trips)
    vertices = _checkpointed(station_vertices(flows))
    edges = _pairs(flows)
    reached = _checkpointed(vertices.where(F.col("station_id") == hub).select("station_id", F.lit(0).alias("hops")))
    frontier = reached
    for step in count(1):
        nxt = (
            frontier.join(edges, frontier["station_id"] == edges["src"])
            .select(edges["dst"].alias("station_id"))
            .distinct()
            .join(reached, "station_id", "left_anti")
            .withColumn("hops", F.lit(step))
        )
        nxt = _checkpointed(nxt)
        if nxt.isEmpty():
            break
        reached = _checkpointed(reached.unionByName(nxt))
        frontier = nxt
    return vertices.join(reached, "station_id", "left").select("station_id", F.col("hops").cast("int").alias("hops"))


STATION_HOPS_FROM_HUB_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT start_station_id AS src, end_station_id AS dst FROM clean_trips
                     WHERE start_station_id <> 0 AND end_station_id <> 0),
v AS (SELECT start_station_id AS station_id FROM clean_trips WHERE start_station_id <> 0
      UNION SELECT end_station_id FROM clean_trips WHERE end_station_id <> 0),
bfs(station_id, hops) AS (
  SELECT station_id, 0 FROM v WHERE station_id = 3006
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN e ON e.src = b.station_id WHERE b.hops < (SELECT count(*) FROM v)
)
SELECT v.station_id, CAST(min(b.hops) AS INTEGER) AS hops FROM v LEFT JOIN bfs b USING (station_id) GROUP BY v.station_id
"""

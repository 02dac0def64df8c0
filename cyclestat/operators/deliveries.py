"""Checks of delivered trip files against what their sender announced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconciled_deliveries(records: DataFrame, files: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per announced or delivered file: file_path, trips_sent, lines, trips_received, status.

    Lines alike in every field are one trip. The status is the first that fits of
    not_delivered, damaged (fewer bytes than announced), unannounced, short, excess and
    complete. Lines are told apart by a digest, so their texts are not shuffled.
    """
    fields = [c for c in records.columns if c not in ("source_path", "landed_at")]
    received = (
        records.groupBy(F.col("source_path").alias("file_path"), F.sha2(F.to_json(F.struct(*fields)), 256).alias("line"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("file_path").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("trips_received"))
    )
    delivered = files.select("file_path", F.lit(True).alias("delivered"), (F.col("bytes_received") < F.col("size_bytes")).alias("damaged"))
    announced = notes.select("file_path", "trips_sent", F.lit(True).alias("announced"))
    status = (
        F.when(F.col("delivered").isNull(), "not_delivered").when(F.col("damaged"), "damaged").when(F.col("announced").isNull(), "unannounced")
        .when(F.col("trips_received") < F.col("trips_sent"), "short").when(F.col("trips_received") > F.col("trips_sent"), "excess").otherwise("complete")
    )
    return (
        delivered.join(announced, "file_path", "full").join(received, "file_path", "left").na.fill(0, ["lines", "trips_received"])
        .select("file_path", "trips_sent", "lines", "trips_received", status.alias("status"))
    )


RECONCILED_DELIVERIES_SQL = """
WITH l AS (SELECT source_path AS file_path, count(*) AS lines FROM trip_records GROUP BY 1),
t AS (SELECT source_path AS file_path, count(*) AS trips FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM trip_records) GROUP BY 1),
a AS (SELECT file_path FROM trip_files UNION SELECT file_path FROM delivery_notes)
SELECT a.file_path, n.trips_sent, coalesce(l.lines, 0) AS lines, coalesce(t.trips, 0) AS trips_received,
  CASE WHEN f.file_path IS NULL THEN 'not_delivered' WHEN f.bytes_received < f.size_bytes THEN 'damaged' WHEN n.file_path IS NULL THEN 'unannounced'
       WHEN coalesce(t.trips, 0) < n.trips_sent THEN 'short' WHEN coalesce(t.trips, 0) > n.trips_sent THEN 'excess' ELSE 'complete' END AS status
FROM a LEFT JOIN trip_files f USING (file_path) LEFT JOIN delivery_notes n USING (file_path) LEFT JOIN l USING (file_path) LEFT JOIN t USING (file_path)
"""

"""Intermediate tables of the corpus operators, kept where every executor can read them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cyclestat.session import checkpoint_dir

#: Lets Spark delete the shuffle files of a query when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def stored(df: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in a new shared folder and read it back.

    This cuts the lineage with files that survive the loss of executors, and
    makes values such as ``monotonically_increasing_id`` fixed. The shuffle files
    behind it are deleted at once, as the written table takes their place. With
    ``folder`` it lies there, so that several tables can be discarded together.
    """
    spark = df.sparkSession
    path, before = f"{folder}/{purpose}" if folder else shared_folder(spark, purpose), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder of intermediate tables that :func:`shared_folder` named."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")

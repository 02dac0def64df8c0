"""Spark session helpers."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


# Largest generated method Spark keeps in whole-stage code generation. HotSpot
# does not JIT-compile methods over 8000 bytecodes, so a wider stage (such as
# the fifteen-field cleaning projection) runs faster through Spark's
# expression-level code generation than as one interpreted method.
HUGE_METHOD_LIMIT = "8000"


def local_session(cores: int = 8, app: str = "cyclestat") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, adaptive
    execution on, UI off, UTC session time zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.codegen.hugeMethodLimit", HUGE_METHOD_LIMIT)
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Without the setting, a local session gets a private temporary folder; on a
    cluster, where executors could not read it, this is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="cyclestat-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder now, for small summaries of large tables that
    are read several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staged(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` written once as Parquet to a new folder that all executors share, for work
    that reads it several times. The folder is deleted at the end.

    Unlike a cached table it outlives lost executors.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

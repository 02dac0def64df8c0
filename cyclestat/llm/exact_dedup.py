"""Exact duplicate texts through an extendible-hash index on shared files.

Every text gets a 64-bit key. A directory over the leading key bits starts with
one bucket; while a bucket holds more keys than fit, the directory doubles (if
needed) and the bucket splits. Each bucket has one owner task. The owner gets
the texts of its key range in key order, chains different texts that share a
key, and compares bytes to decide which chain link a text belongs to.

Only texts whose key occurs more than once travel to an owner. Equal texts are
merged before the shuffle, so a text that a third of all rows repeat reaches
its owner once per Arrow batch, not once per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.storage import read_table, stored

#: Keys a bucket holds before it splits, and the most leading key bits the
#: directory uses. The directory is the only part the driver sees: at most
#: 2**MAX_DEPTH numbers, whatever the size of the table. Past that depth buckets
#: grow and their owners sort on disk.
BUCKET_KEYS = 50_000
MAX_DEPTH = 12

LINK_SCHEMA = "key long, digest string, keep_id long, group_size long"


def grow_directory(cell_keys: dict[int, int], bucket_keys: int, max_depth: int) -> list[int]:
    """Bucket number of each of the ``2**max_depth`` leading-bit cells.

    ``cell_keys`` counts the keys of every cell. Buckets split in halves until
    each holds at most ``bucket_keys`` keys or is a single cell.
    """
    cells = 1 << max_depth
    before = [0]
    for cell in range(cells):
        before.append(before[-1] + cell_keys.get(cell, 0))
    buckets, waiting = [], [(0, cells)]
    while waiting:
        start, end = waiting.pop()
        if before[end] - before[start] > bucket_keys and end - start > 1:
            middle = (start + end) // 2
            waiting += [(middle, end), (start, middle)]
        else:
            buckets.append((start, end))
    directory = [0] * cells
    for number, (start, end) in enumerate(buckets):
        directory[start:end] = [number] * (end - start)
    return directory


def _merge_equal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by(["bucket", "key", "digest", "text"])
        merged = merged.aggregate([("keep_id", "max"), ("group_size", "sum")])
        merged = merged.rename_columns(["bucket", "key", "digest", "text", "keep_id", "group_size"])
        yield from merged.select(batch.schema.names).cast(batch.schema).combine_chunks().to_batches()


def _chain_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key in, one row per different text out."""
    names = ["key", "digest", "keep_id", "group_size"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
    key, chain = None, []  # links of the current key: [text, digest, keep_id, group_size]

    def as_batch(links: list) -> pa.RecordBatch:
        columns = zip(*links) if links else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        done = []
        for row in zip(*(batch.column(n) for n in ("key", "text", "digest", "keep_id", "group_size"))):
            row_key, text, digest, keep_id, size = (x.as_py() for x in row)
            if row_key != key:
                done += [(key, *link[1:]) for link in chain]
                key, chain = row_key, []
            for link in chain:
                if link[0] == text:
                    link[2] = keep_id if link[2] is None else link[2] if keep_id is None else max(link[2], keep_id)
                    link[3] += size
                    break
            else:
                chain.append([text, digest, keep_id, size])
        yield as_batch(done)
    yield as_batch([(key, *link[1:]) for link in chain])


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    key: F.Column | None = None,
    bucket_keys: int = BUCKET_KEYS,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """One row per input row: its id, the id that stays, the size of its group of
    equal texts, whether it stays, and the SHA-256 of its text.

    Of equal texts the largest id stays. A null text equals the empty text. Rows
    with a null id count in their group and are never the one that stays, unless
    no row of the group has an id. Fully repeated rows are all reported, all with
    the same values. ``key`` replaces the 64-bit hash of the column ``text``.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text") if key is None else key)
    entries = stored(texts.select("doc_id", "key", F.sha2("text", 256).alias("digest")), "dedup-entries")

    keys = stored(entries.groupBy("key").agg(F.count("*").alias("n")), "dedup-keys")
    cell = F.shiftrightunsigned("key", 64 - max_depth).cast("int")
    counts = {r.cell: r.n for r in keys.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    directory = grow_directory(counts, bucket_keys, max_depth)
    bucket = F.get(F.lit(directory).cast("array<int>"), cell)

    repeated = texts.join(keys.where("n > 1").select("key").hint("shuffle_hash"), "key").select(
        bucket.alias("bucket"), "key", F.sha2("text", 256).alias("digest"), "text",
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
    )
    links = (
        repeated.mapInArrow(_merge_equal_texts, repeated.schema)
        .repartitionById(max(directory) + 1, "bucket")
        .sortWithinPartitions("key")
        .mapInArrow(_chain_links, LINK_SCHEMA)
    )
    groups = stored(links, "dedup-links")

    return entries.join(groups, ["key", "digest"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))

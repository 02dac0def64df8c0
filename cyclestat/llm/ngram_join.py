"""Similarity self-join of documents on their five-word shingles.

Documents with the same shingles form one class with one representative. MinHash
bands bring likely partners together. Their signatures are then compared a few
values at a time: once the posterior probability that a pair reaches the
threshold falls below a tolerance, the pair is dropped. Pairs that remain are
verified exactly on their shingle sets.

Pairs never become rows. A large group is cut into blocks, and each pair of
blocks is one unit of work that returns a few numbers per document, so neither
memory nor output grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.components import connected_components
from cyclestat.llm.shingles import MinHash, band_keys, list_array, shingle_sets
from cyclestat.llm.storage import read_table, stored

THRESHOLD = 0.8
#: 20 bands of 4 values miss a pair of similarity 0.8 three times in 100,000.
BANDS, BAND_ROWS = 20, 4
#: A pair is dropped when its chance to reach the threshold is below this.
TOLERANCE = 1e-4
#: Signature values compared before each decision.
STEPS = (16, 32, 80)
#: Documents in a block of a large group.
BLOCK = 1024
#: Shingles whose counts are added up at once in the exact check of a block.
COLUMNS = 4096


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """For each step, the fewest equal values at which a pair stays.

    With all similarities equally likely beforehand, the chance that the
    similarity is at least t after m of n values were equal is that of at most m
    successes in n + 1 trials with chance t.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return [next(m for m in range(n + 1) if chance(m, n) >= tolerance) for n in STEPS]


def likely_partners(signature: np.ndarray, others: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Numbers of the other signatures that survive every step against this one."""
    near, matches, done = np.arange(len(others)), 0, 0
    for step, least in zip(STEPS, fewest):
        matches = matches + (others[near, done:step] == signature[done:step]).sum(axis=1)
        stay = matches >= least
        near, matches, done = near[stay], matches[stay], step
    return near


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Matrix of the sizes of the intersections of two lists of sets."""
    if len(left) * len(right) <= 16:
        return np.array([[len(np.intersect1d(a, b, assume_unique=True)) for b in right] for a in left], np.float32)
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    often = np.bincount(column, minlength=len(values)) > 1
    column, row = (np.cumsum(often) - 1)[column[often[column]]], row[often[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(often.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        held = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        held[row[part], column[part] - start] = 1
        out += held[: len(left)] @ held[len(left) :].T
    return out


def forest(linked: np.ndarray) -> np.ndarray:
    """For each vertex of a square matrix of links, the first vertex of its component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            root[start], waiting = start, [start]
            while waiting:
                new = np.flatnonzero(linked[waiting.pop()] & (root < 0))
                root[new] = start
                waiting.extend(new)
    return root


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    minima = MinHash(BANDS * BAND_ROWS)
    for batch in batches:
        ids, sets = [], []
        for row, shingles in zip(batch.column("doc").to_numpy(zero_copy_only=False), shingle_sets(batch.column("text"))):
            if len(shingles):
                ids.append(row)
                sets.append((minima(shingles), len(shingles), shingles.sum(), np.bitwise_xor.reduce(shingles * shingles)))
        if ids:
            signatures = np.stack([s[0] for s in sets])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([s[1] for s in sets], pa.int32()),
                pa.array(np.array([s[2] for s in sets]).view(np.int64)), pa.array(np.array([s[3] for s in sets]).view(np.int64)),
                list_array(list(signatures), pa.int32()), list_array(list(band_keys(signatures, BAND_ROWS)), pa.int64()),
            ], names=["doc", "size", "sum", "xor", "signature", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), list_array(sets, pa.int64())], names=["doc", "shingles"])


def in_blocks(members: DataFrame, group: str, work: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``work`` to every pair of blocks of every group.

    ``work`` gets the columns of the rows as numpy arrays or lists, with ``block``,
    the number of the row's block. Groups up to ``BLOCK`` rows are one block.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where(F.col("blocks") >= 1)
    own = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")).otherwise(0)
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.join(sizes, group).withColumn("block", own).withColumn("other", others)
        .withColumn("unit", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))).drop("other", "blocks")
    )
    arrow = pa.schema([(n, pa.int64()) for n in (c.split()[0] for c in schema.split(","))])

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = None, []  # rows of the unit that may go on in the next batch
        for batch in batches:
            unit = batch.column("unit").to_numpy()
            cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1), len(unit)]
            out = []
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if unit[start] != held and waiting:
                    out.append(work(_columns(waiting)))
                    waiting = []
                held = unit[start]
                waiting.append(batch.slice(start, end - start))
            yield from _rows(out, arrow)
        if waiting:
            yield from _rows([work(_columns(waiting))], arrow)

    return dealt.repartition("unit").sortWithinPartitions("unit", "doc").mapInArrow(units, schema)


def _rows(results: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    results = [r for r in results if len(r[schema.names[0]])]
    if results:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([r[n] for r in results]), pa.int64()) for n in schema.names], schema=schema)


def _columns(batches: list[pa.RecordBatch]) -> dict:
    out = {}
    for name in batches[0].schema.names:
        parts = [b.column(name) for b in batches]
        if pa.types.is_list(parts[0].type):
            lists = []
            for part in parts:
                flat, at = part.flatten().to_numpy(), np.append(0, np.cumsum(part.value_lengths().to_numpy()))
                lists += [flat[i:j] for i, j in zip(at, at[1:])]
            out[name] = lists
        else:
            out[name] = np.concatenate([p.to_numpy() for p in parts])
    return out


def similarity_classes(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per input row: doc_id, doc (a hash of doc_id and text), copies, links
    and component, which is the same for all documents that links connect.

    ``similarity_join`` says what a link is. Every text without words is a component
    of its own.
    """
    fewest = fewest_matches(threshold, tolerance)
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.lower("text").alias("text"))
    sketches = stored(
        keyed.select("doc", "text").mapInArrow(_sketch, "doc long, size int, sum long, xor long, signature array<int>, bands array<long>"),
        "sketches",
    )
    same = ["size", "sum", "xor"]
    members = stored(sketches.select("doc", F.xxhash64(*same).alias("set"), "size"), "members")
    classes = stored(members.groupBy("set").agg(F.min("doc").alias("doc"), F.count("*").alias("copies")), "classes")

    # Buckets with the same members are looked at once.
    buckets = stored(sketches.select("doc", F.explode("bands").alias("bucket")).join(classes.select("doc"), "doc").distinct(), "buckets")
    chosen = (
        buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc") % (1 << 40)).alias("who"))
        .where("n > 1").groupBy("n", "who").agg(F.min("bucket").alias("bucket")).select("bucket")
    )
    together = stored(buckets.join(chosen, "bucket"), "bucket-members")
    signatures = sketches.join(together.select("doc").distinct(), "doc").select("doc", "signature").dropDuplicates(["doc"])

    def connect(unit: dict) -> dict:
        signature, ids = np.stack(unit["signature"]), unit["doc"]
        left = np.arange(len(ids))
        a, b = [], []
        while len(left):  # breadth first: whom nobody has reached yet is compared with the next one reached
            waiting, left = [left[0]], left[1:]
            while waiting and len(left):
                at = waiting.pop()
                near = likely_partners(signature[at], signature[left], fewest)
                a += [ids[at]] * len(near)
                b += list(ids[left[near]])
                waiting += list(left[near])
                left = np.delete(left, near)
        return {"a": np.array(a, np.int64), "b": np.array(b, np.int64)}

    likely = connected_components(stored(in_blocks(together.join(signatures, "doc"), "bucket", connect, "a long, b long"), "likely"))
    likely = stored(likely.withColumnRenamed("id", "doc"), "likely-groups")

    def verify(unit: dict) -> dict:
        signature, block, copies = np.stack(unit["signature"]), unit["block"], unit["copies"]
        first = np.flatnonzero(block == block.min())
        second = np.flatnonzero(block == block.max())
        alive = np.zeros((len(first), len(second)), bool)
        for i, at in enumerate(first):
            alive[i, likely_partners(signature[at], signature[second], fewest)] = True
        rows, cols = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        shared = shared_shingles([unit["shingles"][first[i]] for i in rows], [unit["shingles"][second[i]] for i in cols])
        size = np.array([len(s) for s in unit["shingles"]])
        either = size[first[rows], None] + size[None, second[cols]] - shared
        linked = np.zeros((len(size), len(size)), bool)
        linked[np.ix_(first[rows], second[cols])] = alive[np.ix_(rows, cols)] & (shared >= threshold * either - 1e-6)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        return {"doc": unit["doc"], "links": linked @ copies, "near": unit["doc"][forest(linked)]}

    texts = keyed.join(likely.hint("shuffle_hash"), "doc").select("doc", "text").dropDuplicates(["doc"])
    sets = texts.mapInArrow(_sets, "doc long, shingles array<long>")
    grouped = likely.join(sets, "doc").join(signatures, "doc").join(classes.select("doc", "copies"), "doc")
    verified = stored(in_blocks(grouped, "component", verify, "doc long, links long, near long"), "verified")

    groups = connected_components(verified.select(F.col("doc").alias("a"), F.col("near").alias("b")))
    links = verified.groupBy("doc").agg(F.sum("links").alias("links"))
    found = classes.join(links, "doc", "left").join(groups.withColumnRenamed("id", "doc"), "doc", "left").select(
        "set", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "doc").alias("component")
    )
    return stored(
        keyed.select("doc_id", "doc").join(members.select("doc", "set").distinct(), "doc", "left").join(found, "set", "left")
        .select("doc_id", "doc", "copies", "links", F.coalesce("component", "doc").alias("component")),
        "placed",
    )

def similarity_join(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per input row: doc_id, text_key, class_id, n_links, n_copies, kept.

    Two texts are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``; letter case and punctuation don't count, and
    a shorter text is a single shingle. ``n_links`` counts the other documents a
    document is linked to, ``n_copies`` those with the same shingles. Documents
    that links connect share ``class_id``, the smallest doc_id among them, and that
    document is ``kept``. A text without words, or null, has no links and is kept.

    ``text_key`` is a hash of doc_id and text. Rows that agree in both are one
    document and get equal rows. Rows with a null doc_id are a class each unless
    links give them an id; they are kept in the first case only.
    """
    placed = similarity_classes(docs, threshold, tolerance)
    firsts = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return placed.join(firsts, "component").select(
        "doc_id", F.col("doc").alias("text_key"), "class_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        (F.coalesce("copies", F.lit(1)) - 1).alias("n_copies"), F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    return similarity_join(read_table(spark, sf_dir, "documents"))

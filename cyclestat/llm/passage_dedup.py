"""Removal of passages that repeat across documents.

Every line is a paragraph, and so is a short text as a whole. Paragraphs get MinHash
bands; colliding ones are joined, verified by exact Jaccard similarity and clustered by
connected components.

Repeated passages may also start and end inside a line, or inside an edited one. So every
text is also cut by content: in every stretch the five-word shingle with the smallest hash
is an anchor, and the run of words behind an anchor is a short paragraph. Two copies of a
passage have the same anchors wherever they stand, so equal runs find each other.

One occurrence of each paragraph stays, the others are cut out.

Nearly all runs and bands occur in one text only. A first reading counts them and keeps
the repeated ones in a sieve of fixed size; a second reading writes down only what passes.
What passes by chance has no partner and drops out later.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.collocations import Sieve
from cyclestat.llm.components import connected_components
from cyclestat.llm.ngram_join import forest, in_blocks, shared_shingles
from cyclestat.llm.shingles import SHINGLE_WORDS, PlacedText, mixed, placed_texts
from cyclestat.llm.storage import discard, read_table, shared_folder, stored

THRESHOLD = 0.8
#: Words in a run behind an anchor, and shingles among which one is an anchor. Every repeated
#: passage of 12 + 9 - 1 = 20 words holds at least one whole run.
RUN_WORDS, STRETCH = 12, 9
#: Share of the pairs at the threshold that the bands have to find.
RECALL = 0.99
#: End of a passage that is a whole text. Texts are shorter than 2 GiB.
WHOLE = (1 << 31) - 1


def band_count(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """Bands of one MinHash value each that find a pair with chance ``recall``."""
    return ceil(log(1 - recall) / log(1 - threshold))


def sliding(op: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``op`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = op(x[:-step], x[step:]), done + step
    return x


def anchors(shingles: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """Places that hold the smallest hash of some run of ``stretch`` shingles."""
    if len(shingles) < stretch:
        return np.empty(0, np.int64)
    least = np.zeros(len(shingles) + stretch - 1, np.uint64)
    least[stretch - 1 : len(shingles)] = sliding(np.minimum, shingles, stretch)
    return np.flatnonzero(sliding(np.maximum, least, stretch) == shingles)


def over_runs(op: np.ufunc, x: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``op`` over ``x[start:end]`` for every run; runs are not empty and may overlap."""
    return op.reduceat(np.append(x, x[:1]), np.stack([starts, ends], axis=1).ravel())[::2]


def run_bands(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of MinHash bands for every run of shingles."""
    factors = np.random.default_rng(3).integers(1, 1 << 63, band_count(), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return np.stack([over_runs(np.minimum, mixed(shingles * f), starts, ends) + np.uint64(i) for i, f in enumerate(factors)], axis=1)


def natural_paragraphs(borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and numbers of words of the lines that hold a shingle, and of the
    whole text if it may be too short for a run."""
    at, words = borders[:-1], np.diff(borders)
    if len(words) > 1 and borders[-1] < RUN_WORDS + STRETCH - 1:
        at, words = np.append(at, 0), np.append(words, borders[-1])
    long = words >= SHINGLE_WORDS
    return at[long], words[long]


def wording_keys(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of shingles, the same for equal wordings."""
    total = np.append(np.uint64(0), np.cumsum(shingles * shingles))
    return mixed(total[ends] - total[starts])


def _paragraphs(text: PlacedText) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First words and keys of the runs; first words, numbers of words and bands of the
    natural paragraphs."""
    behind = RUN_WORDS - SHINGLE_WORDS + 1
    runs = anchors(text.shingles)
    runs = runs[runs + behind <= len(text.shingles)]
    at, words = natural_paragraphs(text.borders)
    bands = run_bands(text.shingles, at, at + words - SHINGLE_WORDS + 1) if len(at) else np.empty((0, band_count()), np.uint64)
    return runs, wording_keys(text.shingles, runs, runs + behind), at, words, bands


def _first_copies(batch: pa.RecordBatch, first: Sieve) -> pa.RecordBatch:
    """Rows that may be the first of their text."""
    return batch.filter(pa.array(first.passes(batch.column("row").to_numpy().view(np.uint64))))


def repeated_keys(texts: DataFrame, first: Sieve) -> DataFrame:
    """Keys of runs and bands that at least two different texts hold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _first_copies(batch, first)
            keys = [np.concatenate([runs, bands.ravel()]) for _, runs, _, _, bands in map(_paragraphs, placed_texts(batch.column("text")))]
            docs = np.repeat(batch.column("doc").to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64))], names=["doc", "key"])

    found = texts.mapInArrow(rows, "doc long, key long").groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
    return found.where("low <> high").select("key")


def occurrences(texts: DataFrame, first: Sieve, repeated: Sieve) -> DataFrame:
    """(doc, start, end, wording, bands, shingles): all places of paragraphs whose key or
    a band of which may be repeated, in bytes. Runs have no bands and shingles.

    Shingles are kept as 32-bit hashes: among those of a pair of lines two coincide by
    chance once in some hundred thousand pairs. Of equal wordings in one batch only the
    first has them. A paragraph that ends with its line takes the line's last
    punctuation along.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _first_copies(batch, first)
            held, seen, all_bands, sets, none = [], set(), [], [], band_count()
            for doc, text in zip(batch.column("doc").to_numpy(), placed_texts(batch.column("text"))):
                runs, keys, at, words, bands = _paragraphs(text)
                run, natural = repeated.passes(keys), repeated.passes(bands.ravel()).reshape(bands.shape).any(axis=1)
                runs, keys, at, words, bands = runs[run], keys[run], at[natural], words[natural], bands[natural]
                if not len(runs) + len(at):
                    continue
                behind = at + words - SHINGLE_WORDS + 1
                wording = np.concatenate([keys, wording_keys(text.shingles, at, behind)])
                for i, (key, start, end) in enumerate(zip(wording[len(keys) :].tolist(), at, behind)):
                    if key not in seen:
                        seen.add(key)
                        all_bands.append((len(held), len(keys) + i, bands[i]))
                        sets.append((text.shingles[start:end] >> np.uint64(32)).astype(np.uint32).view(np.int32))
                first_word, last_word = np.append(runs, at), np.append(runs + RUN_WORDS, at + words) - 1
                end, following = text.ends[last_word], np.append(text.starts, text.line_ends[-1] + 1)[last_word + 1]
                line_end = text.line_ends[np.searchsorted(text.line_ends, end)]
                held.append((np.full(len(wording), doc), text.starts[first_word], np.where(following > line_end, line_end, end), wording.view(np.int64)))
            if not held:
                continue
            before = np.append(0, np.cumsum([len(h[0]) for h in held]))
            rows_with = np.array([before[text] + i for text, i, _ in all_bands], np.int64)
            yield pa.RecordBatch.from_arrays([
                *(pa.array(np.concatenate(c), pa.int64()) for c in zip(*held)),
                _sparse_lists([b.view(np.int64) for _, _, b in all_bands], rows_with, before[-1], pa.int64()), _sparse_lists(sets, rows_with, before[-1], pa.int32()),
            ], names=["doc", "start", "end", "wording", "bands", "shingles"])

    return texts.mapInArrow(rows, "doc long, start long, end long, wording long, bands array<long>, shingles array<int>")


def _sparse_lists(parts: list[np.ndarray], rows: np.ndarray, n: int, kind: pa.DataType) -> pa.ListArray:
    """A list column with the given parts in some rows and null in the others."""
    size, given = np.zeros(n, np.int64), np.zeros(n, bool)
    size[rows], given[rows] = [len(p) for p in parts], True
    offsets = pa.array(np.append(0, np.cumsum(size)).astype(np.int32), mask=np.append(~given, False))
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *parts]) if parts else [], kind))


def similar_wordings(wordings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(a, b): links between wordings that have a band in common and at least this
    Jaccard similarity.

    All members of a band are compared with each other, large bands in pairs of
    blocks. The links of a block connect whatever its similar pairs connect.
    """
    sets = wordings.select(F.col("wording").alias("doc"), F.array_distinct("shingles").alias("shingles"))
    keys = wordings.select(F.col("wording").alias("doc"), F.explode("bands").alias("band"))
    # Bands with the same members are looked at once.
    spread = stored(
        keys.groupBy("band").agg(F.count("*").alias("n"), F.min("doc").alias("a"), F.max("doc").alias("b"), F.sum(F.xxhash64("doc") % (1 << 40)).alias("who"))
        .where("n > 1").groupBy("n", "a", "b", "who").agg(F.min("band").alias("band")),
        "bands",
    )
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    similar = common >= threshold * (F.size("a_set") + F.size("b_set") - common)
    pairs = spread.where("n = 2").select("a", "b").join(side("a"), "a").join(side("b"), "b").where(similar).select("a", "b")

    def connect(unit: dict) -> dict:
        held, block, ids = unit["shingles"], unit["block"], unit["doc"]
        first, second = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        shared = shared_shingles([held[i] for i in first], [held[i] for i in second])
        size = np.array([len(s) for s in held])
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[np.ix_(first, second)] = shared >= threshold * (size[first, None] + size[None, second] - shared) - 1e-6
        root = forest(linked | linked.T)
        joined = np.flatnonzero(root != np.arange(len(ids)))
        return {"a": ids[joined], "b": ids[root[joined]]}

    larger = keys.join(spread.where("n > 2").select("band"), "band").join(sets, "doc")
    return pairs.unionByName(in_blocks(larger, "band", connect, "a long, b long"))


def repeated_paragraphs(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(row, doc_id, start, end, cluster, keeper): paragraphs that occur, nearly
    alike, in at least two documents.

    ``start`` and ``end`` count bytes of the text in UTF-8; ``row`` is a hash of
    doc_id and text; ``keeper`` is the smallest doc_id of the cluster. Documents
    with equal texts are looked at once. Each is reported with its whole text, and
    the first of them also with the paragraphs it shares with other texts.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "passages")  # of tables that are not needed afterwards
    has_word = F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7f]")
    ids = stored(docs.where(has_word).select("doc_id", F.xxhash64("text").alias("doc"), F.xxhash64("doc_id", "text").alias("row")), "text-ids")
    first = F.min(F.struct("doc_id", "row"))
    texts = ids.groupBy("doc").agg(first.alias("first"), F.max("doc_id").alias("last_id")).select("doc", "first.*", "last_id")
    texts = stored(texts, "texts")

    keyed = docs.where(has_word).select(F.xxhash64("text").alias("doc"), F.xxhash64("doc_id", "text").alias("row"), "text")
    as_keys = lambda df, column: df.select(F.array(column).alias("words"))
    first_rows = Sieve(as_keys(texts, "row"))
    repeated = stored(repeated_keys(keyed, first_rows), "repeated", folder)
    places = stored(occurrences(keyed, first_rows, Sieve(as_keys(repeated, "key"))), "places", folder)
    natural = places.where("bands is not null").groupBy("wording").agg(F.first("bands").alias("bands"), F.first("shingles").alias("shingles"))
    clusters = connected_components(similar_wordings(stored(natural, "wordings", folder), threshold))
    placed = stored(
        places.select("doc", "start", "end", "wording")
        .join(clusters.withColumnRenamed("id", "wording"), "wording", "left")
        .join(texts, "doc").select("row", "doc_id", "start", "end", F.coalesce("component", "wording").alias("cluster")),
        "occurrences",
    )
    discard(spark, folder)
    spread = placed.groupBy("cluster").agg(F.min("doc_id").alias("keeper"), F.min("row").alias("low"), F.max("row").alias("high"))
    inside = placed.join(spread.where("low <> high").drop("low", "high"), "cluster")

    # A text that several documents have in full is one long passage of them all.
    whole = texts.where("doc_id < last_id").select("doc", F.col("doc_id").alias("keeper"))
    copies = ids.distinct().join(whole, "doc").select(
        F.col("doc").alias("cluster"), "row", "doc_id", F.lit(0).cast("long").alias("start"), F.lit(WHOLE).alias("end"), "keeper"
    )
    return inside.unionByName(copies)


def _packed(start: str, end: str, cut: Column) -> Column:
    """Bytes from ``start`` to ``end`` and whether they go, as one number."""
    return F.shiftleft(start, 32).bitwiseOR(F.shiftleft(end, 1)).bitwiseOR(cut.cast("long"))


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order of their starts, with those that touch made one."""
    reach = np.maximum.accumulate(ends)
    apart = np.flatnonzero(starts[1:] > reach[:-1])
    return starts[np.append(0, apart + 1)], reach[np.append(apart, len(reach) - 1)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, passages, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, spans = text.as_buffer().to_pybytes(), np.sort(spans.values.to_numpy())
            starts, ends, cut = spans >> 32, spans >> 1 & WHOLE, spans & 1 == 1
            passages.append(len(_joined(starts, ends)[0]))
            kept = data
            if cut.any():
                starts, ends = _joined(starts[cut], ends[cut])
                kept = b"".join(data[i:j] for i, j in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))
            texts.append(kept.decode())
            removed.append(len(data) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(passages, pa.int64()), pa.array(removed, pa.int64()), batch.column("shared_with")],
            names=["doc_id", "text", "n_passages", "bytes_removed", "shared_with"],
        )


def without_repeated_passages(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document that has a passage in common with another document:
    doc_id, text without the passages that an earlier document keeps, n_passages,
    bytes_removed, shared_with (ids of the documents that keep them).

    A passage stays in the document with the smallest doc_id. Passages that repeat
    only inside one document, and documents without common passages, are left
    alone and not returned. Found are whole texts of any length, lines of five words
    or more, and equal passages inside lines: those of 20 words or more always, those
    under 12 words never. Texts without words have none. Rows that agree in doc_id and text
    are one document.
    """
    spans = repeated_paragraphs(docs, threshold)
    cut = ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    by_doc = spans.groupBy("row").agg(
        F.collect_list(_packed("start", "end", cut)).alias("spans"),
        F.array_sort(F.collect_set(F.when(cut, F.col("keeper")))).alias("shared_with"),
    )
    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    return texts.join(by_doc.hint("shuffle_hash"), "row").select("doc_id", "text", "spans", "shared_with").mapInArrow(
        _cut, "doc_id long, text string, n_passages long, bytes_removed long, shared_with array<long>"
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that share passages with others, without the repeats."""
    return without_repeated_passages(read_table(spark, sf_dir, "documents"))

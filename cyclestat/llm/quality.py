"""Quality scores for texts, learned from preferences.

The Bradley-Terry model gives every document a strength; how likely one is preferred
to another depends on the difference of their strengths. Here the strength is a weighted
sum of features of the text. The weights are those with the least logistic loss over all
pairs of a good and a bad labelled document. The line between good and bad is a quantile
of the scores: as many labelled documents lie below it as are labelled bad.

The pairs are never listed. How a document fares against all of the other label depends
only on its strength and on how theirs are spread, so each step counts the strengths and
then reads every labelled document once.

Features describe style, not content: how letters, capitals, digits, signs and blanks
follow one another, and how often words repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.shingles import mixed, word_hashes, word_places
from cyclestat.llm.storage import read_table
from cyclestat.operators.joins import join_small
from cyclestat.session import staged

#: About so many documents of each label, and pairs of them, give the weights that the
#: steps over all documents start from.
START_DOCS, PAIRS = 5_000, 40_000
#: The steps end when no weight changes by more, in units of the feature's spread.
LEAST_STEP, MOST_STEPS = 0.003, 40
#: Strengths are counted in places of this width. Beyond the reach they count as equal.
PLACE, REACH = 1 / 128, 30.0
#: A text with at least this score is predicted to be good.
GOOD = 0.3
#: Weight of the penalty on large weights, in pairs.
RIDGE = 4.0
#: Texts are measured together until they add up to this many bytes.
CHUNK_BYTES = 1 << 19

# Kinds of bytes: blank, line break, small letter, capital, digit, punctuation, sign, part of a letter beyond ASCII.
_KIND = np.full(256, 6, np.int64)
_KIND[0x80:] = 7
_KIND[[0x20, 0x09]] = 0
_KIND[[0x0A, 0x0D]] = 1
_KIND[ord("a") : ord("z") + 1] = 2
_KIND[ord("A") : ord("Z") + 1] = 3
_KIND[ord("0") : ord("9") + 1] = 4
_KIND[[*b".,;:?!'\"()-"]] = 5
KINDS, WORD_FEATURES = 8, 8
FEATURES = KINDS**3 + WORD_FEATURES


def _distinct(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct values of each text."""
    keys = mixed(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    return np.bincount(text[order[np.append(True, np.diff(keys[order]) != 0)[: len(keys)]]], minlength=n)


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """One row of features for every text, a chunk of texts at a time. An empty text has
    zeros."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything, start = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while start < len(texts):
        end = max(start + 1, min(start + 1024, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1))
        data, borders, n = everything[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start], end - start
        size = np.maximum(np.diff(borders), 1)
        kind, text = _KIND[data], np.repeat(np.arange(n), np.diff(borders))
        threes = (kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:]
        inside = text[:-2] == text[2:]
        shares = np.bincount(text[:-2][inside] * KINDS**3 + threes[inside], minlength=n * KINDS**3).reshape(n, -1) / size[:, None]

        starts, ends = word_places(data, borders) if len(data) else (np.empty(0, np.int64),) * 2
        words, owner = word_hashes(data, starts, ends), text[starts]
        count = np.bincount(owner, minlength=n)
        some = np.maximum(count, 1)
        both = np.flatnonzero(owner[1:] == owner[:-1])
        before, behind, follows = words[both], words[both + 1], owner[both]
        again = np.bincount(follows[before == behind], minlength=n) / some
        different = _distinct(words, owner, n)
        pairs = _distinct(before * np.uint64(3) + behind, follows, n) / some
        richness = np.log(different + 1) / np.log(count + 2)
        length = np.bincount(owner, ends - starts, minlength=n) / some
        measures = [again, different / some, pairs, richness, richness**2, length / 10, (length / 10) ** 2, np.log(count + 1) / 10]
        yield np.concatenate([np.sqrt(shares), np.stack(measures, axis=1)], axis=1).astype(np.float32)
        start = end


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the strength at which a text is just good enough."""

    weights: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1, and ``GOOD`` for a text at the threshold."""
        above = rows @ self.weights - self.threshold + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(above, -50, 50)))


def _lost(above: np.ndarray) -> np.ndarray:
    """How likely the weaker one is preferred, by how far the other is above it."""
    return 1 / (1 + np.exp(np.clip(above, -50, 50)))


def _fitted(good: np.ndarray, bad: np.ndarray, spread: np.ndarray, pairs: int, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights, in units of the features' spread, and the curvature of the loss."""
    rng = np.random.default_rng(17)
    differences = (good[rng.integers(0, len(good), pairs)] - bad[rng.integers(0, len(bad), pairs)]) / spread.astype(np.float32)
    weights = np.zeros(differences.shape[1])
    for _ in range(25):
        lost = _lost((differences @ weights.astype(np.float32)).astype(np.float64))
        slope = differences.T @ lost.astype(np.float32) - ridge * weights
        curve = differences.T @ (differences * (lost * (1 - lost)).astype(np.float32)[:, None]) + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve.astype(np.float64), slope)
        step *= min(1.0, 10 / np.abs(step).max())
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights, curve.astype(np.float64)


def preference_weights(good: np.ndarray, bad: np.ndarray, pairs: int = PAIRS, ridge: float = RIDGE) -> np.ndarray:
    """Weights with the least logistic loss on pairs of a good and a bad row, found by
    Newton's method."""
    spread = np.concatenate([good, bad]).std(axis=0, dtype=np.float64) + 1e-3
    return _fitted(good, bad, spread, pairs, ridge)[0] / spread


def _as_rows(column: pa.Array) -> np.ndarray:
    """Features that were stored as bytes."""
    first = np.frombuffer(column.buffers()[1], np.int32)[column.offset] if len(column) else 0
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[first : first + len(column) * FEATURES * 4].view(np.float32).reshape(-1, FEATURES)


def _measured(text: str) -> Column:
    """The features of each text, as bytes."""

    @F.arrow_udf("binary")
    def measured(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            data = b"".join(rows.tobytes() for rows in features(texts))
            ends = np.arange(len(texts) + 1, dtype=np.int32) * (FEATURES * 4)
            yield pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(data)])

    return measured.asNondeterministic()(text)


def _total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``measure`` sums up for some of them, from their
    labels and features. Each task sends one sum."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(b.column("quality").to_numpy(), _as_rows(b.column("features"))) for b in batches), np.zeros(1))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["total"])

    sums = rows.select("quality", "features").mapInArrow(parts, "total array<double>").collect()
    return np.sum([r.total for r in sums if len(r.total) > 1], axis=0)


def _strengths(rows: DataFrame, weights: np.ndarray, centre: float) -> DataFrame:
    """quality and strength, counted from ``centre``, of every row."""

    @F.arrow_udf("double")
    def strength(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in parts:
            yield pa.array(np.clip(_as_rows(column) @ weights - centre, -REACH, REACH))

    return rows.select("quality", strength.asNondeterministic()("features").alias("strength"))


def _slope(rows: DataFrame, weights: np.ndarray, centre: float) -> np.ndarray:
    """Where the mean likelihood over all pairs of a good and a bad row rises, by weight."""
    place = F.floor(F.col("strength") / PLACE)
    spread_out = _strengths(rows, weights, centre).groupBy("quality", place.alias("place")).agg(F.count("*").alias("n"), F.avg("strength").alias("at"))
    quality, _, n, at = (np.array(c) for c in zip(*spread_out.collect()))  # at most 2 * REACH / PLACE places for each label
    grid, good = np.unique(at), quality == 1
    share = np.where(good, n / n[good].sum(), n / n[~good].sum())
    # What a document of some strength loses to all of the other label.
    pieces = np.array_split(grid, 1 + len(grid) // 512)
    to_good = np.concatenate([_lost(at[good] - s[:, None]) @ share[good] for s in pieces]) / -n[~good].sum()
    to_bad = np.concatenate([_lost(s[:, None] - at[~good]) @ share[~good] for s in pieces]) / n[good].sum()

    def rise(label: np.ndarray, measured: np.ndarray) -> np.ndarray:
        strength = np.clip(measured @ weights - centre, -REACH, REACH)
        return np.where(label == 1, np.interp(strength, grid, to_bad), np.interp(strength, grid, to_good)) @ measured

    return _total(rows, rise)


def _strength_at(strengths: DataFrame, rank: int) -> float:
    """The strength of the row that is number ``rank`` from below, to 9 decimals."""
    place = lambda bits: F.floor(F.col("strength") * 2.0**bits)
    inside = F.lit(True)
    for bits in (4, 12, 20, 30):
        for at, n in strengths.where(inside).groupBy(place(bits).alias("at")).agg(F.count("*")).orderBy("at").collect():
            if n >= rank:
                break
            rank -= n
        inside = place(bits) == at
    return at / 2.0**30


def learn_quality(docs: DataFrame, labels: DataFrame, start_docs: int = START_DOCS) -> QualityModel | None:
    """A model from all documents (doc_id, text) with labels (doc_id, quality 0 or 1). None
    if either label has no document. Other labels and null ids are left out."""
    labels = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    measured = docs.select("doc_id", _measured("text").alias("features"))
    with staged(join_small(measured, labels, "doc_id"), "quality") as rows:
        counted = rows.groupBy("quality").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")).collect()
        found = {r.quality: r.n for r in counted}
        if len(found) < 2:
            return None
        share = lambda quality: int((1 << 40) * min(1.0, start_docs / found[quality]))
        drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.when(F.col("quality") == 1, share(1)).otherwise(share(0))
        table = rows.where(drawn | F.col("doc_id").isin([r.first_id for r in counted])).select("quality", "features").toArrow().combine_chunks()
        first, quality = np.frombuffer(b"".join(table.column("features").to_pylist()), np.float32).reshape(-1, FEATURES), table.column("quality").to_numpy()
        order = np.lexsort(first[:, -WORD_FEATURES:].T)  # the same start in every run
        first, quality = first[order], quality[order]
        sums = _total(rows, lambda _, measured: np.concatenate([measured.sum(axis=0, dtype=np.float64), np.square(measured, dtype=np.float64).sum(axis=0)]))
        mean, squares = sums.reshape(2, -1) / sum(found.values())
        spread = np.sqrt(np.maximum(squares - mean**2, 0)) + 1e-3
        weights, curve = _fitted(first[quality == 1], first[quality == 0], spread, PAIRS, RIDGE)
        centre, inverse, before = float(np.median(first @ (weights / spread))), np.linalg.inv(curve), None
        for _ in range(MOST_STEPS):
            slope = PAIRS * _slope(rows, weights / spread, centre) / spread - RIDGE * weights
            if before is not None:  # the curvature as the last step met it (BFGS)
                step, change = weights - before[0], before[1] - slope
                if step @ change > 0:
                    turn = np.eye(FEATURES) - np.outer(step, change) / (step @ change)
                    inverse = turn @ inverse @ turn.T + np.outer(step, step) / (step @ change)
            before, step = (weights, slope), inverse @ slope
            weights = weights + step * min(1.0, 1 / max(np.abs(step).max(), 1e-12))
            if np.abs(step).max() < LEAST_STEP:
                break
        weights = weights / spread
        return QualityModel(weights, centre + _strength_at(_strengths(rows, weights, centre), found[0]))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, and ``predicted``, 1 from ``GOOD`` on and else 0.

    Only the text is read, all of it; null counts as empty. Without a model every score
    is 0.5. Every row and other column stays; given columns of the two names are replaced.
    """

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            if model is None:
                yield pa.array(np.full(len(texts), 0.5))
            else:
                yield pa.array(np.concatenate([np.empty(0), *map(model.score, features(texts))]))

    # Non-deterministic for the optimizer: it would otherwise run once for each use.
    scored = docs.withColumn("score", score.asNondeterministic()("text"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def documents_with_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its quality score. A fifth of the documents is held out of
    the training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, sf_dir, "labels").where(~_held_out()))
    return score_quality(docs.withColumn("held_out", _held_out()), model).select("doc_id", "held_out", "score", "predicted")

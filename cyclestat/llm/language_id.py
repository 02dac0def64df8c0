"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Shifting the vectors by their
place and multiplying them binds three letters into one trigram vector that is
nearly orthogonal to all others; the sum over a text is its profile. A language's
prototype is the sum of the profiles of its training texts, and a text gets the
language whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.shingles import list_array
from cyclestat.llm.storage import read_table

DIMENSIONS = 512
#: 0 stands for everything between words, 1 to 26 for a to z, the rest for all
#: other letters, several to a symbol.
SYMBOLS = 40
#: Each prototype is learned from about this many labelled documents in its language,
#: drawn by a hash of the text; fewer are all used.
TRAINING_DOCS = 50_000
UNKNOWN = "und"
#: Profiles are scaled to whole numbers of this length before they are summed, so
#: that prototypes don't depend on the order of the sum.
SCALE = 10_000


def _first_byte_symbols() -> np.ndarray:
    symbols = np.zeros(256, np.uint16)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    symbols[0xC3:0xF0] = 27
    symbols[0xE2] = 0  # dashes, quotes and signs
    return symbols


FIRST_BYTE = _first_byte_symbols()


def trigram_vectors() -> np.ndarray:
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    bound = np.roll(letters, 2, axis=1)[:, None, None] * np.roll(letters, 1, axis=1)[None, :, None] * letters[None, None]
    return bound.reshape(-1, DIMENSIONS)


def profile(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Unit-length profile of a lower-case text in UTF-8."""
    data = np.frombuffer(text, np.uint8)
    symbols = FIRST_BYTE[data]
    other = np.flatnonzero(symbols == 27)
    other = other[other + 1 < len(data)]
    symbols[other] = 27 + (data[other].astype(np.uint16) * 7 + data[other + 1]) % (SYMBOLS - 27)
    symbols = symbols[(data < 0x80) | (data >= 0xC0)]
    symbols = np.concatenate([[0], symbols, [0]]).astype(np.uint16)
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    keep[0] = True
    symbols = symbols[keep]
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    codes, counts = np.unique(codes, return_counts=True)
    total = counts.astype(np.float32) @ vectors.take(codes, axis=0).astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if length else total


def _summed_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors = trigram_vectors()
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            scaled = np.rint(profile(text.as_buffer().to_pybytes(), vectors) * SCALE).astype(np.int64)
            sums[lang] = sums.get(lang, 0) + scaled
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), list_array(list(sums.values()), pa.int64())], names=["lang", "sums"])


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn_prototypes(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """Unit-length prototype of every language in (text, lang), however few documents
    it has; rows without a language or a letter are left out."""
    labelled = labelled.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    shares = labelled.groupBy("lang").agg((F.lit(float(training_docs)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share") * float(1 << 40)
    sums = (
        labelled.join(F.broadcast(shares), "lang").where(drawn).select("lang", F.lower("text").alias("text"))
        .mapInArrow(_summed_profiles, "lang string, sums array<long>")
        .select("lang", F.posexplode("sums").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    )
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.collect():  # languages times dimensions
        prototypes.setdefault(row.lang, np.zeros(DIMENSIONS))[row["at"]] = row.value
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items()) if v.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's
    prototype (0 to 1).

    The whole text is read and nothing else. A null text, a text without a letter
    and every text when there are no prototypes get ``und`` and 0. Of equal cosines
    the first language by name wins. Every row and every other column stays.
    """
    langs = list(prototypes)
    matrix = np.array(list(prototypes.values()), np.float32).reshape(len(langs), DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def nearest(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = trigram_vectors() if langs else None
        for texts in parts:
            out = []
            for text in texts:
                if text is None or not langs:
                    out.append((UNKNOWN, 0.0))
                else:
                    cosines = matrix @ profile(text.encode(), vectors)
                    best = int(cosines.argmax())
                    out.append((langs[best], float(min(max(cosines[best], 0.0), 1.0))))
            yield pd.DataFrame(out, columns=["lang", "score"])

    text = F.when(_has_letter(F.col("text")), F.lower("text"))
    # Non-deterministic for the optimizer: a filter on the result would otherwise run it twice.
    return docs.withColumn("_found", nearest.asNondeterministic()(text)).withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def documents_with_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its predicted language. A quarter of the documents is
    held out of the training."""
    docs = read_table(spark, sf_dir, "documents")
    prototypes = learn_prototypes(docs.where(~_held_out()).select("text", "lang"))
    return identify(docs.select("doc_id", "text", _held_out().alias("held_out")), prototypes).drop("text")

"""Phrases whose words stand together far more often than chance would have it.

A phrase is cut in two at every place. With f(part) for how often a part occurs and n
for all words, the score of a cut is 1000 * f(phrase) * n / (f(first) * f(rest)), and
the lowest one counts. As the rest occurs at least as often as the phrase, no phrase
scores more than 1000 * n / f(prefix), whatever follows the prefix.

That bound orders the search. First words are taken best first, rare ones before
frequent ones, in waves; phrases grow from their frequent prefixes only. A language is
settled when its best open bound lies below the last score that its result would hold.
The hottest first words, which would make most of the work, are then never grown.

Tables of words and phrases only grow with the corpus, so none is sent to the tasks.
They get a sieve of fixed size, which may let too much through; a join on the exact
words follows. Every task adds up its own phrases before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.llm.shingles import list_array, mixed, word_hashes
from cyclestat.llm.storage import read_table, stored

MAX_WORDS, MIN_COUNT, TOP = 5, 100, 2000
#: One wave takes first words up to this many times as frequent as its rarest ones.
WAVE = 64
UNKNOWN = "und"
#: Texts are worked on together until they add up to this many bytes.
BLOCK_BYTES, HASHED_BYTES = 4 << 20, 1 << 18
#: The sieve has this many slots of 64 bits.
SIEVE_SLOTS = 1 << 19

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.int8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_ROTATE = [0, 13, 26, 39, 52]


class Words:
    """All words of some texts: hash with language, piece, and where they stand.
    Letters A to Z count as a to z."""

    def __init__(self, texts: pa.Array, langs: list[str]):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = np.append(_KIND[self.data] == 0, False)
        starts, ends = inside.copy(), ~inside
        starts[1:] &= ~inside[:-1]
        ends[1:] &= inside[:-1]
        ends[0] = False
        borders = offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(self.data))]
        joined = borders[inside[borders] & inside[borders - 1]]  # the next text goes on where a word ends
        starts[joined] = ends[joined] = True
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends)
        breaks = np.concatenate([np.flatnonzero(_KIND[self.data] == _BREAK), borders])
        self.piece = np.searchsorted(np.sort(breaks), self.starts, "right")
        text = np.searchsorted(offsets, self.starts, "right") - 1
        self.langs = sorted(set(langs))
        number = {lang: i for i, lang in enumerate(self.langs)}
        self.lang = np.array([number[lang] for lang in langs], np.int64)[text]
        # Mixed once more, as texts also hold words that are spelled like a language.
        codes = mixed(np.array([_text_hash(lang) for lang in self.langs], np.uint64) + np.uint64(1))
        self.hash = mixed(self._hashes() + codes[self.lang]) if len(self.starts) else np.empty(0, np.uint64)

    def _hashes(self) -> np.ndarray:
        """Hashed in parts that fit the processor's cache."""
        parts, at = [], 0
        while at < len(self.starts):
            end = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + HASHED_BYTES, "right")))
            first = self.starts[at]
            parts.append(word_hashes(self.data[first : self.ends[end - 1]], self.starts[at:end] - first, self.ends[at:end] - first))
            at = end
        return np.concatenate(parts)

    def spelled(self, at: int, n: int) -> str:
        words = (self.data[s:e].tobytes() for s, e in zip(self.starts[at : at + n], self.ends[at : at + n]))
        return b" ".join(words).lower().decode()  # bytes.lower changes A to Z alone

    def runs(self, n: int) -> np.ndarray:
        """Places at which ``n`` words in a row lie in one piece."""
        return np.flatnonzero(self.piece[: max(len(self.piece) - n + 1, 0)] == self.piece[n - 1 :])


def _text_hash(text: str) -> int:
    data = np.frombuffer(text.encode(), np.uint8)
    return int(word_hashes(data, np.array([0]), np.array([len(data)]))[0])


def phrase_keys(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words."""
    key = words[at].copy()
    for i in range(1, n):
        word = words[at + i]
        key ^= word << np.uint64(_ROTATE[i]) | word >> np.uint64(64 - _ROTATE[i])
    return key


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        texts, langs = batch.column("text").cast(pa.large_string()), batch.column("lang").to_pylist()
        block = np.cumsum(pa.compute.binary_length(texts).to_numpy()) // BLOCK_BYTES
        borders = [*np.flatnonzero(np.diff(block, prepend=-1)), len(texts)]
        for start, end in zip(borders, borders[1:]):
            yield Words(texts.slice(start, end - start), langs[start:end])


def _over_texts(docs: DataFrame, rows: Callable[[Words], pa.RecordBatch], schema: str) -> DataFrame:
    texts = docs.where("text <> ''").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    return texts.mapInArrow(lambda batches: map(rows, _blocks(batches)), schema)


class Sieve:
    """A set of phrases in a fixed number of bits, for tests inside tasks. A phrase
    that was put in always passes; others may."""

    def __init__(self, phrases: DataFrame):
        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = batch.column("words")
                starts, size = words.offsets.to_numpy().astype(np.int64), pa.compute.list_value_length(words).to_numpy()
                flat, keys = words.values.to_numpy().view(np.uint64), np.zeros(len(words), np.uint64)
                for n in np.unique(size):
                    keys[size == n] = phrase_keys(flat, starts[:-1][size == n], n)
                slot, bit = self.place(keys)
                yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array((np.uint64(1) << bit).view(np.int64))], names=["slot", "bits"])

        filled = phrases.select("words").mapInArrow(bits, "slot int, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        table = np.zeros(SIEVE_SLOTS, np.uint64)
        table[filled.column("slot").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
        self.table = phrases.sparkSession.sparkContext.broadcast(table)

    @staticmethod
    def place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = mixed(keys)
        return (keys >> np.uint64(32)) % np.uint64(SIEVE_SLOTS), keys & np.uint64(63)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        slot, bit = self.place(keys)
        return (self.table.value[slot] >> bit & np.uint64(1)).astype(bool)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts the keys, first place of every key in that order, and counts."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
    return order, first, np.diff(np.append(first, len(keys)))


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, words, f): how often every word occurs; ``words`` holds its hash."""

    def rows(words: Words) -> pa.RecordBatch:
        order, first, counts = _counted(words.hash)
        at = order[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(words.langs, pa.string()).take(pa.array(words.lang[at])), pa.array(words.hash[at].view(np.int64)), pa.array(counts)], names=["lang", "word", "f"]
        )

    found = _over_texts(docs, rows, "lang string, word long, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))
    return found.select("lang", F.array("word").alias("words"), "f")


def grown_phrases(docs: DataFrame, prefixes: Sieve, prefix_words: int, frequent: Sieve, max_words: int) -> DataFrame:
    """(words, a): how often phrases of more than ``prefix_words`` words occur that start
    with one of the prefixes and go on with frequent words."""

    def rows(words: Words) -> pa.RecordBatch:
        common, lists, counts = frequent.passes(words.hash), [np.empty((0, 1), np.int64)], [np.empty(0, np.int64)]
        at = words.runs(prefix_words)
        at = at[prefixes.passes(phrase_keys(words.hash, at, prefix_words))]
        for n in range(prefix_words + 1, max_words + 1):
            at = at[at + n <= len(words.hash)]
            at = at[(words.piece[at] == words.piece[at + n - 1]) & common[at + n - 1]]
            order, first, found = _counted(phrase_keys(words.hash, at, n))
            lists.append(words.hash[at[order[first]][:, None] + np.arange(n)].view(np.int64))
            counts.append(found)
        offsets = np.append(0, np.cumsum(np.concatenate([np.full(len(x), x.shape[1]) for x in lists])))
        phrases = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.concatenate([x.ravel() for x in lists])))
        return pa.RecordBatch.from_arrays([phrases, pa.array(np.concatenate(counts))], names=["words", "a"])

    return _over_texts(docs, rows, "words array<long>, a long").groupBy("words").agg(F.sum("a").alias("a"))


def looked_up(docs: DataFrame, phrases: DataFrame, max_words: int) -> DataFrame:
    """(words, f, phrase, extended) of the given phrases: how often each occurs, its
    text, and whether a longer phrase occurs just as often. It does if all occurrences
    have the same word before them, or behind them."""
    wanted = Sieve(phrases)

    def rows(words: Words) -> pa.RecordBatch:
        after = np.append(words.hash[1:], np.uint64(0)) * np.append(words.piece[1:] == words.piece[:-1], False)[: len(words.hash)]
        before = np.append(np.uint64(0), words.hash[:-1]) * np.append(False, words.piece[1:] == words.piece[:-1])[: len(words.hash)]
        lists, columns, texts = [], [[np.empty(0, np.int64)] for _ in range(5)], []
        for n in range(2, max_words + 1):
            at = words.runs(n)
            keys = phrase_keys(words.hash, at, n)
            passed = wanted.passes(keys)
            at, keys = at[passed], keys[passed]
            if not len(at):
                continue
            order, first, counts = _counted(keys)
            columns[0].append(counts)
            for i, side in enumerate((before[at[order]], after[at[order] + n - 1])):
                for j, least in enumerate((np.minimum, np.maximum)):
                    columns[1 + 2 * i + j].append(least.reduceat(side.view(np.int64), first))
            for i in at[order[first]].tolist():
                lists.append(words.hash[i : i + n].view(np.int64))
                texts.append(words.spelled(i, n))
        return pa.RecordBatch.from_arrays(
            [list_array(lists, pa.int64()), *(pa.array(np.concatenate(c)) for c in columns), pa.array(texts, pa.string())],
            names=["words", "f", "before_low", "before_high", "after_low", "after_high", "phrase"],
        )

    found = _over_texts(docs, rows, "words array<long>, f long, before_low long, before_high long, after_low long, after_high long, phrase string")
    same = lambda side: (F.min(f"{side}_low") == F.max(f"{side}_high")) & (F.min(f"{side}_low") != 0)
    found = found.groupBy("words").agg(F.sum("f").alias("f"), F.min("phrase").alias("phrase"), (same("before") | same("after")).alias("extended"))
    return found.join(phrases.select("words").distinct(), "words", "left_semi")


def _exact(*factors: str) -> F.Column:
    """Product of whole numbers, without overflow up to 38 digits."""
    return reduce(lambda x, y: (x * y).cast("decimal(38,0)"), (F.col(f).cast("decimal(19,0)") for f in factors))


def _bound(n: str, f: str) -> F.Column:
    return F.expr(f"({n} * 1000L) div {f}")


def scored_phrases(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates (lang, words, a, n, ...) with l, r and score of their lowest-scoring
    cut; of equal ones the first. ``counts`` (words, f) holds all their parts."""
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", 1, F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    side = lambda name, f: counts.select(F.col("words").alias(name), F.col("f").alias(f))
    cuts = cuts.join(side("first", "l"), "first").join(side("rest", "r"), "rest").withColumn("thousand", F.lit(1000))
    cuts = cuts.withColumns({"whole": _exact("thousand", "a", "n"), "parts": _exact("l", "r")}).withColumn("score", F.expr("whole div parts"))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("lowest")
    return cuts.groupBy("words").agg(*(F.first(c).alias(c) for c in candidates.columns if c != "words"), lowest).select(*candidates.columns, "lowest.l", "lowest.r", "lowest.score")


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, wave: int = WAVE) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are runs of characters other than blanks, tabs, line breaks and . , ; : ! ?
    and phrases don't reach over the latter three. A to Z count as a to z. ``a`` is how
    often the phrase occurs, ``l`` and ``r`` how often the two parts of its
    lowest-scoring cut do, ``n`` the number of the language's words. A phrase inside a
    longer one of up to ``max_words`` words that occurs as often is left out.

    Order is by score, then a, both descending, then by phrase; so ties have a fixed
    result. A null lang is ``und``; null and empty texts have no words; repeated rows
    count each time. Tables without frequent phrases give an empty result. Words and
    phrases are told apart by 64-bit hashes of each word.
    """
    every = stored(word_counts(docs), "words")
    totals = stored(every.groupBy("lang").agg(F.sum("f").alias("n")), "totals")
    words = stored(every.where(F.col("f") >= min_count).join(totals, "lang"), "frequent")
    frequent = Sieve(words)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    survivors, low = None, min_count
    while True:
        left = words.where(F.col("f") >= low)
        if survivors is not None:
            # A language is settled once its last place scores more than any open word can reach.
            last = survivors.where(F.col("rank") == top).select("lang", F.col("score").alias("last"))
            left = left.join(last, "lang", "left").where(_bound("n", "f") >= F.coalesce("last", F.lit(0)))
            words = left = stored(left.drop("last"), "open")
        low = left.agg(F.min("f")).first()[0]
        if low is None:
            break
        low *= wave
        now = left.where(F.col("f") < low).select("lang", "n", F.col("words")[0].alias("word"))
        enough = lambda phrases: phrases.where(F.col("a") >= min_count).join(now, F.col("words")[0] == F.col("word")).drop("word")
        pairs = stored(enough(grown_phrases(docs, Sieve(now.select(F.array("word").alias("words"))), 1, frequent, 2)), "pairs")
        longer = enough(grown_phrases(docs, Sieve(pairs), 2, frequent, max_words))
        grown = stored(pairs.unionByName(longer), "phrases")

        parts = grown.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.slice("words", k, max_words))).alias("words"))
        known = stored(looked_up(docs, parts.distinct(), max_words), "parts")
        settled = grown.join(known.select("words", "phrase", "extended"), "words").where((F.size("words") == max_words) | ~F.col("extended")).drop("extended")
        counts = every.where(F.col("f") >= min_count).select("words", "f").unionByName(known.select("words", "f"))
        scored = scored_phrases(settled, counts)
        if survivors is not None:
            scored = scored.unionByName(survivors.drop("rank"))
        survivors = stored(scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top), "survivors")
    if survivors is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    return survivors.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))

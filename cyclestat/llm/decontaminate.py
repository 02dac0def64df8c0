"""Benchmark decontamination with a positional inverted index of the corpus.

The index lists, for the rarest word of every benchmark phrase, all places where
the corpus has it. A place offset by the word's own position in the phrase is
where the phrase would start; the posting carries the words around it, so the
lists of the phrase's other words are intersected on the spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cyclestat.llm.storage import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of digits, letters a-z and any character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10
#: Words are sorted into so many cells by hash, and only words in a cell that the
#: benchmark uses are looked at. The driver sees cell numbers only, so at most
#: this many, however large the benchmark is.
CELLS = 1 << 18


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def _cell(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(CELLS)).cast("int")


def _in_cells(terms: DataFrame) -> Column:
    """Whether column ``term`` may be one of ``terms``."""
    cells = [r.cell for r in terms.select(_cell(F.col("term")).alias("cell")).distinct().collect()]
    return _cell(F.col("term")).isin(cells) if cells else F.lit(False)


def benchmark_phrases(benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Distinct (item_id, phrase): every run of ``phrase_words`` consecutive words
    of an item, or all its words if it has fewer."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - phrase_words + 1, F.lit(1)))
    phrases = F.transform(starts, lambda i: F.slice("w", i, phrase_words))
    return items.select("item_id", F.explode(phrases).alias("phrase")).distinct()


def rarest_terms(phrases: DataFrame, docs: DataFrame) -> DataFrame:
    """Each distinct phrase with its rarest word in the corpus and where it stands
    in the phrase (0 for the first word)."""
    distinct = phrases.select("phrase").distinct()
    placed = distinct.select("phrase", F.posexplode("phrase").alias("at", "term"))
    counts = (
        docs.select(F.explode(words(F.col("text"))).alias("term"))
        .where(_in_cells(placed))
        .groupBy("term").agg(F.count("*").alias("n"))
    )
    return (
        placed.join(counts, "term", "left")
        .groupBy("phrase")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")).alias("rarest"))
        .select("phrase", "rarest.at", "rarest.term")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> tuple[DataFrame, DataFrame]:
    """The corpus rows with their number of words, and every benchmark phrase found.

    The first table has (row, doc_id, text_key, n_words), one line per document. The second
    has (row, item_id, start, length): word ``start`` of that document begins an
    exact occurrence of ``length`` consecutive words of the item.
    """
    phrases = stored(benchmark_phrases(benchmark, phrase_words), "benchmark-phrases")
    anchors = stored(rarest_terms(phrases, docs), "benchmark-anchors")
    reach = phrase_words - 1
    tokens = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("doc_id", "text").alias("text_key"), words(F.col("text")).alias("w")
    )
    # The first word of a document is always kept: that posting also says how many words there are.
    postings = stored(
        tokens.select("row", "doc_id", "text_key", "w", F.posexplode_outer("w").alias("at", "term"))
        .where(F.coalesce(F.col("at"), F.lit(0)).eqNullSafe(0) | _in_cells(anchors))
        .select(
            "row", "doc_id", "text_key", "at", "term", F.size("w").alias("n_words"),
            F.slice("w", F.greatest(F.col("at") - reach, F.lit(0)) + 1, 2 * reach + 1).alias("near"),
            F.least(F.col("at"), F.lit(reach)).alias("before"),
        ),
        "positional-index",
    )
    rows = postings.where(F.coalesce(F.col("at"), F.lit(0)) == 0).select("row", "doc_id", "text_key", "n_words")
    start = F.col("before") - F.col("a.at")
    found = (
        postings.alias("p").join(anchors.alias("a"), "term")
        .where((start >= 0) & (F.slice("near", F.greatest(start, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase")))
        .select("row", "phrase", (F.col("p.at") - F.col("a.at")).alias("start"))
        .join(phrases, "phrase")
        .select("row", "item_id", "start", F.size("phrase").alias("length"))
    )
    return rows, found


def proximity_matches(docs: DataFrame, benchmark: DataFrame, within: int = 20, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, item_id, first, last): pairs of exact occurrences of two different
    phrases of one item that stand at most ``within`` words apart, in text order."""
    rows, found = contamination(docs, benchmark, phrase_words)
    in_order = W.partitionBy("row", "item_id").orderBy("start", "length")
    following = found.distinct().withColumn("next", F.lead("start").over(in_order))
    return (
        following.where(F.col("next") - F.col("start") - F.col("length") <= within)
        .join(rows, "row").select("doc_id", "item_id", F.col("start").alias("first"), F.col("next").alias("last"))
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside any benchmark
    phrase found), n_items, items_sha256 (of the found item ids, sorted as strings
    and joined by commas), contaminated, text_key (a hash of doc_id and text).

    Null and empty texts have no words. Repeated rows and repeated ids are each
    judged by their own text. Items without words match nothing; a null item id
    counts as hit words but not as an item. An empty benchmark clears everything.
    """
    rows, found = contamination(docs, benchmark, phrase_words)
    found = stored(found, "benchmark-hits")
    so_far = W.partitionBy("row").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    spans = found.groupBy("row", "start").agg((F.col("start") + F.max("length")).alias("end"))
    spans = spans.withColumn("covered", F.greatest(F.coalesce(F.max("end").over(so_far), F.lit(0)), F.col("start")))
    hit = spans.groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("covered"), F.lit(0))).alias("n_hit"))
    items = found.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    n_hit, ids = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hit.join(items, "row"), "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), "text_key",
    )


def checked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document, checked against the benchmark."""
    return contaminated_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))

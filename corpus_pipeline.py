"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, sf_dir) and works on everything the stage before
it kept. ``run`` writes every stage's result as Parquet and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.decontaminate import WORD, contaminated_documents
from cyclestat.llm.language_id import UNKNOWN, identify, learn_prototypes
from cyclestat.llm.line_dedup import remove_shared_lines
from cyclestat.llm.mixing import mix
from cyclestat.llm.ngram_join import similarity_classes
from cyclestat.llm.storage import read_table, stored

#: A text whose different words have at least this many characters and whose best
#: cosine is lower than this is in none of the known languages. Texts of few words
#: have low cosines in any language. With each of four languages left out of the
#: prototypes in turn, over 99 % of its long texts score less than 0.35, and over
#: 99 % of them score more once the language is known.
LONG_TEXT, LEAST_COSINE = 200, 0.35

#: Benchmark items of fewer words, such as a single name, occur in any text.
LEAST_ITEM_WORDS = 5


def _key() -> F.Column:
    return F.xxhash64("doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language. Null texts, texts without a letter and long
    texts unlike every language go; a missing ``lang`` is filled in. If no document
    names its language, only texts without a letter go."""
    prototypes = learn_prototypes(docs.select("text", "lang"))
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, prototypes)
    different_words = F.array_join(F.array_distinct(F.split(F.lower("text"), r"\s+")), " ")
    foreign = (F.col("score") < LEAST_COSINE) & (F.length(different_words) >= LONG_TEXT)
    return found.where((F.col("lang_pred") != UNKNOWN) & ~foreign).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return remove_shared_lines(docs).withColumn("n_chars", length).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, of the document with the smallest
    doc_id. A null doc_id comes last. Documents that share the smallest doc_id, and
    repeated rows of one document, are one row afterwards; of repeated rows the one whose
    other columns come first as JSON."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc")
    kept = similarity_classes(docs).groupBy("component").agg(F.min(order)["doc"].alias("text_key")).select("text_key")
    rows = docs.withColumn("text_key", _key()).join(kept.hint("shuffle_hash"), "text_key")
    others = F.to_json(F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))))
    return rows.groupBy("text_key").agg(F.min_by(F.struct(*docs.columns), others).alias("row")).select("row.*")


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word phrase of the benchmark, and no whole item of five
    to nine words. Shorter items are passed over."""
    items = read_table(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(WORD)) >= LEAST_ITEM_WORDS)
    checked = contaminated_documents(docs, items)
    dropped = checked.where("contaminated").select("text_key").distinct().hint("shuffle_hash")
    return docs.join(dropped, _key() == F.col("text_key"), "left_anti")


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, in order of training position, with the
    words taken and the times of all copies. These columns replace given ones of their
    names."""
    docs = docs.drop("taken", "position", "copies", "text_key")
    taken = mix(docs).where("taken > 0").select("text_key", "taken", "position", "copies").dropDuplicates(["text_key"])
    return docs.withColumn("text_key", _key()).join(taken, "text_key").drop("text_key").orderBy("position", "doc_id")


STAGES = [
    ("language", known_language),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_texts),
    ("mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

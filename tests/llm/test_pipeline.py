"""Stages of the corpus pipeline on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def letters_text(letters, seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


def test_texts_in_an_unseen_language_go(spark, documents):
    known = {"xx": "aeiklmn", "yy": "orstuvé", "zz": "bcdfghä"}
    rows = [(i, letters_text(known[lang], i), lang if i % 5 else None, "a") for i, lang in enumerate(list(known) * 20)]
    rows += [(100, "kelim " * 100, None, "a"), (101, "mina", None, "a")]
    unseen = [(200 + i, letters_text("aeiklmpq", i), None, "a") for i in range(20)]
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, documents(rows + unseen), "").collect()}
    assert set(got) == {i for i, *_ in rows}
    assert all(got[i] == lang for i, lang in enumerate(list(known) * 20))


def test_one_row_of_each_group_stays(spark, documents):
    text, other = letters_text("aeiklmn", 1), letters_text("aeiklmn", 2)
    rows = [(1, text, "xx", "a"), (1, text, "xx", "a"), (1, f"{text} end", "xx", "b"), (2, text, "xx", "c"), (3, other, "xx", "a"), (3, other, "xx", "b")]
    rows += [(None, letters_text("aeiklmn", 3), "xx", "a")] * 2 + [(None, f"{other} end", "xx", "a"), (4, letters_text("aeiklmn", 4), "xx", "a")]
    got = corpus_pipeline.one_of_each_group(spark, documents(rows), "").collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 1, 3, 4]
    assert {r.doc_id: r.source for r in got}[3] == "a"


def test_short_benchmark_items_drop_nothing(spark, documents, tmp_path):
    items = [("a", "aei"), ("b", "one whole item of six words"), ("c", letters_text("aeiklmn", 7, 14)), ("d", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "aei and more", "xx", "a"), (2, "Here is one whole item of six words.", "xx", "a"), (3, f"x {items[2][1]}", "xx", "a"), (4, None, None, None)]
    assert {r.doc_id for r in corpus_pipeline.without_benchmark_texts(spark, documents(rows), str(tmp_path)).collect()} == {1, 4}


def test_all_stages_with_clashing_columns(spark, documents, tmp_path):
    """Extra columns with names that the stages use, one of them a map."""
    spark.createDataFrame([("a", letters_text("aeiklmn", 900, 20))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    menu = "home news about us and the imprint of this site"
    rows = [(i, f"{menu}\n{letters_text('aeiklmn', i, 80)}", "xx", f"s{i % 10}") for i in range(40)] + [(50, f"{menu}\n{letters_text('aeiklmn', 3, 80)} end", "xx", "s1")]
    rows += [(60, f"{letters_text('aeiklmn', 900, 20)} and more", "xx", "s1"), (61, None, None, None), (62, "", "xx", "s1")]
    docs = documents(rows).withColumns({"position": F.lit("given"), "taken": F.lit(1), "score": F.lit(2), "extra": F.create_map(F.lit("k"), "doc_id")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got and set(got) <= set(range(40))
    assert all(menu not in r.text and r.extra == {"k": r.doc_id} and r.taken > 0 for r in got.values())
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.read.parquet(str(tmp_path / "benchmark.parquet")).write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0

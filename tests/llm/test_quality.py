"""Quality scores on held-out texts that are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cyclestat.llm.quality import FEATURES, GOOD, features, learn_quality, preference_weights, score_quality


def made_up_text(rng, good):
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 120))]
    if not good:
        kind = rng.randrange(3)
        words = [[w.upper() + "!!" for w in words], [w for w in words[: len(words) // 4 + 1] for _ in range(8)], [f"{w}###" for w in words]][kind]
    return " ".join(words).capitalize() if good else " ".join(words)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(3)
    return [(i, made_up_text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(1200)]


@pytest.fixture(scope="module")
def model(spark, labelled):
    docs = spark.createDataFrame([(i, text, "extra") for i, text, _ in labelled[:900]], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in labelled] + [(None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    return learn_quality(docs, labels)


def test_held_out_texts(spark, labelled, model):
    rest = spark.createDataFrame([(i, text, 9.0) for i, text, _ in labelled[900:]], "doc_id long, text string, score double")
    found = {r.doc_id: r for r in score_quality(rest, model).collect()}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= GOOD) for r in found.values())
    assert np.mean([found[i].predicted == quality for i, _, quality in labelled[900:]]) > 0.95


def test_every_labelled_text_counts(spark, labelled, model):
    docs = spark.createDataFrame([(i, text) for i, text, _ in labelled], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in labelled[:900]], "doc_id long, quality int")
    other = learn_quality(docs, labels, 150)  # another start, the same texts
    scores = [np.array([r.score for r in score_quality(docs, m).orderBy("doc_id").collect()]) for m in (model, other)]
    assert np.abs(scores[0] - scores[1]).max() < 0.02
    assert (scores[1][:900] >= GOOD).sum() == sum(q for _, _, q in labelled[:900]) + 1


def test_odd_texts_and_rows(spark, model):
    long = "a very long text, said again. " * 100_000
    docs = spark.createDataFrame([(1, None), (2, ""), (3, long), (None, "é"), (5, "same"), (5, "same")], "doc_id long, text string")
    found = score_quality(docs, model).collect()
    assert len(found) == 6 and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[1] == by_id[2] and len({r.score for r in found if r.doc_id == 5}) == 1
    assert score_quality(docs.limit(0), model).count() == 0


def test_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, "more")], "doc_id long, text string")
    model = learn_quality(docs, spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int"))
    assert model is None
    assert {(r.score, r.predicted) for r in score_quality(docs, model).collect()} == {(0.5, 1)}


def test_features_do_not_depend_on_neighbours():
    texts = ["One text.", "", "ANOTHER one one one", "x" * 600_000, "last ünit"]
    together = np.concatenate(list(features(pa.array(texts))))
    alone = np.concatenate([row for t in texts for row in features(pa.array([t]))])
    assert together.shape == (5, FEATURES) and not together[1].any()
    assert np.allclose(together, alone)


def test_preferences_are_learned():
    rng = np.random.default_rng(1)
    rows, true = rng.normal(size=(4000, 5)).astype(np.float32), np.array([2.0, -1.0, 0.5, 0, 0])
    good = rng.random(4000) < 1 / (1 + np.exp(-rows @ true))
    found = preference_weights(rows[good], rows[~good])
    assert found @ true / np.linalg.norm(found) / np.linalg.norm(true) > 0.98

"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cyclestat.llm.collocations import collocations


def plain(rows, top, min_count, max_words=5):
    phrases, size = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            phrases[lang].update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in phrases.items():
        found, frequent = [], {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * size[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, size[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_texts():
    rng = random.Random(5)
    common = [f"w{i}" for i in range(12)]
    rare = [f"Ünique{i} Pair{i} {'end' if i % 3 else 'Of it all'}" for i in range(25)]
    rows = []
    for i in range(400):
        words = [rng.choice(common[: 2 + rng.randrange(11)]) if rng.random() < 0.8 else rng.choice(rare) for _ in range(rng.randrange(60))]
        rows.append(("".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r\n"]) for w in words), rng.choice(["en", "de", "en", None])))
    return rows + [("again and again and again " * 40, "en"), ("a a a a a a a a a! " * 9, "en"), (None, "en"), ("", "de"), (" \t\n", "xx"), ("only one", "yy")] + [("the same row", "en")] * 9


@pytest.mark.parametrize("top,wave", [(1000, 64), (15, 4)])
def test_equals_plain_count(spark, documents, top, wave):
    rows = made_up_texts()
    docs = documents([(i, text, lang, "s") for i, (text, lang) in enumerate(rows)]).repartition(3)
    got = collocations(docs, top=top, min_count=6, wave=wave)
    assert sorted(map(tuple, got.collect())) == plain(rows, top, 6)


def test_words_spelled_like_languages(spark, documents):
    rows = [("de en la en de, not en but de", "en"), ("en de la de en, not de but en", "de"), ("und en und de, en", None), ("de la en", "de")] * 7
    docs = documents([(i, text, lang, "s") for i, (text, lang) in enumerate(rows)])
    assert sorted(map(tuple, collocations(docs, min_count=6).collect())) == plain(rows, 2000, 6)


def test_tables_without_phrases(documents):
    assert collocations(documents([(1, "too rare to count", "en", "s"), (2, None, None, None)])).count() == 0
    assert collocations(documents([(1, "x", "en", "s")]).limit(0)).count() == 0


def test_long_text(documents):
    text = "one very long text, " * 150_000
    got = collocations(documents([(1, text, "en", "s")])).collect()
    assert [(r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got] == [("one very long text", 150_000, 150_000, 150_000, 600_000, 4000)]

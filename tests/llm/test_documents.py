"""Corpus operators on small made-up documents, against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cyclestat.llm import decontaminate, exact_dedup, language_id, line_dedup, mixing, ngram_join, passage_dedup, pseudonyms

WORDS = [a + b for a in "ba ke li mo nu sa to ri".split() for b in "den fer gol mit nas pur rak ".split(" ")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


ODD = [(90, None, None, None), (91, "", "en", "a"), (92, " \n\t ", "en", None), (93, "a", None, "a"), (93, "a", None, "a"), (94, "123 !!", "en", "b")]


def test_exact_duplicates_match_grouping_by_text(documents):
    rows = [(i, prose(i % 5, 20), "en", "a") for i in range(40)] + ODD
    got = exact_dedup.exact_duplicates(documents(rows)).collect()
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    want = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows)
    assert sorted(map(tuple, got)) == want


def test_colliding_keys_are_told_apart_by_their_bytes(documents):
    rows = [(i, f"text {i % 7}", "en", "a") for i in range(50)]
    got = exact_dedup.exact_duplicates(documents(rows), key=F.shiftleft(F.length("text").cast("long"), 60), bucket_keys=1, max_depth=3).collect()
    assert {(r.doc_id, r.keep_id) for r in got} == {(i, max(j for j in range(50) if j % 7 == i % 7)) for i in range(50)}


def test_directory_splits_only_buckets_that_are_too_full():
    assert exact_dedup.grow_directory({0: 6, 1: 5, 7: 1}, 10, 3) == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_dedup.grow_directory({}, 10, 2) == [0, 0, 0, 0]


def test_shared_lines_go_and_copies_of_whole_texts_stay(documents):
    menu = "Home | About us"
    rows = [(i, f"{prose(i, 12)}\n {menu}\n{prose(i + 100, 12)}", "en", f"s{i}") for i in range(9)]
    rows += [(20 + i, prose(55, 30), "en", f"s{i}") for i in range(9)] + ODD
    got = {r.doc_id: r for r in line_dedup.remove_shared_lines(documents(rows)).collect()}
    assert all(menu not in got[i].text and got[i].n_removed == 1 and got[i].text.count("\n") == 1 for i in range(9))
    assert all(got[i].text == t and got[i].n_removed == 0 for i, t, *_ in rows if i >= 20)
    assert got[3].size == "extra"


def test_shared_lines_go_from_short_pages_too(documents):
    menu = prose(77, 40)
    rows = [(i, f"{menu}\nown {prose(i, 2)}", "en", f"s{i}") for i in range(9)]
    rows += [(20 + i, f"{menu}\n{prose(55, 3)}", "en", f"s{i}") for i in range(2)]
    got = line_dedup.remove_shared_lines(documents(rows)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {i: (t.split("\n")[1], 1) for i, t, *_ in rows}


def test_shared_lines_match_brute_force(documents):
    rng = random.Random(5)
    pool = [prose(500 + i, 5) for i in range(40)]
    texts = ["\n".join(rng.sample(pool[: rng.choice((12, 40))], 4)) for _ in range(60)]
    rows = [(i, rng.choice(texts), "en", rng.choice([f"s{j}" for j in range(14)] + [None])) for i in range(300)]
    sites, carriers = defaultdict(set), defaultdict(set)
    for _, text, _, site in rows:
        for line in text.split("\n") if site else []:
            sites[line].add(site)
            carriers[line].add(text)
    shared = {line for line in pool if len(sites[line]) >= 8 and len(carriers[line]) >= 8}
    assert 0 < len(shared) < len(pool)
    got = line_dedup.remove_shared_lines(documents(rows)).collect()
    assert {r.doc_id: r.text for r in got} == {i: "\n".join(x for x in t.split("\n") if x not in shared) for i, t, *_ in rows}


def test_the_menu_around_a_copied_text_goes(documents):
    menu, article = "Home | About us", f"{prose(55, 30)}\n{prose(56, 30)}"
    rows = [(i, f"{menu}\n{article}", "en", f"s{i}") for i in range(9)] + [(20 + i, f"{menu}\n{prose(i, 9)}", "en", f"s{i}") for i in range(9)]
    got = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(documents(rows)).collect()}
    assert got == {i: t.split("\n", 1)[1] for i, t, *_ in rows}


def test_lines_on_fewer_sites_stay(documents):
    rows = [(i, f"{prose(i, 12)}\nshared line", "en", f"s{i % 7}") for i in range(30)]
    assert {r.n_removed for r in line_dedup.remove_shared_lines(documents(rows)).collect()} == {0}


def test_links_match_brute_force(documents):
    rng, rows = random.Random(1), []
    for i in range(60):
        words = prose(i % 12, 80).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(80)] = rng.choice(WORDS)
        rows.append((i, " ".join(words), "en", "a"))
    rows += [(70, rows[0][1].upper() + "!", "en", "a"), (71, "only two", "en", "a"), (72, "Only, two", "en", "a")] + ODD
    sets = []
    for i, text, *_ in rows:
        w = re.findall(r"\w+", (text or "").lower())
        sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    similar = lambda a, b: bool(a | b) and len(a & b) >= 0.8 * len(a | b)
    got = {r.doc_id: r for r in ngram_join.similarity_join(documents(rows)).collect()}
    for i, s in sets:
        if i != 93:  # two rows that agree in everything are one document
            assert got[i].n_links == sum(similar(s, t) for j, t in sets if j != i), i
    classes = defaultdict(set)
    for r in got.values():
        classes[r.class_id].add(r.doc_id)
    assert all(min(members) == c and got[c].kept for c, members in classes.items())


def test_large_groups_in_blocks_give_the_same_links(documents, monkeypatch):
    rows = [(i, prose(1, 60) + " " + prose(i, 2), "en", "a") for i in range(40)]
    whole = {tuple(r) for r in ngram_join.similarity_join(documents(rows)).collect()}
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    assert {tuple(r) for r in ngram_join.similarity_join(documents(rows)).collect()} == whole
    assert {r[3] for r in whole} == {39}


def test_repeated_passages_are_cut_wherever_they_stand(documents):
    passage = prose(99, 51)
    rows = [(i, f"{prose(i, 40 + 3 * i)} {passage}, {prose(i + 50, 30)}", "en", "a") for i in range(6)]
    rows += [(10, prose(10, 200), "en", "a"), (11, f"{prose(11, 60)} " * 3, "en", "a")] + ODD
    got = {r.doc_id: r for r in passage_dedup.without_repeated_passages(documents(rows)).collect()}
    assert set(got) == set(range(6))
    assert got[0].text == rows[0][1] and got[0].bytes_removed == 0
    for i in range(1, 6):
        assert 0 in got[i].shared_with and got[i].bytes_removed >= len(passage) // 2
        assert got[i].text.startswith(prose(i, 40)) and got[i].text.endswith(prose(i + 50, 30))


def test_passages_inside_lines_are_found_from_twenty_words_on(documents):
    """Every pair shares one passage at different places of two long lines."""
    rows = []
    for i in range(240):
        passage = prose(5000 + i, 20 + i % 12)
        rows += [(2 * i, f"{prose(9000 + i, i % 37)} {passage} {prose(10_000 + i, 30)}", "en", "a"), (2 * i + 1, f"{prose(20_000 + i, 25)} {passage} {prose(30_000 + i, i % 23)}", "en", "b")]
    got = {r.doc_id: r for r in passage_dedup.without_repeated_passages(documents(rows + ODD[:-3])).collect()}
    assert set(got) == set(range(480))
    for i in range(240):
        assert got[2 * i].bytes_removed == 0 and got[2 * i + 1].shared_with == [2 * i]
        assert got[2 * i + 1].text.startswith(prose(20_000 + i, 25)) and got[2 * i + 1].bytes_removed >= 12 * 7


def test_short_and_edited_paragraphs_are_cut(documents):
    line, edited = prose(1, 12), prose(2, 120).split()
    short, few = prose(3, 20), "Two words."
    changed = " ".join("other" if i in (30, 70) else w for i, w in enumerate(edited))
    rows = [
        (1, f"{prose(11, 20)}.\n{line}.\n{prose(12, 20)}.", "en", "a"), (2, f"{prose(13, 20)}.\n{line}!\n{prose(14, 20)}.", "en", "a"),
        (3, f"{prose(15, 20)}\n{' '.join(edited)}", "en", "a"), (4, f"{changed}.\n{prose(16, 20)}", "en", "a"),
        (5, short, "en", "a"), (6, short, "en", "b"), (7, few, "en", "a"), (8, few, "en", "b"), (9, prose(17, 30), "en", "a"),
    ] + ODD
    got = {r.doc_id: r.text for r in passage_dedup.without_repeated_passages(documents(rows)).collect()}
    assert got == {
        **{i: t for i, t, *_ in rows if i in (1, 3, 5, 7)},
        2: f"{prose(13, 20)}.\n\n{prose(14, 20)}.", 4: f"\n{prose(16, 20)}", 6: "", 8: "",
    }


def test_all_wordings_of_a_band_are_compared(spark, monkeypatch):
    near = lambda start, *own: [*range(start, start + 30), *own]
    rows = [(1, [7], near(0, 1000)), (2, [7], near(100, 1001)), (3, [7], near(100, 1002)), (4, [7, 8], near(200, 1003)), (5, [7, 8], near(200, 1004)), (6, [9], near(0, 1000))]
    wordings = spark.createDataFrame(rows, "wording long, bands array<long>, shingles array<int>")
    for block in (1024, 2):
        monkeypatch.setattr(ngram_join, "BLOCK", block)
        assert {tuple(sorted(r)) for r in passage_dedup.similar_wordings(wordings).collect()} == {(2, 3), (4, 5)}


def test_mix_meets_targets(documents):
    rows = [(i, prose(i, 1 + i % 40), "en", "abcdef"[min(i % 11, 5)]) for i in range(300)] + [(400, "one", "en", "tiny")] + ODD
    got = mixing.mix(documents(rows)).collect()
    assert len(got) == len(rows)
    by_source = defaultdict(list)
    for r in got:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 3 * r.size and (r.taken > 0) == (r.position is not None)
    assert sum(x[0].target for x in by_source.values()) == pytest.approx(sum(r.size for r in got))
    for members in by_source.values():
        assert members[0].source_size == sum(r.size for r in members)
        assert abs(sum(r.taken for r in members) - members[0].target) <= 1
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(by_source, key=lambda s: (s is None, s or "")))}
    free = {round(m[0].target / weights[s], 6) for s, m in by_source.items() if m[0].target < 3 * m[0].source_size - 1e-6}
    assert len(free) == 1
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(documents(rows).repartition(5)).collect()))


def test_schedule_is_inverted(spark):
    for knots in [*mixing.SCHEDULES.values(), ((0.0, 0.0), (0.5, 0.0), (1.0, 2.0))]:
        times = [r[0] for r in spark.range(0, 101).select(mixing.time_of_share(F.col("id") / 100, knots)).collect()]
        area = lambda t: sum(
            (r0 + (r0 + (r1 - r0) * (min(t, t1) - t0) / (t1 - t0))) / 2 * (min(t, t1) - t0) for (t0, r0), (t1, r1) in zip(knots, knots[1:]) if t > t0
        )
        assert all(area(t) / area(1) == pytest.approx(i / 100, abs=1e-6) for i, t in enumerate(times))


def test_benchmark_phrases_match_brute_force(spark, documents):
    items = [(1, prose(1, 25)), (2, prose(2, 10)), (10, "Three SHORT words"), (11, None), (12, "..."), (13, prose(1, 12))]
    rows = [
        (1, f"{prose(7, 30)} {items[0][1].upper()}; {prose(8, 5)}", "en", "a"), (2, " ".join(items[1][1].split()[:9]), "en", "a"),
        (3, f"x {items[1][1].replace(' ', ' - ')} three short words", "en", "a"), (4, "Éthree short words", "en", "a"), (5, prose(9, 3000), "en", "a"),
    ] + ODD
    pattern = re.compile(decontaminate.WORD)
    words = lambda t: pattern.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    want = []
    for i, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for item, phrase in items:
            p = words(phrase)
            for k in range(max(1, len(p) - 9)) if p else ():
                part = p[k : k + 10]
                for at in range(len(w) - len(part) + 1):
                    if w[at : at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(str(item))
        want.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    got = decontaminate.contaminated_documents(documents(rows), spark.createDataFrame(items, "item_id long, text string")).drop("text_key")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_pseudonyms_keep_format_and_links(documents):
    # All personal values here are made up for the test.
    text = "card 4111 1111 1111 1111, born 1980-02-29 or 31.12.1999, at 10.0.0.1, call +1 (415) 555-0199, 123-45-6789, jo.5@mail.example.com."
    other = "order 4111111111111112, 2021-02-30, 300.1.1.1, version 1.2.3.4.5, 000-12-3456"
    rows = [(1, text, "en", "a"), (2, f"again 4111-1111-1111-1111 {text}", "en", "a"), (3, other, "en", "a"), (4, "7" * 50_000, "en", "a")] + ODD
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(documents(rows), "secret").collect()}
    assert got[1].n_replaced == 7 and got[2].n_replaced == 8
    assert re.sub(r"\d", "0", got[1].text.split(", at")[0]) == re.sub(r"\d", "0", text.split(", at")[0])
    assert got[2].text.endswith(got[1].text) and got[2].text[6:25].replace("-", " ") == got[1].text[5:24]
    for value in re.findall(r"[\d.@-]{5,}", text):
        assert value not in got[1].text
    assert all(got[i].text == t and not got[i].has_personal_data for i, t, *_ in rows if i > 2)


def test_different_dates_get_different_pseudonyms(spark):
    days = spark.sql("SELECT explode(sequence(DATE '1900-01-01', DATE '2100-12-31')) AS day").repartition(8)
    spelt = days.select("day", F.explode(F.array(*(F.date_format("day", f) for f in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")))).alias("old"))
    got = spelt.select("day", "old", pseudonyms.pseudonym(F.col("old"), "k").alias("new")).distinct().toPandas()
    new = got.drop_duplicates("old")["new"]
    assert new.is_unique and (got["old"] != got["new"]).mean() > 0.99
    assert new.str.fullmatch(r"\d{4}-\d\d-\d\d|\d\d([./])\d\d\1\d{4}").all()
    by_day = got[got["old"].str.contains("-")].set_index("day")["new"]  # all spellings of a day stay linked
    late = got[got["old"].str[:2].gt("12") & got["old"].str[2].eq("/")]
    assert (late["new"].str[6:] + "-" + late["new"].str[3:5] + "-" + late["new"].str[:2] == late["day"].map(by_day)).all()


def test_permutation_reaches_every_value_once(spark):
    pairs = spark.range(12 * 7).select(pseudonyms.permuted(F.floor(F.col("id") / 7), F.col("id") % 7, 12, 7, "k", "t").alias("p"))
    assert {tuple(r.p) for r in pairs.collect()} == {(x, y) for x in range(12) for y in range(7)}
    digits = spark.range(1000).select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "t"))
    assert len({r[0] for r in digits.collect()}) == 1000


def test_languages_of_held_out_texts(documents):
    letters = {"xx": "aeiklmn", "yy": "orstuvé", "zz": "bcdfghä"}
    def text(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 8))) for _ in range(30))
    train = documents([(i, text(lang, i), lang, "a") for i, lang in enumerate(list(letters) * 20)] + ODD)
    prototypes = language_id.learn_prototypes(train.where("doc_id < 90"))
    test = [(i, text(lang, i), lang, "a") for i, lang in enumerate(list(letters) * 20, 1000)] + ODD
    got = language_id.identify(documents(test), prototypes).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in got if r.doc_id >= 1000)
    assert {r.doc_id: (r.lang_pred, r.score) for r in got if r.doc_id in (90, 91, 92, 94)} == dict.fromkeys((90, 91, 92, 94), ("und", 0.0))
    assert {r.lang_pred for r in language_id.identify(documents(test), {}).collect()} == {"und"}


def test_small_languages_are_learned_beside_large_ones(documents):
    rows = [(i, prose(i, 5), "large", "a") for i in range(600)] + [(1000 + i, prose(1000 + i, 5), f"small{i}", "a") for i in range(20)]
    assert set(language_id.learn_prototypes(documents(rows), training_docs=30)) == {"large", *(f"small{i}" for i in range(20))}


def test_empty_tables(spark, documents):
    none, benchmark = documents([]), spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert line_dedup.remove_shared_lines(none).count() == 0
    assert ngram_join.similarity_join(none).count() == 0
    assert passage_dedup.without_repeated_passages(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert decontaminate.contaminated_documents(none, benchmark).count() == 0
    assert pseudonyms.pseudonymised(none, "k").count() == 0
    assert language_id.learn_prototypes(none) == {}

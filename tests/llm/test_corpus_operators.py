"""The corpus operators against brute force on small rows, odd ones included:
NULLs, empty and very long texts, repeated rows, empty tables and extra columns
whose names clash with columns the operators add.  All texts, licence notices
and pages are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from motionlens.llm import backoff, language, licenses, mixing, neighbours, pieces, quality, sharding, simhash, urls
from motionlens.llm.components import connected_components

WORDS = "the river runs under an old bridge while small boats drift past quiet gardens toward open sea again".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 60) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + (". " if i % 9 == 8 else "") for i in range(n)).strip() + "."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), "en", f"s{i % 3}", 1) for i in range(40)]
    rows += [(40, prose(3), "en", "s0", 1), (41, prose(3), None, None, None), (41, prose(3), None, None, None)]
    rows += [(42, None, None, "s1", None), (43, "", "en", "s1", 0), (None, prose(90), "en", "s2", 1), (None, prose(91), "en", None, 1)]
    rows += [(44, "long " * 200_000, "en", "s2", 1), (45, "  \t\x0b\x00 é", "fr", "s2", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def clashing(df):
    for name in ("no_id", "row_id", "nth", "times", "of_source", "copy", "counts", "found", "with.dot"):
        df = df.withColumn(name, F.lit(name))
    return df


def test_components_equal_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(190)] + [(1000 + i, 1001 + i) for i in range(60)] + [(7, 7), (2000, 2000)]
    group = {n: n for e in edges for n in e}
    for _ in group:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    frame = spark.createDataFrame([*edges, (None, 5)], "a long, b long")
    assert dict(map(tuple, connected_components(frame).collect())) == group


def test_fingerprint_counts_every_shingle_bit():
    text = "One two  THREE four\nfive one two three É"
    words = ["one", "two", "three", "four", "five", "one", "two", "three", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(7)]
    assert simhash.fingerprint(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
    assert simhash.fingerprint(b"A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(b" \n") == simhash.fingerprint(None) == 0


@pytest.mark.parametrize("distance,block", [(3, 4096), (3, 4), (1, 3), (6, 50)])
def test_links_connect_all_near_fingerprints(spark, distance, block):
    rnd = random.Random(distance)
    prints = {rnd.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:8]:
        for _ in range(25):
            for b in rnd.sample(range(64), rnd.randint(1, distance + 1)):
                p ^= 1 << b
            prints.add(p)
    signed = sorted(simhash._signed(p) for p in prints)
    group = {p: p for p in signed}
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    for _ in range(30):
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), distance, block)
    found = dict(map(tuple, connected_components(links).collect()))
    assert {p: found.get(p, p) for p in signed} == group


def test_one_document_of_each_group_stays(docs):
    kept = simhash.first_of_each_group(clashing(docs))
    assert kept.columns == clashing(docs).columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[3] == 1 and ids[40] == ids[41] == 0  # copies of 3
    assert ids[42] == 1 and ids[43] == 0  # no words: linked
    assert ids[None] == 2


def test_pieces_equal_the_library(docs):
    model = pieces.encoder(pieces.default_model()).model
    for row in pieces.encoded(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        ids = model.encode(row["text"] or "", add_eos=True)
        assert (row["ids"], row["decoded"]) == (ids, model.decode(ids))
    rnd, encoder = random.Random(1), pieces.encoder(pieces.default_model())
    for _ in range(3000):
        text = "".join(rnd.choice("abcdeinorst  \té▁日🎉\x00.AZ") for _ in range(rnd.randrange(40))).replace("a", " " * rnd.randrange(20))
        assert encoder.encode(text) == model.encode(text, add_eos=True), repr(text)


def test_mix_meets_targets_that_stop_at_twice_a_source(spark):
    rows = [(i, prose(i, 20), "en", s, 1) for s, low, n in (("a", 0, 30), ("b", 1000, 900), ("c", 5000, 300)) for i in range(low, low + n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.planned_copies(docs)
    by = {r["source"]: r for r in plan.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    total = sum(r["size"] for r in by.values())
    assert by["a"]["target"] == 2 * by["a"]["size"] and by["c"]["target"] == 2 * by["c"]["size"]
    assert sum(r["target"] for r in by.values()) == pytest.approx(1.5 * total)
    assert all(abs(r["taken"] / r["target"] - 1) < 0.1 for r in by.values())
    assert sorted(plan.collect()) == sorted(mixing.planned_copies(docs.repartition(7)).collect())


def test_mixed_documents_repeat_rows_with_all_columns(docs):
    planned = Counter({r["doc_id"]: r["n"] for r in mixing.planned_copies(docs).groupBy("doc_id").agg(F.sum("copies").alias("n")).collect()})
    mixed = mixing.mixed_documents(clashing(docs))
    assert mixed.columns == clashing(docs).columns
    assert Counter(r["doc_id"] for r in mixed.select("doc_id").collect()) == +planned


def test_repeated_words_equal_a_plain_count():
    rnd = random.Random(5)
    for _ in range(200):
        words = [rnd.choice([b"a", b"b", b"c"]) for _ in range(rnd.randrange(30))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality.repeated_words(words) == len(covered)


def test_votes_keep_prose_and_reject_junk(spark):
    rows = [(i, prose(i * 7 + 1, 80), "en", "s", 1) for i in range(300)]
    rows = [r for r in rows if quality.repeated_words(r[1].encode().split()) == 0]
    junk = [(1000 + i, " ".join(f"{w}***" for w in prose(i, 50).split()), "en", "s", 1) for i in range(6)]
    junk += [(1100 + i, " ".join(f"{w.upper()}!!" for w in prose(i, 50).split()), "en", "s", 1) for i in range(6)]
    docs = spark.createDataFrame([*rows, *junk, (1, None, None, None, None)], SCHEMA)
    kept = {r["doc_id"] for r in quality.good_documents(clashing(docs)).collect()}
    assert kept == {r[0] for r in rows}
    judged = quality.judged_documents(docs)
    assert {r["doc_id"] for r in judged.where("kept").collect()} == kept


def test_language_of_held_out_texts(spark):
    sounds = {"en": "the and ing tion with wh", "de": "der und ung sch keit pf", "fr": "les eau que oi ment eux", "es": "los ción ar mente ue ll"}
    rnd = random.Random(2)
    text = lambda lang: " ".join("".join(rnd.choices(sounds[lang].split(), k=rnd.randint(1, 3))) for _ in range(40))
    rows = [(i, text(lang), lang, "s", 1) for i, lang in enumerate(list(sounds) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en", "s", 1), (901, "12 !? 3", "en", "s", 1), (902, text("fr"), None, None, None)], SCHEMA)
    found = {r["doc_id"]: r for r in language.identified(docs).collect()}
    held = [r for r in rows if found[r[0]]["held_out"]]
    assert 50 < len(held) < 110 and all(found[i]["lang_pred"] == lang for i, _, lang, *_ in held)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[902]["lang_pred"] == "fr"
    assert {900, 901}.isdisjoint(r["doc_id"] for r in language.known_language(clashing(docs)).collect())


def test_texts_in_languages_never_learned_are_left_out(spark):
    # All texts are made up: prose of random syllables, and foreign or random letters that carry no label.
    sounds = {"en": "the and ing tion with wh", "de": "der und ung sch keit pf", "fr": "les eau que oi ment eux", "es": "los ción ar mente ue ll"}
    rnd = random.Random(8)
    text = lambda parts, n: " ".join("".join(rnd.choices(parts, k=rnd.randint(1, 3))) for _ in range(n))
    rows = [(i, text(sounds[lang].split(), rnd.choice((8, 40, 200))), lang, "s", 1) for i, lang in enumerate(list(sounds) * 80)]
    foreign = [text("joki virt yö hän ssa kk".split(), 40), text("rzek pły ów nie cz ą".split(), 40), text("река под мост ами".split(), 40), text("bcdfghjklmnpqrstvwxz", 60)]
    docs = spark.createDataFrame([*rows, *((1000 + i, t, None, "s", 1) for i, t in enumerate(foreign))], SCHEMA)
    assert {r["doc_id"] for r in language.known_language(clashing(docs)).collect()} == {r[0] for r in rows}


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    points = np.random.default_rng(4).normal(size=(3000, 32)).astype(np.float32)
    points[5] = points[6]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(3000, None), (3020, [0.0] * 32), (3040, [float("nan")] * 32), (3060, [1.0] * 31), (3080, [None] + [1.0] * 31), (20, points[20].tolist())]
    found = neighbours.nearest(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 10).collect()
    wide, hit = points.astype(np.float64), 0
    for q in range(0, 3000, 20):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        scores = wide @ wide[q]
        scores[q] = -np.inf
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r["score"] for r in own] == pytest.approx([scores[r["vec_id"]] for r in own])
        hit += len({r["vec_id"] for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert hit >= 0.9 * 1500 and {r["query_id"] for r in found} == set(range(0, 3000, 20))


def test_only_vectors_that_can_be_nearest_are_scored_one_by_one():
    rnd = np.random.default_rng(9)
    queries, vectors = rnd.normal(size=(30, 24)), rnd.normal(size=(500, 24))
    vectors[100:110] = vectors[100]  # equal scores: ids decide between them later
    near = rnd.random((30, 500)) < 0.3
    near[0], near[1, 5:] = False, False
    found, scores = neighbours.best_of(near, queries, vectors, 7), np.einsum("ij,kj->ik", queries, vectors)
    for have, met, own in zip(found, near, scores):
        least = np.sort(own[met])[-7:][:1]
        assert np.array_equal(have, met & (own >= (least[0] - 1e-12 if met.sum() >= 7 else -np.inf)))
    assert np.array_equal(neighbours.best_of(near[:, :7], queries, vectors[:7], 7), near[:, :7])


def test_every_query_finds_as_many_neighbours_as_there_are(spark):
    rnd = np.random.default_rng(6)
    points = rnd.normal(size=(600, 32)) * 0.2 + 1
    points[:5] = -3 * rnd.random((5, 32))  # far from all others
    for some in (points, points[:15]):
        frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(some)], "vec_id long, embedding array<float>")
        found = Counter(r["query_id"] for r in neighbours.nearest(frame, F.lit(True)).collect())
        assert found == {i: min(20, len(some) - 1) for i in range(len(some))}


def test_copies_of_a_near_vector_leave_room_for_others(spark):
    points = np.random.default_rng(7).normal(size=(60, 16)) + 2
    points[1] = 9.0
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1, points[1].tolist())] * 40
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    found = neighbours.nearest(frame, F.col("vec_id") == 0).collect()
    assert len({r["vec_id"] for r in found}) == len(found) == 20


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "https://WWW.Example.com/en/a?x#y", None), (2, "http://m.example.com/en/b", ""), (3, "http://example.com", ""), (4, "x.net/fr/", ""), (5, None, None),
        (6, "http://mirror.org/c", link.format("https://a.net/fr/c")), (7, "https://a.net/fr/c", ""),
        (8, "http://both.org/d", link.format("https://a.net/fr/d")), (9, "https://BOTH.org/d#top", link.format("http://fine.com/d")), (10, "http://fine.com/d", ""),
        (11, "https://a.net/fr/d", ""), (12, "http://old.org/", '<meta http-equiv="refresh" content="0; url=http://mirror.org/c">'), (13, "http://alone.org/", ""),
    ]
    found = {r["page_id"]: r for r in urls.judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert tuple(found[1])[1:] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert found[2]["rule"] == "example.com/en/" and found[2]["verdict"] == "block"
    assert (found[3]["rule"], found[4]["host"], found[4]["path"], found[5]["host"]) == (None, "", "", "")
    assert {i: found[i]["verdict"] for i in (6, 7, 8, 9, 11, 12, 13)} == {6: "block", 7: "block", 8: "allow", 9: "allow", 11: "block", 12: "block", 13: "allow"}


def test_only_links_make_different_addresses_aliases(spark):
    blocked = "http://x.net/fr/"
    others = ["http://x.net/fr.html", "http://x.net/fr", "http://www.x.net/", "http://x.net/?utm_source=a", "http://x.net/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate([blocked, *others])], "page_id long, url string, html string")
    found = {r["page_id"]: r["verdict"] for r in urls.judged_urls(pages).collect()}
    assert found == {0: "block", **{i: "allow" for i in range(1, 6)}}


def test_url_rules_reach_pages_over_targets_that_are_no_pages(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://a.org/x", link.format("https://b.net/fr/x")), (2, "http://a.org/y", ""), (3, "https://c.net/es/z", ""), (4, "http://d.org/z", link.format("https://c.net/es/z"))]
    pages += [(5, "http://d.org/z", link.format("http://fine.com/z"))]
    found = {r["page_id"]: r["verdict"] for r in urls.judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "allow"}


def test_link_targets_are_read_from_their_page(spark):
    cases = {
        "b.html": "http://a.org/p/q/b.html", "../b?x=1": "http://a.org/p/b?x=1", "./": "http://a.org/p/q/", "../../../b/..": "http://a.org/", "?id=3": "http://a.org/p/q/r?id=3",
        "//b.net/c": "http://b.net/c", "/c": "http://a.org/c", "/go?to=http://b.net": "http://a.org/go?to=http://b.net", "https://b.net": "https://b.net",
    }
    refresh = '<meta content="0; url={}" http-equiv="refresh">'
    pages = [("http://a.org/p/q/r?s", refresh.format(t)) for t in [*cases, "mailto:a@b.net", "#top"]] + [("http://bare.org", refresh.format("b"))]
    found = {r["target"] for r in urls.page_links(spark.createDataFrame(pages, "url string, html string")).where("url <> target").collect()}
    assert found == {*cases.values(), "http://bare.org/b"}


def test_shards_move_only_to_the_new_one(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 7), None, None, None) for i in range(4000)] + [(None, "a", None, None, None)] * 3, SCHEMA).repartition(5)
    rows = sharding.sharded(docs, weights=(1.0, 1.0, 2.0)).collect()
    for shard, share in enumerate((0.25, 0.25, 0.5)):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 4003 - share) < 0.04
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows) and abs(sum(r["grown_shard"] == 3 for r in rows) / 4003 - 0.2) < 0.04


@pytest.mark.parametrize("order,frequent", [(1, None), (2, None), (3, None), (1, 40), (2, 40), (3, 40), (2, 1)])  # all, some and none are frequent
def test_backoff_equals_a_plain_model(spark, docs, monkeypatch, order, frequent):
    monkeypatch.setattr(backoff, "FREQUENT", frequent or backoff.FREQUENT)
    texts = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.collect()]
    padded = [(i, tuple(["<"] * (order - 1) + t), len(t)) for i, t in texts]
    grams = [(i, t[k : k + order]) for i, t, n in padded for k in range(n)]
    tables = [Counter(g[order - n :] for _, g in grams) for n in range(1, order + 1)]
    holders = {g: set() for table in tables for g in table}
    before = [Counter() for _ in tables]
    for i, g in grams:
        for k in range(order):
            holders[g[k:]].add(i)
    for table, totals in zip(tables, before):
        for g, n in table.items():
            totals[g[:-1]] += n

    def score(g):
        seen = tables[len(g) - 1][g] if len(holders[g]) > 1 else 0
        if not seen and len(g) > 1:
            return 0.4 * score(g[1:])
        return (seen or 0.5) / before[len(g) - 1][g[:-1]]

    sums, words = Counter(), Counter()
    for i, g in grams:
        sums[i] += math.log(score(g))
        words[i] += 1
    found = {r["doc_id"]: (r["n_words"], r["score"]) for r in backoff.scored_documents(docs, order).collect()}
    assert found.keys() == {i for i, _ in texts}
    for i, (n, value) in found.items():
        assert n == words[i] and value == (pytest.approx(sums[i] / n) if n else None)


def test_only_shared_word_pairs_are_joined_back_to_texts(spark):
    frame = spark.createDataFrame([(1, "a b c c c c"), (2, "a b d")], "doc_id long, text string")
    tables = backoff.gram_tables(backoff.gram_counts(backoff.document_grams(frame)), 2)
    assert backoff.shared_scores(tables, 2, F.lit(True)).count() == 2  # the start with a, and a with b
    held = frame.join(backoff.lone_scores(tables, 2), F.xxhash64("doc_id") == F.col("holder"))
    assert sorted((r["doc_id"], r["n"]) for r in held.collect()) == [(1, 1), (1, 3), (2, 1)]


def test_rows_with_frequent_word_pairs_are_scored_where_they_are_read(spark):
    # One made-up pair is so common that its rows would all go to one task.
    frame = spark.createDataFrame([(i, "of the " * 50 + f"a{i} b{i % 5}") for i in range(30)], "doc_id long, text string")
    scores = backoff.shared_scores(backoff.gram_tables(backoff.gram_counts(backoff.document_grams(frame)), 2), 2, F.lit(True))
    frequent, *rest = backoff.score_sums(frame, scores, 2, 1000)
    plan = frequent._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [gram" in plan and "hashpartitioning(gram" not in plan.split("BroadcastExchange")[0]
    assert {r["n_words"] for r in frequent.collect()} == {102}
    assert [r["total"] for part in rest for r in part.collect()] == [0.0] * 30  # each text's start with "of"


def test_random_letters_read_less_fluent_than_prose(spark):
    rnd = random.Random(8)
    noise = [(100 + i, " ".join("".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(200))) for i in range(5)]
    frame = spark.createDataFrame([(i, prose(i)) for i in range(50)] + noise, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in backoff.scored_documents(frame).collect()}
    assert max(scores[i] for i, _ in noise) < min(scores[i] for i in range(50)) - 2


def test_letters_decide_whether_a_text_has_a_language():
    assert not len(language.trigrams("½ ² ٣ 7_")) and len(language.trigrams("½ é"))


def test_long_words_are_encoded_as_the_library_does():
    made = pieces.encoder(pieces.default_model())
    rnd = random.Random(2)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "é漢a"):
        text = "".join(rnd.choice(letters) for _ in range(60_000))
        assert made.encode(text) == made.model.encode(text, add_eos=True)


def test_licences_by_notice_and_nearest_directory(spark):
    files = [
        ("p/LICENSE", "Released under the MIT License."), ("p/a.txt", "plain prose"), ("p/q/b.txt", None), ("p/q/r/COPYING", "Licensed under CC BY-NC 4.0."),
        ("p/q/r/s/c.txt", ""), ("p/q/r/d.txt", "code\nLicensed under the Apache License, Version 2.0.\nmore code"), ("z/e.txt", "the licence was lost at sea"), ("f.txt", "x"), (None, "x"),
    ]
    found = {r["path"]: (r["licence"], r["source"]) for r in licenses.licensed_files(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "p/LICENSE": ("MIT", "notice"), "p/a.txt": ("MIT", "inherited"), "p/q/b.txt": ("MIT", "inherited"), "p/q/r/COPYING": ("CC-BY-NC-4.0", "notice"),
        "p/q/r/s/c.txt": ("CC-BY-NC-4.0", "inherited"), "p/q/r/d.txt": ("Apache-2.0", "notice"), "z/e.txt": (None, None), "f.txt": (None, None), None: (None, None),
    }


def test_whole_licence_files_and_wrapped_notices(spark):
    folder = Path(licenses.__file__).parent / "licence_texts"
    texts = {f.stem: f.read_text("utf-8").replace("<year> <copyright holders>", "2020 Some Body") for f in folder.glob("*.txt")}
    files = [(f"{name}/LICENSE", text) for name, text in texts.items()] + [(f"{name}/a.py", "x = 1") for name in texts]
    wrapped = "".join(f"# {line}\n" for line in texts["MIT"].splitlines()[2:])
    files += [("s/mit.py", wrapped + "import os\nprint(os.name)\n" * 40), ("s/a.c", "// SPDX-License-Identifier: Apache-2.0\nint a;"), ("s/m.c", "/* SPDX-License-Identifier: MIT */\nint a;"), ("s/z.c", "// SPDX-License-Identifier: Zlib\nint a;")]
    found = {r["path"]: r["licence"] for r in licenses.licensed_files(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {f"{name}/{file}": name for name in texts for file in ("LICENSE", "a.py")} | {"s/mit.py": "MIT", "s/a.c": "Apache-2.0", "s/m.c": "MIT", "s/z.c": None}


def test_close_relatives_get_their_own_licence(spark):
    known = dict(licenses.full_templates())
    affero = known["GPL-3.0"].replace("GNU General", "GNU Affero General")
    clause = known["BSD-3-Clause"].index("3. Neither")
    two_clauses = known["BSD-3-Clause"][:clause] + known["BSD-3-Clause"][known["BSD-3-Clause"].index("THIS SOFTWARE"):]
    files = {
        "a/COPYING": (affero, "AGPL-3.0"), "b/LICENSE": (two_clauses, "BSD-2-Clause"), "c/README": ("This project is licensed under the terms of the MIT license.", "MIT"),
        "d/x.c": ("// SPDX-License-Identifier: MIT OR Apache-2.0\nint a;", "MIT OR Apache-2.0"), "d/y.c": ("/* SPDX-License-Identifier: (gpl-2.0-only WITH Classpath-exception-2.0) AND MIT */", "(GPL-2.0 WITH Classpath-exception-2.0) AND MIT"),
        "d/z.c": ("// SPDX-License-Identifier: MIT OR Zlib", None), "e/a.txt": ("Licensed under CC BY-SA 3.0.", None), "f/LICENSE": ("Permission to " + "copy " * 200_000, None),
    }
    found = licenses.licensed_files(spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string"))
    assert {r["path"]: r["licence"] for r in found.collect()} == {path: licence for path, (_, licence) in files.items()}


def test_licence_cosines_equal_a_plain_calculation(spark):
    templates = [("A", "you may copy this work freely"), ("B", "you may copy this work for a fee"), ("C", "nobody may sell the work")]
    texts = ["you may copy this work", "copy this work for a small fee you may", "sell the work nobody may may", "unlike anything"]
    counts = [Counter(text.split()) for text in [*texts, *(text for _, text in templates)]]
    idf = {word: math.log(len(counts) / sum(word in c for c in counts)) + 1 for c in counts for word in c}
    vectors = [{word: n * idf[word] for word, n in c.items()} for c in counts]
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    expected = {}
    for text, v in zip(texts, vectors):
        near = [(sum(abs(v.get(w, 0) - m.get(w, 0)) for w in {*v, *m}), name, sum(x * m.get(w, 0) for w, x in v.items()) / norm(v) / norm(m)) for (name, _), m in zip(templates, vectors[len(texts):])]
        near = [m for m in near if m[2] >= max(0.3, max(m[2] for m in near) - licenses.CLOSE)]
        if near:
            expected[text] = min(near)[1:]
    found = licenses.matched_notices(spark.createDataFrame([(text,) for text in texts * 2], "text string"), templates, least=0.3)
    assert {r["text"]: (r["licence"], pytest.approx(r["similarity"], abs=1e-8)) for r in found.collect()} == expected


def test_empty_tables_give_no_rows(spark, empty):
    files, pages = empty.select(F.col("source").alias("path"), "text"), empty.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        backoff.scored_documents(empty), licenses.licensed_files(files), mixing.planned_copies(empty), mixing.mixed_documents(empty),
        quality.judged_documents(empty), quality.good_documents(empty), simhash.near_duplicates(empty), simhash.first_of_each_group(empty),
        pieces.encoded(empty), neighbours.nearest(vectors, F.lit(True)), language.identified(empty), language.known_language(empty),
        urls.judged_urls(pages), sharding.sharded(empty),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_pipeline_hands_documents_from_stage_to_stage(spark, docs):
    import corpus_pipeline

    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        assert result.count() > 0 and (name == "pieces" or result.columns == docs.columns)
        docs = result

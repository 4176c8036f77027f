"""Each corpus operator on small tables that the tests build, against a plain computation where there is one."""

from __future__ import annotations

import hashlib
import html
import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import (contamination, language, licenses, packing, pages, quality, repeats, simhash, suffixes,
                          token_counts, toxicity)

DOCS = "doc_id long, text string, lang string, n long, name string"
WORDS = {"en": "the of and house river quickly nothing when where thing", "de": "der und nicht straße schnell über haus wenn fluss ding"}


def prose(seed: int, n: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang].split()) + draw.choice("aeiou") * draw.randint(0, 2) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, very long and repeated texts, a repeated and a missing id, and clashing column names."""
    long_text = prose(1, 40_000)
    rows = [(1, prose(2, 300)), (2, prose(2, 300)), (2, prose(2, 300)), (None, prose(2, 300)), (4, None), (5, ""), (6, "?!"),
            (7, long_text), (8, prose(3, 80) + " " + long_text[5000:6000] + " " + prose(4, 80)), (2**60 + 1, "a" * 900),
            (None, "One two.")]
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in rows], DOCS)


def texts_of(docs) -> list[tuple]:
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_suffix_arrays_match_sorted_suffixes():
    draw = random.Random(5)
    for _ in range(150):
        text = bytes(draw.choices(b"ab\x00\xff"[:draw.randint(1, 4)], k=draw.randint(1, 50)))
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffixes.common_prefixes(np.frombuffer(text, np.uint8), order)
        for k in range(1, len(text)):
            assert shared[k] == len(os.path.commonprefix([text[order[k]:], text[order[k - 1]:]]))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_repeated_text_matches_counting_every_string(odd_docs, shard_bytes):
    length = 400
    texts = [t.encode() for _, t in texts_of(odd_docs)]
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = {bytes(r["digest"]): (bytes(r["kept"]), r["n_spans"])
             for r in repeats.repeats_removed(odd_docs, length, shard_bytes).collect()}
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((gone[1:] < gone[:-1]).sum())
        assert found.get(hashlib.md5(text).digest(), (text, 0)) == (kept, runs)


def test_documents_keep_their_rows_without_repeats(odd_docs):
    left = repeats.without_repeats(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count()


def test_masks_leave_out_any_two_positions():
    masks = simhash.covering_masks(2)
    assert all(any(not mask >> i & 1 and not mask >> j & 1 for mask in masks) for i, j in combinations(range(64), 2))


@pytest.mark.parametrize("crowded", [64, 2])
def test_links_join_the_same_groups_as_all_pairs(spark, crowded):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(6):
            p ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            prints.add(p)
    prints = sorted(prints)
    nodes = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in enumerate(prints)], "fingerprint long, node long")

    def groups(edges):
        root = list(range(len(prints)))
        for a, b in edges:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        return root

    near = [(i, j) for i, j in combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert groups([tuple(r) for r in simhash.links(nodes, 2, crowded).collect()]) == groups(near)


def test_one_document_of_each_group_stays(odd_docs):
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(odd_docs).collect()}
    assert {(1, 1), (2, 1), (4, 4), (5, 4), (2**60 + 1, 2**60 + 1)} <= found
    left = simhash.one_of_each(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 0, 1, 4, 6, 7, 8, 2**60 + 1]


def test_token_ids_match_the_vocabulary_file(spark):
    texts = ["", "a <|endoftext|> b", "  \n\n x\r\n\ty\u00a0z", "it's 123 Straße 汉字 \U0001f600!?", "x" * 3000]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in packing.tokenized(docs, packing.vocabulary()).collect():
        want = reference.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u2").tolist() == [*want, 1]


def test_packing_holds_every_token_once(odd_docs):
    ranks = packing.vocabulary()
    tokens = {(r["doc_id"], len(r["ids"]) // 2): np.frombuffer(r["ids"], "<u2") for r in packing.tokenized(odd_docs, ranks).collect()}
    rows = packing.packed(odd_docs, ranks, shard_tokens=20_000).collect()
    assert sum(r["length"] for r in rows) == sum(len(t) // 1 for t in (
        np.frombuffer(r["ids"], "<u2") for r in packing.tokenized(odd_docs, ranks).collect()))
    ends: dict = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and r["length"] > 0
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        piece = tokens[r["doc_id"], r["doc_tokens"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(piece.astype("<u4").tobytes()) == r["ids_crc32"]
    assert max(ends.values()) <= 2048


def test_neighbours_share_a_shard(spark):
    draw, topics = random.Random(4), 12
    texts = []
    for i in range(480):  # topics take turns, so that neighbours are far apart in the table
        own = range(1000 + i % topics * 200, 1000 + i % topics * 200 + 200)
        texts.append(np.array(draw.choices(own, k=60) + draw.choices(range(100, 1000), k=40), "<u2"))
    tokens = spark.createDataFrame([(i, t.tobytes()) for i, t in enumerate(texts)], "doc_id long, ids binary").repartition(4)
    frequency = packing.document_frequencies(tokens)
    idf = np.log1p((480 - frequency + 0.5) / (frequency + 0.5))
    shards = {r["doc_id"]: r["shard"] for r in packing.placed(tokens, idf, 8000).collect()}
    assert len(shards) == 480 and max(Counter(shards.values()).values()) <= 120
    everything = packing.Index(texts, idf, 16)
    best = [(i, j) for i in range(480) for j in [j for j in everything.neighbours(i).tolist() if j != i][:5]]
    assert sum(shards[i] == shards[j] for i, j in best) / len(best) > 0.8


def test_language_of_each_text(spark, odd_docs):
    rows = [(i, prose(i, 60, lang), lang, 0, "") for i in range(80) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit(docs.where("doc_id < 40"))
    found = {r["doc_id"]: r for r in language.predict(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang and found[i]["score"] > 0.8 for i, _, lang, _, _ in rows)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict(odd_docs, model).collect()}
    assert (odd[4], odd[5], odd[6], odd[7]) == ("und", "und", "und", "en") and 2**60 + 1 in odd
    assert language.identified(odd_docs, model).count() == odd_docs.count() - 3


def test_documents_without_any_known_language_stay(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.in_a_language(spark, unlabelled, "")
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 0, 1, 2, 2, 7, 8, 2**60 + 1]


def test_chances_match_all_paths():
    draw = np.random.default_rng(1)
    scores, moves = draw.normal(size=(4, 2)), draw.normal(size=(2, 2))
    chance, _ = language.Chains(np.array([3, 0, 1])).marginals(scores, moves)
    weights = np.zeros((3, 2))
    for path in np.ndindex(2, 2, 2):
        weight = math.exp(sum(scores[i, s] for i, s in enumerate(path)) + moves[path[0], path[1]] + moves[path[1], path[2]])
        for i, s in enumerate(path):
            weights[i, s] += weight
    assert np.allclose(chance[:3], weights / weights.sum(axis=1, keepdims=True))
    assert np.allclose(chance[3], np.exp(scores[3]) / np.exp(scores[3]).sum())


def test_quality_cutoffs_keep_good_documents(spark, odd_docs):
    assert quality.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    assert quality.repeated_words("a b c d e x a b c d e".split()) == 10
    # Made up: bad documents are full of symbols.
    rows = [(i, prose(i, 60) if i % 5 else " ".join(w + "##" for w in prose(i, 60).split()), "en", 0, "") for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(2000)], "doc_id long, quality int")
    measures = quality.measured(docs, "lang")
    kept = {r["doc_id"]: r["kept"] for r in quality.judged(measures, quality.choose_cutoffs(measures, labels)).collect()}
    assert all(kept[i] == (i % 5 > 0) for i in kept)
    assert "symbols_per_word" in quality.choose_cutoffs(measures.where("doc_id < 900"), labels)["en"]  # 720 good ones
    few = quality.choose_cutoffs(measures.where("doc_id < 50"), labels)
    assert few == {}  # too few labels for any guarantee
    odd = {r["doc_id"]: r["base_failed"] for r in quality.judged(quality.measured(odd_docs, "lang"), {}).collect()}
    assert odd[4] and odd[5] and not odd[7]


def test_main_text_of_pages(spark):
    body = "<p>First <b>par</b>t &amp; more.</p><p>Short.</p><p>" + html.escape("Last < one") + "</p>"
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class=\"ad\">Buy</div><article><h1>Head"
            f"</h1>{body}<div class='comments'><p>Nice</p></div><p>End.</p></article><footer>&copy;</footer><script>x<y</script>")
    want = "Head First part & more. Short. Last < one End."
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<article><p>Cut of<"), (None, "u", "<nav>Menu</nav>"),
            (6, "u", f"<ul class=menu><li>A</ul><div><p>{'Long enough text. ' * 9}</p><p>Tail</p></div><form>Name</form>")]
    found = {r["page_id"]: r["text"] for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: want, 2: "", 3: "", 4: "Cut of<", None: "", 6: "Long enough text. " * 9 + "Tail"}


def test_only_whole_names_leave_text_out():
    kept = ('<article class="post no-sidebar"><h2 id="related-work">Related work</h2><p class="notice">One.</p>'
            '<div id="share-of-votes">Two.</div>')
    gone = ('<div class="box cookie-notice">Cookies</div><div id=ad-2>Buy</div><section class="comments"><article class="comment-body">'
            "Nice</article></section>")
    assert pages.main_text(kept + gone + "</article>") == "Related work One. Two."


def test_license_phrases_and_notices(spark, odd_docs):
    rows = [(1, "Released under the MIT-License. Apache   license"), (2, "So: Licensed under CC BY-NC 4.0."), (3, "permit license"),
            (4, None), (5, "GNU General Public License and general public LICENSE")]
    found = {r["doc_id"]: r for r in licenses.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(p) for p in found[1]["phrases"]] == [("mit", 3), ("apache", 5)] and found[1]["n_words"] == 7
    assert [n["label"] for n in found[2]["notices"]] == ["cc-by-nc"]
    assert not found[3]["phrases"] and not found[3]["notices"] and found[4]["n_words"] == 0
    assert [p["start"] for p in found[5]["phrases"]] == [1, 5]
    assert licenses.license_labels(odd_docs).count() == odd_docs.count()


def test_main_text_follows_the_text_of_the_page():
    long_text = "<p>" + "Some words of a long text. " * 12 + "</p>"
    advert = "<div class=ad>Buy</div>"
    menu = "<div><a href=/>Home</a></div><div><a href=/n>News</a></div><div>Contact</div>"
    body = f"<h1>Title</h1>{advert}<p>Short one.</p>{advert}{long_text}<ul><li><a href=/x>Source</a></li></ul>{long_text}<p>End.</p>"
    want = " ".join(["Title Short one.", *["Some words of a long text."] * 12, "Source", *["Some words of a long text."] * 12, "End."])
    assert pages.main_text(f"<body>{menu}<div>{body}</div>{menu}") == want
    assert pages.main_text(f"<body>{menu}<article>{body}</article>{menu}") == want
    teasers = "<div><article><a href=/1>Other news</a></article><article><a href=/2>More news</a></article></div>"
    assert pages.main_text(f"<body><div>{body}</div>{teasers}") == want


def test_standard_notice_of_each_license(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public "
           "License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.")
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = [
        ("gpl", gnu.format("")), ("lgpl", gnu.format("Lesser ")), ("lgpl", gnu.format("Library ")), ("agpl", gnu.format("Affero ")),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                'documentation files (the "Software"), to deal in the Software without restriction'),
        ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'),
        ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not"),
        ("mpl", "The contents of this file are subject to the Mozilla Public License Version\n * 1.1 (the \"License\"); you may not"),
        ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"),
        ("bsd", "Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."),
        ("cc-by", commons.format("")), ("cc-by-sa", commons.format("-ShareAlike")), ("cc-by-nc", commons.format("-NonCommercial"))]
    docs = spark.createDataFrame([(i, f"/* {text} */") for i, (_, text) in enumerate(notices)], "doc_id long, text string")
    found = {r["doc_id"]: {n["label"] for n in r["notices"]} for r in licenses.license_labels(docs).collect()}
    assert found == {i: {label} for i, (label, _) in enumerate(notices)}


def test_toxic_passages(spark, odd_docs):
    hits = [(2, 5.0), (4, 5.0), (900, 3.0)]
    assert toxicity.segments(hits, -0.1) == [(2, 4, pytest.approx(9.9)), (900, 900, pytest.approx(3.0))]
    # Made up: "vile" words mark the toxic documents.
    rows = [(i, prose(i, 100) + (" vile vilest" if i % 4 == 0 else ""), "en", 0, "") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    ratios = toxicity.fit(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, ratios).collect()}
    assert all((found[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert {r["score"] for r in toxicity.score(odd_docs, ratios).collect()} == {0.0}


def test_scattered_hits_of_long_texts_are_no_toxic_passage(spark):
    # Made up: "vile" and "base" stand for toxic words.
    ratios = {"vile": 7.6, "base": 7.6, "": -0.02, "K": 1.0}
    long_text = prose(5, 20_000).split()
    few = " ".join([*long_text[:4000], "vile", *long_text[4000:11_000], "base", *long_text[11_000:18_000], "vile", *long_text[18_000:]])
    dense = " ".join([*long_text[:4000], "vile base vile", *long_text[4000:]])
    short = " ".join([*long_text[:40], "vile", *long_text[40:500], "base", *long_text[500:540]])
    docs = spark.createDataFrame([(1, few), (2, dense), (3, short)], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, ratios).collect()}
    assert found[1] < 0.01 and found[2] > 0.99 and found[3] > 0.5
    assert toxicity.expected_by_chance([7.6], math.log(1000)) == pytest.approx(2 * 1000 * math.exp(-7.6))


def test_benchmark_items_are_found_in_any_order(spark, odd_docs):
    item = "one two three four five six seven eight nine ten eleven twelve".split()
    moved = " ".join(item[6:] + ["and"] + item[:6])
    rows = [(1, "Well, " + " ".join(item).upper() + "."), (2, moved), (3, " ".join(item[:8])), (4, None), (5, "short item here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "short item"), (3, None), (4, "")], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_tiles"] for r in contamination.contaminated(docs, items).collect()}
    assert found == {(1, 1): 1, (2, 1): 2, (5, 2): 1}
    assert [r["doc_id"] for r in contamination.decontaminated(docs, items).collect()] == [3, 4]
    assert contamination.decontaminated(odd_docs, items).count() == odd_docs.count()


def test_token_counts_match_scoring_every_split(spark, odd_docs):
    pieces = ["▁a", "a", "b", "ab", "▁", "aba", "ba"]
    scores = token_counts.piece_scores(pieces)

    def best(word: str) -> tuple[float, int]:
        options = [(scores[word[:i]] + s, n + 1) for i in range(1, len(word) + 1) if word[:i] in scores
                   for s, n in [best(word[i:])]]
        return max(options, default=(0.0, 0) if not word else (-math.inf, 0))

    words = ["▁" + "".join(random.Random(i).choices("ab", k=i % 9)) for i in range(60)]
    assert {w: n for w, n in token_counts.count_all(words, token_counts.endings(scores)).items()} == {w: best(w)[1] for w in words}
    odd = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(odd_docs, pieces).collect()}
    assert odd[4] == odd[5] == 0 and odd[2**60 + 1] > 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    measures = quality.measured(docs, "lang")
    for result in (simhash.one_of_each(docs), repeats.without_repeats(docs), packing.packed(docs, packing.vocabulary()),
                   language.predict(docs, language.fit(docs)), contamination.contaminated(docs, items),
                   licenses.license_labels(docs), toxicity.score(docs, toxicity.fit(docs, labels)),
                   token_counts.token_counts(docs, ["a"]), quality.judged(measures, quality.choose_cutoffs(measures, labels))):
        assert result.isEmpty()


def test_text_without_spaces_is_read_whole():
    text = "".join(chr(0x4E00 + i) for i in range(75))
    grams = {text[i:i + 3] for i in range(73)}
    words = language.words_of(f"½ ² {text}")
    assert {w[i:i + 3] for w in words for i in range(len(w) - 2)} == grams and max(map(len, words)) <= 20
    assert language.words_of("½ ① 12_") == language.words_of(None) == []


def test_names_of_page_parts():
    asides = """related-posts share-buttons ad-container ad-slot comment-list comments-area user-comments newsletter-signup
        site-footer main-menu widget-area social-links promo-box""".split()
    assert all(pages.is_aside(f'class="{n}"') for n in asides)
    assert not any(pages.is_aside(f'class="{n}"') for n in ["no-sidebar", "related-work", "share-of-votes", "main-content"])


def test_pipeline_over_whole_tables(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir).toPandas()
    assert len(packed) and packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert packed.groupby("doc_id")["length"].sum().eq(packed.groupby("doc_id")["doc_tokens"].first()).all()


def test_pipeline_stage_cuts_passages_of_fifty_words(spark):
    passage = prose(50, 50)
    texts = [prose(60 + i, 40) + " " + passage + " " + prose(70 + i, 40) for i in range(2)] + [prose(80, 90), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeated_text(spark, docs, "").collect()}
    assert passage not in kept[0] + kept[1] and len(kept[0]) < len(texts[0]) - 200
    assert [kept[i] for i in (2, 3, 4)] == texts[2:]

"""Corpus operators and pipeline stages on nulls, empty and long texts, repeats and clashing column names."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import fingerprints, html_text, language, licenses, line_dedup, mixing, near_dedup, nearest_vectors, packing, toxicity
from ledgerline.llm.frames import first_by_hash, shared_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, turn int, key string, place string, fingerprint int, component_id int"
LONG = " ".join(f"word{n % 977} and{n}" for n in range(30_000))
# Made-up rows: a repeated one, null and empty texts, a null id, null sources and a very long text.
ROWS = [
    (1, "One line of five words\nA line that repeats here\n\n!", "en", "a"),
    (1, "One line of five words\nA line that repeats here\n\n!", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "b"),
    (4, LONG, "en", "b"),
    (5, "A line that   repeats HERE\none line of six words", None, None),
    (None, "A line that repeats here", "en", "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, len(r[1] or ""), "r", 1, 2, "k", "p", 3, 4) for r in ROWS], COLUMNS)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages(spark, odd_dir, docs, name, stage):
    found = stage(spark, docs, odd_dir)
    if name != "packing":
        assert found.columns == docs.columns
        assert found.filter("doc_id = 4").count() >= 1 or name == "mixing"
    assert found.count() > 0
    assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_repeated_lines_go_once(docs):
    found = line_dedup.remove_repeated_lines(docs)
    texts = {(r.doc_id, r.text) for r in found.collect() if r.doc_id != 4}
    assert texts == {(1, "One line of five words\n\n!"), (2, None), (3, ""), (5, ""), (None, "A line that repeats here")}


def test_word_runs_that_occur_once_are_not_stored(spark):
    # Made-up lines of 100 numbers that have no run of words in common.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100)), lambda w: F.xxhash64("doc_id", w)), " ")
    docs = spark.range(3000).select(F.col("id").alias("doc_id")).withColumn("text", text)
    folder = Path(shared_folder(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    assert line_dedup.repeated_lines(docs).count() == 0
    assert sum(p.stat().st_size for p in set(folder.rglob("*.parquet")) - before) < 500_000


def test_long_lines_may_differ_in_a_tenth_of_their_words(spark):
    # Made-up lines of 40 words: 4 changed, 5 changed, 2 left out and 2 put in, and one close to the second only.
    first = [f"w{n}" for n in range(40)]
    four = [w + "x" * (n % 10 == 3) for n, w in enumerate(first)]
    five = [w + "x" * (n % 8 == 3) for n, w in enumerate(first)]
    moved = [*first[:7], "new", *first[8:20], *first[21:], "end"]
    chained = [w + "y" * (n in (0, 39)) for n, w in enumerate(four)]
    rows = [(n, " ".join(words)) for n, words in enumerate([first, four, five, moved, chained])]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.near_removed} == {1, 3, 4}


def test_near_duplicates(docs):
    groups = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert {(1, 1), (2, 2), (3, 2), (4, 4), (None, None)} <= groups


def test_one_row_is_left_of_each_group(spark, odd_dir):
    # Made-up rows: a row loaded twice, another text under its id, and texts without an id.
    first, second, third = (" ".join(f"{w}{n}" for n in range(50)) for w in "abc")
    rows = [(1, first), (1, first), (1, second), (2, first), (None, first), (None, third), (None, third)]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), odd_dir)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, first), (1, second), (None, third)], key=str)


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(n + 1, n) for n in range(40)] + [(90, 80)], "a long, b long")
    found = {r.id: r.component_id for r in near_dedup.connected(links).collect()}
    assert found == {**{n: 0 for n in range(1, 41)}, 90: 80}


def test_mix_and_pack_count_every_row(docs):
    assert mixing.mix(docs).docs.count() == len(ROWS)
    pieces = packing.pack(docs).collect()
    assert sum(p.length for p in pieces if p.start == 0) >= len(ROWS)
    assert [p.doc_tokens for p in pieces if p.doc_id in (2, 3)] == [1, 1]


def test_classifiers(spark, docs):
    profiles = language.learn_profiles(docs)
    found = {r.row.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, profiles).collect()}
    assert found[2] == found[3] == ("und", 0.0) and found[4][0] == "en"
    assert language.identify(docs, language.learn_profiles(docs.limit(0))).filter("lang_pred != 'und'").count() == 0
    model = toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert {r.predicted for r in toxicity.score(docs, model).collect()} == {0}
    assert toxicity.score(docs, toxicity.train(docs.limit(0), docs.select("doc_id", F.lit(0).alias("toxic")).limit(0))).count() == len(ROWS)


def test_fingerprints_and_licenses(docs):
    found = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    assert set(found) == {r[0] for r in ROWS} and found[2].fingerprint == "0" * 16
    assert fingerprints.compare_edited(docs.limit(0)).count() == 0
    assert licenses.scan_licenses(docs).count() == 0
    notice = docs.withColumn("text", F.lit("(c) All rights reserved!"))
    assert {r.license for r in licenses.scan_licenses(notice).collect()} == {"all-rights-reserved"}


def test_notices_of_one_family_are_told_apart(spark):
    # Made-up source files: the usual headers and conditions among other words.
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
        " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
        " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
    )
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    texts = {
        "GPL-2.0": gnu.format("", "2"), "GPL-3.0": gnu.format("", "3"), "LGPL-2.1": gnu.format("Lesser ", "2.1"), "LGPL-3.0": gnu.format("Lesser ", "3"),
        "AGPL-3.0": gnu.format("Affero ", "3"), "BSD-2-Clause": bsd + end, "BSD-3-Clause": bsd + third + end, "ISC": isc,
    }
    around = " ".join(f"word{n}" for n in range(90))
    docs = spark.createDataFrame([(name, f"{around} {text} {around}") for name, text in texts.items()], "doc_id string, text string")
    assert sorted((r.doc_id, r.license) for r in licenses.scan_licenses(docs).collect()) == sorted((name, name) for name in texts)


def test_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [-0.5, 0.1]), (None, [1.0, 1.0])]
    vectors = nearest_vectors.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest_vectors.nearest(vectors, vectors.filter("vec_id = 1"), k=3)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 2, 524288), (1, 2, 2, 524288), (1, 3, 6, -209920)]
    assert nearest_vectors.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_pages(spark):
    # Made-up pages: null, empty, cut inside a tag, and with references.
    pages = ["", None, "<p", "<article><p>Caf&eacute; &amp;\n tea &lt;b&gt;<p>ok</article><div class='comments'>no</div>"]
    found = html_text.extract_pages(spark.createDataFrame([(p,) for p in pages], "html string")).collect()
    assert [r.text for r in found] == ["", "", "", "Café & tea <b>\nok"]


@pytest.mark.parametrize("wrapper", ["form id='aspnetForm'", "div class='content with-sidebar'", "div class='elementor-widget-container'"])
@pytest.mark.parametrize("part", ["article", "div"])
def test_wrapped_pages_keep_their_article(wrapper, part):
    # Made-up page whose whole content stands in a part that looks like a form or a widget.
    text = [f"The {n} boats left the harbour before the storm came in, and all of them were back by the evening of the next day." for n in ("red", "blue", "old")]
    article = f"<{part}>" + "".join(f"<p>{t}</p>" for t in text) + f"</{part}>"
    page = f"<body><{wrapper}><nav><a>Home</a></nav>{article}<div class='comments'><p>{text[0]} Indeed.</p></div></{wrapper.split()[0]}><footer>Contact</footer></body>"
    assert html_text.main_text(page) == "\n".join(text)


def test_first_by_hash_keeps_whole_small_groups_and_cuts_large_ones(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 100 == 0).cast("int").alias("toxic"))
    found = {r["toxic"]: r["count"] for r in first_by_hash(rows, "toxic", 200).groupBy("toxic").count().collect()}
    assert found == {0: 200, 1: 30}
    order = [r["doc_id"] for r in rows.filter("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(200).collect()]
    assert {r["doc_id"] for r in first_by_hash(rows, "toxic", 200).filter("toxic = 0").collect()} == set(order)


def test_quotes_open_a_string_only_after_an_equals_sign():
    first, second = "It was nice that day, and it's good to remember how we all sat there.", "Nobody wanted to leave before the sun had gone down behind the hills."
    page = f"<html><body><article><p title=don't>{first}</p><p class=\"lead>{second}</p></article></body></html>"
    assert html_text.main_text(page.replace('class="lead', "class=lead")) == f"{first}\n{second}"
    assert "class=" not in html_text.main_text(page)

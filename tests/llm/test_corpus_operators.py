"""Operators of the corpus jobs on small made-up rows, odd ones included."""

from __future__ import annotations

import io
import textwrap
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimflow.llm import jobs
from dimflow.llm.boosting import fit_trees
from dimflow.llm.decontaminate import benchmark_leaks
from dimflow.llm.edit_probe import fingerprint_stability
from dimflow.llm.licenses import find_licenses
from dimflow.llm.line_templates import drop_recurring_lines
from dimflow.llm.mixture import fill_budget, mix_sources
from dimflow.llm.near_duplicates import near_duplicates
from dimflow.llm.packaged_archives import payload_digest, read_archives, write_archives, zip_members
from dimflow.llm.quality import learn_quality, quality_score
from dimflow.llm.repeated_passages import drop_repeated_passages
from dimflow.llm.url_filters import judge_urls
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, n long, size string, row string, id string"


def sentence(seed: int, words: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULL and empty texts, NULL ids, repeated rows, clashing column names."""
    long = sentence(1, 300)
    rows = [(1, long), (2, long), (3, long.replace("w", "W", 40) + " end"), (4, None), (5, ""), (6, " \n\t "),
            (7, "one two"), (7, "one two"), (None, sentence(2, 60)), (9, sentence(3, 20_000))]
    return spark.createDataFrame([(i, t, "s" if i != 7 else None, 0, "x", "x", "x") for i, t in rows], SCHEMA)


def test_near_duplicates_and_odd_rows(docs):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].component_id for i in (1, 2, 3, 4, 5, 6, 7, 9)] == [1, 1, 1, 4, 5, 6, 7, 9]
    assert got[4].n_shingles == 0 and got[7].n_shingles == 1 and got[None].kept and got[None].component_id is None
    assert near_duplicates(docs).count() == docs.count()
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_inside_a_group_of_different_copies(spark):
    base = sentence(5, 200).split()
    texts = {i: " ".join(base[:i * 4] + [f"x{i}"] + base[i * 4 + 1:]) for i in range(40)}
    texts |= {100 + i: " ".join(base[:100] + sentence(50 + i, 100).split()) for i in range(10)}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == root


def test_fingerprints_of_equal_texts_are_equal(docs):
    rows = fingerprint_stability(docs).collect()
    assert len(rows) == docs.count()
    got = {r.doc_id: r for r in rows}
    assert got[1].fingerprint == got[2].fingerprint and got[4].fingerprint == got[5].fingerprint
    assert got[2].near_next == 1 and 0 <= got[9].near_edited <= 1
    assert fingerprint_stability(docs.limit(0)).count() == 0


def test_trees_learn_and_odd_texts_get_scores(spark, docs):
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_trees(x[:1000], y[:1000])
    assert ((model.probability(x[1000:]) > 0.5) == y[1000:]).mean() > 0.95
    marks = spark.createDataFrame([(1, 1), (9, 0), (None, 1), (2, None)], "doc_id long, quality int")
    scores = docs.select(quality_score(learn_quality(docs, marks), F.col("text")).alias("s")).collect()
    assert len(scores) == docs.count() and all(0 <= r.s <= 1 for r in scores)
    assert fit_trees(np.zeros((0, 3)), np.zeros(0)).probability(x[:1])[0] == 0.5


def test_blocks_reach_aliases_unless_allowed(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.bad.com/x", None), (2, "http://alias.net/", '<link rel="canonical" href="http://a.bad.com/x">'),
         (3, "https://good.org/y", '<link href="http://a.bad.com/x" rel=canonical>'), (4, None, "x"), (5, "no url", None)],
        "page_id long, url string, html string")
    rules = [("bad.com", "/", "block"), ("good.org", "/y", "allow")]
    assert {r.page_id: r.verdict for r in judge_urls(pages.where("page_id <> 3"), rules).collect()} == {
        1: "block", 2: "block", 4: "allow", 5: "allow"}
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert got[2].verdict == got[3].verdict == "allow" and got[1].verdict == "block"
    assert (got[1].host, got[1].path, got[1].rule, got[5].host) == ("a.bad.com", "/x", "bad.com/", "")


def test_licenses_that_share_wordings_are_told_apart(spark):
    conditions = ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
                  "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution.",
                  "Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or promote products "
                  "derived from this software without specific prior written permission."]
    opening = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met:")
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
           "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    isc = ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.")
    texts = {
        "BSD": opening,
        "BSD-2-Clause": "\n".join([opening, *[f" {i}. {c}" for i, c in enumerate(conditions[:2], 1)]]),
        "BSD-3-Clause": "\n".join([opening, *[f" * {c}" for c in conditions]]),
        "GPL-2.0-or-later": textwrap.fill(gnu.format("program", "General Public License", 2), 60, initial_indent="# ", subsequent_indent="# "),
        "LGPL-2.1-or-later": gnu.format("library", "Lesser General Public License", 2.1),
        "AGPL-3.0-or-later": gnu.format("program", "Affero General Public License", 3), "ISC": isc}
    docs = spark.createDataFrame([(i, f"Some words before.\n\n{text}\n\nAnd after.") for i, text in enumerate(texts.values())],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.line, r.license) for r in find_licenses(docs).orderBy("doc_id").collect()] == [
        (i, 2, name) for i, name in enumerate(texts)]


def test_a_template_of_ones_own_is_found_in_spite_of_changed_words(spark):
    own = "Members of the reading circle may copy these pages for their friends but never sell them to anybody at fairs"
    words = own.split()
    # Every fifth word at most differs, wherever the changes lie.
    changed = [" ".join("other" if i % 6 == shift and i < 18 else w for i, w in enumerate(words)) for shift in range(6)]
    docs = spark.createDataFrame(list(enumerate([own, *changed, " ".join(reversed(words))])), "doc_id long, text string")
    rows = find_licenses(docs, templates={"circle": [own]}).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(i, "circle") for i in range(7)}


def test_license_versions_are_told_apart(spark):
    lines = ["intro\nThis work is licensed under the GNU General Public License, version 3.",
             "This work is licensed under the GNU General Public License, version 2.",
             "A license to fish is needed here.", None, ""]
    rows = find_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.line, r.start, r.license) for r in sorted(rows)] == [(0, 1, 6, "GPL-3.0"), (1, 0, 0, "GPL-2.0")]


def test_wrapped_embedded_and_full_length_notices_are_found(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
             "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
             "Software, and to permit persons to whom the Software is furnished to do so.")
    texts = ["# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in "
             "compliance\n# with the License.", grant, textwrap.fill(grant, 70),
             "Copyright 2020 Example Ltd. All rights reserved.", "It was released under the new license last year."]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in rows) == [
        (0, 0, "Apache-2.0"), (1, 0, "MIT"), (2, 0, "MIT"), (3, 0, "all-rights-reserved")]


def test_leaks_are_found_and_clean_texts_are_not(spark, docs):
    item, changed = sentence(8, 40), sentence(8, 40).split()
    changed[20] = "other"
    rows = [(20, f"{sentence(9, 50)} {item.upper()} {sentence(10, 50)}"), (21, " ".join(changed)), (22, sentence(11, 90))]
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, "one two")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(more, items, similarity=0.75).collect()}
    assert set(got) == {(20, 1), (21, 1), (7, 3)}
    assert (got[20, 1].similarity, got[20, 1].start, got[20, 1].words) == (1, 50, 40)
    assert benchmark_leaks(more, items.limit(0)).count() == 0


def test_changed_copies_of_items_that_repeat_or_share_a_passage_are_found(spark):
    item, passage = sentence(60, 60), sentence(61, 50)[:-1]
    twins = [f"{passage} {sentence(s, 10)}" for s in range(70, 75)]
    changed = []
    for text in (item, twins[0]):
        words = text.split()
        words[30] = "other"
        changed.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, item), *enumerate(twins, 10)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()} == {(0, 1), (0, 2), (1, 10)}


def test_recurring_lines_go_and_copies_of_a_text_keep_theirs(spark, docs):
    rows = [(i, f"{sentence(i, 9)}\nPage {i} of 90 was printed here\n{sentence(100 + i, 9)}") for i in range(100, 130)]
    rows += [(i, "first own line\nsecond own line") for i in range(200, 230)]
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in drop_recurring_lines(more).collect()}
    assert all(got[i].dropped_lines == [1] and got[i].text.count("\n") == 1 for i in range(100, 130))
    assert got[200].text == "first own line\nsecond own line" and got[4].text is None and got[6].text == " \n\t "


def test_fixed_footers_and_notices_between_blank_lines_go(spark):
    footer = "Home\nAbout us\nContact us\nTerms of use"
    rows = [(i, f"{sentence(i, 30)}\n\nAll prices include tax\n\n{sentence(100 + i, 30)}\n{footer}") for i in range(300, 320)]
    base = [sentence(s, 12) for s in range(400, 420)]
    rows += [(500 + i, "\n".join([*base[:i], sentence(500 + i, 12), *base[i + 1:]])) for i in range(20)]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].dropped_lines == [2, 5, 6, 7, 8] for i in range(300, 320))
    assert all(got[i].dropped_lines == [] for i in range(500, 520))


def test_repeated_passages_keep_the_first_and_their_offsets(spark, docs):
    passage = "\n".join(sentence(s, 20) for s in (30, 31, 32))
    texts = {40: f"{passage}\n{sentence(33, 20)}", 41: f"{sentence(34, 20)}\n{passage}\n{sentence(35, 20)}"}
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    got = {r.doc_id: r for r in drop_repeated_passages(more).collect()}
    (start, end), = got[41].removed
    assert texts[41][start:end] == passage and passage not in got[41].text and sentence(35, 20) in got[41].text
    assert got[40].text == texts[40] and got[1].removed == [] and got[2].text == "" and got[4].text is None


def test_budgets_are_met_exactly_when_they_can_be(docs):
    for sizes, counts, budget in (([3, 5, 7], [2, 2, 2], 11), ([4, 9], [5, 5], 30), ([10], [3], 14)):
        sums = {0}
        for s, c in zip(sizes, counts):
            sums = {t + k * s for t in sums for k in range(c + 1)}
        taken = fill_budget(sizes, counts, budget)
        assert all(t <= c for t, c in zip(taken, counts))
        assert abs(sum(s * t for s, t in zip(sizes, taken)) - budget) == min(abs(t - budget) for t in sums)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    assert {r.source: r.target for r in rows}[None] <= 8


def test_archives_come_back_exactly(spark, scratch):
    pages = [(1, "http://a/é", "<p>ü\r\n\r\n</p>"), (2, None, "<p>ü\r\n\r\n</p>"), (3, "x\ny", None), (4, "x", "z")]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    got = {r.record_id[9:]: r for r in read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("response", None), "2": ("revisit", "urn:page:1"), "3": ("response", None), "4": ("response", None)}
    assert bytes(got["1"].payload).decode() == pages[0][2] and bytes(got["3"].payload) == b""
    assert got["2"].payload_digest == payload_digest(pages[0][2].encode()) and got["2"].payload_bytes == 13


def test_pages_without_an_id_are_reported_without_one(spark, scratch):
    pages = [(1, "http://a/", "x"), (None, None, "x"), (None, "http://b/", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in jobs.page_archives(spark, scratch).collect()}
    assert got == {(1, "response", None, 1), (None, "revisit", 1, 1), (None, "response", None, 0)}


def test_quality_of_documents_held_out_from_learning(spark):
    folder = data_dir("sf0.01")
    marks = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = jobs.document_quality(spark, folder).where("held_out").join(marks, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_members_of_a_zip_archive_are_located():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as packed:
        packed.writestr("a", b"first")
        with packed.open("b", "w", force_zip64=True) as member:
            member.write(b"second")
        packed.comment = b"note"
    found = {name: raw.getvalue()[at:at + length] for name, (at, length) in zip_members(raw).items()}
    assert found == {"a": b"first", "b": b"second"}


def test_items_of_every_length_are_found_as_by_comparing_all_windows(spark):
    items = {n: sentence(600 + n, n)[:-1] for n in (3, 4, 5, 6, 9, 20, 60)}
    docs = {}
    for n, item in items.items():
        words = item.split()
        docs[n] = f"{sentence(700 + n, 30)} {item} {sentence(800 + n, 30)}"
        docs[100 + n] = " ".join([*sentence(900 + n, 20).split(), *words[:-1], "altered", *sentence(950 + n, 20).split()])
        docs[200 + n] = " ".join([*words[:n // 2], "altered", *words[n // 2 + 1:]])

    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    expected = set()
    for d, text in docs.items():
        words = text.replace(".", "").split()
        for n, item in items.items():
            own = shingles(item.split())
            windows = (shingles(words[i:i + n]) for i in range(max(1, len(words) - n + 1)))
            if any(len(own & w) >= 0.8 * len(own | w) for w in windows):
                expected.add((d, n))
    got = benchmark_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                          spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected and len(expected) >= len(items)


def test_columns_of_any_name_survive(spark):
    names = ["row", "cut", "blocked", "copy", "id", "word", "group", "n", "line", "code", "unit", "place", "draw", "html", "url"]
    base = spark.createDataFrame([(i, f"{sentence(i, 20)}\n{sentence(1, 60)}", "s") for i in range(12)],
                                 "doc_id long, text string, source string")
    docs = base.select("*", *[F.lit(f"my {n}").alias(n) for n in names])
    for result in (mix_sources(docs), drop_repeated_passages(docs), drop_recurring_lines(docs), judge_urls(docs, [])):
        rows = result.collect()
        assert len(rows) == 12 and all(r[n] == f"my {n}" for r in rows for n in names)


def test_sketches_group_near_copies_alone():
    from dimflow.llm.copy_groups import AGREE, sketch
    base = sentence(2, 400).split()
    values = [sketch(" ".join([*base[:i * 9], "x", *base[i * 9 + 1:]]))[1] for i in range(40)]
    others = [sketch(sentence(i, 400))[1] for i in range(100, 140)]
    assert min((a == values[0]).mean() for a in values) > AGREE > max((a == values[0]).mean() for a in others)
    assert len(sketch(" \n")[0]) == 0


def test_short_texts_are_hashed_together_with_the_sketches_they_have_alone(monkeypatch):
    from dimflow.llm import copy_groups, wordhash
    texts = ["", " \n", "one", "one two three four", *[sentence(i, 1 + i % 40) for i in range(500)], sentence(7, 20_000), "é\x00 Z"]
    alone = [copy_groups.sketch(text) for text in texts]
    passes, words = [], wordhash._words
    monkeypatch.setattr(wordhash, "_words", lambda raw: passes.append(len(raw)) or words(raw))
    together = list(copy_groups.sketches(texts))
    assert len(passes) < 5 and len(together) == len(texts)
    assert all(np.array_equal(a, b) for one, other in zip(alone, together) for a, b in zip(one, other))

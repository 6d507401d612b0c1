"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np

from dimflow.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_score(docs, items, top=50):
    """(item, rank, document, score) from all pairs."""
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    count, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    places = defaultdict(list)
    for i, c in held:
        for word, tf in c.items():
            places[word].append((i, sum(c.values()), tf))
    out = []
    for item, text in items:
        scores = Counter()
        for word in set(TERM.findall((text or "").translate(LOWER))):
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * len(places[word]) + 1)))
            for i, n, tf in places[word]:
                scores[i] += weight * (10 ** 9 * tf // (1000 * tf + 20 * (50 + 50 * n * count // length)))
        ranked = sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:top]
        out += [(item, r, *x) for r, x in enumerate(ranked, 1)]
    return sorted(out)


def test_ranks_equal_those_of_all_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "LEAF", 8)
    monkeypatch.setattr(search, "TREE_DOCUMENTS", 100)
    monkeypatch.setattr(search, "BLOCK_ITEMS", 4)
    rng = np.random.default_rng(3)
    words = [f"Wort{i}é" for i in range(300)] + ["the", "THE", "Ünï", "42"]
    def text(size):
        return " ".join(words[int(w)] for w in rng.zipf(1.3, size) % len(words)) + "."
    docs = [(i, text(rng.integers(1, 60))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "-- !"), (503, text(20_000)), *[(600 + i, docs[0][1]) for i in range(80)]]
    items = [(i, text(12)) for i in range(10)] + [(20, None), (21, "?!"), (22, "unheard"), (23, docs[0][1])]
    got = search.ranked_search(
        spark.createDataFrame([(i, t, 0, "x") for i, t in [*docs, (None, "the")]], "doc_id long, text string, n long, terms string"),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == every_score(docs, items)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0

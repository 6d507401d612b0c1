"""Main text of pages. All pages are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from dimflow.llm.block_labels import BlockLabeller, labelled_page, learn_labels
from dimflow.llm.page_blocks import page_blocks
from dimflow.llm.page_text import main_text
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model():
    return learn_labels()


def test_blocks_of_broken_markup():
    html = ("<title>No</title><div class='a-b' id=c>One &amp; <b>two<br>three\n <p>four<!-- no --> <p>five<script>'<p>no'</script>"
            "<ul><li>six<li><a href=x>seven</a></ul>&eacute;&#x41; < 8")
    blocks = page_blocks(html)
    assert [b.text for b in blocks] == ["One & two three", "four", "five", "six", "seven", "éA < 8"]
    assert blocks[0].path[:4] == ("div", ".a", ".b", ".c") and [b.linked for b in blocks] == [0, 0, 0, 0, 5, 0]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p>  </p>") == []


def test_gradients_equal_differences_of_the_loss():
    rng = random.Random(1)
    pages = [p for p in (labelled_page(rng) for _ in range(4)) if len(p[1])]
    vectors, labels = np.concatenate([v for v, _ in pages]), np.concatenate([y for _, y in pages])
    lengths, model = np.array([len(y) for _, y in pages]), BlockLabeller()

    def loss() -> float:
        score = model._forward(vectors, lengths)[1].astype(float)
        return float(np.mean(np.logaddexp(0, score) - labels * score))

    for name, gradient in model.gradients(vectors, lengths, labels).items():
        weights, at = model.weights[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old, step = weights[at], 0.01
        weights[at] = old + step
        above = loss()
        weights[at] = old - step
        below, weights[at] = loss(), old
        assert abs((above - below) / (2 * step) - gradient[at]) < 0.01 * abs(gradient[at])


def test_labels_of_pages_not_learned_from(model):
    rng = random.Random(123)
    pages = [p for p in (labelled_page(rng) for _ in range(300)) if len(p[1])]
    right = [model.main_text(v, np.array([len(y)])) == y for v, y in pages]
    assert np.concatenate(right).mean() > 0.99
    together = model.main_text(np.concatenate([v for v, _ in pages]), np.array([len(y) for _, y in pages]))
    assert (together == np.concatenate([model.main_text(v, np.array([len(y)])) for v, y in pages])).mean() > 0.9999


def test_articles_are_kept_whole_and_their_surroundings_dropped(spark, model):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    for row in main_text(pages, model=model).collect():
        article = re.search(r"<article>(.*)</article>", row.html, re.S).group(1)
        parts = [" ".join(" ".join(b.text for b in page_blocks(p)).split()) for p in re.split(r"</?(?:p|h1)>", article)]
        assert row.text == "\n".join(p for p in parts if p)


def test_odd_pages(spark, model):
    long = "<article>" + "<p>A line of the story goes on here.</p>" * 20_000 + "</article>"
    pages = [(1, None, "x"), (2, "", "x"), (3, "<nav><a href=x>home</a></nav>", "x"), (4, long, "x"), (4, long, "x")]
    table = spark.createDataFrame(pages, "page_id long, html string, text string")
    got = main_text(table, model=model).collect()
    assert [r.text for r in got[:3]] == ["", "", ""] and got[3].text.count("\n") == 19_999 and got[3] == got[4]
    assert main_text(table.limit(0), model=model).count() == 0

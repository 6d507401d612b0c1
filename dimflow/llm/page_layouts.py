"""Invented pages with known main text, from which a block labeller learns.

Each page draws a layout: how its article is wrapped, what surrounds it and in
what markup, whether classes are named, and which end tags are missing. Words
are random, apart from common ones of menus and notices, so a model learns
markup, wording of surroundings and order rather than a topic.
"""

from __future__ import annotations

import random
from functools import lru_cache

#: Opens every block of main text; a private character that pages don't hold.
MAIN = "\ue000"

ARTICLE_WRAPS = ["article", "main", "div.content", "div.post content", "div.entry content", "div#article body", "section.story",
                 "div.article", "td.text", "div"]
AROUND = {
    "menu": (["nav", "div.menu", "div.navbar", "ul.nav", "header", "div#navigation", "div"],
             "home about contact news products login register search archive help shop account".split()),
    "advert": (["div.ad", "div.ads", "aside.advert", "div.banner", "div.sponsored", "ins.promo"],
               "advertisement sponsored buy now save offer free shipping sale discount".split()),
    "notice": (["div.cookie notice", "div.notice", "div#consent", "div.alert", "div.newsletter", "section.popup"],
               "cookies accept privacy agree website uses experience subscribe newsletter continue consent".split()),
    "sidebar": (["aside", "div.sidebar", "div#related", "section.widget", "div.popular", "td.side"],
                "related popular recent posts tags categories more read also trending latest".split()),
    "form": (["form", "form.search", "div.login form", "form#signup"], "email password name submit search send your".split()),
    "comments": (["div.comments", "section#comments", "ol.comment list", "div.replies", "div#disqus thread"],
                 "reply comments says thanks great agree ago posted likes report".split()),
    "footer": (["footer", "div.footer", "div#footer", "div.copyright", "div"],
               "© 2024 all rights reserved terms privacy policy imprint contact sitemap ·".split()),
}
BEFORE = ["menu", "menu", "advert", "notice", "sidebar", "form"]
AFTER = ["comments", "sidebar", "advert", "form", "notice", "footer"]
_ALPHABETS = ["aeiounrstlmdhc", "aeiouéèçrstnlmpqu", "aeiouäöüßrstnhg", "aeiouñóárstlmnd", "аеионтсрвлкмдп", "的一是不了人我在有他这中大来上"]


@lru_cache
def _vocabulary(letters: str) -> list[str]:
    rng = random.Random(letters)
    return ["".join(rng.choices(letters, k=rng.choice((1, 2, 3, 4, 5, 6, 8, 11)))) + end
            for end in (*[""] * 9, ".", ",", "&amp;", "!") for _ in range(300)]


def _word(rng: random.Random, letters: str) -> str:
    return rng.choice(_vocabulary(letters))


def _prose(rng: random.Random, letters: str, least: int, most: int) -> str:
    words = rng.choices(_vocabulary(letters), k=rng.randint(least, most))
    return " ".join(words).capitalize() + rng.choice((".", ".", ".", ""))


def _wrap(rng: random.Random, kind: str, inner: str, named: bool) -> str:
    tag, mark, name = kind.partition("#") if "#" in kind else kind.partition(".")
    attribute = {"#": "id", ".": "class"}.get(mark)
    if attribute and named:
        return f'<{tag} {attribute}="{name}">{inner}</{tag}>'
    return f"<{tag}>{inner}</{tag}>"


def _article(rng: random.Random, letters: str) -> str:
    parts, paragraphs = [], rng.choice((1, 1, 2, 3, 4, 6, 9, 14, 25))
    if rng.random() < 0.8:
        parts.append(f"<h1>{MAIN}{_prose(rng, letters, 1, 10)}</h1>")
    unclosed = rng.random() < 0.3
    for _ in range(paragraphs):
        least, most = rng.choice(((1, 4), (5, 40), (20, 120)))
        text, kind = MAIN + _prose(rng, letters, least, most), rng.random()
        if kind < 0.7:
            parts.append(f"<p>{text}" + ("" if unclosed else "</p>"))
        elif kind < 0.8:
            parts.append(f"<p><b>{text}<br>")
        elif kind < 0.85:
            parts.append(f"<h2>{text}</h2>")
        elif kind < 0.9:
            parts.append("<ul>" + "".join(f"<li>{MAIN}{_prose(rng, letters, 1, 12)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>")
        elif kind < 0.95:
            parts.append(f"<blockquote>{text}</blockquote>")
        else:
            parts.append(f'<p>{text} <a href="/x">{_word(rng, letters)}</a> {_prose(rng, letters, 2, 20)}</p>')
    return "".join(parts)


def _surrounding(rng: random.Random, kind: str, letters: str, named: bool) -> str:
    wraps, words = AROUND[kind]
    wrap = rng.choice(wraps if named else [w for w in wraps if "." not in w and "#" not in w] or wraps)

    def text(least: int, most: int) -> str:
        own = _prose(rng, letters, least, most).split()
        return " ".join(rng.choice(words) if rng.random() < 0.3 else w for w in own)

    if kind in ("menu", "sidebar"):
        inner = "<ul>" + "".join(f'<li><a href="/{i}">{text(1, 3 if kind == "menu" else 9)}</a></li>'
                                 for i in range(rng.randint(2, 12))) + "</ul>"
        if kind == "sidebar" and rng.random() < 0.5:
            inner = f"<h3>{text(1, 3)}</h3>{inner}<p>{text(3, 30)}</p>"
    elif kind == "comments":
        inner = f"<h3>{text(1, 3)}</h3>" + "".join(f"<div><b>{text(1, 2)}</b><p>{text(3, 60)}</p></div>"
                                                   for _ in range(rng.randint(1, 6)))
    elif kind == "form":
        inner = f'<label>{text(1, 3)}</label><input name="q"><p>{text(1, 12)}</p><button>{text(1, 2)}</button>'
    else:
        inner = rng.choice((f"{text(1, 25)}", f"<p>{text(2, 30)}</p>", f'{text(1, 6)} <a href="/y">{text(1, 3)}</a>'))
    # Without a telling element or class, only the words and the place on the page can tell.
    return _wrap(rng, wrap, inner, named or kind in ("advert", "notice", "comments"))


def invented_page(rng: random.Random) -> str:
    """A page in which every block of main text begins with ``MAIN``."""
    letters, named = rng.choice(_ALPHABETS), rng.random() < 0.85
    before = rng.sample(BEFORE, rng.randint(0, 3)) if rng.random() < 0.95 else []
    after = sorted(set(rng.sample(AFTER, rng.randint(0, 4))), key=AFTER.index)
    wrap = rng.choice(ARTICLE_WRAPS) if named else rng.choice(ARTICLE_WRAPS[:2])
    body = _wrap(rng, wrap, _article(rng, letters), named) if rng.random() < 0.98 else ""
    page = "".join([*(_surrounding(rng, k, letters, named) for k in before), body,
                    *(_surrounding(rng, k, letters, named) for k in after)])
    if rng.random() < 0.3:
        page = f'<div class="{rng.choice(("page", "wrapper", "container"))}">{page}</div>'
    return f"<html><head><title>{_prose(rng, letters, 1, 8)}</title></head><body>{page}" + rng.choice(("</body></html>", ""))

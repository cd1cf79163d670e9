"""Labelled example pages for the page model, laid out in the usual ways.

Each page has a main part among menus, notices, adverts and other parts. The
attribute ``data-main`` marks what belongs to the main text (1) and what doesn't
(0), and holds for everything inside.
"""

from __future__ import annotations

import random

_WORDS = "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which".split()
#: Elements that hold the main part, with the class or id they carry.
_MAIN = [
    "article", "main", "article class=post", "div class=content", "div id=main-content", "div class=post-body", "div class=entry-content",
    "section class=story", "div class=article-text", "div id=article", "td class=content", "div",
]
#: Parts beside the main text: the element with its class or id, and what it holds.
_BESIDE = [
    ("nav", "links"), ("ul class=menu", "items"), ("div class=navbar", "links"), ("div id=breadcrumbs", "links"), ("header", "title"),
    ("div class=site-header", "title"), ("footer", "short"), ("div class=footer", "links"), ("div id=copyright", "short"), ("aside", "text"),
    ("div class=sidebar", "text"), ("div id=sidebar", "links"), ("div class=widget", "text"), ("div class=ad", "text"), ("div class=advert", "text"),
    ("div class=ads", "short"), ("section class=sponsored", "text"), ("div class=promo", "text"), ("div class=banner", "short"),
    ("div class=cookie-notice", "text"), ("div id=consent", "text"), ("div class=notice", "text"), ("div class=alert", "short"), ("div class=popup", "text"),
    ("form", "fields"), ("form class=newsletter", "fields"), ("div class=subscribe", "text"), ("div class=search", "short"), ("div class=share", "links"),
    ("div class=social", "links"), ("div class=related", "items"), ("div class=recommended", "items"), ("section class=comments", "remarks"),
    ("div id=comments", "remarks"), ("div class=comment", "text"), ("ol class=comment-list", "remarks"), ("div class=disqus", "text"), ("div class=tags", "links"),
]


def _element(start: str, inner: str, mark: str = "") -> str:
    return f"<{start}{mark}>{inner}</{start.split()[0]}>"


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    """``count`` pages, always the same for one ``seed``."""
    draw = random.Random(seed)

    def text(least: int, most: int) -> str:
        words = " ".join(draw.choices(_WORDS, k=draw.randint(least, most)))
        return words.capitalize() + draw.choice([".", ".", ".", "", "!"])

    def link(least: int = 1, most: int = 4) -> str:
        return f"<a href=/x>{text(least, most)}</a>"

    def beside(inside_main: bool = False) -> str:
        start, kind = draw.choice(_BESIDE)
        inner = {
            "links": lambda: " ".join(link() for _ in range(draw.randint(2, 8))),
            "items": lambda: "".join(f"<li>{link(1, 9)}</li>" for _ in range(draw.randint(2, 8))),
            "title": lambda: f"<h1>{text(1, 4)}</h1>" + draw.choice(["", link(), f"<p>{text(3, 12)}</p>"]),
            "short": lambda: text(2, 14) + draw.choice(["", " " + link()]),
            "text": lambda: draw.choice([text(4, 60), f"<p>{text(4, 60)}</p>", f"<h3>{text(1, 4)}</h3><p>{text(4, 40)}</p>"]),
            "fields": lambda: f"<label>{text(1, 4)}</label><input><p>{text(3, 20)}</p><button>{text(1, 2)}</button>",
            "remarks": lambda: "".join(f"<div class=comment><p>{text(3, 60)}</p></div>" for _ in range(draw.randint(1, 5))),
        }[kind]()
        return _element(start, inner, " data-main=0" if inside_main else "")

    def block() -> str:
        kind = draw.random()
        if kind < 0.72:
            return f"<p>{text(1, 120)}" + draw.choice(["", "", f" {link()} {text(5, 20)}"]) + draw.choice(["</p>", "</p>", "</p>", ""])
        if kind < 0.82:
            return _element(draw.choice(["h2", "h3", "h4"]), text(1, 9))
        if kind < 0.88:
            return _element(draw.choice(["ul", "ol"]), "".join(f"<li>{text(2, 30)}</li>" for _ in range(draw.randint(2, 6))))
        if kind < 0.92:
            return f"<blockquote>{draw.choice([text(4, 50), f'<p>{text(4, 50)}</p>'])}</blockquote>"
        if kind < 0.95:
            return f"<table><tr><td>{text(1, 6)}</td><td>{text(1, 6)}</td></tr></table>"
        if kind < 0.98:
            return f"<div><p>{text(5, 80)}</p></div>"
        return draw.choice([f"<pre>{text(4, 30)}</pre>", f"<figure><figcaption>{text(3, 12)}</figcaption></figure>", f"<div>{text(5, 80)}</div>"])

    pages = []
    for _ in range(count):
        parts = [draw.choice(["", f"<h1>{text(2, 10)}</h1>", f"<h1>{text(2, 10)}</h1>"])]
        for _ in range(draw.randint(1, 14)):
            parts.append(block())
            if draw.random() < 0.06:
                parts.append(beside(inside_main=True))
        main = _element(draw.choice(_MAIN), "".join(parts), " data-main=1")
        for _ in range(draw.choice([0, 0, 1, 2])):
            main = _element(draw.choice(["div", "div class=wrapper", "div id=page", "div class=container", "main"]), main + draw.choice(["", beside()]))
        before = "".join(beside() for _ in range(draw.randint(0, 4)))
        after = "".join(beside() for _ in range(draw.randint(0, 4)))
        pages.append(f"<html><head><title>{text(1, 5)}</title></head><body>{before}{main}{after}</body></html>")
    return pages

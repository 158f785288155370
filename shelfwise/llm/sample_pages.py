"""Generated pages with known main text, from which the page model learns layouts.

A page is put together from a site's parts in varying order and markup: a header, a
menu, an article, and around or after it a sidebar, adverts, notices, forms, reader
comments and a footer.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "al be cor da en fi go hu in ka lo mi no or pe ra se ti un va".split()
#: Names that sites give to the wrappers of each part.
NAMES = {
    "main": ["content", "article-body", "post-content", "entry-content", "story", "main", "text", "page", "", ""],
    "menu": ["menu", "nav", "navigation", "breadcrumbs", "toc", ""],
    "side": ["sidebar", "widget", "related-posts", "recommended", "popular", "right", ""],
    "advert": ["ad", "ads", "advert", "sponsored", "promo", "banner", "ad-slot"],
    "notice": ["cookie-notice", "consent", "newsletter", "alert", "popup", "subscribe", "notice"],
    "comments": ["comments", "comment-list", "responses", "discussion", "replies", "comment"],
    "foot": ["footer", "copyright", "site-footer", "legal", "bottom", ""],
    "head": ["header", "masthead", "site-header", "top", "logo", ""],
    "form": ["search", "login", "contact-form", "signup", ""],
}


def _words(draw: random.Random, least: int, most: int) -> str:
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(least, most))]
    return " ".join(words).capitalize() + draw.choice([".", ".", "", "!"])


def _part(draw: random.Random, kind: str, tags: list[str], inner: str) -> str:
    name = draw.choice(NAMES[kind])
    attribute = f' {draw.choice(["class", "id"])}="{name}"' if name else ""
    tag = draw.choice(tags)
    return f"<{tag}{attribute}>{inner}</{tag}>"


def _links(draw: random.Random) -> str:
    items = "".join(f'<li><a href="/">{_words(draw, 1, 4)}</a></li>' for _ in range(draw.randint(2, 12)))
    return f"<ul>{items}</ul>" if draw.random() < 0.8 else items.replace("li>", "span>")


def _paragraphs(draw: random.Random, blocks: int, main: set[str] | None, least: int = 3, most: int = 90) -> str:
    parts = []
    for _ in range(blocks):
        text, kind = _words(draw, least, most), draw.random()
        if main is not None:
            main.add(text)
        if kind < 0.75:
            parts.append(f"<p>{text}</p>" if draw.random() < 0.85 else f"<p><b>{text}<br>")
        elif kind < 0.83:
            parts.append(f"<h2>{text}</h2>")
        elif kind < 0.9:
            parts.append(f"<blockquote>{text}</blockquote>")
        else:
            parts.append(f"<ul><li>{text}</li></ul>" if draw.random() < 0.6 else f"<div>{text}</div>")
    return "".join(parts)


def labelled_pages(pages: int = 400, seed: int = 11) -> Iterator[tuple[str, set[str]]]:
    """Page sources, each with the texts of its main blocks."""
    draw = random.Random(seed)
    for _ in range(pages):
        main: set[str] = set()
        title = _words(draw, 1, 12)
        main.add(title)
        article = f"<h1>{title}</h1>" + _paragraphs(draw, draw.choice([0, 1, 1, 2, 3, 5, 8, 14]), main, 1, draw.choice([8, 90, 250]))
        comments = "".join(_part(draw, "comments", ["div", "li", "article"], _paragraphs(draw, draw.randint(1, 2), None, 3, 60)) for _ in range(draw.randint(1, 8)))
        extras = [
            _part(draw, "advert", ["div", "aside", "section"], _words(draw, 2, 30)),
            _part(draw, "advert", ["div", "p"], f"<p>{_words(draw, 2, 30)}</p>"),
            _part(draw, "side", ["aside", "div"] if draw.random() < 0.5 else ["aside"], f"<h3>{_words(draw, 1, 4)}</h3>" + draw.choice([_links(draw), _paragraphs(draw, 2, None, 3, 30)])),
            _part(draw, "notice", ["div", "section", "aside"], f"<p>{_words(draw, 4, 40)}</p>"),
            _part(draw, "form", ["form"], f'<label>{_words(draw, 1, 4)}</label><input name="q"><p>{_words(draw, 2, 12)}</p>'),
        ]
        draw.shuffle(extras)
        extras = extras[: draw.randint(0, 5)]
        inside = [x for x in extras if draw.random() < 0.25]
        blocks = article.split("</p>")
        for x in inside:  # some parts stand in the middle of the article
            place = draw.randrange(len(blocks))
            blocks[place] = blocks[place] + ("</p>" if place < len(blocks) - 1 else "") + x if place == len(blocks) - 1 else blocks[place] + "</p>" + x + "<p hidden>"
        article = "</p>".join(blocks)
        around = [x for x in extras if x not in inside]
        middle = _part(draw, "main", ["article", "main", "div", "section", "article"], article)
        if draw.random() < 0.45:
            wrapped = _part(draw, "comments", ["section", "div"], f"<h3>{_words(draw, 1, 3)}</h3>{comments}")
            middle = middle + wrapped if draw.random() < 0.7 else middle[: middle.rindex("</")] + wrapped + middle[middle.rindex("</") :]
        if draw.random() < 0.4:
            middle = f'<div class="{draw.choice(["wrapper", "container", "page", "layout"])}">{middle}</div>'
        cut = draw.randint(0, len(around))
        head = _part(draw, "head", ["header", "header", "div"], f"<a href='/'>{_words(draw, 1, 3)}</a>") if draw.random() < 0.5 else ""
        menu = _part(draw, "menu", ["nav", "nav", "div"], _links(draw)) if draw.random() < 0.85 else ""
        foot = _part(draw, "foot", ["footer", "footer", "div"], f"&copy; {_words(draw, 2, 20)}" if draw.random() < 0.7 else f"<p>{_words(draw, 2, 20)}</p>")
        yield "".join(["<html><body>", head, menu, *around[:cut], middle, *around[cut:], foot, "</body></html>"]), main

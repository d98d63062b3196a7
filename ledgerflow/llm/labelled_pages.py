"""Labelled web pages to train main-text extraction on.

Pages are put together from the layouts in common use: an article in one of several wrappers,
and around or inside it menus, headers, notices, adverts, forms, comments and footers. Each
comes with its main text. The words mean nothing; the extractor looks at structure only.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

WRAPPERS = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<section class="post">',
            '<div class="entry-content">', '<div class="story-body">', "<div>", '<div class="row"><div class="col">',
            "<main><article>", '<article class="post">', "<table><tr><td>", "<div>", '<div class="left">', '<div class="inner">',
            '<div class="wrap"><div class="col">']
# Opening tags of what isn't the article, by kind of content.
MENUS = ["<nav>", '<div class="menu">', '<div id="nav">', '<ul class="breadcrumbs">', '<div class="pagination">', "<div>",
         '<div class="share">', '<header role="banner">', "<header>", '<div class="tags">']
NOTES = ['<div class="ad">', '<div class="advert">', '<div id="cookie-notice">', '<div class="promo">', "<aside>",
         '<div class="sidebar">', '<div class="sponsored">', '<div class="newsletter">', '<div class="popup">',
         '<div class="banner">', '<section class="related">', '<div role="complementary">', '<div class="notice">']
COMMENTS = ['<section class="comments">', '<div id="comments">', '<div class="comment-list">', '<ol class="commentlist">']
FORMS = ["<form>", '<form class="search">', '<div class="login"><form>', '<form id="subscribe">']
FOOTERS = ["<footer>", '<div class="footer">', '<div id="footer">', '<footer class="site">']


def closing(opening: str) -> str:
    return "".join(f"</{part.split()[0].strip('>')}>" for part in reversed(opening.split("<")[1:]))


class Page:
    def __init__(self, rng: random.Random):
        self.rng, self.html, self.text = rng, [], []

    def sentences(self, least: int, most: int) -> str:
        words = ["".join(self.rng.choice("aeioubdnrst") for _ in range(self.rng.randint(2, 9)))
                 for _ in range(self.rng.randint(least, most))]
        return " ".join(words).capitalize() + self.rng.choice([".", ".", ".", "", "!"])

    def side(self, kinds: list[str]) -> None:
        opening, rng = self.rng.choice(kinds), self.rng
        if kinds is MENUS:
            inner = "<ul>" * rng.randint(0, 1) + "".join(
                f'<li><a href="/">{self.sentences(1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))
        elif kinds is COMMENTS:
            inner = "".join(f'{rng.choice(["<div class=comment>", "<article class=comment>"])}'
                            f"<p>{self.sentences(4, 60)}</p>" for _ in range(rng.randint(1, 6)))
        elif kinds is FORMS:
            inner = f"<label>{self.sentences(1, 4)}</label><input><p>{self.sentences(2, 12)}</p>"
        else:
            text = self.sentences(2, 30)
            inner = rng.choice([text, f"<p>{text}</p>", f"<h3>{self.sentences(1, 4)}</h3><p>{text}</p>",
                                f'<p>{text} <a href="/">{self.sentences(1, 4)}</a></p>'])
        self.html.append(opening + inner + closing(opening))

    def content(self, tag: str, least: int, most: int) -> None:
        text = self.sentences(least, most)
        self.text.append(text)
        link = f' <a href="/">{text.split()[-1]}</a>' if self.rng.random() < 0.15 and " " in text else None
        self.html.append(f"<{tag}>{text.rsplit(' ', 1)[0] + link if link else text}</{tag}>")

    def article(self) -> None:
        opening, rng = self.rng.choice(WRAPPERS), self.rng
        self.html.append(opening)
        in_header = rng.random() < 0.15
        self.html.append("<header>" * in_header)
        if rng.random() < 0.9:
            self.content("h1", 1, 14)
        self.html.append("</header>" * in_header)
        for _ in range(rng.choice([1, 1, 2, 4, 8, 16])):
            tag = rng.choices(["p", "h2", "blockquote", "li", "div", "pre"], [70, 6, 3, 16, 3, 2])[0]
            if tag == "li":
                kind, items = rng.choice([("ul", ["li"]), ("ul", ["li"]), ("ol", ["li"]), ("dl", ["dt", "dd"])])
                self.html.append(f"<{kind}>")
                for _ in range(rng.randint(1, 5)):
                    for item in items:
                        self.content(item, 1, 25)
                self.html.append(f"</{kind}>")
            else:
                self.content(tag, *((1, 8) if tag == "h2" else (1, 120)))
            if rng.random() < 0.05:
                self.side(rng.choice([NOTES, MENUS, FORMS]))
        if rng.random() < 0.25:
            self.side(rng.choice([COMMENTS, COMMENTS, NOTES, MENUS]))
        self.html.append(closing(opening))


def labelled_pages(count: int = 1000, seed: int = 5) -> Iterator[tuple[str, str]]:
    """``(html, main text)`` of ``count`` pages."""
    for number in range(count):
        page = Page(random.Random(seed * 1_000_003 + number))
        rng = page.rng
        wrapped = rng.random() < 0.3
        page.html.append("<html><head><title>x</title></head><body>" + '<div class="page">' * wrapped)
        for kinds in rng.sample([MENUS, MENUS, NOTES, NOTES, FORMS], rng.randint(1, 4)):
            page.side(kinds)
        page.article()
        for kinds in rng.sample([COMMENTS, NOTES, MENUS, FORMS], rng.randint(0, 3)):
            page.side(kinds)
        if rng.random() < 0.9:
            page.side(FOOTERS)
        page.html.append("</div>" * wrapped + "</body></html>")
        yield "".join(page.html), "\n\n".join(page.text)

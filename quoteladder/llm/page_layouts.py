"""Generate the default training data for main-text extraction.

Labelled blocks come from synthetic pages in common markup styles: semantic elements, descriptive
class names, or neither. Only word counts matter, so the main text repeats the word ``main`` and
boilerplate repeats the word ``other``. These placeholders also determine each block's label.
"""

from random import Random

import numpy as np

from quoteladder.llm.html_blocks import Page

PAGES = 400

# Maps each page section to its semantic element (if any) and a descriptive CSS class.
_PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "advert"),
    "column": ("main", "content"),
    "article": ("article", "post"),
    "heading": ("header", "entry-header"),
    "related": ("aside", "related"),
    "comments": (None, "comments"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
}


def generate_example_blocks(
    pages: int = PAGES, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate synthetic pages and return their block features and labels (1 for main text)."""
    rng = Random(seed)
    parsed = [Page(ExamplePage(rng).markup()) for _ in range(pages)]
    labels = [block.text.startswith("main") for page in parsed for block in page.blocks]
    return np.concatenate([page.features() for page in parsed]), np.array(
        labels, dtype=float
    )


class ExamplePage:
    """A synthetic page with random sections, text lengths and markup styles."""

    def __init__(self, rng: Random):
        self._random = rng
        self._styles = rng.choice(
            (
                ["semantic"],
                ["named"],
                ["bare"],
                ["semantic", "bare"],
                ["semantic", "named", "bare"],
            )
        )

    def markup(self) -> str:
        """Generate the page's HTML."""
        top = [
            self._maybe(
                self._part("header", self._masthead() + self._maybe(self._menu()))
            ),
            self._menu(),
            self._maybe(
                self._part("notice", self._line(8, 40) + self._maybe(self._link()))
            ),
            self._maybe(self._advert()),
        ]
        column = (
            self._article()
            + self._maybe(self._related())
            + self._maybe(self._comments())
        )
        middle = [
            self._random.choice((column, self._part("column", column))),
            self._maybe(self._sidebar()),
        ]
        self._random.shuffle(middle)
        form = f"<form>{self._line(3, 30)}<input></form>"
        footer = self._part("footer", self._line(3, 60) + self._maybe(self._links()))
        if self._random.random() < 0.15:
            middle = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in middle),
                "</tr></table>",
            ]
        return "".join(
            [*top, *middle, self._maybe(self._advert()), self._maybe(form), footer]
        )

    def _article(self) -> str:
        if self._random.random() < 0.04:
            return "<article></article>"
        paragraphs = [self._paragraph()]
        for _ in range(self._random.choice((0, 1, 3, 6, 12))):
            paragraphs.append(
                (self._interlude() if self._random.random() < 0.3 else "")
                + self._paragraph()
            )
        title = self._heading("h1", 14)
        body = "".join(paragraphs)
        layouts = (
            body,
            title + body,
            f"{title}<div>{body}</div>",
            f"{self._part('heading', title)}<div>{body}</div>",
            title + "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
            title + body.replace("<p>", "<div>").replace("</p>", "</div>"),
        )
        return self._part("article", self._random.choice(layouts))

    def _heading(self, tag: str, max_words: int) -> str:
        words = self._words("main", 1, max_words)
        text = f"<a href=#>{words}</a>" if self._random.random() < 0.3 else words
        return f"<{tag}>{text}</{tag}>"

    def _paragraph(self) -> str:
        if self._random.random() < 0.1:
            return f"<p>{self._words('main', 1, 4)} <a href=/>{self._words('main', 2, 12)}</a></p>"
        text = self._words("main", *self._random.choice(((1, 12), (10, 60), (40, 250))))
        if self._random.random() < 0.25:
            text += f" <a href=/>{self._words('main', 1, 4)}</a> {self._words('main', 4, 20)}"
        if self._random.random() < 0.9:
            return f"<p>{text}</p>"
        return f"{text} {self._words('main', 30, 90)}<hr>"

    def _interlude(self) -> str:
        items = "".join(f"<li>{self._words('main', 1, 20)}" for _ in range(3))
        cells = "".join(f"<td>{self._words('main', 1, 8)}</td>" for _ in range(4))
        return self._random.choice(
            (
                self._heading("h2", 8),
                f"<ul>{items}</ul>",
                f"<table><tr>{cells}</tr></table>",
                f"<blockquote>{self._words('main', 5, 60)}</blockquote>",
                f"<div class=advert>{self._line(3, 60)}</div>",
                self._related(),
            )
        )

    def _comments(self) -> str:
        template = self._random.choice(
            ("<div><div>{} other</div><p>{}</p></div>", "<p>{} {}</p>")
        )
        posts = (
            template.format(self._maybe(self._link()), self._words("other", 3, 70))
            for _ in range(self._random.randint(1, 5))
        )
        return self._part("comments", "<h3>other</h3>" + "".join(posts))

    def _sidebar(self) -> str:
        return self._part(
            "sidebar",
            "<h3>other other</h3>" + self._maybe(self._line(8, 70)) + self._links(),
        )

    def _masthead(self) -> str:
        name = self._random.choice(
            (f"<h1>{self._link()}</h1>", "<h1>other</h1>", self._line(1, 4))
        )
        return name + self._maybe(self._line(3, 30))

    def _advert(self) -> str:
        return self._part(
            "advert", self._random.choice((self._line(2, 30), self._link()))
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _related(self) -> str:
        return self._part("related", self._links(12))

    def _links(self, max_words: int = 3) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 6))]
        return self._random.choice(
            (f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>")
        )

    def _link(self, max_words: int = 3) -> str:
        return f"<a href=/>{self._words('other', 1, max_words)}</a>"

    def _line(self, min_words: int, max_words: int) -> str:
        tag = self._random.choice(("p", "div"))
        return f"<{tag}>{self._words('other', min_words, max_words)}</{tag}>"

    def _part(self, section: str, inner: str) -> str:
        (tag, css_class), style = _PAGE_SECTIONS[section], self._random.choice(
            self._styles
        )
        if style == "semantic" and tag:
            return f"<{tag}>{inner}</{tag}>"
        return (
            f"<div>{inner}</div>"
            if style == "bare"
            else f"<div class={css_class}>{inner}</div>"
        )

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * self._random.randint(min_words, max_words))

    def _maybe(self, markup: str) -> str:
        return self._random.choice((markup, ""))

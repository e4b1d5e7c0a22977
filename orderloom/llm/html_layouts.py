"""Synthetic training pages that expose the block classifier to layouts missing from its sample of pages."""

import random
from collections.abc import Sequence

from orderloom.llm.html_blocks import ROLE_WORDS

# The semantic HTML element for each role.
_ELEMENTS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_EXTRAS = ("advert", "notice", "form", "sidebar")


class SyntheticPageGenerator:
    """Generates random pages from a vocabulary. Sections are marked up by semantic tags, class names, or neither."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self._marking, self._article = "none", set()

    def compose(self) -> tuple[str, set[str]]:
        """Generate a page and return its HTML and the texts of its article blocks."""
        rng = self._random
        self._marking, self._article = rng.choice(["elements", "names", "none"]), set()
        content = self._marked("content", self._content())
        # Some pages mark up their article but not the surrounding boilerplate, or vice versa.
        self._marking = rng.choice([self._marking, self._marking, "names", "none"])
        top = (
            self._parts(["notice"], 0.3)
            + self._parts(["header", "menu"], 0.8)
            + self._parts(_EXTRAS, 0.15)
        )
        bottom = self._parts(rng.sample([*_EXTRAS, "comments"], 5), 0.45) + self._parts(
            ["footer"], 0.85
        )
        wrapper = rng.choice(
            ["{}", "<div>{}</div>", "<section>{}</section>", "<table><tr><td>{}"]
        )
        return wrapper.format(top + content + bottom), self._article

    def _content(self) -> str:
        rng = self._random
        has_markup = self._marking != "none"
        paragraph_tag = rng.choice(["p", "p", "p", "div"])
        builders = (
            lambda: self._block(paragraph_tag, 15, 90),
            lambda: self._block(paragraph_tag, 2, 12),
            lambda: self._block(rng.choice(["h2", "h3", "h4", "figcaption"]), 2, 8),
            lambda: self._block(
                rng.choice(["blockquote", "pre", "div", "section"]), 8, 50
            ),
            lambda: self._several(
                *rng.choice(
                    [("ul", "li"), ("ol", "li"), ("dl", "dd"), ("blockquote", "p")]
                )
            ),
            lambda: f"<table>{self._several('tr', 'td')}</table>",
            lambda: self._parts(
                [
                    (
                        rng.choice([*_EXTRAS, "comments", "footer"])
                        if has_markup
                        else "menu"
                    )
                ],
                1,
            ),
            lambda: f"<div hidden>{self._text(3, 30, '.')}</div>",
        )
        chosen = rng.choices(builders, (24, 6, 4, 3, 2, 1, 3, 1), k=rng.randint(0, 14))
        headline = self._block("h1", 3, 10)
        body = self._block(paragraph_tag, 5, 80) + "".join(fn() for fn in chosen)
        if self._marking == "elements" and rng.random() < 0.3:
            headline = f"<header>{headline}</header>"
        return rng.choices(["{}{}", "{}<div>{}</div>", "{1}"], (6, 2, 1))[0].format(
            headline, body
        )

    def _block(self, tag: str, min_len: int, max_len: int) -> str:
        """Generate an article block and record its text. The first word is occasionally a link."""
        text = self._text(
            min_len,
            max_len,
            (
                "."
                if self._random.random() < (0.9 if tag in ("p", "div") else 0.2)
                else ""
            ),
        )
        self._article.add(text)
        first, space, rest = text.partition(" ")
        inner = (
            f"<a href=x>{first}</a> {rest}"
            if space and self._random.random() < 0.1
            else text
        )
        return f"<{tag}>{inner}</{tag}>"

    def _several(self, outer: str, inner: str) -> str:
        return f"<{outer}>{''.join(self._block(inner, 2, 12) for _ in range(self._random.randint(2, 4)))}</{outer}>"

    def _text(self, min_len: int, max_len: int, suffix: str = "") -> str:
        return (
            " ".join(
                self._random.choices(
                    self._words, k=self._random.randint(min_len, max_len)
                )
            )
            + suffix
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=x>{self._text(1, max_words)}</a> "
            for _ in range(self._random.randint(2, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._random.random() < 0.7
            else f"<div>{''.join(links)}</div>"
        )

    def _parts(self, roles: Sequence[str], prob: float) -> str:
        return "".join(
            self._marked(role, self._boilerplate(role))
            for role in roles
            if self._random.random() < prob
        )

    def _boilerplate(self, role: str) -> str:
        rng = self._random
        if role == "menu":
            return self._links(2)
        title = rng.choice(
            [
                "{}",
                "<p>{}</p>",
                "<h3>{}</h3>",
                "<h1>{}</h1>" if role == "header" else "<h2>{}</h2>",
            ]
        )
        inner = (
            title.format(self._text(1, 9, rng.choice(["", "."])))
            if rng.random() < 0.8
            else ""
        )
        if role == "sidebar" or rng.random() < 0.3:
            inner += self._links(8)
        if role == "comments":
            tag = rng.choice(["article", "div", "div", "li"])
            author = rng.choice(["", "<div>{}</div>", "<b>{}</b>"])
            for _ in range(rng.randint(1, 5)):
                inner += f"<{tag}>{author.format(self._text(1, 3))}<p>{self._text(5, 80, '.')}</p></{tag}>"
        elif not inner or rng.random() < 0.3:
            inner += (
                f"<p>{self._text(5, 40 if self._marking == 'none' else 120, '.')}</p>"
            )
        if role == "form":
            inner += (
                f"<label>{self._text(1, 3)}</label><button>{self._text(1, 2)}</button>"
            )
        return inner

    def _marked(self, role: str, inner: str) -> str:
        element = (
            self._random.choice(["article", "article", "main"])
            if role == "content"
            else _ELEMENTS.get(role)
        )
        if self._marking == "elements" and element:
            return f"<{element}>{inner}</{element}>"
        class_name = (
            "box" if self._marking == "none" else self._random.choice(ROLE_WORDS[role])
        )
        return f'<div class="{class_name}">{inner}</div>'

"""Segment HTML into leaf text blocks, each annotated with the traits of its DOM path."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that start a new block. All others, such as links and emphasis, are treated as inline.
BLOCK_TAGS = (
    "address",
    "article",
    "aside",
    "blockquote",
    "body",
    "button",
    "caption",
    "center",
    "dd",
    "details",
    "dialog",
    "div",
    "dl",
    "dt",
    "fieldset",
    "figcaption",
    "figure",
    "footer",
    "form",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "header",
    "hr",
    "label",
    "li",
    "main",
    "menu",
    "nav",
    "ol",
    "p",
    "pre",
    "section",
    "select",
    "summary",
    "table",
    "td",
    "th",
    "tr",
    "ul",
)
# Elements whose content is never rendered as text.
NON_RENDERED_TAGS = (
    "iframe",
    "noscript",
    "script",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
)

# Keywords in an element's class, id or role attribute that indicate its role on the page.
ROLE_WORDS = {
    "menu": (
        "breadcrumb",
        "breadcrumbs",
        "menu",
        "nav",
        "navbar",
        "navigation",
        "pager",
        "pagination",
        "toolbar",
    ),
    "header": ("banner", "header", "masthead", "topbar"),
    "footer": ("colophon", "contentinfo", "copyright", "foot", "footer", "legal"),
    "sidebar": (
        "aside",
        "complementary",
        "popular",
        "recommended",
        "related",
        "side",
        "sidebar",
        "widget",
    ),
    "notice": (
        "alert",
        "consent",
        "cookie",
        "cookies",
        "gdpr",
        "modal",
        "notice",
        "overlay",
        "popup",
    ),
    "advert": ("ad", "ads", "advert", "advertisement", "promo", "sponsor", "sponsored"),
    "form": (
        "login",
        "newsletter",
        "search",
        "share",
        "sharing",
        "signup",
        "social",
        "subscribe",
    ),
    "comments": ("comment", "comments", "discussion", "replies", "reply", "respond"),
    "content": ("article", "content", "entry", "main", "post", "story"),
}

# A path is a bitmask of the traits of a block's ancestors, one bit per trait. Roles are prefixed with a dot.
TRAITS = (*BLOCK_TAGS, *(f".{role}" for role in ROLE_WORDS), ".hidden", ".headline")


def trait_mask(*names: str) -> int:
    return sum(1 << TRAITS.index(name) for name in names)


_TAG_TRAITS = {tag: trait_mask(tag) for tag in BLOCK_TAGS}
_WORD_TRAITS = {
    word: trait_mask(f".{role}") for role, words in ROLE_WORDS.items() for word in words
}
_HEADER, _FORM, _CONTENT = (
    trait_mask("header", ".header"),
    trait_mask("form"),
    trait_mask("article", "main", ".content"),
)
_HEADLINE, _HIDDEN = trait_mask(".headline"), trait_mask(".hidden")

# Elements that a start tag implicitly closes when they are innermost, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Unclosed constructs match to the end of the page, so even malformed HTML is parsed in a single pass.
_NON_RENDERED = "|".join(
    rf"{tag}(?=[\s>])[^>]*+(?<!/).*?(?:</{tag}\s*>|\Z)" for tag in NON_RENDERED_TAGS
)
_TAG = r"""(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|{_NON_RENDERED}|{_TAG})",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?:\s*=|\s*/?$|\s+[\w-]+\s*=)|display\s*:\s*none""", re.IGNORECASE
)


class Block(NamedTuple):
    """A text block with its path's `TRAITS` bitmask and its link density (the fraction of characters inside links).

    The path has `depth` elements, of which the first `shared` are also ancestors of the previous block.
    """

    text: str
    path: int
    link_share: float
    depth: int
    shared: int


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return a page's non-empty text blocks, with HTML entities decoded and whitespace collapsed."""
    blocks, stack, open_tags, in_link, link_chars = [], [("", 0)], Counter(), False, 0
    leading_text, *tokens = _MARKUP.split(page)
    text_parts, shared_depth = [leading_text], 0

    def flush_block() -> None:
        nonlocal link_chars, shared_depth
        if text := " ".join(html.unescape("".join(text_parts)).split()):
            blocks.append(
                Block(
                    text,
                    stack[-1][1],
                    min(link_chars / len(text), 1.0),
                    len(stack),
                    shared_depth,
                )
            )
            shared_depth = len(stack)
        text_parts.clear()
        link_chars = 0

    def pop_element() -> str:
        nonlocal shared_depth
        tag, _ = stack.pop()
        open_tags[tag] -= 1
        shared_depth = min(shared_depth, len(stack))
        return tag

    for closing, tag, attributes, text in zip(*[iter(tokens)] * 4):
        tag = tag and tag.lower()
        if tag in _TAG_TRAITS:
            if text_parts:
                flush_block()
            if closing:
                in_link = False
                while open_tags[tag] and pop_element() != tag:
                    pass
            elif tag not in ("body", "hr"):
                while stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    pop_element()
                stack.append((tag, _compute_path_traits(stack[-1][1], tag, attributes)))
                open_tags[tag] += 1
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            text_parts.append(" ")
        if text:
            text_parts.append(text)
            link_chars += len(text.strip()) if in_link else 0
    flush_block()
    return blocks


def _compute_path_traits(parent_traits: int, tag: str, attributes: str) -> int:
    traits = _TAG_TRAITS[tag]
    if attributes:
        for word in _WORD.findall(
            _MODIFIER.sub("", " ".join(_NAME_ATTRIBUTES.findall(attributes)))
        ):
            traits |= _WORD_TRAITS.get(word.lower(), 0)
        if _HIDDEN_ATTRIBUTE.search(attributes):
            traits |= _HIDDEN
    # A header within the content is treated as its headline. A form around the content, or any ancestor of <main>, is
    # a page-level wrapper, so it is ignored when inheriting traits.
    if tag == "main":
        return traits
    if traits & _HEADER and (parent_traits | traits) & _CONTENT:
        traits = traits & ~_HEADER | _HEADLINE
    return traits | (parent_traits & ~_FORM if traits & _CONTENT else parent_traits)

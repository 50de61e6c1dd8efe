"""Parse HTML into a tree of block elements with visible text blocks as leaves.

Accepts any string: unmatched end tags are ignored, and unclosed elements end with the page.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

ROOT, TEXT = "#root", "#text"

# Block-level elements, split into those that contain prose and all others.
PROSE_TAGS = (
    """p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre hr figure figcaption table
    caption thead tbody tfoot tr th td""".split()
)
LAYOUT_TAGS = """div section center details summary hgroup article main nav menu header footer aside
    address dialog form fieldset legend label button select""".split()

_BLOCKS = frozenset(PROSE_TAGS + LAYOUT_TAGS)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_NON_RENDERED_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|svg|object|canvas"
)
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
        | ({_NON_RENDERED_TAGS})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class DomForest:
    """DOM trees of several pages, stored as parallel per-node sequences, parents before children.

    `data` holds the raw attribute string for an element and the text for a text block.
    """

    def __init__(self, pages: list[str]) -> None:
        self._nodes: list[tuple[int, int, str, str, int]] = []
        for html in pages:
            self._add_page(html.removeprefix("\ufeff"))
        self.parents, self.depths, self.tags, self.data, self.link_chars = zip(
            *self._nodes
        )

    def _add_page(self, html: str) -> None:
        nodes = self._nodes
        stack, open_counts = [(len(nodes), ROOT)], Counter()
        nodes.append((-1, 0, ROOT, "", 0))
        parts = _MARKUP.split(html)
        text_buffer, link_chars, in_link = [parts[0]], 0, False

        def flush_text_block() -> None:
            nonlocal link_chars
            if text := " ".join("".join(map(_decode_entities, text_buffer)).split()):
                nodes.append(
                    (stack[-1][0], len(stack), TEXT, text, min(link_chars, len(text)))
                )
            text_buffer.clear()
            link_chars = 0

        def pop_element() -> str:
            open_counts[stack[-1][1]] -= 1
            return stack.pop()[1]

        for is_end_tag, tag, attributes, text in zip(
            *(parts[group::5] for group in (2, 3, 4, 5))
        ):
            tag = (tag or "").lower()
            if tag in _BLOCKS or "-" in tag:
                if text_buffer:
                    flush_text_block()
                if is_end_tag:
                    in_link = False
                    while open_counts[tag] and pop_element() != tag:
                        pass
                else:
                    while stack[-1][1] == "p" or stack[-1][1] in _IMPLIED_END_TAGS.get(
                        tag, ()
                    ):
                        pop_element()
                    if tag != "hr":
                        nodes.append((stack[-1][0], len(stack), tag, attributes, 0))
                        stack.append((len(nodes) - 1, tag))
                        open_counts[tag] += 1
            elif tag == "a":
                in_link = not is_end_tag
            elif tag == "br":
                text_buffer.append(" ")
            if text:
                text_buffer.append(text)
                link_chars += len(text) * in_link
        flush_text_block()


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except (
        ValueError
    ):  # A numeric character reference exceeds Python's digit limit for int().
        return unescape(re.sub(r"&#\d{20,};?", "\ufffd", text))

"""Synthetic labelled pages in common layouts, used to bootstrap the content extraction model.

The text is placeholder text, since the model uses layout features rather than meaning. Page
sections are marked with semantic tags, marked with class or id names, or left unmarked.
"""

from __future__ import annotations

from random import Random

from pressgauge.llm.dom_features import BOILERPLATE_NAMES, CONTENT_NAMES

_RARE_BLOCK_TAGS = "h2 h3 pre blockquote ul ol table figure section".split()
_TAGS_BY_PART = {
    "menu": ["nav", "nav", "menu"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "notice": ["dialog", "aside"],
    "advert": ["aside"],
    "form": ["form"],
}


def generate_layout_examples(count: int = 1000, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` (html, main_text) pairs, with one text block per line in `main_text`."""
    rng = Random(seed)
    return [_SyntheticPage(rng).write() for _ in range(count)]


class _SyntheticPage:
    def __init__(self, rng: Random) -> None:
        self._random, self._pick = rng, rng.choice
        self._marked = self._pick([0.0, 0.5, 0.9, 1.0, 1.0])
        self._in_table = self._sometimes(0.15)
        self._main_text: list[str] = []

    def write(self) -> tuple[str, str]:
        content = self._article()
        if not self._in_table or self._sometimes(0.5):
            trailing_parts = self._parts(0.4, "advert", "comments", "form")
            content = self._wrapped(self._as_article(content) + trailing_parts)
        columns = self._random.sample([content, self._parts(0.6, "sidebar")], 2)
        top = self._parts(0.7, "notice", "header", "menu", "advert")
        bottom = self._parts(0.7, "footer", "notice")
        body = top + self._wrapped("".join(columns)) + bottom
        if self._in_table:
            top = self._pick([top, self._links(2), self._words(1, 9)])
            bottom = self._pick([bottom, self._links(2), self._words(1, 9)])
            cells = self._pick(["<td>", "<tr><td>"]).join(
                [top, "<td>".join(columns), bottom]
            )
            body = f"<table><tr><td>{cells}</table>"
        return f"<html><body>{self._wrapped(body)}</body></html>", "\n".join(
            self._main_text
        )

    def _sometimes(self, probability: float) -> bool:
        return self._random.random() < probability

    def _word(self) -> str:
        return "".join(
            self._random.choices("aeioulnrstkz", k=self._random.randint(4, 8))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return self._word() + " lorem" * (
            self._random.randint(min_words, max_words) - 1
        )

    def _plain(self, inner: str, tag: str = "div") -> str:
        class_attr = self._pick(["", f' class="{self._word()}"'])
        return f"<{tag}{class_attr}>{inner}</{tag}>"

    def _wrapped(self, inner: str) -> str:
        if self._sometimes(0.5):
            return inner
        if self._sometimes(0.06):
            return self._pick(
                [f'<div class="has-sidebar">{inner}</div>', f"<form>{inner}</form>"]
            )
        if self._sometimes(self._marked / 2):
            return self._pick(
                [f"<main>{inner}</main>", f'<div id="content">{inner}</div>']
            )
        return self._plain(inner)

    def _kept(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(1, 4) if self._sometimes(0.15) else ""
        self._main_text.append(f"{text} {link_text}".strip())
        return f'{text} <a href="/">{link_text}</a>'

    def _article(self) -> str:
        inner = f"<h1>{self._kept(1, 12)}</h1>" if self._sometimes(0.75) else ""
        inner += self._paragraphs(
            self._pick([1, 1, 2, 3, 5, 8, 12]), self._pick([8, 40, 120])
        )
        if self._sometimes(0.2 * self._marked):
            inner += self._part("comments", is_marked=True)
        return inner

    def _as_article(self, inner: str) -> str:
        if not self._sometimes(self._marked):
            return self._plain(inner, self._pick(["div", "div", "section"]))
        named_div = f'<div class="{self._pick(CONTENT_NAMES)}">{inner}</div>'
        return self._pick(
            [
                f"<article>{inner}</article>",
                f"<main>{inner}</main>",
                named_div,
                named_div,
            ]
        )

    def _paragraphs(self, count: int, max_words: int) -> str:
        default_tag = self._pick(["p", "p", "p", "div"])
        html = ""
        for _ in range(count):
            tag = self._pick([default_tag] * 14 + _RARE_BLOCK_TAGS)
            if tag == "section":
                html += self._plain(
                    self._paragraphs(3, max_words), self._pick([tag, "div"])
                )
            elif tag in ("ul", "ol", "table", "figure"):
                item_tag = {"table": "<tr><td>", "figure": "<figcaption>"}.get(
                    tag, "<li>"
                )
                items = range(1 if tag == "figure" else 3)
                html += f"<{tag}>{''.join(item_tag + self._kept(1, 15) for _ in items)}</{tag}>"
            else:
                html += f"<{tag}>{self._kept(1, self._pick([4, max_words, max_words]))}</{tag}>"
            if self._sometimes(0.04):
                html += self._kept(1, max_words) + "<hr>"
            if self._sometimes(0.15 * self._marked):
                html += self._part(self._pick(list(BOILERPLATE_NAMES)), is_marked=True)
            if self._sometimes(0.03):
                html += self._plain(self._links(6))
        return html

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self._pick([2, 3, 5]))
        ]
        return self._pick(
            [" | ".join(links), "<ul><li>" + "<li>".join(links) + "</ul>"]
        )

    def _parts(self, probability: float, *parts: str) -> str:
        selected = [part for part in parts if self._sometimes(probability)]
        return "".join(
            self._part(part, self._sometimes(self._marked)) for part in selected
        )

    def _part(self, part: str, is_marked: bool) -> str:
        """Generate a boilerplate element. Only marked ones may have more text than an article."""
        text = self._words(1, self._pick([12, 40, 200]) if is_marked else 20)
        text_html = self._pick([text, f"<p>{text}</p>"])
        if part == "comments":
            tag = self._pick(["div", "li", "article"] if is_marked else ["div", "li"])
            author = self._pick(
                ["", '<a href="/">name</a>', "<b>name</b>", "<div>name</div>"]
            )
            comment = self._plain(
                author + self._pick([text_html, f"<p>{text}</p>"]), tag
            )
            inner = f"<h3>{self._words(1, 2)}</h3>" + comment * self._pick([1, 2, 5])
        elif part in ("notice", "form"):
            inner = text_html + self._pick(
                ["", "<button>ok</button>", "<label>name</label><input>"]
            )
        elif part == "advert":
            inner = self._pick([text_html, text_html, f'<a href="/">{text}</a>'])
        else:
            title = (
                f"<h1>{self._words(1, 3)}</h1>" if part == "header" else "<h3>more</h3>"
            )
            inner = self._pick(["", title]) + self._links(2 if part == "menu" else 8)
            inner = self._pick([inner, inner + text_html, text_html])
        if not is_marked:
            return self._plain(inner)
        if part in _TAGS_BY_PART and self._sometimes(0.5):
            return self._plain(inner, self._pick(_TAGS_BY_PART[part]))
        class_name = self._pick(BOILERPLATE_NAMES[part].split())
        class_name = self._pick(
            [
                class_name,
                f"{self._word()}-{class_name}",
                f"{self._pick(CONTENT_NAMES)}-{class_name}",
            ]
        )
        attribute = "hidden" if self._sometimes(0.08) else f'class="{class_name}"'
        tag = self._pick(["div", "div", "div", "section", "ul", "p"])
        return f"<{tag} {attribute}>{text if tag == 'p' else inner}</{tag}>"

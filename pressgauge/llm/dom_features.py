"""Per-node features for the content model: tag, class/id/role names and subtree text statistics."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

from pressgauge.llm.dom import LAYOUT_TAGS, PROSE_TAGS, ROOT, TEXT, DomForest
from pressgauge.llm.tree_model import Trees, group_by_depth

VALUES_PER_FEATURE = 4096
N_FEATURES = 11
N_EDGE_KINDS = 3

# Keywords in class, id and role attributes, grouped by the page section they usually indicate.
CONTENT_NAMES = "article content post entry story main body text prose".split()
BOILERPLATE_NAMES = {
    "menu": "nav navbar navigation menu menubar topnav breadcrumb breadcrumbs pagination toolbar",
    "header": "header masthead banner topbar logo hdr head",
    "footer": "footer contentinfo colophon copyright legal foot ftr",
    "sidebar": "sidebar side aside complementary widget related recommended popular rail share "
    "social",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments reply replies responses respond discussion thread feedback",
}
BOILERPLATE_TAGS = (
    "nav menu header footer aside dialog form fieldset label button select".split()
)

_TAG_IDS = {
    tag: tag_id
    for tag_id, tag in enumerate([ROOT, TEXT, *PROSE_TAGS, *LAYOUT_TAGS], start=1)
}
_BOILERPLATE_WORDS = frozenset(" ".join(BOILERPLATE_NAMES.values()).split())
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_HIDDEN = re.compile(r"""[\s"']hidden(?![\w-])|display\s*:\s*none""", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_RATIO_BIN_EDGES = [1e-9, 0.05, 0.15, 0.3, 0.5, 0.7, 0.9, 1 - 1e-9]


class LayoutFeatures:
    """Per-node feature arrays for a `DomForest`."""

    def __init__(self, forest: DomForest) -> None:
        self.forest = forest
        self.parents = np.array(forest.parents)
        self.levels = group_by_depth(np.array(forest.depths))
        self.roots = self.levels[0]
        self.pages = np.cumsum(self.parents < 0) - 1
        self.tags = np.array(
            [_TAG_IDS.get(tag, _TAG_IDS["div"]) for tag in forest.tags]
        )
        self.is_text = self.has_tag(TEXT)
        self.chars = np.array([len(data) for data in forest.data]) * self.is_text

        start_tags = [
            (tag, "" if tag == TEXT else data)
            for tag, data in zip(forest.tags, forest.data)
        ]
        hints = {
            start_tag: _extract_tag_hints(*start_tag) for start_tag in set(start_tags)
        }
        self.named_content, self.suspicion, self.names = np.array(
            [hints[start_tag] for start_tag in start_tags]
        ).T

    def has_tag(self, *tags: str) -> np.ndarray:
        """Return a boolean mask of the nodes that have one of the given tags."""
        return np.isin(self.tags, [_TAG_IDS[tag] for tag in tags])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        sums = values.astype(np.float64)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        sums = values.astype(np.int64)
        for level in self.levels[1:]:
            sums[level] += sums[self.parents[level]]
        return sums

    def blocks(self, mask: np.ndarray) -> list[list[str]]:
        """Return the text blocks selected by `mask` for each page, in document order."""
        page_blocks: list[list[str]] = [[] for _ in self.roots]
        for node in np.flatnonzero(mask & self.is_text).tolist():
            page_blocks[self.pages[node]].append(self.forest.data[node])
        return page_blocks

    def declared_content(self) -> np.ndarray:
        """Return a mask of the nodes in a page's only `article`, excluding nested boilerplate."""
        is_clean = self.above(self.suspicion) == 0
        articles = self.has_tag("article") & is_clean
        return (
            (self.above(articles) > 0)
            & is_clean
            & (self._of_page(self.below(articles)) == 1)
        )

    def trees(self) -> Trees:
        """Encode the nodes and their features as model input."""
        non_link_chars = self.chars - np.array(self.forest.link_chars)
        # Text is clean if its boilerplate score, summed over its ancestors, is the lowest on its page.
        path_scores = np.where(
            non_link_chars > 0, self.above(self.suspicion), len(non_link_chars) * 4
        )
        clean_chars = non_link_chars * (
            path_scores == np.minimum.reduceat(path_scores, self.roots)[self.pages]
        )
        subtree_chars, subtree_non_link, subtree_clean = map(
            self.below, (self.chars, non_link_chars, clean_chars)
        )
        kinds = np.select([self.is_text, self.has_tag(*PROSE_TAGS)], [0, 1], 2)

        # Clean text length in each element's own paragraphs, relative to the page maximum.
        paragraph_chars = clean_chars.astype(np.float64)
        for level in self.levels[:0:-1]:
            prose_nodes = level[
                (kinds[level] < 2) & (self.tags[level] != _TAG_IDS["td"])
            ]
            np.add.at(
                paragraph_chars, self.parents[prose_nodes], paragraph_chars[prose_nodes]
            )
        paragraph_ratio_bin = _bin_ratio(
            paragraph_chars,
            np.maximum.reduceat(paragraph_chars, self.roots)[self.pages],
        )

        has_content_hint = (
            self.has_tag("article", "main") | (self.named_content > 0)
        ) & (subtree_clean > 0)
        subtree_hints = self.below(has_content_hint)
        hint_relation = np.select(
            [
                has_content_hint,
                subtree_hints > 0,
                self.above(has_content_hint) > 0,
                self._of_page(subtree_hints) > 0,
            ],
            [1, 2, 3, 4],
        )
        subtree_titles = self.below(self.has_tag("h1") & (subtree_clean > 0))
        title_relation = np.select(
            [subtree_titles > 0, self._of_page(subtree_titles) > 0], [1, 2]
        )
        has_boilerplate_hint = self.suspicion > 0

        features = [
            self.tags,
            self.names,
            16 * self.suspicion + self.named_content,
            16 * kinds + hint_relation,
            16 * kinds + title_relation,
            16 * kinds + paragraph_ratio_bin,
            16 * kinds + _bin_ratio(subtree_chars - subtree_non_link, subtree_chars),
            16 * kinds + _bin_ratio(subtree_clean, self._of_page(subtree_clean)),
            16 * kinds + np.digitize(subtree_chars, [1, 12, 30, 80, 200, 600]),
            16 * kinds + np.digitize(self.below(self.is_text), [1, 2, 3, 5, 9]),
            16 * has_boilerplate_hint
            + has_boilerplate_hint
            * _bin_ratio(subtree_non_link, self._of_page(subtree_non_link)),
        ]
        feature_ids = np.column_stack(features) + VALUES_PER_FEATURE * np.arange(
            N_FEATURES
        )
        return Trees(self.parents, self.levels, feature_ids, kinds)

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self.roots][self.pages]


def _bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.digitize(numerator / np.maximum(denominator, 1), _RATIO_BIN_EDGES)


def _extract_tag_hints(tag: str, attributes: str) -> tuple[int, int, int]:
    """Return (has a content keyword, boilerplate score, hash of names) for a start tag."""
    names = " ".join(_NAME_ATTRIBUTES.findall(attributes) + [tag] * ("-" in tag))
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    has_boilerplate_name = not _BOILERPLATE_WORDS.isdisjoint(words)
    is_hidden = _HIDDEN.search(attributes)
    conditions = [True, has_boilerplate_name, tag in BOILERPLATE_TAGS, is_hidden]
    boilerplate_score = max(
        score for score, applies in enumerate(conditions) if applies
    )
    has_content_name = any(word in CONTENT_NAMES for word in words)
    return (
        has_content_name,
        boilerplate_score,
        crc32(" ".join(words).encode()) % VALUES_PER_FEATURE,
    )

"""Main text extraction from web pages, using a graphical model over each page's DOM tree.

Each node is content, boilerplate, or a wrapper around the element that contains all the content.
Parent-child potentials let the model keep a one-word paragraph inside the article and drop a long
comment next to it. A text block is kept if its marginal probability of being content exceeds 0.5.
Training reads a bounded sample of pages; extraction is a scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.llm.dom import DomForest
from pressgauge.llm.dom_features import (
    N_EDGE_KINDS,
    N_FEATURES,
    VALUES_PER_FEATURE,
    LayoutFeatures,
)
from pressgauge.llm.frames import sample_distinct, to_valid_utf8
from pressgauge.llm.page_layouts import generate_layout_examples
from pressgauge.llm.texts import iter_slices
from pressgauge.llm.tree_model import TreeModel

BOILERPLATE, CONTENT, WRAPPER = STATES = range(3)
MAX_TRAINING_PAGE_BYTES = 200_000
PAGES_PER_BATCH = 100


def auto_label_pages(pages: DataFrame, max_pages: int = 300) -> DataFrame:
    """Sample up to `max_pages` pages and return (html, main_text) for those with a single `article`.

    These examples let the model learn the class, id and role names used by sites in the corpus.
    """

    @F.arrow_udf("string")
    def extract_article_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for layout in _iter_layouts(batches):
            yield pa.array(
                [
                    "\n".join(blocks)
                    for blocks in layout.blocks(layout.declared_content())
                ]
            )

    sample = _sample_training_pages(pages.select("html"), max_pages)
    return sample.withColumn("main_text", extract_article_text("html")).filter(
        "main_text != ''"
    )


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 1000,
    layouts: int = 1000,
    steps: int = 200,
) -> TreeModel:
    """Train a model on (html, main_text) rows, where `main_text` has one content block per line.

    Uses at most `max_pages` rows, skipping those with nulls or over `MAX_TRAINING_PAGE_BYTES`.
    `layouts` synthetic pages are added, so an empty table still gives a usable model.
    """
    sample = _sample_training_pages(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    examples = sorted(map(tuple, sample.collect())) + generate_layout_examples(layouts)
    n_batches = -(-len(examples) // PAGES_PER_BATCH)
    batches = []
    for batch_index in range(n_batches):
        pages, main_texts = zip(*examples[batch_index::n_batches])
        layout = LayoutFeatures(DomForest(pages))
        batches.append((layout.trees(), _derive_target_states(layout, main_texts)))
    initial_model = TreeModel(
        np.zeros((N_FEATURES * VALUES_PER_FEATURE, len(STATES))),
        np.zeros((N_EDGE_KINDS, len(STATES), len(STATES))),
    )
    return initial_model.fitted(batches, steps, shrinkage=0.05)


def with_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add `text`: the content blocks of the full `html`, space-separated in document order.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    A page that is null, empty or has no content gives an empty string. Blocks with a probability of
    exactly 0.5 are excluded. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output. Other columns pass through; an existing `text` column is replaced.
    """

    @F.arrow_udf("string")
    def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for layout in _iter_layouts(batches):
            state_probs, _ = model.marginals(layout.trees())
            yield pa.array(
                [
                    " ".join(blocks)
                    for blocks in layout.blocks(state_probs[:, CONTENT] > 0.5)
                ]
            )

    return pages.withColumn("text", extract_main_text(to_valid_utf8("html")))


def _iter_layouts(batches: Iterator[pa.Array]) -> Iterator[LayoutFeatures]:
    return (
        LayoutFeatures(DomForest(html[row_slice].to_pylist()))
        for html in batches
        for row_slice in iter_slices(html)
    )


def _sample_training_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    small_pages = pages.filter(F.octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
    return sample_distinct(small_pages, "html", max_pages).withColumn(
        "html", to_valid_utf8("html")
    )


def _derive_target_states(
    layout: LayoutFeatures, main_texts: tuple[str, ...]
) -> np.ndarray:
    """Derive each node's target state from the labelled content blocks of its page."""
    content_lines = [
        {" ".join(line.split()) for line in text.split("\n")} for text in main_texts
    ]
    nodes = zip(layout.forest.data, layout.pages)
    in_main_text = np.array([data in content_lines[page] for data, page in nodes])
    content_counts = layout.below(in_main_text & layout.is_text)
    has_all_content = (content_counts > 0) & (
        content_counts == content_counts[layout.roots][layout.pages]
    )
    is_container = has_all_content & layout.has_tag(
        "div", "section", "article", "main", "td", "form"
    )
    is_wrapper = layout.below(is_container) > is_container
    return np.select([is_wrapper, content_counts > 0], [WRAPPER, CONTENT], BOILERPLATE)

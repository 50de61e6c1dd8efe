"""Tests for tree model marginals and text extraction from synthetic and malformed HTML."""

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressgauge.llm import queries
from pressgauge.llm.dom import TEXT, DomForest
from pressgauge.llm.html_extraction import (
    auto_label_pages,
    train_extractor,
    with_main_text,
)
from pressgauge.llm.page_layouts import generate_layout_examples
from pressgauge.llm.tree_model import TreeModel, Trees, group_by_depth
from tests.compare import assert_same_rows, rows, read_table_records
from tests.llm.corpus import generate_text

LABELLED_SCHEMA = "html string, main_text string"
MENU_HTML = (
    '<a href="/">Home</a> | <a href="/a">About us</a> | <a href="/c">Contact</a>'
)


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(auto_label_pages(spark.createDataFrame([], "html string")))


def extract_main_texts(spark, model, pages):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    )
    return [
        row[-1]
        for row in rows(with_main_text(pages_df.withColumn("text", F.lit(0)), model))
    ]


def test_message_passing_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(3)
    parents = np.array([-1, 0, 0, 2, 2, -1, 5])
    features = rng.integers(0, 9, (7, 2))
    edge_types = rng.integers(0, 2, 7)
    model = TreeModel(rng.normal(size=(9, 3)), rng.normal(size=(2, 3, 3)))
    nodes = np.arange(7)
    children = np.flatnonzero(parents >= 0)
    node_totals = np.zeros((7, 3))
    edge_totals = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[children]], states[children]
        log_weight = model.node_weights[features, states[:, None]].sum()
        weight = np.exp(
            log_weight + model.edge_weights[edge_types[children], *edge_states].sum()
        )
        node_totals[nodes, states] += weight
        edge_totals[children, *edge_states] += weight

    levels = group_by_depth(np.array([0, 1, 1, 2, 2, 0, 1]))
    marginals = model.marginals(Trees(parents, levels, features, edge_types))
    assert marginals[0] == pytest.approx(node_totals / node_totals[0].sum())
    assert marginals[1] == pytest.approx(edge_totals / node_totals[0].sum())


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<P>a<b>b</b><br>d<p>e&nbsp;\n f &lt;p&gt; &amp;lt; &#233;",
            ["ab d", "e f <p> &lt; é"],
        ),
        (
            '<script>a = "</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "1 < 2 <3 </div></p>x<iframe src='a'/>y<p>cut <a href=",
            ["1 < 2 <3", "xy", "cut"],
        ),
        ("﻿<title>no</title>a<script>never closed<p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=["references", "unseen", "broken", "unclosed", "huge reference"],
)
def test_parses_text_blocks(page, blocks):
    forest = DomForest([page])
    assert [
        data for tag, data in zip(forest.tags, forest.data) if tag == TEXT
    ] == blocks


def test_extracts_article_across_markup_styles(spark, model):
    first = generate_text(60, 1)
    second = generate_text(45, 2)
    noise = generate_text(150, 3)
    body = f"<h1>A title</h1><p>{first}</p><p>Yes.</p>{{}}<p>{second} <a href='/'>a link</a></p>"
    comment = f"<article><p>{noise}</p></article>"
    comments = f'<section id="comments"><h3>Replies</h3>{comment * 3}</section>'
    pages = [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{body.format('')}{comments}"
        f"</article></main><aside><p>{noise}</p></aside><footer>&copy; Site</footer>",
        '<div class="cookieBanner">We use cookies.</div>'
        '<div class="page has-sidebar"><div id="post">'
        + body.format(
            '<div class="ad-slot">Buy it now.</div><form><label>Mail</label></form>'
        )
        + f'</div><div class="user-comments"><p>{noise}</p></div></div>',
        f"<div>{MENU_HTML}</div><div>{body.format('')}</div><div>Made by somebody. {MENU_HTML}</div>",
        f"<table><tr><td>{MENU_HTML}<td>{body.format('')}<tr><td>Made by somebody.</table>",
    ]
    assert (
        extract_main_texts(spark, model, pages)
        == [f"A title {first} Yes. {second} a link"] * 4
    )


def test_exact_match_rate_on_held_out_layouts(spark, model):
    pages, main_texts = zip(*generate_layout_examples(200, seed=99))
    actual = extract_main_texts(spark, model, pages)
    assert (
        np.mean([a == b.replace("\n", " ") for a, b in zip(actual, main_texts)]) > 0.9
    )


def test_learns_site_specific_class_names_from_labelled_pages(spark):
    def make_example(seed):
        text = generate_text(50, seed)
        ad_text = generate_text(50, seed + 500)
        return f'<article><p>{text}</p><p class="werbung">{ad_text}</p></article>', text

    labelled_df = spark.createDataFrame(
        [make_example(n) for n in range(1, 40)], LABELLED_SCHEMA
    )
    model = train_extractor(labelled_df, layouts=60)
    assert extract_main_texts(spark, model, [make_example(77)[0]]) == [
        make_example(77)[1]
    ]


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(spark, model):
    paragraphs = [generate_text(12, n) for n in range(20_000)]
    long_page = f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    deep_page = "<div>" * 3000 + f"<article><p>{generate_text(50, 1)}"
    actual = extract_main_texts(
        spark, model, [None, "", "<html></html>", long_page, long_page, deep_page]
    )
    assert actual == [
        "",
        "",
        "",
        " ".join(paragraphs),
        " ".join(paragraphs),
        generate_text(50, 1),
    ]
    assert extract_main_texts(spark, model, []) == []


def test_query_returns_article_text_for_each_page(spark, sample_dir):
    expected = []
    for page in read_table_records(sample_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(rows(queries.main_texts(spark, sample_dir)), expected)

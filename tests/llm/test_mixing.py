"""Tests for source mixing: plans match hand-computed targets and samples approximate them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pressgauge.llm import mixing, queries
from tests.compare import to_records, rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents


def test_doc_size_counts_words_split_on_ascii_whitespace(spark):
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a\xa0b c\x1cd",
        " a\nb\r\nc ",
        "w " * 100_000,
    ]
    sizes = rows(mixing.compute_doc_sizes(make_documents(spark, texts)))
    assert [size for *_, size in sizes] == [0, 0, 0, 2, 3, 100_000]


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    # In code point order the sources have weights 3, 1, 2, 3, 1 and a budget of 1500 words.
    # "B" and the empty "é" hit their caps first, and "b" does once their excess is
    # redistributed. That leaves 980 for "a" and null.
    sizes = {"B": 10, "a": 400, "b": 250, "é": 0, None: 340}
    data = [(n, source, size) for n, (source, size) in enumerate(sizes.items())]
    plan_df = queries.build_mix_plan(
        spark.createDataFrame(data, "doc_id long, source string, size long")
    )
    actual = {
        row["source"]: (row["weight"], row["target"]) for row in to_records(plan_df)
    }
    assert actual == {
        "B": (3, 20),
        "a": (1, 490),
        "b": (2, 500),
        "é": (3, 0),
        None: (1, 490),
    }


def test_copy_count_is_floor_or_ceil_of_rate_and_columns_are_preserved(spark):
    sources = ["thin"] * 600 + [None] * 200 + ["out"] * 200
    data = [(n, "one two", source) for n, source in enumerate(sources)]
    data += [(None, None, None), (2000, "", None), (2000, "", None)]
    conflicting_cols = {"plan": F.lit(1), "copies": F.lit(9)}
    docs_df = spark.createDataFrame(data, DOCUMENTS_SCHEMA).withColumns(
        conflicting_cols
    )
    weights = mixing.named_weights({"thin": 1, None: 3})
    plan_df = mixing.plan_mix(
        mixing.compute_doc_sizes(docs_df), weights, total=0.6, max_rate=4
    )
    mixed_df = mixing.apply_mix(docs_df, plan_df)

    copies = Counter(row[0] for row in rows(mixed_df))
    assert mixed_df.columns == docs_df.columns
    assert {copies[n] for n in range(600)} == {0, 1}
    assert {copies[n] for n in range(600, 800)} == {2, 3}
    assert sum(copies[n] for n in range(600)) == pytest.approx(150, abs=2)
    assert sum(copies[n] for n in range(600, 800)) == pytest.approx(450, abs=2)
    assert not any(copies[n] for n in range(800, 1000))
    assert copies[None] in (2, 3) and copies[2000] in (4, 6)
    counts_df = (
        mixing.with_copies(docs_df.repartition(3), plan_df)
        .groupBy("doc_id")
        .sum("copies")
    )
    assert +Counter(dict(rows(counts_df))) == copies


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    docs_df = make_documents(spark, texts)
    assert mixing.apply_mix(
        docs_df, queries.build_mix_plan(mixing.compute_doc_sizes(docs_df))
    ).isEmpty()


def test_query_approximates_targets_and_is_deterministic(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    sampled_sizes, targets = Counter(), {}
    for row in (records := to_records(result_df)):
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.03)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in records)
    )
    assert rows(queries.source_mix(spark, sample_dir)) == rows(result_df)

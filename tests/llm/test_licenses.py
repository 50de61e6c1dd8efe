"""Tests for license detection: exact matches against a reference scan, and fuzzy matches."""

import math
import re

import pytest
from pyspark.sql import functions as F

from pressgauge.llm import licenses, queries
from pressgauge.llm.license_templates import BASE_PHRASES, Template
from pressgauge.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, to_records, rows, read_table_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
)


def reference_scan(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[a-z0-9\x80-\U0010ffff]+", lowered)
    phrases = [(phrase.label, phrase.text.split()) for phrase in BASE_PHRASES]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase_words in phrases
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({m[1] for m in matches})),
    )


def test_base_phrase_matches_agree_with_reference_scan(spark, sample_dir, tmp_path):
    texts = [
        doc["text"] for doc in read_table_records(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        "CC-BY-NC cc_by_nc cc cc by by nc CC\nBY\tNC",
        "UNDER THE MIT LICENSE; Apache License, Version 2.0; apache license version 20",
        "under the MİT license, under the mit\xa0license, under the mit licenseé, by nc, cc by",
        generate_text(30_000, 3) + " under the MIT License" * 3000,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_labels(spark, str(tmp_path))

    actual = rows(result_df)
    assert_same_rows(
        [row[:6] for row in actual], [reference_scan(*doc) for doc in enumerate(texts)]
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.6 <= score <= 1 if labels else score == 0
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark):
    mit_notice = (
        "Permission is hereby granted, free of charge, to any {} obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software {}'
    )
    texts = [
        "Some words first. " + mit_notice.format("person", "without restriction"),
        mit_notice.format("individual or company", "without restriction"),
        mit_notice.format("person", "with one restriction"),
        "Permission is hereby granted, free of charge "
        + generate_text(21, 4)
        + " without restriction",
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU Lesser General Public License version 2.1. All rights reserved.",
    ]
    docs_df = make_documents(spark, texts).withColumns(
        {"found": F.lit(1), "licenses": F.lit("clash")}
    )
    records = sorted(
        to_records(scan_licenses(docs_df.union(docs_df))), key=lambda row: row["doc_id"]
    )

    assert records[::2] == records[1::2] and {row["found"] for row in records} == {1}
    exact, reworded, missing_key, keys_only, gpl, multiple = (
        row["licenses"] for row in records[::2]
    )
    assert [(m["label"], m["start"], m["score"]) for m in exact] == [("mit", 3, 1.0)]
    assert [m["label"] for m in reworded] == ["mit"]
    assert missing_key == keys_only == []
    assert [m["label"] for m in gpl + multiple] == [
        "gpl-3",
        "lgpl-2.1",
        "all-rights-reserved",
    ]


def test_skips_tokenization_for_text_without_anchor_word(spark, monkeypatch):
    error_expr = F.raise_error(F.concat(F.lit("split: "), "text")).cast("array<string>")
    monkeypatch.setattr(licenses, "_words", lambda: error_expr)
    docs_df = make_documents(
        spark, ["Unreserved, reservedly: reservedé", "?!", "", None]
    )
    scanned_df = scan_licenses(docs_df.union(docs_df), [Template("own", "reserved")])
    actual = rows(scanned_df.select("doc_id", "n_words", F.size("licenses")))
    assert actual == sorted(2 * [(0, 3, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0)])


def test_idf_counts_words_once_per_document_and_case_folding_is_ascii_only(spark):
    kelvin = "\N{KELVIN SIGN}"
    texts = [
        "MIT mit Mit,mitten",
        "mi_MIT\nok",
        f"MİT o{kelvin} mit\xa0mi ÉTÉ",
        "éTé 😀",
        "",
        None,
    ]
    doc_freqs = {
        "mi": 1,
        "mit": 2,
        "mitt": 0,
        "mitten": 1,
        "ok": 1,
        "été": 1,
        "😀": 1,
        "mi_mit": 0,
    }
    docs_df = make_documents(spark, texts)
    assert licenses.compute_idf(docs_df.union(docs_df), list(doc_freqs)) == {
        word: 1 + math.log(13 / (1 + 2 * count)) for word, count in doc_freqs.items()
    }
    scanned_df = scan_licenses(
        docs_df, [Template("own", "OK"), Template("own", "été 😀")]
    )
    assert rows(scanned_df.select("doc_id", F.explode("licenses.start"))) == [
        (1, 2),
        (3, 0),
    ]


def test_lookup_grouped_by_first_character_finds_every_word(spark):
    words = [f"{initial}x" for initial in "09abcdefghijklmnopqrstuvwxyzé😀"]
    docs_df = make_documents(
        spark, [" ".join(words), ",".join(words).upper(), "", None]
    )
    assert licenses.compute_idf(docs_df.union(docs_df), words) == {
        word: 1 + math.log(9 / (3 if word == "éx" else 5)) for word in words
    }
    assert licenses.compute_idf(docs_df, []) == {}
    assert "(?=[abcde])" in get_physical_plan(
        scan_licenses(docs_df, [Template(w, w) for w in words[2:9]])
    )


def test_empty_input_returns_no_rows_and_key_phrase_not_in_template_raises(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(
            make_documents(spark, []), [Template("own", "some words", ("other words",))]
        )

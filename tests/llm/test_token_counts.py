"""Tests that BPE token counts match the `tokenizers` library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pressgauge.llm import queries
from pressgauge.llm.token_counts import make_token_counter, with_token_counts
from pressgauge.llm.tokenizer_files import BpeTokenizerSpec, get_tokenizer_path
from tests.compare import assert_same_rows, rows, read_table_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def make_reference_counter(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_count_matches_reference_for_arbitrary_text(name):
    count_tokens = make_token_counter(BpeTokenizerSpec.read(get_tokenizer_path(name)))
    reference_count = make_reference_counter(name)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(st.text() | st.text("aab 's'LL\n\t1.-éΣİ"))
    def assert_counts_match(text):
        assert count_tokens(text) == reference_count(text)

    assert_counts_match()
    for code_point in range(0x20, 0x3100, 8):
        text = " a".join(map(chr, range(code_point, code_point + 8)))
        assert count_tokens(text) == reference_count(text), ascii(text)


def test_preserves_columns_for_null_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000, 2)]
    reference_count = make_reference_counter("word_bpe_49k.json")
    docs_df = make_documents(spark, texts, source=None).withColumn(
        "n_tokens", F.lit("clash")
    )
    result_df = with_token_counts(
        docs_df.union(docs_df), get_tokenizer_path("word_bpe_49k.json")
    )
    assert_same_rows(
        rows(result_df),
        [(n, t, None, reference_count(t)) for n, t in enumerate(texts)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert with_token_counts(
        make_documents(spark, []), get_tokenizer_path("word_bpe_49k.json")
    ).isEmpty()


def test_query_counts_tokens_without_truncation(spark, sample_dir):
    reference_count = make_reference_counter("word_bpe_49k.json")
    counts = [
        (doc, reference_count(doc["text"]))
        for doc in read_table_records(sample_dir, "documents")
    ]
    expected = [
        (d["doc_id"], len((d["text"] or "").encode()), n, n > 2048) for d, n in counts
    ]
    assert_same_rows(rows(queries.token_counts(spark, sample_dir)), expected)

"""Tests that sequence packing preserves all token IDs and follows harmonic bin packing rules."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pressgauge.llm import queries
from pressgauge.llm.packing import HarmonicPackingConfig, Piece, make_encoder, pack
from pressgauge.llm.tokenizer_files import BpeTokenizerSpec, get_tokenizer_path
from tests.compare import to_records, read_table_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    make_documents,
    get_physical_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize(
    "rules",
    [
        HarmonicPackingConfig(),
        HarmonicPackingConfig(100, 7, 0.0),
        HarmonicPackingConfig(64, 64, 1.0),
    ],
)
def test_each_size_class_packs_fixed_piece_count_per_sequence(rules):
    rng = Random(1)
    lengths = [1 + int(rng.expovariate(2 / rules.capacity)) for _ in range(2000)]
    documents = [
        Piece(id_, length, 0, np.arange(length)) for id_, length in enumerate(lengths)
    ]
    sequences = list(
        rules.fill(piece for document in documents for piece in rules.cut(document))
    )

    for k, pieces in sequences[:-1]:
        if k < rules.classes:
            assert [rules.capacity // len(piece.ids) for piece in pieces] == [k] * k
        else:
            assert sum(len(piece.ids) for piece in pieces) == rules.capacity
    assert sum(len(piece.ids) for _, pieces in sequences for piece in pieces) == sum(
        lengths
    )
    assert len(sequences) * rules.capacity <= sum(lengths) * (1.01 + rules.max_padding)


def test_splits_document_only_when_over_capacity_or_padding_limit():
    def get_piece_lengths(n_tokens):
        return [
            len(piece.ids)
            for piece in HarmonicPackingConfig().cut(
                Piece(0, n_tokens, 0, np.arange(n_tokens))
            )
        ]

    assert (
        get_piece_lengths(2048) == [2048]
        and get_piece_lengths(2000) == [2000]
        and get_piece_lengths(170) == [170]
    )
    assert get_piece_lengths(1500) == [1024, 476]
    assert get_piece_lengths(4097) == [2048, 2048, 1]


def test_packing_round_trips_edge_case_duplicate_and_long_rows(
    spark, tokenizer_file, ids_of
):
    data = [
        (id_, text, None)
        for id_, text in enumerate([*EDGE_CASE_TEXTS, generate_text(20_000, 1)])
    ]
    data += [
        (50, "twice the same", "a"),
        (50, "twice the same", "a"),
        (None, "no id", "a"),
    ]
    docs_df = spark.createDataFrame(data, DOCUMENTS_SCHEMA).withColumn(
        "sequence_id", F.lit("clash")
    )
    sequences = to_records(
        pack(docs_df, tokenizer_file, 1, HarmonicPackingConfig(capacity=64), pad_id=7)
    )

    actual = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence["token_ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            indexed_tokens = enumerate(
                ids[offset : offset + piece["length"]], piece["start"]
            )
            actual.update(
                (piece["doc_id"], piece["doc_tokens"], *token)
                for token in indexed_tokens
            )
            offset += piece["length"]
        assert offset == sequence["n_tokens"] and ids[offset:] == [7] * (64 - offset)
    tokenized = [(id_, ids_of(text)) for id_, text, _ in data]
    assert actual == Counter(
        (id_, len(ids), *token) for id_, ids in tokenized for token in enumerate(ids)
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer_file):
    docs_df = make_documents(
        spark, [generate_text(5 + 7 * n, n) for n in range(40)]
    ).coalesce(1)
    reversed_df = spark.createDataFrame(
        docs_df.collect()[::-1], DOCUMENTS_SCHEMA
    ).coalesce(1)
    first, second = (
        to_records(pack(df, tokenizer_file, 1, HarmonicPackingConfig(256)))
        for df in (docs_df, reversed_df)
    )
    assert first == second


def test_encodes_very_long_whitespace_run(tokenizer_file, ids_of):
    text = " " * 1_100_000 + "end"
    assert (
        make_encoder(BpeTokenizerSpec.read(tokenizer_file))(text).tolist()
        == ids_of(text)[:-1]
    )


def test_empty_input_returns_no_sequences_and_unsupported_tokenizer_raises(
    spark, tokenizer_file
):
    assert pack(make_documents(spark, []), tokenizer_file, 1).isEmpty()
    with pytest.raises(ValueError):
        pack(make_documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 1)


def test_query_packs_each_token_once_with_low_padding_and_no_shuffle(
    spark, sample_dir, ids_of
):
    result_df = queries.packed_pieces(spark, sample_dir)
    pieces = to_records(result_df)
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        pieces_by_doc[piece["doc_id"]].append(piece)

    for doc in read_table_records(sample_dir, "documents"):
        ids = np.array(ids_of(doc["text"]), "<u4")
        start = 0
        for piece in pieces_by_doc[doc["doc_id"]]:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            assert piece["ids_crc32"] == crc32(
                ids[start : start + piece["length"]].tobytes()
            )
            start += piece["length"]
        assert start == len(ids)
    total_capacity = 2048 * len({piece["sequence_id"] for piece in pieces})
    assert sum(piece["length"] for piece in pieces) > 0.98 * total_capacity
    assert "Exchange" not in get_physical_plan(result_df)

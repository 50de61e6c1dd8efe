"""Tests for MinHash near-duplicate clustering against a brute-force all-pairs comparison."""

import math
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pressgauge.llm import queries
from pressgauge.llm.minhash_dedup import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from pressgauge.llm.signatures import MinHash, SequentialTest
from tests.compare import assert_same_rows, rows, read_table_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    make_documents,
    reference_components,
    generate_text,
)


def brute_force_clusters(texts, width):
    shingles = {}
    for id_, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width, 0) + 1) if words else []
        shingles[id_] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingles.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap)
    ]
    components = reference_components(shingles, edges)
    return [
        (id_, len(shingles[id_]), min_id, min_id == id_)
        for id_, min_id in components.items()
    ]


def mutate_text(text, n_edits, seed):
    words, rng = text.split(), Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


@pytest.mark.parametrize("width, block_docs", [(2, 8), (5, 1024)])
def test_clusters_match_brute_force(spark, width, block_docs):
    chain_words = generate_text(400, 1).split()
    unique_words = [f"w{n}" for n in range(99)]
    long_text = generate_text(20_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "É a",
        "é a",
        "a b c",
        " A\tb\nC ",
        "a b c d",
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        mutate_text(generate_text(200, 3), 1 + n % (40 // width), n) for n in range(120)
    ]
    texts += [
        generate_text(60, 4) + " " + generate_text(3 + n % 20, 100 + n)
        for n in range(60)
    ]
    texts += [generate_text(80, 5)] * 50 + [
        long_text,
        mutate_text(long_text, 200, 6),
        long_text[:60_000] + generate_text(9000, 7),
    ]
    # Sets of 50, 40 and 31 shingles: Jaccard is exactly 0.8 for 50/40 and just below it for 40/31.
    texts += [" ".join(unique_words[: size + width - 1]) for size in (50, 40, 31)]
    Random(0).shuffle(texts)

    clusters_df = find_near_duplicate_clusters(
        make_documents(spark, texts), MinHash(width), block_docs
    )
    assert_same_rows(
        rows(clusters_df), brute_force_clusters(dict(enumerate(texts)), width)
    )


def test_false_negative_rate_at_threshold_is_close_to_configured_rate():
    minhash = MinHash(miss=1e-4)
    p_match = 0.8 + 0.2 / 256
    false_negative_rate = sum(
        math.comb(batch.stop, m) * p_match**m * (1 - p_match) ** (batch.stop - m)
        for batch, min_matches in minhash.hurdles()
        for m in range(min_matches)
    )
    assert minhash.miss / 10 < false_negative_rate < 2 * minhash.miss


def test_signatures_prune_candidates_with_50_percent_similarity():
    minhash = MinHash(shingle_words=1)
    text = " ".join(f"w{n}" for n in range(300))
    similar, dissimilar = (
        [mutate_text(text, n_edits, n) for n in range(100)] for n_edits in (33, 100)
    )
    signatures = (
        minhash.sign(pa.array([text, *similar, *dissimilar]))
        .field("signature")
        .to_pylist()
    )
    candidates = np.arange(1, 201)
    assert (
        len(SequentialTest(signatures, minhash.bands, []).survivors(0, candidates))
        > 120
    )
    remaining = SequentialTest(signatures, minhash.bands, minhash.hurdles()).survivors(
        0, candidates
    )
    assert remaining.tolist() == list(range(1, 101))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(200, 8)
    data = [
        (1, text, "a"),
        (1, text, "a"),
        (2, mutate_text(text, 1, 1), None),
        (None, text, "b"),
    ]
    data += [(3, None, None), (4, None, None), (5, "alone", "c")]
    conflicting_cols = dict.fromkeys(["kept", "count", "row", "text_hash"], F.lit("x"))
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(data, DOCUMENTS_SCHEMA).withColumns(conflicting_cols)
    )
    assert_same_rows(
        rows(deduped_df), [(*row, *"xxxx") for row in data[1:] if row[0] != 2]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_finds_all_clusters(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_records(sample_dir, "documents")
    }
    assert_same_rows(
        rows(queries.text_duplicates(spark, sample_dir)), brute_force_clusters(texts, 2)
    )

"""Tests that indexed top-k vector search matches brute-force search."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressgauge.llm import queries, queries_sql
from pressgauge.llm.top_k import Annuli, build_index, quantize, search
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import run_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_vectors, k):
    for query_id, query in query_vectors:
        candidates = [
            (-sum(map(mul, query, vector)), id_)
            for id_, vector in vectors
            if id_ != query_id
        ]
        for rank, (neg_score, id_) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, id_, -neg_score


@pytest.mark.parametrize(
    "largest, cell_rows, block_rows", [(4, 100, 60), (10**9, 4096, 4096)]
)
def test_pruning_is_exact_with_ties_and_large_scores(
    spark, largest, cell_rows, block_rows
):
    rng = np.random.default_rng(2)
    random_vectors = rng.integers(-largest, largest, (5000, 3)) // rng.integers(
        1, 3, (5000, 1)
    )
    data = list(
        enumerate(
            rng.permutation([*random_vectors, *[random_vectors[0]] * 400]).tolist()
        )
    )
    vectors_df = spark.createDataFrame(data, VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 50 = 0").toDF("query_id", "vector")
    result_df = search(build_index(vectors_df, cell_rows), queries_df, 20, block_rows)
    assert_same_rows(rows(result_df), brute_force_top_k(data, data[::50], 20))


def test_annulus_far_from_query_has_low_score_upper_bound():
    # The vectors have norm 5 and the pivot is at distance 8 from the query. A vector 6 to 10 from
    # the pivot could equal the query. One within 2 of the pivot is at least 6 from the query, so
    # it scores at most (25 + 25 - 36) / 2.
    annuli = Annuli(
        inner=np.array([6, 0]), outer=np.array([10, 2]), longest=np.array([25, 25])
    )
    bounds = annuli.best_scores(np.array([[3.0, 4.0]]), away=np.array([[8.0]]))
    assert bounds[0] == pytest.approx([25, 7], abs=0.001)


def test_excludes_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    invalid = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [3e38, 1.0],
    ]
    data = [(0, [0.5, -0.01]), (1, [1.0]), (2, []), (3, [0.0, 1.0]), (3, [0.0, 1.0])]
    data += [(None, [1.0, 1.0]), *enumerate(invalid, start=10)]
    embeddings_df = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    vectors_df = embeddings_df.withColumns(
        {"vector": quantize(F.col("embedding"), 64), "group": F.lit("x")}
    )
    result_df = search(
        build_index(vectors_df),
        vectors_df.withColumn("query_id", F.col("vec_id")),
        k=20,
    )

    valid = [(0, [32, -1]), (1, [64, 0]), (2, [0, 0]), (3, [0, 64]), (3, [0, 64])]
    assert_same_rows(rows(result_df), brute_force_top_k(valid, valid[:4], 20))


def test_empty_index_returns_no_rows(spark):
    queries_df = spark.createDataFrame([(1, [1, 2])], VECTORS_SCHEMA).toDF(
        "query_id", "vector"
    )
    assert search(
        build_index(spark.createDataFrame([], VECTORS_SCHEMA)), queries_df, k=3
    ).isEmpty()


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAREST_VECTORS, sample_dir)
    assert_same_rows(rows(queries.nearest_vectors(spark, sample_dir)), rows(expected))

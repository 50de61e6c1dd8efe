"""Tests for embedding similarity edges and duplicate clusters against a brute-force reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressgauge.llm import queries
from pressgauge.llm.embedding_dedup import assign_cells, with_duplicate_clusters
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import reference_components

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def brute_force_clusters(data, min_cosine):
    normalized = [
        (id_, np.array(v) / np.linalg.norm(v), label) for id_, v, label in data
    ]
    pairs = combinations(normalized, 2)
    edges = [
        (a, b)
        for (a, u, label_a), (b, v, label_b) in pairs
        if label_a == label_b and u @ v >= min_cosine
    ]
    edge_counts = Counter(id_ for edge in edges for id_ in edge)
    components = reference_components([row[0] for row in data], edges)
    return [
        (id_, edge_counts[id_], root_id, id_ == root_id)
        for id_, root_id in components.items()
    ]


@pytest.mark.parametrize(
    "dimensions, min_cosine, block_rows", [(3, 0.99, 4096), (6, 0.93, 25)]
)
def test_edges_across_cells_and_blocks_are_counted_once(
    spark, dimensions, min_cosine, block_rows
):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(500, dimensions)) * rng.uniform(0.1, 9, (500, 1))
    dense_cluster = scattered[0] + rng.normal(scale=0.01, size=(150, dimensions))
    matrix = rng.permutation(
        [*scattered, *dense_cluster, *[scattered[1]] * 100]
    ).astype(np.float32)
    data = [(id_, vector, id_ % 3 // 2) for id_, vector in enumerate(matrix.tolist())]

    vectors = spark.createDataFrame(data, VECTORS_SCHEMA)
    clustered = with_duplicate_clusters(vectors, min_cosine, "label", block_rows)
    assert_same_rows(
        rows(clustered.select(RESULT_COLUMNS)), brute_force_clusters(data, min_cosine)
    )


def test_only_vectors_near_boundary_are_replicated_to_neighboring_cell():
    angles = np.radians([0, 39, 41, 49, 90])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    five_degree_chord = 2 * np.sin(np.radians(2.5))
    assert assign_cells(unit_vectors, np.eye(2), five_degree_chord) == [
        [0],
        [0],
        [0, 1],
        [1],
        [1],
    ]


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1), ([-1.0, 0.0], 1)]
    data = [(id_, *row) for id_, row in enumerate(singletons)] + [(None, [1.0, 0.0], 1)]
    data += [
        (50, [3e38, 0.0], 1),
        (51, [1e-44, 0.0], 1),
        (60, [0.0, 1.0], 1),
        (60, [0.0, 1.0], 1),
    ]
    conflicting_columns = dict.fromkeys(
        ["class", "digest", "space", "kept"], F.lit("clash")
    )
    vectors = spark.createDataFrame(data, VECTORS_SCHEMA).withColumns(
        conflicting_columns
    )
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))

    expected = [(id_, 0, id_, True) for id_ in [*range(len(singletons)), None]]
    expected += [
        (50, 1, 50, True),
        (51, 1, 50, False),
        (60, 1, 60, True),
        (60, 1, 60, True),
    ]
    assert_same_rows(rows(queries.vector_duplicates(spark, str(tmp_path))), expected)


def test_empty_input_returns_no_rows(spark):
    assert with_duplicate_clusters(
        spark.createDataFrame([], VECTORS_SCHEMA), 0.93
    ).isEmpty()

"""Near-duplicate detection for embeddings, using an exact range join in a metric space.

On the unit sphere, a cosine similarity of at least `c` is a distance of at most sqrt(2 - 2c). Each
vector is assigned to the cell of its nearest pivot and replicated to other cells that, by the
triangle inequality, may contain a vector within that distance. Cells are then joined independently,
and each returns only link counts and a spanning forest.

Pivots come from a bounded sample and affect only the cost, never the result. Well-clustered vectors
are replicated to few cells. Vectors spread uniformly over many dimensions are replicated to nearly
all, which makes the work quadratic within a label, as for any exact method.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import stage, stage_and_count
from pressgauge.llm.frames import sample_distinct
from pressgauge.llm.tiles import assign_tiles, apply_per_tile, union_components
from pressgauge.llm.vectors import (
    as_matrix,
    pairwise_distances,
    is_finite,
    squared_norms,
)
from pressgauge.operators.graph import connected_components
from pressgauge.operators.skew import join_lookup_table, unique_column_name

MIN_PIVOTS = 16
CHUNK_ROWS = 256
TOLERANCE = (
    1e-6  # Widens cell boundaries by more than the floating-point error in distances.
)


def with_duplicate_clusters(
    vectors: DataFrame,
    min_cosine: float,
    within: str | None = None,
    block_rows: int = 4096,
    max_pivots: int = 4096,
) -> DataFrame:
    """Add `n_links`, `component_id` (the lowest `vec_id` in the connected component) and `kept`.

    Two rows are linked if the cosine similarity of their embeddings, in double precision, is at
    least `min_cosine` and their values in the `within` column, if given, are equal and not null.

    A row has no links if its id is null or its vector is null, empty, zero or non-finite. Vectors
    of different lengths are never linked. Duplicate rows are linked to each other. Empty input
    gives empty output. Other columns pass through unless they share a name with an added column.
    """
    embedding = F.col("embedding")
    label = F.col(within) if within else F.lit(0)
    is_valid = is_finite(embedding) & F.exists(embedding, lambda x: x != 0)
    is_valid &= label.isNotNull() & F.isnotnull("vec_id")
    space = F.struct(label.alias("label"), F.size(embedding).alias("length"))
    digest = F.array(*(F.xxhash64(F.lit(seed), space, embedding) for seed in (1, 2)))

    # Collapse exact duplicates into a single vector weighted by `n_rows`.
    grouped = vectors.filter(is_valid).groupBy(
        digest.alias("digest"), space.alias("space"), embedding
    )
    distinct_vectors, n_distinct = stage_and_count(
        grouped.agg(
            F.min("vec_id").cast("long").alias("vec_id"), F.count("*").alias("n_rows")
        )
    )
    n_pivots = min(MIN_PIVOTS + 2 * n_distinct // block_rows, max_pivots)
    replicated = _replicate_to_cells(
        distinct_vectors, n_pivots, math.sqrt(2 - 2 * min_cosine) + TOLERANCE
    )
    tiles = assign_tiles(replicated, "vec_id", share=F.lit(1 / block_rows))
    schema = "digest array<long>, vec_id long, n_links long, root long"
    tile_results = stage(
        apply_per_tile(tiles, partial(_join_tile, min_cosine=min_cosine), schema)
    )

    roots = connected_components(tile_results.select("vec_id", "root").toDF("a", "b"))
    link_counts = tile_results.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    linked = distinct_vectors.join(link_counts, "digest", "left").filter(
        "n_rows > 1 OR n_links > 0"
    )
    cluster_lookup = linked.join(roots.toDF("vec_id", "root"), "vec_id", "left").select(
        "digest",
        "n_rows",
        (F.nvl("n_links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"),
        F.nvl("root", "vec_id").alias("root"),
    )

    cluster_col = unique_column_name(vectors, "class")
    joined = join_lookup_table(
        vectors,
        F.when(is_valid, digest),
        stage(cluster_lookup),
        cluster_col,
        F.col("vec_id"),
    )
    component_id = F.nvl(F.col(cluster_col).root, "vec_id")
    new_columns = {
        "n_links": F.nvl(F.col(cluster_col).n_links, F.lit(0)),
        "component_id": component_id,
    }
    return joined.withColumns(
        new_columns | {"kept": component_id.eqNullSafe(F.col("vec_id"))}
    ).drop(cluster_col)


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> list[list[int]]:
    """Return each unit vector's primary cell, followed by the cells it must be replicated to."""
    distances = pairwise_distances(unit_vectors, pivots)
    primary = distances.argmin(axis=1)[:, None]
    min_distance = distances.min(axis=1)[:, None]
    # A neighbour in another cell is no further from that cell's pivot than from this vector's pivot.
    # It also lies beyond the hyperplane bisecting the two pivots, which gives a tighter bound.
    replica_mask = distances - min_distance <= 2 * radius
    replica_mask &= (
        distances**2 - min_distance**2
        <= 2 * radius * pairwise_distances(pivots[primary[:, 0]], pivots) + TOLERANCE
    )
    # Replicate in only one direction between any two cells, so each pair is compared once.
    cell_ids = np.arange(len(pivots))
    replica_mask &= (cell_ids != primary) & (
        (cell_ids + primary) % 2 == (primary < cell_ids)
    )
    return [
        [cell, *np.flatnonzero(row).tolist()]
        for cell, row in zip(primary[:, 0].tolist(), replica_mask)
    ]


def _replicate_to_cells(
    distinct_vectors: DataFrame, n_pivots: int, radius: float
) -> DataFrame:
    """Return one row per vector and assigned cell. A label with no sampled pivot forms one cell."""
    space_key = F.xxhash64("space").alias("key")
    sample = sample_distinct(distinct_vectors, "digest", n_pivots).select(
        space_key, "vec_id", "embedding"
    )
    sample = sample.toArrow().sort_by("vec_id")
    pivot_keys = sample["key"].to_numpy()
    pivots = {
        key: _l2_normalize(sample["embedding"].filter(pivot_keys == key))
        for key in set(pivot_keys)
    }

    @F.arrow_udf("array<int>")
    def assign_cells_udf(keys: pa.Array, embeddings: pa.Array) -> pa.Array:
        keys, assignments = keys.to_numpy(), [[0]] * len(keys)
        for key in pivots.keys() & set(keys):
            for rows in _split_into_chunks(np.flatnonzero(keys == key)):
                unit_vectors = _l2_normalize(embeddings.take(rows))
                for row, cell_ids in zip(
                    rows, assign_cells(unit_vectors, pivots[key], radius)
                ):
                    assignments[row] = cell_ids
        return pa.array(assignments, pa.list_(pa.int32()))

    assigned = stage(
        distinct_vectors.withColumn("cells", assign_cells_udf(space_key, "embedding"))
    )
    return assigned.select("*", F.posexplode("cells").alias("place", "cell")).select(
        F.struct("space", "cell").alias("group"),
        (F.col("place") == 0).alias("resident"),
        *("digest", "vec_id", "n_rows", "embedding"),
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the link count and lowest connected id for each vector with links in the tile."""
    tile = tile.sort_by("vec_id")
    is_left, is_right, row_counts = (
        tile[name].to_numpy() for name in ("left", "right", "n_rows")
    )
    matrix = _rescale(tile["embedding"])
    sq_norms = squared_norms(matrix)
    right_rows = np.flatnonzero(is_right)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    right_matrix = matrix[right_rows].T
    for left_rows in _split_into_chunks(np.flatnonzero(is_left)):
        cosines = matrix[left_rows] @ right_matrix
        cosines /= np.sqrt(sq_norms[left_rows, None] * sq_norms[right_rows])
        src, dst = np.nonzero(
            (cosines >= min_cosine)
            & (~is_left[right_rows] | (left_rows[:, None] < right_rows))
        )
        src, dst = left_rows[src], right_rows[dst]
        np.add.at(link_counts, src, row_counts[dst])
        np.add.at(link_counts, dst, row_counts[src])
        roots = union_components(roots, src, dst)
    columns = [tile["digest"], tile["vec_id"], link_counts, tile["vec_id"].take(roots)]
    return pa.table(columns, ["digest", "vec_id", "n_links", "root"]).filter(
        link_counts > 0
    )


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + CHUNK_ROWS] for start in range(0, len(rows), CHUNK_ROWS)
    ]


def _rescale(vectors: pa.Array) -> np.ndarray:
    """Scale each vector losslessly by a power of two so squaring does not overflow or underflow."""
    matrix = as_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = _rescale(vectors)
    return matrix / np.sqrt(squared_norms(matrix))[:, None]

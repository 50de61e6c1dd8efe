"""Exact top-k maximum inner product search over integer vectors, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it (Jagadish et al., "iDistance",
2005). The triangle inequality gives a lower bound on the distance from a query to any vector in an
annulus around a pivot, and 2 q.x = |q|^2 + |x|^2 - |q - x|^2 turns that into an upper score bound.

A query first searches its nearest pivot's cell to get a score threshold, then probes only the cells
whose upper bound reaches it. Within a cell, annuli are scanned in descending order of their bound
until one falls below the threshold. Queries and vectors are compared in tiles, so neither is
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.llm.frames import sample_distinct
from pressgauge.llm.tiles import assign_tiles, apply_per_tile
from pressgauge.llm.vectors import (
    as_matrix,
    pairwise_distances,
    is_finite,
    squared_norms,
    true_column_indices,
)

MIN_PIVOTS = 8
ANNULUS_ROWS = 256
CHUNK_ROWS = 1024
MAX_SQUARED_NORM = 2.0**62  # Keeps every score within 64 bits.
NO_SCORE = np.iinfo(np.int64).min
TOLERANCE = 1e-6


class Annuli(NamedTuple):
    """Minimum and maximum pivot distance, and maximum squared norm, of each set of vectors."""

    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def best_scores(self, queries: np.ndarray, away: np.ndarray) -> np.ndarray:
        """Return an upper score bound per query and annulus, given query-pivot distances `away`."""
        query_sq_norms = squared_norms(queries)[:, None]
        min_distance = np.maximum(0, np.maximum(away - self.outer, self.inner - away))
        bound = np.minimum(
            (query_sq_norms + self.longest - min_distance**2) / 2,
            np.sqrt(query_sq_norms * self.longest),
        )
        return bound + TOLERANCE * (query_sq_norms + self.longest + away**2)


class PivotIndex(NamedTuple):
    """The pivots, the bounds of their cells, and the (vec_id, vector, group, distance) rows."""

    pivots: np.ndarray
    cells: Annuli
    entries: DataFrame


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null unless all components are finite."""
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), quantized)


def build_index(
    vectors: DataFrame, cell_rows: int = 4096, max_pivots: int = 2048
) -> PivotIndex:
    """Index the (vec_id, vector) rows around pivots from a sample of at most `max_pivots` rows.

    A row is dropped if its id, its vector or any component is null, or if its norm is so large that
    a score could overflow 64 bits. Shorter vectors are zero-padded. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors, "vec_id")
    count, dimensions = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    valid_df = _pad_vectors(valid_df, dimensions or 1)
    sample = sample_distinct(
        valid_df, "vector", min(MIN_PIVOTS + count // cell_rows, max_pivots)
    )
    sampled_vectors = sample.select("vector").toArrow()["vector"]
    pivots = (
        np.unique(as_matrix(sampled_vectors), axis=0) if count else np.zeros((1, 1))
    )

    entries = stage(
        _assign_nearest_pivot(valid_df, pivots).sortWithinPartitions(
            "group", "distance"
        )
    )
    extents = np.zeros((3, len(pivots)))
    aggregates = F.min("distance"), F.max("distance"), F.max(_squared_norm())
    for cell, *extent in entries.groupBy("group").agg(*aggregates).collect():
        extents[:, cell] = extent
    return PivotIndex(pivots, Annuli(*extents), entries)


def search(
    index: PivotIndex, queries: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) of the top `k` vectors per (query_id, vector) row.

    Self-matches (`vec_id` equal to `query_id`) are excluded, and a query gets fewer than `k` rows
    only if there are too few vectors. Ties are broken by the smaller `vec_id`. Queries are
    deduplicated by id, while duplicate vectors each take a rank. Invalid queries are dropped under
    the same rules as vectors.
    """
    query_df = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df = stage(
        _assign_nearest_pivot(
            _pad_vectors(query_df, index.pivots.shape[1]), index.pivots
        )
    )
    pivots, cells = index.pivots, index.cells

    def search_cells(probes: DataFrame) -> DataFrame:
        probed_cells = F.broadcast(
            probes.select("group").distinct()
        )  # At most one row per pivot.
        entries = index.entries.join(probed_cells, "group", "semi").withColumn(
            "resident", F.lit(True)
        )
        combined = entries.unionByName(
            probes.withColumn("resident", F.lit(False)), True
        )
        tiles = assign_tiles(
            combined, "vec_id", F.lit(1 / block_rows), among_residents=False
        )
        search_tile = partial(_search_tile, pivots=pivots, k=k)
        return apply_per_tile(
            tiles, search_tile, "query_id long, vec_id long, score long"
        )

    @F.arrow_udf("array<int>")
    def find_candidate_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, thresholds in batches:
            for rows, matrix in _iter_chunks(vectors):
                bounds = cells.best_scores(matrix, pairwise_distances(matrix, pivots))
                yield true_column_indices(
                    bounds >= thresholds[rows].to_numpy()[:, None]
                )

    initial_hits = stage(
        _rank_hits(search_cells(query_df.withColumn("to_beat", F.lit(NO_SCORE))), k)
    )
    kth_scores = (
        initial_hits.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "to_beat")
    )
    with_thresholds = query_df.join(kth_scores, "vec_id", "left")
    with_thresholds = with_thresholds.withColumn(
        "to_beat", F.nvl("to_beat", F.lit(NO_SCORE))
    )
    other_cells = F.array_remove(
        find_candidate_cells("vector", "to_beat"), F.col("group")
    )
    probes = stage(with_thresholds.withColumn("group", other_cells)).withColumn(
        "group", F.explode("group")
    )
    return _rank_hits(initial_hits.drop("rank").unionByName(search_cells(probes)), k)


def _search_tile(tile: pa.Table, pivots: np.ndarray, k: int) -> pa.Table:
    """Return each query's top `k` vectors in the tile, omitting scores below its threshold."""
    entries = tile.filter(tile["left"]).sort_by("distance")
    probes = tile.filter(tile["right"])
    vec_ids = entries["vec_id"].to_numpy()
    query_ids = probes["vec_id"].to_numpy()
    top_hits = np.empty((3, 0), np.int64)  # Rows: query index, vector id and score.
    if len(entries) and len(probes):
        vectors = as_matrix(entries["vector"])
        queries = as_matrix(probes["vector"])
        starts = np.arange(0, len(vec_ids), ANNULUS_ROWS)
        distances = entries["distance"].to_numpy()
        max_sq_norms = np.maximum.reduceat(squared_norms(vectors), starts)
        annuli = Annuli(
            distances[starts], np.maximum.reduceat(distances, starts), max_sq_norms
        )
        bounds = annuli.best_scores(
            queries, pairwise_distances(queries, pivots[[tile["group"][0].as_py()]])
        )
        if (
            max_sq_norms.max() * squared_norms(queries).max() >= 2.0**104
        ):  # Avoid float64 rounding.
            vectors, queries = (
                as_matrix(side["vector"], np.int64) for side in (entries, probes)
            )

        thresholds = probes["to_beat"].to_numpy().copy()
        for next_annuli in np.argsort(-bounds, axis=1).T:
            is_active = bounds[np.arange(len(queries)), next_annuli] >= thresholds
            if not is_active.any():
                break
            candidates = [top_hits]
            for annulus in np.unique(next_annuli[is_active]):
                rows = np.flatnonzero(is_active & (next_annuli == annulus))
                annulus_rows = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
                scores = (queries[rows] @ vectors[annulus_rows].T).astype(np.int64)
                is_not_self = query_ids[rows, None] != vec_ids[annulus_rows]
                i, j = np.nonzero((scores >= thresholds[rows, None]) & is_not_self)
                candidates.append(
                    np.stack([rows[i], vec_ids[annulus_rows][j], scores[i, j]])
                )
            top_hits = _keep_top_k(np.concatenate(candidates, axis=1), thresholds, k)
    return pa.table(
        {
            "query_id": query_ids[top_hits[0]],
            "vec_id": top_hits[1],
            "score": top_hits[2],
        }
    )


def _keep_top_k(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top `k` hits, updating `thresholds` in place to any k-th best score."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    rank = 1 + np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    thresholds[hits[0, rank == k]] = hits[2, rank == k]
    return hits[:, rank <= k]


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_nearest_pivot(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add `group`, the index of the nearest pivot, and the `distance` to that pivot."""

    @F.arrow_udf("struct<group: int, distance: double>")
    def find_nearest_pivot(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, matrix in _iter_chunks(batch):
                distances = pairwise_distances(matrix, pivots)
                nearest = [
                    distances.argmin(axis=1).astype(np.int32),
                    distances.min(axis=1),
                ]
                yield pa.StructArray.from_arrays(nearest, ["group", "distance"])

    return vectors.withColumn("key", find_nearest_pivot("vector")).select(
        "vec_id", "vector", "key.*"
    )


def _iter_chunks(vectors: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(vectors), CHUNK_ROWS):
        rows = slice(start, start + CHUNK_ROWS)
        yield rows, as_matrix(vectors[rows])


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    renamed_df = typed_df.toDF("vec_id", "vector")
    return renamed_df.filter(
        F.isnotnull("vec_id") & (_squared_norm() < MAX_SQUARED_NORM)
    )


def _pad_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0).cast("long"), dimensions)
    return vectors.withColumn(
        "vector", F.slice(F.concat("vector", zeros), 1, dimensions)
    )


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)

"""Near-duplicate text detection using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets are collapsed to one representative. Representatives are
candidate pairs if their signatures match in any band, and all buckets with the same minimum
`doc_id` (the leader) form a group. Candidates are pruned using signatures alone; texts are fetched
and full shingle sets compared only for those that remain. Bounded-size Bloom filters keep the band
keys, signatures and texts of all other documents out of the joins.

Two passes avoid quadratic cost on very large clusters. The first compares each document with its
minimum leader and one block of that leader's group, which connects most of any cluster. The second
handles what is still disconnected: in each group, documents outside the largest component are
compared with all others. Every candidate pair is therefore either compared or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import broadcast_if_small, stage, stage_and_count
from pressgauge.llm.frames import to_valid_utf8
from pressgauge.llm.signatures import SIGNATURE_SCHEMA, MinHash, SequentialTest
from pressgauge.llm.texts import iter_slices
from pressgauge.llm.tiles import assign_tiles, apply_per_tile, union_components
from pressgauge.operators.dedup import prefilter_by_batch_keys
from pressgauge.operators.graph import connected_components
from pressgauge.operators.skew import hot_keys, join_lookup_table, salted_join

BLOCK_DOCS = 1024
SHINGLES_PER_DOC = (
    512  # Longer documents count as multiple documents toward the block size.
)


def find_near_duplicate_clusters(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row, based on its full `text`.

    `component_id` is the minimum `doc_id` in the connected component, and only that document is
    `kept`. The similarity threshold is inclusive. A row matches nothing if its text is null or has
    no words, or if its id is null. Rows with the same id are treated as one document and share a
    component. Other columns are ignored, and empty input produces empty output.
    """

    @F.arrow_udf(SIGNATURE_SCHEMA)
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            minhash.sign(batch[chunk])
            for batch in batches
            for chunk in iter_slices(batch)
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    signatures = stage(
        texts.withColumn("it", signature_udf(to_valid_utf8())).select(
            "doc_id", "text_hash", "it.*"
        )
    )
    unique_sets, exact_edges = _deduplicate_shingle_sets(
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    )
    members, n_members = stage_and_count(_build_candidate_groups(unique_sets, minhash))
    unique_sets = prefilter_by_batch_keys(unique_sets, members, n_members, "doc_id")
    verifier = _CandidateVerifier(minhash)

    def find_edges(candidates: DataFrame, all_pairs: bool) -> tuple[DataFrame, int]:
        block_fraction = (
            F.greatest(F.col("n_shingles") / SHINGLES_PER_DOC, F.lit(1)) / block_docs
        )
        tiles = assign_tiles(
            stage(candidates.join(unique_sets, "doc_id")), "doc_id", block_fraction
        )
        if all_pairs:
            tiles = tiles.withColumns({"left": F.lit(True), "right": F.lit(True)})
        remaining, n_remaining = stage_and_count(
            apply_per_tile(tiles, verifier.prune, tiles.schema)
        )
        if not n_remaining:
            return remaining.select("doc_id", "component").toDF("a", "b"), 0
        join_keys = ["doc_id", "text_hash"]
        candidate_texts = prefilter_by_batch_keys(
            texts, remaining, n_remaining, "doc_id"
        )
        candidate_texts = candidate_texts.dropDuplicates(join_keys).withColumn(
            "text", to_valid_utf8()
        )
        edges = apply_per_tile(
            remaining.join(candidate_texts, join_keys), verifier.link, "a long, b long"
        )
        return stage_and_count(edges)

    first_pass_edges, _ = find_edges(_assign_to_min_leader(members), all_pairs=True)
    roots = connected_components(first_pass_edges.union(exact_edges)).toDF(
        "doc_id", "root"
    )
    second_pass_edges, n_new_edges = find_edges(
        _find_unresolved_groups(members, roots), all_pairs=False
    )
    if n_new_edges:
        # Second-pass edges connect first-pass roots, which have no row of their own in `roots` yet.
        merged_roots = connected_components(second_pass_edges).toDF("root", "lower")
        hot_roots = hot_keys(roots.groupBy("root").agg(F.count("*").alias("n_rows")))
        remapped = salted_join(
            roots, merged_roots, "root", hot_roots, F.col("doc_id"), "left"
        )
        roots = remapped.select("doc_id", F.nvl("lower", "root").alias("root")).union(
            merged_roots
        )

    component_id = F.nvl("root", "doc_id")
    return signatures.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_near_duplicate_clusters` marks as `kept`, with all their columns.

    If several rows share an id, keep the one whose text sorts first.
    """
    clusters = find_near_duplicate_clusters(docs, minhash).filter(F.isnotnull("doc_id"))
    dup_ids = clusters.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    dup_ids, n_repeated_ids = stage_and_count(dup_ids.drop("count"), F.col("kept"))
    unique_docs = docs.join(
        broadcast_if_small(dup_ids), docs["doc_id"] == dup_ids["doc_id"], "anti"
    )
    if not n_repeated_ids:
        return unique_docs
    repeated_docs = docs.join(
        dup_ids.filter("kept"), docs["doc_id"] == dup_ids["doc_id"], "semi"
    )
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the minimum-id document per shingle set, and (a, b) edges from duplicates to it."""
    min_doc = F.min(F.struct("doc_id", "text_hash", "n_shingles", "signature")).alias(
        "lowest"
    )
    unique_sets = stage(
        signatures.groupBy("digest").agg(F.count("*").alias("n_rows"), min_doc)
    )
    shared_sets = unique_sets.filter("n_rows > 1").select(
        "digest", "n_rows", "lowest.doc_id"
    )
    joined = join_lookup_table(
        signatures, F.col("digest"), shared_sets, "original", spread=F.col("doc_id")
    )
    edges = joined.select("doc_id", "original.doc_id").toDF("a", "b").dropna()
    return unique_sets.select("lowest.*"), edges


def _build_candidate_groups(unique_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (group, doc_id) pairs mapping each document to the leaders of its shared LSH buckets.

    A leader is a member of its own group.
    """
    band_starts = F.lit([1 + band * minhash.rows for band in range(minhash.bands)])
    band_keys = F.transform(
        band_starts,
        lambda pos: F.xxhash64(pos, F.substring("signature", pos, minhash.rows)),
    )
    banded = unique_sets.select("doc_id", F.explode(band_keys).alias("key"))
    leader = F.min("doc_id").alias("group")
    buckets = banded.groupBy("key").agg(F.count("*").alias("n_rows"), leader)
    shared_buckets, n_shared = stage_and_count(buckets.filter("n_rows > 1"))
    banded = prefilter_by_batch_keys(banded, shared_buckets, n_shared, "key")
    members = join_lookup_table(
        banded, F.col("key"), shared_buckets, "bucket", spread=F.col("doc_id")
    )
    return members.select("bucket.group", "doc_id").dropna().distinct()


def _assign_to_min_leader(members: DataFrame) -> DataFrame:
    """Assign each document to its minimum leader's group, and flag the leader as `resident`."""
    min_leaders = (
        members.filter("doc_id > group")
        .groupBy("doc_id")
        .agg(F.min("group").alias("group"))
    )
    assignments = min_leaders.select(
        "group", F.explode(F.array("group", "doc_id")).alias("doc_id")
    )
    is_leader = F.col("doc_id") == F.col("group")
    return assignments.distinct().withColumns(
        {"component": F.col("doc_id"), "resident": is_leader}
    )


def _find_unresolved_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of groups that span multiple components.

    Documents outside their group's largest component are flagged as `resident`.
    """
    labelled = members.join(roots, "doc_id", "left")
    labelled = stage(
        labelled.select("group", "doc_id", F.nvl("root", "doc_id").alias("component"))
    )
    groups = labelled.groupBy("group", "component").count().groupBy("group")
    largest_component = F.max(F.struct("count", "component")).alias("top")
    group_sizes = groups.agg(F.sum("count").alias("n_rows"), largest_component)
    unresolved = stage(group_sizes.filter("top.count < n_rows"))
    joined = join_lookup_table(
        labelled, F.col("group"), unresolved, "split", spread=F.col("doc_id")
    )
    is_outside_largest = F.col("component") != F.col("split.top.component")
    return joined.filter(F.isnotnull("split")).select(
        *labelled.columns, is_outside_largest.alias("resident")
    )


class _CandidateVerifier:
    """Verifies a tile of candidates in two steps: signature pruning, then exact Jaccard."""

    def __init__(self, minhash: MinHash) -> None:
        self._method = minhash
        self._hurdles = minhash.hurdles()

    def prune(self, tile: pa.Table) -> pa.Table:
        """Return the rows whose signatures indicate a possible match in another component."""
        tile, test, comparisons = self._open(tile)
        components = tile["component"].to_numpy()
        keep_mask = np.zeros(len(tile), bool)
        for row, candidates in comparisons:
            needs_check = (components[candidates] != components[row]) & ~(
                keep_mask[candidates] & keep_mask[row]
            )
            if len(matches := test.survivors(row, candidates[needs_check])):
                keep_mask[row] = keep_mask[matches] = True
        return tile.filter(keep_mask)

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the edges of a spanning forest over the components connected by similar texts."""
        tile, test, comparisons = self._open(tile)
        component_ids, component_idx = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        shingle_sets = self._method.shingle_sets(tile["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocab, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets, in_row = np.split(shingle_ids, np.cumsum(sizes)[:-1]), np.zeros(
            len(vocab), bool
        )
        roots = np.arange(len(component_ids))
        for row, candidates in comparisons:
            is_disconnected = (
                roots[component_idx[candidates]] != roots[component_idx[row]]
            )
            candidates = test.survivors(row, candidates[is_disconnected])
            if not len(candidates):
                continue
            in_row[shingle_sets[row]] = True
            is_shared = in_row[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            in_row[shingle_sets[row]] = False
            offsets = np.cumsum(sizes[candidates]) - sizes[candidates]
            intersection_sizes = np.add.reduceat(is_shared, offsets, dtype=np.int64)
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            matches = candidates[
                100 * intersection_sizes >= self._method.percent * union_sizes
            ]
            roots = union_components(
                roots, np.full(len(matches), component_idx[row]), component_idx[matches]
            )
        return pa.table({"a": component_ids, "b": component_ids[roots]}).filter(
            component_ids != component_ids[roots]
        )

    def _open(
        self, tile: pa.Table
    ) -> tuple[pa.Table, SequentialTest, Iterator[tuple[int, np.ndarray]]]:
        """Return the tile with left rows first, its signature test, and (row, candidates) pairs."""
        tile = tile.sort_by([("left", "descending"), ("doc_id", "ascending")])
        test = SequentialTest(
            tile["signature"].to_pylist(), self._method.bands, self._hurdles
        )
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        return tile, test, ((row, right[right > row]) for row in left)

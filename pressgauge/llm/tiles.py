"""Pairwise comparison of the rows within a group, partitioned into tiles of bounded size.

Resident rows are compared with each other and with the group's non-resident rows; non-resident
rows are never compared with each other. A small group is a single tile. A large group is split into
blocks, with one tile per pair of blocks to compare, so no task holds an entire large group and row
pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressgauge.execution import stage
from pressgauge.operators.skew import join_lookup_table


def assign_tiles(
    df: DataFrame, id_column: str, share: Column, among_residents: bool = True
) -> DataFrame:
    """Replicate rows into tiles by `group` and `resident` flag, adding `tile`, `left` and `right`.

    `share` is the fraction of a block that a row occupies, and the hash of `id_column` determines
    its block. Each pair to compare appears in exactly one tile, with one row on the left side and
    the other on the right. A row can be on both sides. `df` is scanned twice.
    """
    resident = F.col("resident")

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, share).otherwise(0))), F.count_if(condition)
        )

    group_sizes = df.groupBy("group").agg(
        F.count("*").alias("n_rows"),
        count_blocks(resident).alias("home"),
        count_blocks(~resident).alias("away"),
    )
    large_groups = stage(group_sizes.filter(F.greatest("home", "away") > 1))
    joined = join_lookup_table(
        df, F.col("group"), large_groups, "blocks", spread=F.col(id_column)
    )

    # Resident blocks are numbered from 0, non-resident blocks from `n_resident_blocks`.
    is_small = F.isnull("blocks")
    n_resident_blocks = F.col("blocks.home")
    n_nonresident_blocks = F.col("blocks.away")
    id_hash = F.xxhash64(F.lit("block"), id_column)
    block = F.when(is_small, 0).when(resident, F.pmod(id_hash, n_resident_blocks))
    block = block.otherwise(n_resident_blocks + F.pmod(id_hash, n_nonresident_blocks))
    first = (
        F.lit(0)
        if among_residents
        else F.when(resident, n_resident_blocks).otherwise(0)
    )
    last = (
        F.when(resident, n_resident_blocks + n_nonresident_blocks).otherwise(
            n_resident_blocks
        )
        - 1
    )
    partner_blocks = F.when(is_small, F.lit([0])).when(
        first <= last, F.sequence(first, last)
    )

    partner_block = F.col("partner")
    return joined.withColumn("partner", F.explode(partner_blocks)).select(
        *df.columns,
        F.array(F.least(block, partner_block), F.greatest(block, partner_block)).alias(
            "tile"
        ),
        (resident & (block <= partner_block)).alias("left"),
        ((block >= partner_block) & (~resident | among_residents)).alias("right"),
    )


def apply_per_tile(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply `func` to the rows of each tile and return the combined results."""
    return tiles.groupBy("group", "tile").applyInArrow(lambda tile: func(tile), schema)


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges `src[i]`-`dst[i]` into `roots`, the lowest row index in each row's component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

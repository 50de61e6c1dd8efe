"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.operators.skew import unique_column_name


def to_valid_utf8(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_distinct(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to `size` distinct values of `key`, one row each, independently of partitioning.

    Rows are filtered map-side first, so little more than the sample itself is shuffled.
    """
    hash_col = unique_column_name(df, "draw")
    hashed = df.withColumn(hash_col, uniform_hash(F.lit("sample"), key))
    (n_distinct,) = hashed.agg(F.approx_count_distinct(hash_col)).first()
    candidates = stage(
        hashed.filter(F.col(hash_col) * n_distinct < 1.1 * size + 50).dropDuplicates(
            [hash_col]
        )
    )
    (cutoff,) = (
        candidates.select(hash_col)
        .orderBy(hash_col)
        .limit(size)
        .agg(F.max(hash_col))
        .first()
    )
    return candidates.filter(F.col(hash_col) <= cutoff).drop(hash_col)

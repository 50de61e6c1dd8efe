"""Skew-tolerant joins against lookup tables of any size, using broadcasting or key salting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pressgauge.execution import MAX_BROADCAST_ROWS

MAX_BROADCAST_BYTES = 16 << 20
MIN_HOT_ROWS = 10_000
MAX_SALTS = 1024
WATCHED_KEYS = 1000

# Hashes of the join keys that are frequent enough to need salting.
HotKeys = list[int]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table's row count and JSON size are within the broadcast limits."""
    row_sizes = table.select(F.octet_length(F.to_json(F.struct("*"))).alias("bytes"))
    row_count, total_bytes = (
        row_sizes.limit(MAX_BROADCAST_ROWS + 1)
        .agg(F.count("*"), F.sum("bytes"))
        .first()
    )
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def join_lookup_table(
    rows: DataFrame, key: Column, table: DataFrame, output_col: str, spread: Column
) -> DataFrame:
    """Add the row of `table` that matches `key` as the struct `output_col`, or null if unmatched.

    `table` must be cheap to rescan. Its first column is the unique, nullable join key, and its
    `n_rows` column is that key's frequency in `rows`. A small table is broadcast. Otherwise the
    rows of hot keys are salted by `spread`, and their lookup rows are replicated for each salt.
    Up to one key per shuffle partition is salted, so no remaining key can overload a partition.
    """
    lookup = table.select(F.struct("*").alias(output_col))
    lookup_key = F.col(output_col)[table.columns[0]]
    if fits_broadcast(table):
        return rows.join(F.broadcast(lookup), key.eqNullSafe(lookup_key), "left")

    hot_hashes = hot_keys(table)
    salt_col = unique_column_name(rows, f"{output_col}_salt")
    salt_values = F.sequence(F.lit(0), _salt_count(rows, lookup_key, hot_hashes) - 1)
    lookup = lookup.withColumn(salt_col, F.explode(salt_values))
    salt_matches = F.pmod(
        F.xxhash64(spread), _salt_count(rows, key, hot_hashes)
    ) == F.col(salt_col)
    return rows.join(lookup, key.eqNullSafe(lookup_key) & salt_matches, "left").drop(
        salt_col
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    hot_hashes: HotKeys,
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the `rows` of hot keys by `spread`.

    The rows of `table` with those keys are replicated for each salt, so `hot_hashes` never changes
    the result. Rows with a null key match nothing and are always salted.
    """
    key, salt_col = F.col(on), f"_{on}_salt"
    table_key = key.try_cast(
        rows.schema[on].dataType
    )  # The hash depends on the data type.
    salt_values = F.sequence(F.lit(0), _salt_count(rows, table_key, hot_hashes) - 1)
    replicated = table.withColumn(salt_col, F.explode(salt_values))
    num_salts = F.when(key.isNull(), MAX_SALTS).otherwise(
        _salt_count(rows, key, hot_hashes)
    )
    salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(spread), num_salts))
    return salted.join(replicated, [on, salt_col], how).drop(salt_col)


def hot_keys(key_counts: DataFrame) -> HotKeys:
    """Return hot key hashes from a (key, `n_rows`) table, at most one per shuffle partition."""
    frequent_keys = key_counts.filter(F.col("n_rows") >= MIN_HOT_ROWS).orderBy(
        F.desc("n_rows")
    )
    hashes = frequent_keys.select(F.xxhash64(key_counts.columns[0]))
    return [row[0] for row in hashes.take(_get_shuffle_partitions(key_counts))]


def observe_hot_keys(
    rows: DataFrame, key: str
) -> tuple[DataFrame, Callable[[], HotKeys]]:
    """Return the observed `rows` and a function that gets their hot key hashes after a write.

    A bounded-size sketch is computed during the write, so no extra pass is needed. It finds every
    key that accounts for at least 1% of the rows and at least twice `MIN_HOT_ROWS`.
    """
    observation = Observation()
    sketch_size = F.lit(WATCHED_KEYS)
    top_k = F.call_function(
        "approx_top_k", F.xxhash64(key), sketch_size, sketch_size
    ).alias("top")

    def get_hot_keys() -> HotKeys:
        return [
            key_hash
            for key_hash, count in observation.get["top"]
            if count >= MIN_HOT_ROWS
        ]

    return rows.observe(observation, top_k), get_hot_keys


def _salt_count(rows: DataFrame, key: Column, hot_hashes: HotKeys) -> Column:
    return F.when(
        F.xxhash64(key).isin(hot_hashes), min(_get_shuffle_partitions(rows), MAX_SALTS)
    ).otherwise(1)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

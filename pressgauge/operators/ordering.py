"""Order-dependent operations that avoid sending a whole table or hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.execution import stage

MIN_HOT_ROWS = 5000
MAX_BLOCKS = 4096
_ROW_BITS = 33  # monotonically_increasing_id stores the partition ID above these bits


def with_row_numbers(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add consecutive 1-based row numbers, sorted by `order`, which must uniquely identify a row.

    Each range partition is numbered by its own task. Only the partition sizes, one row per shuffle
    partition, are moved to a single task to compute the offsets.
    """
    indexed = stage(
        _range_partition_and_sort(rows, order).withColumn(
            "_slot", F.monotonically_increasing_id()
        )
    )
    indexed = indexed.withColumn("_range", F.shiftright("_slot", _ROW_BITS))
    partitions = indexed.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_slot").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = partitions.select(
        "_range", (rows_before - F.col("first") + 1).alias("_shift")
    )
    return indexed.join(F.broadcast(offsets), "_range").select(
        (F.col("_slot") + F.col("_shift")).alias(name), *rows.columns
    )


def compute_streaks(
    rows: DataFrame,
    key: str,
    order: str,
    value: str,
    seen: str,
    weight: Column | None = None,
) -> DataFrame:
    """Group each `key`'s consecutive rows with the same `value` into streaks (gaps and islands).

    `order` must be numeric and unique within a key; `value` and the timestamp `seen` must not be
    null. Each row counts `weight` times. The result has `key`, `stretch_no` (1-based), `value`,
    `length`, `first_order`, `last_order`, `first_seen`, `last_seen` and `next_seen`, which is the
    next streak's `first_seen`.

    A window partitioned by key alone would send all rows of a hot key to one task. The largest
    keys are therefore split by `order` into equal-sized buckets, streaks are computed per bucket,
    and only those at bucket boundaries are brought together for merging. The number of hot keys
    is capped at the number of buckets, so no other large key holds more than one bucket's share
    of the table.
    """
    num_buckets = min(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_BLOCKS
    )
    key_counts = rows.groupBy(F.xxhash64(key).alias("key_hash")).count()
    hot_keys = (
        key_counts.filter(F.col("count") >= MIN_HOT_ROWS)
        .orderBy(F.desc("count"))
        .take(num_buckets)
    )
    is_hot = F.xxhash64(key).isin([row.key_hash for row in hot_keys])

    non_hot_streaks = _compute_group_streaks(
        rows.filter(~is_hot), [key], order, value, seen, weight
    )
    if not hot_keys:
        return non_hot_streaks
    bucketed = _with_range_buckets(rows.filter(is_hot), order, num_buckets)
    partial_streaks = stage(
        _compute_group_streaks(bucketed, [key, "_block"], order, value, seen, weight)
    )
    return non_hot_streaks.unionByName(
        _merge_partial_streaks(partial_streaks, key, value)
    )


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _with_range_buckets(rows: DataFrame, order: str, num_buckets: int) -> DataFrame:
    """Add `_block`, the index of the row's approximate quantile bucket by `order`."""
    quantiles = rows.approxQuantile(
        order, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="_block").transform(
        rows
    )
    return bucketed.withColumn("_block", F.col("_block").cast("int"))


def _compute_group_streaks(
    rows: DataFrame,
    group: list[str],
    order: str,
    value: str,
    seen: str,
    weight: Column | None,
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(order)
    is_change = ~F.lag(value).over(window).eqNullSafe(F.col(value))
    flagged = rows.withColumns(
        {"_change": is_change.cast("int"), "_next": F.lead(seen).over(window)}
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn("stretch_no", F.sum("_change").over(running_window))
    return numbered.groupBy(*group, "stretch_no", value).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("length"),
        F.min(order).alias("first_order"),
        F.max(order).alias("last_order"),
        F.min_by(seen, order).alias("first_seen"),
        F.max_by(seen, order).alias("last_seen"),
        F.max_by("_next", order).alias("next_seen"),
    )


def _merge_partial_streaks(pieces: DataFrame, key: str, value: str) -> DataFrame:
    """Merge per-bucket streaks into streaks over the whole key."""
    pieces = pieces.withColumnRenamed("stretch_no", "piece_no")
    is_first = F.col("piece_no") == 1
    is_last = F.col("next_seen").isNull()

    window = Window.partitionBy(key).orderBy("first_order")
    is_change = ~F.lag(value).over(window).eqNullSafe(F.col(value))
    increment = F.when(is_first, is_change.cast("int")).otherwise(F.col("piece_no") - 1)
    boundary_streaks = pieces.filter(is_first | is_last).withColumn("_step", increment)
    boundary_streaks = boundary_streaks.withColumn(
        "stretch_no", F.sum("_step").over(window)
    )
    merged = boundary_streaks.groupBy(key, "stretch_no", value).agg(
        F.sum("length").alias("length"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.min_by("first_seen", "first_order").alias("first_seen"),
        F.max_by("last_seen", "last_order").alias("last_seen"),
        F.max_by("next_seen", "last_order").alias("next_seen"),
    )
    merged = merged.withColumn(
        "next_seen", F.coalesce("next_seen", F.lead("first_seen").over(window))
    )

    bucket_starts = boundary_streaks.filter(is_first & ~is_last).select(
        key, "_block", "stretch_no"
    )
    interior = pieces.filter(~is_first & ~is_last).join(bucket_starts, [key, "_block"])
    interior = interior.withColumn(
        "stretch_no", F.col("stretch_no") + F.col("piece_no") - 1
    )
    return merged.unionByName(interior.select(merged.columns))

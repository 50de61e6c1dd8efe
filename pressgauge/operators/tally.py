"""Per-key row counts across multiple tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows_by_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key in any table, one column per table, with one aggregation and no joins."""
    tagged = [
        table.select(*keys, F.lit(name).alias("_table"))
        for name, table in tables.items()
    ]
    counts = [F.count_if(F.col("_table") == name).alias(name) for name in tables]
    return reduce(DataFrame.unionByName, tagged).groupBy(*keys).agg(*counts)

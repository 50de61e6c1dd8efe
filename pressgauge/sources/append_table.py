"""Append-only table storage with tiered compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressgauge.sources.versions import BatchId, VersionedFolder

PARTS_PER_LEVEL = 16


class AppendTable:
    """An append-only table with atomic, idempotent batch writes.

    Tiered compaction merges `PARTS_PER_LEVEL` parts of one level into a single part of the next,
    so both the number of parts and the write amplification grow only logarithmically.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._folder = VersionedFolder(spark, path, "append table")
        self._schema = schema

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if no batch has been written."""
        part_paths = [path for paths in self._folder.parts.values() for path in paths]
        return self._folder.read_parts(part_paths, self._schema)

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append the rows, skipping the write if the batch was already committed."""
        if self._folder.has_applied(batch_id):
            return
        parts, level_name, df = compact_full_levels(self._folder, df, self._schema)
        if new_parts := self._folder.write_part(level_name, df):
            self._folder.publish(
                {**parts, level_name: parts.get(level_name, []) + new_parts}, batch_id
            )


def compact_full_levels(
    folder: VersionedFolder, df: DataFrame, schema: str
) -> tuple[dict[str, list[str]], str, DataFrame]:
    """Union `df` with the parts of each full level, stopping at the first level with capacity.

    Return the remaining parts, the name of that level and the combined DataFrame to write to it.
    """
    parts, level = folder.parts, 0
    while len(parts.get(level_name := f"level{level}", [])) + 1 >= PARTS_PER_LEVEL:
        df = df.unionByName(folder.read_parts(parts.pop(level_name), schema))
        level += 1
    return parts, level_name, df

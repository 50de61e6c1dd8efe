"""A persisted table with one row per key that supports upserts and deletes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressgauge.sources.append_table import compact_full_levels
from pressgauge.sources.versions import BatchId, VersionedFolder


class KeyedTable:
    """A merge-on-read table: upserts write only changed rows and reads take the latest per key.

    Parts are compacted level by level as in `AppendTable`, which keeps the number of versions per
    key low without rewriting the table for a series of small changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._folder = VersionedFolder(spark, path, "keyed table")
        self._schema = f"{schema}, _version bigint, _deleted boolean"
        self._keys = keys

    @property
    def exists(self) -> bool:
        """Whether any version has been committed, even an empty one."""
        return self._folder.version > 0

    def has_applied(self, batch: BatchId | None) -> bool:
        """Return whether the batch has already been applied to the table."""
        return self._folder.has_applied(batch)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first upsert.

        `prefilter` drops rows before the shuffle. If it keeps a row, it must also keep all later
        versions of the same key.
        """
        changelog = prefilter(self._log())
        latest = self._newest(changelog) if len(self._parts) > 1 else changelog
        return latest.filter(~F.col("_deleted")).drop("_version", "_deleted")

    def upsert(
        self,
        changes: DataFrame,
        batch: BatchId | None = None,
        deleted: Column | None = None,
    ) -> None:
        """Insert or update each key in `changes`, or delete it where `deleted` is true.

        `changes` must have at most one row per key. An already applied batch is skipped.
        """
        if self.has_applied(batch):
            return
        changes = changes.withColumns(
            {
                "_version": F.lit(self._folder.version + 1).cast("bigint"),
                "_deleted": F.lit(False) if deleted is None else deleted,
            }
        ).select(self._log().columns)
        parts, role, merged = compact_full_levels(self._folder, changes, self._schema)
        if merged is not changes:
            merged = self._newest(merged)
        # Keep tombstones as long as an older part may still contain the deleted key.
        new_parts = self._folder.write_part(
            role, merged if parts else merged.filter("NOT _deleted")
        )
        self._folder.publish({**parts, role: parts.get(role, []) + new_parts}, batch)

    @property
    def _parts(self) -> list[str]:
        return [path for paths in self._folder.parts.values() for path in paths]

    def _log(self) -> DataFrame:
        return self._folder.read_parts(self._parts, self._schema)

    def _newest(self, changelog: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("_version"))
        )
        return (
            changelog.withColumn("_age", row_num)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

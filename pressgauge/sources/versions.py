"""Atomic commits for data stored as plain files.

Spark writes each change to a new directory, called a *part*. The change is committed by creating a
small versioned manifest that lists the active parts. A job that fails before committing leaves the
previous manifest, and so the previous data, untouched. Data is never overwritten: parts that later
manifests no longer reference remain in place until a retention policy removes them.

Outputs for external consumers also have a stable path: `current/NAME/manifest` lists the active
files, one per line, which Hive, Trino and Athena read as a symlink table.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pressgauge.execution import observe_count
from pressgauge.files import Folder, UniqueFolder
from pressgauge.sources.schemas import empty_table


class BatchId(NamedTuple):
    """Idempotency key for a write: a writer ID and a monotonically increasing batch number."""

    writer: str
    number: int = 0


class ConcurrentWriteError(RuntimeError):
    """Another job published a new version after this job read its snapshot."""


class VersionedFolder:
    """A snapshot of a folder's latest version when opened, with methods to publish the next one.

    Writers declare the `kind` of data they store. Opening a folder of a different kind fails, so
    that a misconfigured path cannot replace the store with a report.
    """

    def __init__(self, spark: SparkSession, path: str, kind: str | None = None) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._manifests = Folder(spark, f"{self.path}/_versions")
        self._manifest = {"kind": kind, "version": 0, "parts": {}, "batches": {}}
        latest_manifest = (
            self._manifests.last_name("*.json") if self._root.is_folder() else None
        )
        if latest_manifest:
            self._manifest = json.loads(self._manifests.read_text(latest_manifest))
        if kind not in (None, self.kind):
            raise FileExistsError(
                f"{self.path} is in use as {self.kind}, not as {kind}"
            )

    @property
    def kind(self) -> str | None:
        """The kind of data stored in the folder."""
        return self._manifest["kind"]

    @property
    def version(self) -> int:
        """The current version number, or 0 if nothing has been published."""
        return self._manifest["version"]

    @property
    def parts(self) -> dict[str, list[str]]:
        """The paths of the active parts, keyed by writer-assigned role."""
        return {
            role: [name if "/" in name else f"{self.path}/{name}" for name in names]
            for role, names in self._manifest["parts"].items()
        }

    @property
    def facts(self) -> dict:
        """Metadata that the writer recorded for this version to avoid scanning the data."""
        return self._manifest.get("facts", {})

    def owns(self, part: str) -> bool:
        """Return whether a part was written to this folder rather than referenced externally."""
        return part.startswith(f"{self.path}/part=")

    def has_applied(self, batch: BatchId | None) -> bool:
        """Return whether the batch is already committed as of this version."""
        return (
            batch is not None
            and self._manifest["batches"].get(batch.writer, -1) >= batch.number
        )

    def read_parts(
        self, parts: Sequence[str], schema: str, **options: str
    ) -> DataFrame:
        """Read the given Parquet parts, or return an empty DataFrame if there are none."""
        if not parts:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).options(**options).parquet(*parts)

    def new_part(self, role: str) -> UniqueFolder:
        """Return a unique directory for a new part, invisible to readers until published."""
        return UniqueFolder(
            self.spark, self.path, f"part={self.version + 1:08d}-{role}"
        )

    def write_part(
        self, role: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> list[str]:
        """Write an unpublished Parquet part and return `[path]`, or `[]` if `df` is empty."""
        part = self.new_part(role)
        df, get_row_count = observe_count(df)
        df.write.partitionBy(*partition_by).parquet(part.path)
        if get_row_count():
            return [part.path]
        part.remove()
        return []

    def publish(
        self,
        parts: Mapping[str, Sequence[str]],
        batch: BatchId | None = None,
        **facts: object,
    ) -> None:
        """Commit a version containing exactly these parts, failing on a concurrent write."""
        manifest = {
            "kind": self.kind,
            "version": self.version + 1,
            "parts": {
                role: list(map(self._name, paths)) for role, paths in parts.items()
            },
            "batches": {**self._manifest["batches"], **dict([batch] if batch else [])},
            "facts": self.facts | facts,
        }
        try:
            self._manifests.create_text(
                f"{self.version + 1:08d}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed while this job ran"
            ) from error
        self._manifest = manifest

    def publish_outputs(self, parts: Mapping[str, Sequence[str]]) -> None:
        """Publish the parts and update the symlink manifests, emptying those of dropped outputs."""
        self.publish(parts)
        current_dir = Folder(self.spark, f"{self.path}/current")
        for role in {*current_dir.names(), *parts}:
            manifest_lines = [
                f"{part}/{name}\n"
                for part in parts.get(role, [])
                for name in Folder(self.spark, part).names()
                if name.startswith("part-")
            ]
            current_dir.write_text(f"{role}/manifest", "".join(manifest_lines))

    def superseded(self) -> list[str]:
        """Return the inactive parts, excluding any that may belong to an in-progress write."""
        active_paths = {path for paths in self.parts.values() for path in paths}
        next_prefix = f"part={self.version + 1:08d}"
        candidates = [
            f"{self.path}/{name}" for name in self._root.names() if name < next_prefix
        ]
        return [
            path for path in candidates if self.owns(path) and path not in active_paths
        ]

    def _name(self, part: str) -> str:
        """Return a part's manifest entry, relative for owned parts so the folder can be moved."""
        return part.rpartition("/")[2] if self.owns(part) else part


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically replace the contents of the table at `path` with `df` and read it back."""
    folder = VersionedFolder(df.sparkSession, path, "table")
    part = folder.new_part("table")
    df.write.parquet(part.path)
    folder.publish_outputs({"table": [part.path]})
    return df.sparkSession.read.schema(df.schema).parquet(part.path)


def current_path(spark: SparkSession, path: str, role: str = "table") -> str:
    """Return the path of a role's latest active part, for consumers that read files directly."""
    parts = VersionedFolder(spark, path).parts.get(role)
    if not parts:
        raise FileNotFoundError(f"no {role} has been published at {path}")
    return parts[-1]

"""The article store: Parquet files partitioned by publication month."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pressgauge.files import Folder
from pressgauge.functions.times import utc_month
from pressgauge.period import Period
from pressgauge.sources.schemas import NEWS_SCHEMA, NEWS_COLUMNS, empty_table
from pressgauge.sources.versions import BatchId, VersionedFolder

# Stored rows extend the news columns with lineage: the collector run, the landed payload or row
# (`seq`) and the position within the payload. These columns are null for adopted rows.
STORED_SCHEMA = f"{NEWS_SCHEMA}, channel string, run_seq bigint, seq bigint, pos int"
STORED_COLUMNS = (*NEWS_COLUMNS, "channel", "run_seq", "seq", "pos")
MONTH_COLUMN = "published_month"
ADOPTED_ROLE = "adopted"
STORE_KIND = "news store"
IDS_PER_FILE = 1 << 18


class StoreStats(NamedTuple):
    """A store's article count and maximum article id (0 if the store is empty)."""

    articles: int
    last_id: int


def file_partition_key() -> list[Column]:
    """Return the per-file key: month and id bucket. Ids are unique, so file size is bounded."""
    return [utc_month("published_at"), F.floor(F.col("id") / IDS_PER_FILE)]


class NewsStore:
    """A snapshot of the store at the time it was opened, plus this instance's own writes.

    Parquet cannot be updated in place, and joining labels to articles on every read would
    shuffle the whole store. Instead, files are tracked under three roles:

    - `base`: adopted or rewritten files, whose rows may or may not have a sentiment;
    - `appended`: new articles, all unscored;
    - `scored`: files from which only the rows with a sentiment are read.

    Scoring rewrites only the unscored rows as a `scored` part, which supersedes the `appended`
    parts and the unscored rows of `base`. Relabelling rewrites only the affected months, which are
    then filtered out of all earlier parts. Reads are always plain scans.
    """

    def __init__(self, folder: VersionedFolder) -> None:
        self._folder = folder
        self._extent = folder.facts.get("extent")

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a news store exists at `path`."""
        return VersionedFolder(spark, path).kind == STORE_KIND

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> NewsStore:
        """Open an existing store. Raise if it is missing, to avoid producing an empty report."""
        folder = VersionedFolder(spark, path, STORE_KIND)
        if not folder.version:
            raise FileNotFoundError(f"there is no news store at {path}")
        return cls(folder)

    @classmethod
    def open_or_create(cls, spark: SparkSession, path: str) -> NewsStore:
        """Open the store, creating an empty one if it does not exist."""
        folder = VersionedFolder(spark, path, STORE_KIND)
        if not folder.version:
            if any(".parquet" in name for name in Folder(spark, path).names()):
                raise FileExistsError(
                    f"{path} holds plain Parquet files; adopt them into a store"
                )
            folder.publish({})
        return cls(folder)

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, news_path: str) -> NewsStore:
        """Create a store as a shallow clone of a plain Parquet table or another store.

        The source files are never copied or modified. They must stay in place until the new
        store has been compacted.
        """
        folder = VersionedFolder(spark, path, STORE_KIND)
        source_folder = Folder(spark, news_path)
        if folder.version:
            raise FileExistsError(f"there already is a news store at {path}")
        if not source_folder.exists():
            raise FileNotFoundError(f"there is no news table at {news_path}")
        source_store = VersionedFolder(spark, news_path, STORE_KIND)
        parts = (
            source_store.parts
            if source_store.version
            else {"base": [source_folder.path]}
        )
        folder.publish(parts, **source_store.facts)
        return cls(folder)

    @property
    def path(self) -> str:
        """The store's root path."""
        return self._folder.path

    def has_applied(self, batch: BatchId | None) -> bool:
        """Return whether the batch has already been appended."""
        return self._folder.has_applied(batch)

    def read(self, period: Period | None = None) -> DataFrame:
        """Return all articles, or those published in `period` with other months pruned."""
        return self.read_with_origin(period).select(*NEWS_COLUMNS)

    def read_with_origin(
        self, period: Period | None = None, flag_adopted: bool = False
    ) -> DataFrame:
        """Like `read`, but include the lineage columns.

        With `flag_adopted`, the `ADOPTED_ROLE` column marks rows still stored in an adopted file.
        It is a literal in each scan, so filtering on it prunes entire scans.
        """
        if period is None:
            return self.read_months(None, flag_adopted)
        months = [f"{day:%Y-%m}" for day in period.months()]
        return self.read_months(months, flag_adopted).filter(period.contains())

    def read_months(
        self, months: Sequence[str] | None, flag_adopted: bool = False
    ) -> DataFrame:
        """Like `read_with_origin`, for the given months (e.g. 2024-09), or all months if None."""
        scored = self._scan(self._parts("scored"), months, flag_adopted).filter(
            F.isnotnull("sentiment")
        )
        return self._scan(
            self._parts("base", "appended"), months, flag_adopted
        ).unionByName(scored)

    def extent(self) -> StoreStats:
        """Return the stats saved by the last write. If absent, scan once and cache the result."""
        self._extent = (
            self._extent or self.read().agg(*_store_stats_aggregates()).first()
        )
        return StoreStats(*self._extent)

    def backlog(self) -> DataFrame:
        """Return the articles without a sentiment, skipping previously scored files."""
        return self._scan(self._parts("base", "appended")).filter(
            F.col("sentiment").isNull()
        )

    def append(self, articles: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Append articles as unscored and return the written rows. Empty input is a no-op."""
        unscored = articles.withColumn("sentiment", F.lit(None).cast("string"))
        old_stats = self.extent()
        observation = Observation()
        new_parts = self._write(
            "appended", unscored.observe(observation, *_store_stats_aggregates())
        )
        if new_parts:
            batch_stats = StoreStats(**observation.get)
            appended_parts = self._parts("appended") + new_parts
            new_stats = old_stats.articles + batch_stats.articles, max(
                old_stats.last_id, batch_stats.last_id
            )
            self._folder.publish(
                {**self._folder.parts, "appended": appended_parts},
                batch,
                extent=new_stats,
            )
            self._extent = new_stats
        return self._scan(new_parts)

    def replace_backlog(self, scored: DataFrame) -> None:
        """Replace `backlog()` with `scored`, which must hold the same rows, each with a sentiment."""
        new_parts = self._write("scored", scored)
        self._folder.publish({"scored": self._parts("scored", "base") + new_parts})

    def replace_months(self, months: Sequence[str], articles: DataFrame) -> None:
        """Overwrite `months` with relabelled `articles`, which must have the same ids."""
        parts = self._folder.parts
        new_parts = self._write("base", articles)
        replaced = {
            _name(p): sorted({*self._replaced(p), *months}) for p in self._parts(*parts)
        }
        self._folder.publish(
            {**parts, "base": self._parts("base") + new_parts}, replaced=replaced
        )

    def replace_all(self, articles: DataFrame) -> None:
        """Overwrite the store with `articles`, which must have the `read_with_origin` columns."""
        self._folder.publish(
            {"base": self._write("base", articles)}, extent=None, replaced={}
        )
        self._extent = None

    def compact(self) -> None:
        """Compact the small files from daily runs into a few evenly sized files per month."""
        by_month = self.read_with_origin().withColumn(
            MONTH_COLUMN, utc_month("published_at")
        )
        self.replace_all(by_month.hint("rebalance", MONTH_COLUMN))

    def _parts(self, *roles: str) -> list[str]:
        parts = self._folder.parts
        return [path for role in roles for path in parts.get(role, [])]

    def _write(self, role: str, articles: DataFrame) -> list[str]:
        rows = articles.select(
            *STORED_COLUMNS, utc_month("published_at").alias(MONTH_COLUMN)
        )
        return self._folder.write_part(role, rows, partition_by=[MONTH_COLUMN])

    def _replaced(self, part: str) -> tuple[str, ...]:
        """Return the months in `part` that later parts have superseded."""
        return tuple(self._folder.facts.get("replaced", {}).get(_name(part), ()))

    def _scan(
        self,
        parts: list[str],
        months: Sequence[str] | None = None,
        flag_adopted: bool = False,
    ) -> DataFrame:
        columns = (*STORED_COLUMNS, ADOPTED_ROLE) if flag_adopted else STORED_COLUMNS
        folder = self._folder
        part_groups = defaultdict(list)
        scans = []
        for part in parts:
            part_groups[
                None if folder.owns(part) else part, self._replaced(part)
            ].append(part)
        for (adopted_path, replaced_months), paths in part_groups.items():
            if adopted_path:
                scan = folder.read_parts(paths, STORED_SCHEMA).withColumn(
                    MONTH_COLUMN, utc_month("published_at")
                )
            else:
                scan = folder.read_parts(
                    paths,
                    f"{STORED_SCHEMA}, {MONTH_COLUMN} string",
                    basePath=folder.path,
                )
            if months is not None:
                scan = scan.filter(
                    F.col(MONTH_COLUMN).isin(
                        [m for m in months if m not in replaced_months]
                    )
                )
            elif replaced_months:
                scan = scan.filter(~F.col(MONTH_COLUMN).isin(*replaced_months))
            scans.append(
                scan.withColumn(ADOPTED_ROLE, F.lit(bool(adopted_path))).select(
                    *columns
                )
            )
        if not scans:
            return empty_table(
                folder.spark, f"{STORED_SCHEMA}, {ADOPTED_ROLE} boolean"
            ).select(*columns)
        return reduce(DataFrame.unionByName, scans)


def _store_stats_aggregates() -> list[Column]:
    return [
        F.count("*").alias("articles"),
        F.greatest(F.max("id"), F.lit(0)).alias("last_id"),
    ]


def _name(part: str) -> str:
    return part.rpartition("/")[2]

"""Incremental ingestion of landed feed and API payloads into the news store."""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pressgauge.execution import repartition_if_small, stage, staging
from pressgauge.files import Folder
from pressgauge.jobs.cycles import run_periodically
from pressgauge.jobs.ingest import save_articles
from pressgauge.operators.normalize import articles_from_feeds, articles_from_responses
from pressgauge.sources.append_table import AppendTable
from pressgauge.sources.feeds import has_entry_end_tag
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.schemas import TABLE_SCHEMAS, empty_table
from pressgauge.sources.search_api import response_items
from pressgauge.sources.tables import Tables
from pressgauge.sources.versions import BatchId
from pressgauge.streaming.batches import Sink, start_foreach_batch

log = logging.getLogger(__name__)

LANDED = ("feed_payloads", "api_responses")
# Size is part of the key, so a file that has grown since it was read is treated as new.
_FILE = ["file_path", "file_size"]


def ingest_landed(
    tables: Tables, store_path: str, checkpoint: str, sanitize: bool = False
) -> None:
    """Run one ingest cycle over the unprocessed files in `feed_payloads` and `api_responses`.

    Collection runs must land complete and in order. A cycle reads both folders together and orders
    the records by run, so the result does not depend on how runs are split across cycles. There is
    no watermark: the store itself tracks every URL, so late articles are never dropped.

    Bad payloads are only logged. Unreadable files, such as those still being uploaded, are logged
    and retried in every later cycle: a ledger in the checkpoint directory lists the ingested files,
    and each cycle ends by backfilling any that are missing from it.
    """
    NewsStore.open_or_create(tables.spark, store_path)
    cycle = _IngestCycle(tables, store_path, f"{checkpoint}/saved_files", sanitize)
    payloads = _union_by_name(
        [_with_file_metadata(tables.stream(name)) for name in LANDED]
    )
    start_foreach_batch(
        payloads, cycle.take_batch, Sink(store_path, checkpoint)
    ).awaitTermination()
    cycle.catch_up()


def run_ingest_loop(
    tables: Tables,
    store_path: str,
    checkpoint: str,
    every: timedelta = timedelta(hours=24),
    cycles: int | None = None,
    sanitize: bool = False,
) -> None:
    """Run `ingest_landed` at a fixed interval, indefinitely unless `cycles` is given.

    Each cycle reloads the roster and the catalog. A failed cycle is logged, and the next one
    retries its files from the checkpoint before processing newer ones.
    """
    run_periodically(
        partial(ingest_landed, tables, store_path, checkpoint, sanitize), every, cycles
    )


class _IngestCycle:
    def __init__(
        self, tables: Tables, store_path: str, ledger_path: str, sanitize: bool
    ) -> None:
        self._tables = tables
        self._store_path = store_path
        self._roster = tables.roster()
        self._allowed = tables.allowlist() if sanitize else None
        self._ledger = AppendTable(
            tables.spark, ledger_path, "file_path string, file_size bigint"
        )

    def take_batch(self, payloads: DataFrame, batch: BatchId) -> None:
        """Ingest a micro-batch, or defer it to `catch_up` if any of its files is unreadable."""
        try:
            payloads = _parse_payloads(payloads)
        except Exception as error:
            if not _is_file_read_error(error):
                raise
            return
        self._save(payloads, batch)
        self._ledger.append(payloads.select(_FILE).distinct(), batch)

    @staging()
    def catch_up(self) -> None:
        """Backfill the landed files that are missing from the ledger and are now readable."""
        spark = self._tables.spark
        payload_dfs = []
        ledger_dfs = []
        for name in LANDED:
            if not Folder(spark, self._tables.path(name)).exists():
                continue
            listing = _with_file_metadata(
                spark.read.load(self._tables.path(name), "binaryFile")
            )
            pending = listing.join(self._ledger.read(), _FILE, "anti")
            files = [row.path for row in pending.select("path").collect()]
            unreadable = self._unreadable(name, files) if files else []
            if readable := sorted({*files} - {*unreadable}):
                payload_dfs.append(
                    _with_file_metadata(self._tables.read_files(name, readable))
                )
                ledger_dfs.append(
                    pending.filter(~F.col("path").isin(unreadable)).select(_FILE)
                )
        if payload_dfs:
            empty_dfs = [empty_table(spark, TABLE_SCHEMAS[name]) for name in LANDED]
            self._save(
                _parse_payloads(_union_by_name(payload_dfs + empty_dfs)), batch=None
            )
            self._ledger.append(_union_by_name(ledger_dfs))

    def _unreadable(self, name: str, files: list[str]) -> list[str]:
        """Return the files that cannot be read in full, isolating them by bisection."""
        try:
            self._tables.read_files(name, files).write.format("noop").mode(
                "append"
            ).save()
            return []
        except Exception as error:
            if not _is_file_read_error(error):
                raise
        if mid := len(files) // 2:
            return self._unreadable(name, files[:mid]) + self._unreadable(
                name, files[mid:]
            )
        log.warning("%s cannot be read; the next cycle will try it again", files[0])
        return files

    def _save(self, payloads: DataFrame, batch: BatchId | None) -> None:
        is_feed = F.isnotnull("feed_url")
        catalog = self._tables.read("feed_catalog")
        articles = articles_from_feeds(payloads.filter(is_feed), catalog, self._allowed)
        articles = articles.unionByName(
            articles_from_responses(payloads.filter(~is_feed))
        )
        store = NewsStore.open(payloads.sparkSession, self._store_path)
        save_articles(store, articles, self._roster, batch, once=True)


def _parse_payloads(payloads: DataFrame) -> DataFrame:
    """Read the files once, parse the API responses' `items`, and log failed or empty payloads."""
    is_feed = F.isnotnull("feed_url")
    metrics = Observation()
    parsed = repartition_if_small(payloads, "payload_seq").withColumn(
        "items", response_items()
    )
    parsed = parsed.withColumn("body", F.when(is_feed, F.col("body")))
    is_bad = F.when(is_feed, ~has_entry_end_tag(F.col("body"))).otherwise(
        F.isnull("items")
    )
    bad_seq = F.when(is_bad, F.col("payload_seq"))
    parsed = stage(
        parsed.observe(
            metrics, F.count(bad_seq).alias("count"), F.min(bad_seq).alias("first")
        )
    )
    if metrics.get["count"]:
        log.warning(
            "%(count)d payloads failed or were empty, from number %(first)d on",
            metrics.get,
        )
    return parsed


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select("*", *(f"_metadata.{column}" for column in _FILE))


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _is_file_read_error(error: Exception) -> bool:
    return "FAILED_READ_FILE" in str(error)

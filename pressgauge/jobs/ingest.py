"""Ingest collected articles into the news store."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import (
    run_concurrently,
    repartition_if_small,
    stage,
    stage_and_count,
    staging,
)
from pressgauge.operators import normalize
from pressgauge.operators.backfill import response_counts
from pressgauge.operators.classify import classify
from pressgauge.operators.dedup import (
    INSERTION_ORDER,
    ORIGIN_COLUMNS,
    deduplicate_new_articles,
    prefilter_by_batch_keys,
)
from pressgauge.operators.ordering import with_row_numbers
from pressgauge.operators.skew import fits_broadcast
from pressgauge.roster import Roster
from pressgauge.sources.downloads import unread_downloads
from pressgauge.sources.news_csv import read_news_csv
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.search_api import with_items
from pressgauge.sources.tables import Tables
from pressgauge.sources.versions import BatchId, replace_table

log = logging.getLogger(__name__)

# At or above this size, shuffling all stored URLs costs more than staging the batch to prefilter.
LARGE_STORE_ROWS = 10_000_000
# Location of the latest search report, relative to the store directory.
SEARCH_REPORT = "searches"


class SaveResult(NamedTuple):
    """The inserted `rows`, as read back from the store, and their counts by category."""

    rows: DataFrame
    by_category: dict[str, int]


def select_new_articles(
    articles: DataFrame, stored: DataFrame, roster: Roster
) -> DataFrame:
    """Return the articles a save would insert: per new URL, the first to mention a politician."""
    return deduplicate_new_articles(_prepare_candidates(articles, roster), stored)


@staging()
def save_articles(
    store: NewsStore,
    articles: DataFrame,
    roster: Roster,
    batch: BatchId | None = None,
    once: bool = False,
    order: Sequence[str] = INSERTION_ORDER,
) -> SaveResult:
    """Atomically append new articles (see `select_new_articles`), with sequential ids in `order`.

    Saving the same articles again duplicates those without a URL. With `once`, they are
    deduplicated by origin, so the save is idempotent. A replayed `batch` is skipped at no cost.
    """
    if store.has_applied(batch):
        log.info("batch %s is already in %s", batch, store.path)
        return SaveResult(store.read_with_origin().limit(0), {})

    stored = store.read_with_origin().select(
        "url", *ORIGIN_COLUMNS if once or batch else ()
    )
    candidates = _prepare_candidates(articles, roster)
    store_stats = store.extent()
    if store_stats.articles >= LARGE_STORE_ROWS:
        candidates, stored = _prefilter_join_inputs(candidates, stored)
    with_ids = with_row_numbers(
        deduplicate_new_articles(candidates, stored, order), order, "id"
    )
    with_ids = with_ids.withColumn("id", F.col("id") + store_stats.last_id)

    observation = Observation()
    counts = [
        F.count_if(F.col("category") == name).alias(name) for name in roster.categories
    ]
    inserted = store.append(with_ids.observe(observation, *counts), batch)
    by_category = {name: count for name, count in observation.get.items() if count}
    log.info(
        "inserted %d articles into %s: %s",
        sum(by_category.values()),
        store.path,
        by_category,
    )
    return SaveResult(inserted, by_category)


def ingest_feeds(
    tables: Tables,
    store_path: str,
    sanitize: bool = False,
    downloads: str | None = None,
) -> SaveResult:
    """Ingest articles from `feed_payloads`, creating the store if it does not exist.

    HTML is stored unchanged unless `sanitize` is set. If a `downloads` directory is given,
    payloads are read from the raw files in it that this store has not yet processed.
    """
    allowlist = tables.allowlist() if sanitize else None
    with _read_payloads(tables, "feed_payloads", store_path, downloads) as payloads:
        articles = normalize.articles_from_feeds(
            payloads, tables.read("feed_catalog"), allowlist
        )
        return _save(tables, store_path, articles, once=bool(downloads))


@staging()
def ingest_responses(
    tables: Tables, store_path: str, downloads: str | None = None
) -> SaveResult:
    """Ingest articles from `api_responses` or unprocessed `downloads`, and report per-search counts.

    The report is logged and published as the `SEARCH_REPORT` table in the store directory.
    """
    with _read_payloads(tables, "api_responses", store_path, downloads) as payloads:
        responses = stage(with_items(payloads))
        articles = normalize.articles_from_responses(responses)
        NewsStore.open_or_create(tables.spark, store_path)

        def publish_report() -> None:
            log_search_counts(
                replace_table(
                    response_counts(responses), f"{store_path}/{SEARCH_REPORT}"
                )
            )

        save = partial(_save, tables, store_path, articles, once=bool(downloads))
        return run_concurrently(tables.spark, [save, publish_report])[0]


def ingest_collected(tables: Tables, store_path: str) -> SaveResult:
    """Ingest articles from `raw_articles`, creating the store if it does not exist."""
    articles = normalize.articles_from_collected(tables.texts("raw_articles"))
    return _save(tables, store_path, articles)


def import_csv(spark: SparkSession, csv_path: str, store_path: str) -> None:
    """Load a CSV in the export format into a new store, preserving ids, labels and sentiments.

    CSV does not distinguish null from ''. An empty source, title or content becomes '', and an
    empty URL or sentiment becomes null.
    """
    news = read_news_csv(spark, csv_path).fillna(
        "", subset=["source", "title", "content"]
    )
    store = NewsStore.open_or_create(spark, store_path)
    stored = store.read_with_origin()
    if not stored.isEmpty():
        raise FileExistsError(f"the news store at {store_path} already holds articles")
    store.replace_all(stored.unionByName(news, allowMissingColumns=True))


def log_search_counts(counts: DataFrame) -> None:
    """Log each row of `response_counts`, at warning level if it has failed responses."""
    for row in counts.sortWithinPartitions(
        "politician", "month_start"
    ).toLocalIterator():
        log.log(
            logging.WARNING if row.failed else logging.INFO,
            "%(politician)s %(month_start).7s: %(articles)d items, "
            "%(failed)d of %(responses)d responses failed",
            row.asDict(),
        )


@contextmanager
def _read_payloads(
    tables: Tables, name: str, store_path: str, downloads: str | None
) -> Iterator[DataFrame]:
    if not downloads:
        yield tables.texts(name)
        return
    checkpoint_path = f"{store_path}/read_downloads/{name}"
    with unread_downloads(
        tables.spark, name, f"{downloads}/{name}", checkpoint_path
    ) as payloads:
        yield repartition_if_small(payloads, "payload_seq")


def _prefilter_join_inputs(
    candidates: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop most irrelevant rows from both sides of the deduplication join before the shuffle."""
    candidates, candidate_count = stage_and_count(candidates)
    stored = stage(
        prefilter_by_batch_keys(stored.dropna("all"), candidates, candidate_count)
    )
    stored_urls = stored.select("url").dropna()
    if fits_broadcast(stored_urls):
        candidates = candidates.join(F.broadcast(stored_urls), "url", "anti")
    return candidates, stored


def _prepare_candidates(articles: DataFrame, roster: Roster) -> DataFrame:
    return classify(articles, roster).drop("mentions", "published_raw")


def _save(
    tables: Tables, store_path: str, articles: DataFrame, once: bool = False
) -> SaveResult:
    store = NewsStore.open_or_create(tables.spark, store_path)
    return save_articles(store, articles, tables.roster(), once=once)

"""Queries over the collector's raw data: feed documents, search responses and their articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.functions.times import (
    collected_time,
    feed_time,
    format_iso_timestamp,
    truncate_to_seconds,
)
from pressgauge.jobs.ingest import log_search_counts
from pressgauge.operators import backfill, collection, normalize
from pressgauge.period import DEFAULT_PERIOD, Period
from pressgauge.sources.feeds import ENTRY_FIELDS, parse_feeds
from pressgauge.sources.search_api import ITEM_FIELDS, parse_responses, with_items
from pressgauge.sources.tables import Tables


def feed_entries_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw RSS and Atom documents into entries, recovering what it can from malformed ones."""
    payloads = Tables(spark, data_dir).payloads("feed_payloads")
    return parse_feeds(payloads).select(
        "payload_seq", "entry_pos", "feed_url", *ENTRY_FIELDS
    )


def feed_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's raw and UTC date. Entries with a null `utc` are dropped downstream."""
    entries = Tables(spark, data_dir).read("feed_entries")
    return entries.select(
        "seq", "published", format_iso_timestamp(feed_time("published")).alias("utc")
    )


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries with a valid date from all polled feeds, catalogued or not."""
    entries = normalize.filter_dated_entries(
        Tables(spark, data_dir).read("feed_entries")
    )
    return entries.select("seq", "feed_url", "title", "link", "published_at")


def feed_source_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join entries to the feed catalog, returning one row per entry and matching outlet."""
    tables = Tables(spark, data_dir)
    entries = normalize.join_feed_catalog(
        tables.read("feed_entries"), tables.read("feed_catalog")
    )
    return entries.select("seq", "feed_seq", "source", "feed_url")


def feed_articles_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize dated entries of catalogued feeds into articles, with the catalog's `source`."""
    tables = Tables(spark, data_dir)
    articles = normalize.articles_from_entries(
        tables.read("feed_entries"), tables.read("feed_catalog")
    )
    return articles.select(
        "seq", "feed_seq", "source", "title", "url", "published_at", "content"
    )


def feed_markup_sanitize(
    spark: SparkSession, data_dir: str, entries: str = "feed_entries"
) -> DataFrame:
    """Sanitize the HTML of each entry's summary and content versions, making links absolute.

    `entries` may name any table with the `feed_entries` schema.
    """
    tables = Tables(
        spark, data_dir, {"feed_entries": Tables(spark, data_dir).path(entries)}
    )
    texts = normalize.explode_entry_texts(tables.texts("feed_entries"))
    sanitized = normalize.sanitize_entries(texts, ["html"], tables.allowlist())
    return sanitized.select("seq", "part", "version_no", "link", "html")


def api_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw items of valid search responses, with nulls for missing fields."""
    responses = Tables(spark, data_dir).payloads("api_responses")
    return parse_responses(responses).select("payload_seq", "item_pos", *ITEM_FIELDS)


def api_articles_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert search results to articles labelled with the queried politician; log failures."""
    responses = stage(with_items(Tables(spark, data_dir).payloads("api_responses")))
    log_search_counts(backfill.response_counts(responses))
    return normalize.articles_from_responses(responses).select(
        F.col("seq").alias("payload_seq"),
        F.col("pos").alias("item_pos"),
        *("politician", "source", "title", "url", "published_raw", "content"),
    )


def union_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union feed and API articles into one batch in arrival order, without deduplicating."""
    tables = Tables(spark, data_dir)
    batch = normalize.union_in_arrival_order(
        normalize.articles_from_entries(
            tables.read("feed_entries"), tables.read("feed_catalog")
        ),
        normalize.articles_from_responses(tables.payloads("api_responses")),
    )
    return batch.select(
        *("arrival_no", "run_seq", "channel"),
        *("source", "title", "url", "published_raw", "content", "politician"),
    )


def publish_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each collected article's publication time, flagging fallbacks to the fetch time."""
    articles = Tables(spark, data_dir).read("raw_articles")
    parsed = articles.withColumn("stated", collected_time("published_raw"))
    return parsed.select(
        "seq",
        F.coalesce("stated", truncate_to_seconds("fetched_at")).alias("published_at"),
        F.col("stated").isNull().alias("used_clock"),
    )


def api_request_plan(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the search requests for a backfill: one per politician and calendar month."""
    return backfill.build_request_plan(
        Tables(spark, data_dir).read("politicians"), period
    )


def api_backfill_counts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count responses, failures and articles per planned request across all runs."""
    responses = Tables(spark, data_dir).read("api_responses")
    return backfill.backfill_counts(
        responses, api_request_plan(spark, data_dir, period)
    )


def api_backfill_gaps(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find the searches in each run that are missing, failed or hit the row limit."""
    tables = Tables(spark, data_dir)
    return backfill.find_backfill_gaps(
        tables.read("api_responses"), tables.roster(), period
    )


def archive_keyword_search(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Run the backfill searches against an archive and return the latest matches per request."""
    tables = Tables(spark, data_dir)
    matches = backfill.find_archive_matches(
        tables.texts("provider_archive"), tables.roster(), period
    )
    return backfill.rank_search_results(matches).select(
        *backfill.REQUEST_KEYS,
        "result_rank",
        "seq",
        "source",
        "title",
        "url",
        "published_at",
    )


def archive_recall(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the share of archive matches stored and the number missed due to the row limit."""
    tables = Tables(spark, data_dir)
    matches = backfill.find_archive_matches(
        tables.texts("provider_archive"), tables.roster(), period
    )
    request_plan = api_request_plan(spark, data_dir, period)
    return backfill.archive_recall(matches, tables.read("news"), request_plan)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds are dead, failing, undated or missing from the catalog."""
    tables = Tables(spark, data_dir)
    return collection.feed_health(
        tables.texts("feed_payloads"), tables.read("feed_catalog")
    )


def date_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often date cleaning replaces or shifts publication times, per outlet."""
    return collection.date_cleaning_audit(Tables(spark, data_dir).read("raw_articles"))


def url_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title history of each URL whose headline changed after it was first collected."""
    return collection.url_revisions(Tables(spark, data_dir).read("raw_articles"))


def url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with several URL variants, which exact-match deduplication misses."""
    return collection.url_variants(Tables(spark, data_dir).read("raw_articles"))


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed-only, API-only and shared URLs per outlet, and how often the API is first."""
    return collection.channel_overlap(Tables(spark, data_dir).read("raw_articles"))

"""Ingestion quality metrics: feed health, dropped articles, invalid dates and title revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.functions.text import null_to_empty, strip
from pressgauge.functions.times import collected_time, feed_time
from pressgauge.functions.urls import page_address
from pressgauge.operators.classify import with_category
from pressgauge.operators.dedup import deduplicate_by_url, filter_new_articles
from pressgauge.operators.ordering import compute_streaks
from pressgauge.operators.tally import count_rows_by_key
from pressgauge.roster import Roster
from pressgauge.sources.feeds import parse_feeds
from pressgauge.sources.schemas import API, FEED

_NON_ZERO_OFFSET = r"[+-](?!00:?00)\d\d:?\d\d\z"


def filter_has_url(articles: DataFrame) -> DataFrame:
    """Return the articles whose URL is neither null nor empty."""
    return articles.filter(F.col("url") != "")


def feed_health(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute poll, entry and date validity metrics for every polled or catalogued feed.

    Payloads are parsed before deduplication, so their bodies are never shuffled.
    """
    entries = parse_feeds(payloads, keep_empty=True).select(
        "payload_seq",
        "entry_pos",
        "feed_url",
        "fetched_at",
        feed_time("published").alias("dated"),
    )
    is_entry = F.col("entry_pos").isNotNull()
    counts = {
        "polls": F.count_if(~is_entry | (F.col("entry_pos") == 0)),
        "empty_polls": F.count_if(~is_entry),
        "entries": F.count_if(is_entry),
        "undated": F.count_if(is_entry & F.col("dated").isNull()),
    }
    poll_stats = (
        entries.distinct()
        .groupBy("feed_url")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max(F.when(is_entry, F.col("fetched_at"))).alias("last_good_poll"),
            F.max("dated").alias("newest_published"),
        )
    )
    feed_sources = catalog.groupBy("feed_url").agg(
        F.min_by("source", "feed_seq").alias("source")
    )
    return feed_sources.join(poll_stats, "feed_url", "full").fillna(
        0, subset=list(counts)
    )


def ingest_funnel(
    raw_articles: DataFrame, news: DataFrame, roster: Roster
) -> DataFrame:
    """Count collected articles by the outcome ingestion would give them, per channel and source."""
    group_keys = ["channel", "source"]
    order = ["run_seq", "category_rank", "seq"]
    collected = stage(
        with_category(raw_articles, roster).select(*group_keys, *order, "url")
    )
    matched = collected.filter(F.col("category_rank").isNotNull())
    new = filter_new_articles(matched, news)
    deduplicated = deduplicate_by_url(new, order, origin=["seq"])
    return count_rows_by_key(
        group_keys, collected=collected, matched=matched, new=new, inserted=deduplicated
    ).select(
        *group_keys,
        "collected",
        (F.col("collected") - F.col("matched")).alias("unmatched"),
        (F.col("matched") - F.col("new")).alias("already_stored"),
        (F.col("new") - F.col("inserted")).alias("repeated"),
        "inserted",
    )


def date_cleaning_audit(raw_articles: DataFrame) -> DataFrame:
    """Count, per source, the dates that cleaning replaces, shifts or leaves in the future."""
    raw_date = F.col("published_raw")
    parsed_date = F.col("_stated")
    outcome = (
        F.when(null_to_empty(raw_date) == "", "missing")
        .when(parsed_date.isNull(), "unreadable")
        .when(raw_date.rlike(_NON_ZERO_OFFSET), "offset_lost")
        .when(parsed_date > F.col("fetched_at"), "future")
        .otherwise("clean")
    )
    return (
        raw_articles.withColumn("_stated", collected_time(raw_date))
        .groupBy("source", outcome.alias("outcome"))
        .agg(F.count("*").alias("articles"), F.min("seq").alias("example_seq"))
    )


def url_revisions(raw_articles: DataFrame) -> DataFrame:
    """Return the title history of each URL whose title changed, with when each version was seen."""
    snapshots = filter_has_url(raw_articles).select(
        "url", "seq", "fetched_at", strip("title").alias("title")
    )
    versions = compute_streaks(
        snapshots, key="url", order="seq", value="title", seen="fetched_at"
    )
    return versions.filter(
        (F.col("stretch_no") > 1) | F.col("next_seen").isNotNull()
    ).select(
        "url",
        F.col("stretch_no").cast("int").alias("version_no"),
        "title",
        F.col("length").alias("sightings"),
        "first_seen",
        "last_seen",
        F.col("next_seen").alias("replaced_at"),
    )


def url_variants(raw_articles: DataFrame) -> DataFrame:
    """Find pages collected under multiple URL `variants`, each of which is stored separately."""
    by_url = filter_has_url(raw_articles).groupBy("url")
    url_counts = by_url.agg(
        F.count("*").alias("articles"), F.min("seq").alias("first_seq")
    )
    pages = url_counts.groupBy(page_address("url").alias("page")).agg(
        F.count("*").alias("variants"),
        F.sum("articles").alias("articles"),
        F.min("first_seq").alias("first_seq"),
    )
    return pages.filter(F.col("variants") > 1)


def channel_overlap(raw_articles: DataFrame) -> DataFrame:
    """Count each source's URLs by delivery channel, and how often the API delivered them first.

    A URL is attributed to the source of its first occurrence.
    """
    articles = filter_has_url(raw_articles).filter(F.col("channel").isin(FEED, API))
    first_fetches = [
        F.min(F.when(F.col("channel") == channel, F.col("fetched_at"))).alias(channel)
        for channel in (FEED, API)
    ]
    urls = articles.groupBy("url").agg(
        F.min_by("source", "seq").alias("source"), *first_fetches
    )
    feed_fetched_at = F.col(FEED)
    api_fetched_at = F.col(API)
    return urls.groupBy("source").agg(
        F.count_if(api_fetched_at.isNull()).alias("feed_only"),
        F.count_if(feed_fetched_at.isNull()).alias("api_only"),
        F.count_if(feed_fetched_at.isNotNull() & api_fetched_at.isNotNull()).alias(
            "both_channels"
        ),
        F.count_if(api_fetched_at < feed_fetched_at).alias("api_first"),
    )

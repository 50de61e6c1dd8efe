"""Queries for ingesting articles and for reading and maintaining the news store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import make_scratch_path
from pressgauge.functions.text import article_text
from pressgauge.jobs import archive, ingest, labels
from pressgauge.jobs.summaries import DailyCounts
from pressgauge.operators import collection, dedup
from pressgauge.operators.audit import audit
from pressgauge.operators.classify import classify, find_near_misses, with_mentions
from pressgauge.operators.normalize import (
    articles_from_collected,
    articles_from_responses,
)
from pressgauge.operators.reports import filter_polar
from pressgauge.period import DEFAULT_PERIOD, Period
from pressgauge.plans.trial import create_scratch_store
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.schemas import NEWS_COLUMNS
from pressgauge.sources.tables import Tables
from pressgauge.sources.versions import BatchId


def classify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentions, category and label of each collected article that names a politician."""
    tables = Tables(spark, data_dir)
    return classify(tables.texts("raw_articles"), tables.roster()).select(
        "seq", F.array_join("mentions", ",").alias("mentions"), "category", "politician"
    )


def label_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queried name and text-based category of API results that mention a politician."""
    tables = Tables(spark, data_dir)
    classified_df = classify(
        articles_from_responses(tables.texts("api_responses")), tables.roster()
    )
    return classified_df.select(
        F.col("seq").alias("payload_seq"),
        F.col("pos").alias("item_pos"),
        "politician",
        "category",
    ).distinct()


def detect_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored article and mentioned politician, regardless of its label."""
    tables = Tables(spark, data_dir)
    mentions_df = with_mentions(tables.texts("news"), tables.roster())
    return mentions_df.select("id", F.explode("mentions").alias("politician"))


def mention_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words resembling a politician's name in collected articles their pattern misses."""
    tables = Tables(spark, data_dir)
    return find_near_misses(tables.texts("raw_articles"), tables.roster())


def dedup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate collected articles by URL, keeping the first copy and counting all copies.

    Only articles that mention a politician are considered.
    """
    tables = Tables(spark, data_dir)
    order_cols = ["run_seq", "category_rank", "seq"]
    classified_df = classify(tables.texts("raw_articles"), tables.roster())
    deduped_df = dedup.deduplicate_by_url(
        classified_df.select(*order_cols, "url", "title", "category"),
        order_cols,
        ["seq"],
    )
    return deduped_df.select("seq", "url", "title", "category", "copies")


def unseen_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collected articles whose URL is not already in the store."""
    tables = Tables(spark, data_dir)
    articles_df = tables.read("raw_articles").select(
        "seq", "channel", "source", "title", "url"
    )
    return dedup.filter_new_articles(articles_df, tables.read("news"))


def inserted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles inserted after deduplication, per run and category."""
    new_articles_df = _read_new_articles(Tables(spark, data_dir))
    return new_articles_df.groupBy("run_seq", "category").agg(
        F.count("*").alias("inserted")
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collected articles by outcome: unmatched, already stored, duplicate or inserted."""
    tables = Tables(spark, data_dir)
    return collection.ingest_funnel(
        tables.texts("raw_articles"), tables.read("news"), tables.roster()
    )


def news_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the collected articles and return the inserted rows with their input `seq`."""
    tables = Tables(spark, data_dir)
    return ingest.ingest_collected(tables, create_scratch_store(tables)).rows.select(
        "seq", *NEWS_COLUMNS
    )


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest articles from the landed feed payloads and return the inserted rows."""
    tables = Tables(spark, data_dir)
    return ingest.ingest_feeds(tables, create_scratch_store(tables)).rows.select(
        *NEWS_COLUMNS
    )


def api_backfill_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest articles from the landed API responses and return the inserted rows with lineage."""
    tables = Tables(spark, data_dir)
    return ingest.ingest_responses(tables, create_scratch_store(tables)).rows.select(
        F.col("seq").alias("payload_seq"), F.col("pos").alias("item_pos"), *NEWS_COLUMNS
    )


def archive_gap_fill(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Backfill all matching archive articles and return the inserted rows with their `seq`."""
    tables = Tables(spark, data_dir)
    return archive.fill_gaps(tables, create_scratch_store(tables), period).rows.select(
        "seq",
        "politician",
        "id",
        "source",
        "title",
        "url",
        "published_at",
        "content",
        "sentiment",
    )


def reclassify_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify stored articles from their text and return the relabelled and unmatched ones."""
    tables = Tables(spark, data_dir)
    return labels.reclassify(tables, create_scratch_store(tables))


def daily_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored articles by day and label, then incrementally merge in the new articles."""
    tables = Tables(spark, data_dir)
    batch_id = BatchId("raw_articles")
    daily_counts = DailyCounts(spark, make_scratch_path(spark, "daily-counts"))
    daily_counts.start_from(tables.read("news"))
    daily_counts.merge(_read_new_articles(tables), batch_id)
    return daily_counts.read(last_batch=batch_id)


def news_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored articles with the declared schema."""
    return Tables(spark, data_dir).read("news")


def date_range_filter(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the stored articles published in the period, inclusive of both bounds."""
    return Tables(spark, data_dir).read("news", period)


def recent_filter(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the stored articles from the period's last 30 days (720 hours, not calendar days)."""
    return date_range_filter(spark, data_dir, period.recent())


def polar_filter(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the period's stored articles that have positive or negative sentiment."""
    return filter_polar(date_range_filter(spark, data_dir, period))


def unscored_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles pending sentiment scoring, with the `text` to be scored."""
    backlog_df = NewsStore.open(
        spark, create_scratch_store(Tables(spark, data_dir))
    ).backlog()
    return backlog_df.select("id", "title", "content", article_text().alias("text"))


def store_audit(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the stored articles that violate each data quality rule for ingestion and scoring."""
    tables = Tables(spark, data_dir)
    return audit(tables.read("news"), tables.roster(), period)


def _read_new_articles(tables: Tables) -> DataFrame:
    articles_df = articles_from_collected(tables.texts("raw_articles"))
    return ingest.select_new_articles(articles_df, tables.read("news"), tables.roster())

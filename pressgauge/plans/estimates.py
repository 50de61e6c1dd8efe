"""Approximate queries based on sketches, Bloom filters and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import make_scratch_path
from pressgauge.jobs.summaries import publish_url_filter
from pressgauge.operators import sketches
from pressgauge.operators.url_filter import probe_bloom_filter
from pressgauge.period import DEFAULT_PERIOD, Period
from pressgauge.sources.tables import Tables
from pressgauge.sources.versions import replace_table


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct article URLs per outlet and month."""
    return sketches.distinct_urls(Tables(spark, data_dir).read("raw_articles"))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write daily summaries and estimate each politician's rolling 30-day outlet count from them."""
    tables = Tables(spark, data_dir)
    roster = tables.roster()
    news = tables.read("news", period)
    summaries = sketches.build_daily_reach_summaries(news, roster)
    saved_summaries = replace_table(summaries, make_scratch_path(spark, "daily-reach"))
    return sketches.estimate_rolling_reach(saved_summaries, roster, period)


def approx_collection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the publication-to-collection delay per outlet and channel."""
    return sketches.estimate_collection_delay(
        Tables(spark, data_dir).read("raw_articles")
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the most frequent headline terms per label in bounded memory."""
    return sketches.estimate_frequent_terms(
        Tables(spark, data_dir).read("news", period)
    )


def approx_seen_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored URLs, then probe it with the collected articles."""
    tables = Tables(spark, data_dir)
    url_filter = publish_url_filter(
        tables.read("news"), make_scratch_path(spark, "url-filter")
    )
    return probe_bloom_filter(
        tables.read("raw_articles").select("seq", "url"), url_filter
    )


def approx_backlog_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sentiment distribution of unscored articles from a sample of each label."""
    tables = Tables(spark, data_dir)
    backlog = tables.read("news").filter(F.col("sentiment").isNull())
    return sketches.estimate_backlog_tone(backlog, tables.vocabulary())

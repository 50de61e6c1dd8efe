"""Streaming jobs on raw articles: URL deduplication, sentiment scoring and feed/API matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressgauge.execution import repartition_if_small, stage_and_count
from pressgauge.functions.times import (
    SECONDS_PER_HOUR,
    parse_publish_time,
    seconds_between,
)
from pressgauge.operators.classify import classify
from pressgauge.operators.collection import filter_has_url
from pressgauge.operators.dedup import deduplicate_new_articles, prefilter_by_batch_keys
from pressgauge.operators.sentiment import score
from pressgauge.roster import Roster
from pressgauge.sources.append_table import AppendTable
from pressgauge.sources.versions import BatchId
from pressgauge.streaming.batches import Sink, start, start_foreach_batch
from pressgauge.vocabulary import Vocabulary

NEW_URLS_SCHEMA = "seq bigint, fetched_at timestamp, channel string, source string, title string, url string"
LABELS_SCHEMA = "seq bigint, politician string, published_at timestamp, compound double, sentiment string"
MATCHES_SCHEMA = "feed_row_seq bigint, api_row_seq bigint, url string, lag_seconds bigint, same_title boolean"


def start_new_urls(
    raw_articles: DataFrame, news: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append each article whose URL is null, or neither in `news` nor seen with a lower `seq`.

    The output table serves as the deduplication state. Unlike Spark's streaming deduplication, this
    keeps the first occurrence rather than an arbitrary one, and need not fit in a state store.
    """

    def append_new_urls(batch_df: DataFrame, batch: BatchId) -> None:
        table = AppendTable(batch_df.sparkSession, sink.path, NEW_URLS_SCHEMA)
        seen_urls = table.read().select("url").unionByName(news.select("url"))
        batch_df, row_count = stage_and_count(batch_df)
        seen_urls = prefilter_by_batch_keys(seen_urls.dropna(), batch_df, row_count)
        table.append(
            deduplicate_new_articles(
                batch_df, seen_urls, order=["seq"], origin=["seq"]
            ),
            batch,
        )

    stream = raw_articles.select(
        "seq", "fetched_at", "channel", "source", "title", "url"
    )
    return start_foreach_batch(stream, append_new_urls, sink)


def read_new_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `start_new_urls`."""
    return AppendTable(spark, path, NEW_URLS_SCHEMA).read()


def start_sentiment_labels(
    raw_articles: DataFrame, roster: Roster, vocabulary: Vocabulary, sink: Sink
) -> StreamingQuery:
    """Append the label, publication time and sentiment of each article mentioning a politician."""

    def score_batch(batch_df: DataFrame, batch: BatchId) -> None:
        classified = classify(repartition_if_small(batch_df, "seq"), roster)
        scores = score(
            classified, vocabulary, keys=["seq", "politician", "published_at"]
        )
        AppendTable(batch_df.sparkSession, sink.path, LABELS_SCHEMA).append(
            scores, batch
        )

    stream = raw_articles.select(
        "seq",
        "title",
        "content",
        "politician",
        parse_publish_time().alias("published_at"),
    )
    return start_foreach_batch(stream, score_batch, sink)


def read_sentiment_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `start_sentiment_labels`."""
    return AppendTable(spark, path, LABELS_SCHEMA).read()


def join_channels(
    feed: DataFrame,
    api: DataFrame,
    hours: int = 48,
    watermark_delay: str = "1 hour",
    num_salts: int = 4,
) -> DataFrame:
    """Join each feed article to every API article with the same URL fetched within `hours`.

    Each stream must arrive in `fetched_at` order, within `watermark_delay`; rows too old to match
    are evicted from state. The join key includes a time bucket, sized so that an API article's
    matches fall into two buckets. A URL that is fetched for months, such as a live page, is thus
    spread across many tasks and compared only with rows close in time. Within a bucket, feed
    articles are salted across `num_salts` keys, and API articles are replicated to every salt.

    Titles are only compared for equality, so the replicated rows and the state store the first 128
    bits of the title's SHA-256 instead. URLs are compared in full.
    """
    max_lag_seconds = hours * SECONDS_PER_HOUR
    bucket = F.unix_seconds("fetched_at") / (2 * max_lag_seconds)
    title_digest = F.substring(F.unhex(F.sha2("title", 256)), 1, 16)

    def prepare_side(
        articles: DataFrame, prefix: str, buckets: list[Column], salts: Column
    ) -> DataFrame:
        hashed = filter_has_url(articles).withColumn("title", title_digest)
        watermarked = hashed.withWatermark("fetched_at", watermark_delay)
        return watermarked.select(
            *[
                F.col(c).alias(f"{prefix}_{c}")
                for c in ("seq", "url", "title", "fetched_at")
            ],
            F.explode(F.array(*map(F.floor, buckets))).alias(f"{prefix}_slot"),
            F.explode(salts).alias(f"{prefix}_salt"),
        )

    feed_ts = F.col("feed_fetched_at")
    api_ts = F.col("api_fetched_at")
    # Spark needs an interval bound to evict state, but does interval arithmetic in local time.
    # Pad that bound to allow for DST changes, and enforce the exact limit in epoch microseconds.
    padded_interval = F.expr(f"interval {hours + 2:d} hours")
    join_condition = (
        (F.col("feed_url") == F.col("api_url"))
        & (F.col("feed_slot") == F.col("api_slot"))
        & (F.col("feed_salt") == F.col("api_salt"))
        & (api_ts >= feed_ts - padded_interval)
        & (api_ts <= feed_ts + padded_interval)
        & (
            F.abs(F.unix_micros(api_ts) - F.unix_micros(feed_ts))
            <= max_lag_seconds * 10**6
        )
    )
    feed_side = prepare_side(
        feed, "feed", [bucket], F.array(F.pmod(F.hash("seq"), F.lit(num_salts)))
    )
    api_side = prepare_side(
        api, "api", [bucket - 0.5, bucket + 0.5], F.lit(list(range(num_salts)))
    )
    matches = feed_side.join(api_side, join_condition)
    return matches.select(
        F.col("feed_seq").alias("feed_row_seq"),
        F.col("api_seq").alias("api_row_seq"),
        F.col("feed_url").alias("url"),
        seconds_between(feed_ts, api_ts).alias("lag_seconds"),
        (F.col("feed_title") == F.col("api_title")).alias("same_title"),
    )


def start_channel_matches(
    feed: DataFrame, api: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append the output of `join_channels` to a table using Spark's exactly-once file sink."""
    matches = join_channels(feed, api)
    return start(
        matches, matches.writeStream.format("parquet").option("path", sink.path), sink
    )


def read_channel_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `start_channel_matches`."""
    return spark.read.schema(MATCHES_SCHEMA).parquet(path)

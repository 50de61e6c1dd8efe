"""Registry of streaming views, with functions to start each from the landing folders and read it."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressgauge.period import Period
from pressgauge.sources.schemas import API, FEED
from pressgauge.sources.tables import Tables
from pressgauge.streaming import articles, coverage, outages
from pressgauge.streaming.batches import Sink


class StreamingView(NamedTuple):
    """A table maintained by a streaming query. Only views on stored articles filter by period.

    A `stateful` view uses Spark's state stores; the others keep any state in their output table.
    """

    start: Callable[[Tables, Period, Sink], StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    stateful: bool = False


def _start_new_urls(tables: Tables, _: Period, sink: Sink) -> StreamingQuery:
    return articles.start_new_urls(
        tables.stream("raw_articles"), tables.read("news"), sink
    )


def _start_sentiment_labels(tables: Tables, _: Period, sink: Sink) -> StreamingQuery:
    raw_articles = tables.stream("raw_articles")
    return articles.start_sentiment_labels(
        raw_articles, tables.roster(), tables.vocabulary(), sink
    )


def _start_channel_matches(tables: Tables, _: Period, sink: Sink) -> StreamingQuery:
    raw_articles = tables.stream("raw_articles")
    feed, api = (
        raw_articles.filter(F.col("channel") == channel) for channel in (FEED, API)
    )
    return articles.start_channel_matches(feed, api, sink)


def _start_daily_mentions(tables: Tables, period: Period, sink: Sink) -> StreamingQuery:
    return coverage.start_daily_mentions(
        tables.stream("news").filter(period.contains()), sink
    )


def _start_sliding_tone(tables: Tables, period: Period, sink: Sink) -> StreamingQuery:
    news = tables.stream("news").filter(period.contains())
    return coverage.start_sliding_tone(news, tables.roster(), sink)


def _start_bursts(tables: Tables, period: Period, sink: Sink) -> StreamingQuery:
    return coverage.start_bursts(tables.stream("news").filter(period.contains()), sink)


def _start_outages(tables: Tables, _: Period, sink: Sink) -> StreamingQuery:
    return outages.start_outages(tables.stream("feed_payloads"), sink)


NEW_URLS = StreamingView(_start_new_urls, articles.read_new_urls)
SENTIMENT_LABELS = StreamingView(
    _start_sentiment_labels, articles.read_sentiment_labels
)
CHANNEL_MATCHES = StreamingView(
    _start_channel_matches, articles.read_channel_matches, stateful=True
)
DAILY_MENTIONS = StreamingView(
    _start_daily_mentions, coverage.read_daily_mentions, stateful=True
)
SLIDING_TONE = StreamingView(
    _start_sliding_tone, coverage.read_sliding_tone, stateful=True
)
BURSTS = StreamingView(_start_bursts, coverage.read_bursts)
OUTAGES = StreamingView(_start_outages, outages.read_outages)

VIEWS = {
    "new_urls": NEW_URLS,
    "sentiment_labels": SENTIMENT_LABELS,
    "channel_matches": CHANNEL_MATCHES,
    "daily_mentions": DAILY_MENTIONS,
    "sliding_tone": SLIDING_TONE,
    "bursts": BURSTS,
    "outages": OUTAGES,
}

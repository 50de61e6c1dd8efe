"""Streaming views of news coverage, updated as stored articles arrive.

None of them uses a watermark, since articles must be counted however late they arrive. Their state
grows with the time range covered rather than with the number of articles.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressgauge.execution import broadcast_if_small, stage
from pressgauge.functions.times import SECONDS_PER_HOUR, add_seconds, utc_day
from pressgauge.operators.tone import count_sentiment
from pressgauge.roster import Roster
from pressgauge.sources.keyed_table import KeyedTable
from pressgauge.sources.schemas import NEGATIVE, POSITIVE
from pressgauge.sources.versions import BatchId
from pressgauge.streaming.batches import Sink, start_foreach_batch, start_upserts

DAILY_SCHEMA = (
    "day date, politician string, articles bigint, positive bigint, negative bigint"
)
DAILY_KEYS = ["day", "politician"]
TONE_SCHEMA = "window_start timestamp, politician string, articles bigint, negative bigint, alert boolean"
TONE_KEYS = ["window_start", "politician"]
BURSTS_SCHEMA = "source string, politician string, burst_start timestamp, burst_end timestamp, articles bigint"
BURST_GROUP_KEYS = ["source", "politician"]
BURST_KEYS = [*BURST_GROUP_KEYS, "burst_start"]

MIN_ALERT_ARTICLES = 5
BURST_GAP_HOURS = 6


def start_daily_mentions(news: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain total, positive and negative article counts per day and politician label."""
    counts = news.groupBy(utc_day("published_at").alias("day"), "politician").agg(
        F.count("*").alias("articles"),
        count_sentiment(POSITIVE),
        count_sentiment(NEGATIVE),
    )
    return start_upserts(counts, DAILY_KEYS, sink)


def read_daily_mentions(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by `start_daily_mentions`."""
    return KeyedTable(spark, path, DAILY_SCHEMA, DAILY_KEYS).read()


def start_sliding_tone(news: DataFrame, roster: Roster, sink: Sink) -> StreamingQuery:
    """Maintain scored article counts per politician over 24-hour windows sliding every six hours.

    `alert` is true while a window has at least `MIN_ALERT_ARTICLES` articles and most are negative.
    """
    scored = news.filter(roster.tracks() & F.col("sentiment").isNotNull())
    counts = scored.groupBy(
        F.window("published_at", "24 hours", "6 hours"), "politician"
    ).agg(F.count("*").alias("articles"), count_sentiment(NEGATIVE))
    is_alert = (F.col("articles") >= MIN_ALERT_ARTICLES) & (
        2 * F.col(NEGATIVE) > F.col("articles")
    )
    tone = counts.select(
        F.col("window.start").alias("window_start"),
        "politician",
        "articles",
        NEGATIVE,
        is_alert.alias("alert"),
    )
    return start_upserts(tone, TONE_KEYS, sink)


def read_sliding_tone(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by `start_sliding_tone`."""
    return KeyedTable(spark, path, TONE_SCHEMA, TONE_KEYS).read()


def start_bursts(
    news: DataFrame, sink: Sink, gap_hours: int = BURST_GAP_HOURS
) -> StreamingQuery:
    """Sessionize articles into bursts per source and label, splitting on gaps over `gap_hours`.

    Spark's session windows either need a watermark or rewrite every session in every batch. Here
    the table holds the state: a batch is merged with nearby bursts, and only those are rewritten.
    """
    gap = gap_hours * SECONDS_PER_HOUR

    def merge_batch(batch_df: DataFrame, batch: BatchId) -> None:
        table = KeyedTable(batch_df.sparkSession, sink.path, BURSTS_SCHEMA, BURST_KEYS)
        # Articles in a time bucket as wide as the gap always belong to the same burst.
        # Pre-aggregating by bucket reduces even the busiest source to a few rows per day.
        bucket = F.floor(F.unix_seconds("published_at") / gap)
        spans = batch_df.groupBy(*BURST_GROUP_KEYS, bucket.alias("slot")).agg(
            F.min("published_at").alias("burst_start"),
            F.max("published_at").alias("burst_end"),
            F.count("*").alias("articles"),
            F.lit(False).alias("stored"),
        )
        spans = spans.drop("slot")
        if table.exists:
            spans = stage(spans)
            nearby_bursts = table.read(
                partial(_filter_mergeable_bursts, spans=spans, gap=gap)
            )
            spans = spans.unionByName(nearby_bursts.withColumn("stored", F.lit(True)))
        table.upsert(
            _merge_spans_into_bursts(spans, gap), batch, deleted=F.col("absorbed")
        )

    return start_foreach_batch(
        news.select(*BURST_GROUP_KEYS, "published_at"), merge_batch, sink
    )


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by `start_bursts`."""
    return KeyedTable(spark, path, BURSTS_SCHEMA, BURST_KEYS).read()


def _filter_mergeable_bursts(
    bursts: DataFrame, spans: DataFrame, gap: int
) -> DataFrame:
    """Return bursts that may merge with `spans`. Bursts only grow, so later versions match too."""
    bounds = spans.groupBy(*BURST_GROUP_KEYS).agg(
        add_seconds(F.min("burst_start"), -gap).alias("since"),
        add_seconds(F.max("burst_end"), gap).alias("until"),
    )
    joined = bursts.join(broadcast_if_small(bounds), BURST_GROUP_KEYS)
    return joined.filter("burst_end >= since AND burst_start <= until").select(
        bursts.columns
    )


def _merge_spans_into_bursts(spans: DataFrame, gap: int) -> DataFrame:
    """Merge spans into bursts, flagging stored bursts merged into an earlier one as `absorbed`."""
    group_window = Window.partitionBy(*BURST_GROUP_KEYS).orderBy(
        "burst_start", F.desc("stored")
    )
    prev_max_end = F.max("burst_end").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.coalesce(
        F.col("burst_start") > add_seconds(prev_max_end, gap), F.lit(True)
    )
    numbered = spans.withColumn("opens", is_new_burst).withColumn(
        "burst_no", F.count_if("opens").over(group_window)
    )
    burst_window = Window.partitionBy(*BURST_GROUP_KEYS, "burst_no")
    merged = numbered.withColumns(
        {
            "burst_end": F.max("burst_end").over(burst_window),
            "articles": F.sum("articles").over(burst_window),
            "absorbed": ~F.col("opens"),
        }
    )
    return merged.filter(F.col("opens") | F.col("stored"))

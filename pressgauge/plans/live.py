"""Queries that run a streaming job over all available input and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import make_scratch_path
from pressgauge.period import DEFAULT_PERIOD, Period
from pressgauge.plans.trial import create_scratch_store
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.tables import Tables
from pressgauge.streaming import views
from pressgauge.streaming.batches import Sink
from pressgauge.streaming.ingest import ingest_landed


def daily_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed and API payloads into the store and return the inserted rows with lineage."""
    tables = Tables(spark, data_dir)
    store_path = create_scratch_store(tables)
    ingest_landed(tables, store_path, make_scratch_path(spark, "checkpoint"))
    stored_df = NewsStore.open(spark, store_path).read_with_origin()
    return stored_df.filter(F.col("channel").isNotNull()).select(
        "channel",
        F.col("seq").alias("payload_seq"),
        *(
            "pos",
            "run_seq",
            "id",
            "source",
            "title",
            "url",
            "published_at",
            "politician",
        ),
    )


def stream_new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collected articles whose URL has not been seen before."""
    return _run_view_to_completion(views.NEW_URLS, spark, data_dir)


def stream_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and score the collected articles as they arrive."""
    return _run_view_to_completion(views.SENTIMENT_LABELS, spark, data_dir)


def stream_channel_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feed and API articles on URL and compute the lag between the two channels."""
    return _run_view_to_completion(views.CHANNEL_MATCHES, spark, data_dir)


def stream_daily_mentions(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute daily article and sentiment counts per label, including late-arriving articles."""
    return _run_view_to_completion(views.DAILY_MENTIONS, spark, data_dir, period)


def stream_sliding_tone(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate sentiment per politician in 24-hour sliding windows; alert if mostly negative."""
    return _run_view_to_completion(views.SLIDING_TONE, spark, data_dir, period)


def stream_coverage_bursts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Sessionize articles by source and label into bursts of continuous coverage."""
    return _run_view_to_completion(views.BURSTS, spark, data_dir, period)


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each feed stopped delivering entries and when it recovered."""
    return _run_view_to_completion(views.OUTAGES, spark, data_dir)


def _run_view_to_completion(
    view: views.StreamingView,
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    base_dir = make_scratch_path(spark, "stream")
    # The checkpoint is used for this run only, so having more state store partitions than cores
    # would only add commit overhead. The core count is known in advance only in local mode.
    is_local = spark.sparkContext.master.startswith("local[")
    max_partitions = (
        spark.sparkContext.defaultParallelism if view.stateful and is_local else None
    )
    sink = Sink(
        path=f"{base_dir}/table",
        checkpoint=f"{base_dir}/checkpoint",
        max_partitions=max_partitions,
    )
    view.start(Tables(spark, data_dir), period, sink).awaitTermination()
    return view.read(spark, sink.path)

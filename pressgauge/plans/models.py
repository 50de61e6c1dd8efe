"""Queries that train machine learning models on the stored articles."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import make_scratch_path
from pressgauge.functions.mentions import remove_mentions
from pressgauge.functions.text import article_text
from pressgauge.learning.forecast import forecast_volume
from pressgauge.learning.lexicon import learn_valences
from pressgauge.learning.segments import cluster_sources
from pressgauge.learning.text_model import train_and_predict
from pressgauge.learning.topics import compute_topic_shares
from pressgauge.period import DEFAULT_PERIOD, Period, as_utc
from pressgauge.sources.tables import Tables

TRAIN_BEFORE = datetime(2024, 12, 15, tzinfo=timezone.utc)


def learned_sentiment(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on labelled articles before `train_before` and predict sentiment for all others."""
    predictions_df = train_and_predict(
        Tables(spark, data_dir).texts("news"),
        text=article_text(),
        label="sentiment",
        labelled=F.col("sentiment").isNotNull(),
        training=F.col("published_at") < F.lit(as_utc(train_before)),
        path=make_scratch_path(spark, "sentiment-model"),
    )
    return predictions_df.withColumnRenamed("sentiment", "stored_sentiment")


def learned_subject(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict which politician an article is mainly about from its text with all names removed."""
    tables = Tables(spark, data_dir)
    roster = tables.roster()
    predictions_df = train_and_predict(
        tables.texts("news"),
        text=remove_mentions(F.lower(article_text()), roster),
        label="politician",
        labelled=roster.tracks(),
        training=F.col("published_at") < F.lit(as_utc(train_before)),
        path=make_scratch_path(spark, "subject-model"),
    )
    return predictions_df.withColumnRenamed("politician", "stored_politician")


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word valences from the stored labels and return them alongside the lexicon values."""
    tables = Tables(spark, data_dir)
    return learn_valences(tables.texts("news"), tables.read("lexicon"))


def learned_topics(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the monthly topic distribution of each politician's articles."""
    tables = Tables(spark, data_dir)
    return compute_topic_shares(tables.texts("news", period), tables.roster())


def learned_source_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sources into four segments by politician coverage and sentiment."""
    tables = Tables(spark, data_dir)
    return cluster_sources(tables.read("news"), tables.roster())


def learned_volume_forecast(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return forecast and actual article counts per source.

    The forecast covers the complete days of the period's last month.
    """
    last_complete_day = period.present.date() - timedelta(days=1)
    news_df = Tables(spark, data_dir).read("news", period)
    return forecast_volume(
        news_df, period, forecast_from=last_complete_day.replace(day=1)
    )

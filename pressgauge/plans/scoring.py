"""Queries for lexicon-based sentiment scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.jobs.labels import backfill_sentiment
from pressgauge.operators import tone
from pressgauge.operators.sentiment import score
from pressgauge.operators.sentiment_full import score_full_rules
from pressgauge.period import DEFAULT_PERIOD, Period
from pressgauge.plans.trial import create_scratch_store
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.tables import Tables


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compound score and sentiment label of every stored article."""
    tables = Tables(spark, data_dir)
    return score(tables.texts("news"), tables.vocabulary())


def sentiment_score_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored article, also handling emoticons, idioms and other special cases."""
    tables = Tables(spark, data_dir)
    return score_full_rules(tables.texts("news"), tables.vocabulary())


def sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing sentiment and return every article's sentiment with a `filled` flag."""
    tables = Tables(spark, data_dir)
    store_path = create_scratch_store(tables)
    unscored_df = (
        NewsStore.open(spark, store_path)
        .backlog()
        .select("id", F.lit(True).alias("filled"))
    )
    backfill_sentiment(tables, store_path)
    stored_df = NewsStore.open(spark, store_path).read().select("id", "sentiment")
    return stored_df.join(unscored_df, "id", "left").fillna({"filled": False})


def rescore_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how a full rescore would change the sentiment labels, without modifying the store."""
    tables = Tables(spark, data_dir)
    return tone.rescore_impact(tables.texts("news"), tables.vocabulary())


def mention_tone(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each politician's monthly sentiment using only the sentences that mention them."""
    tables = Tables(spark, data_dir)
    news_df = tables.texts("news", period)
    return tone.mention_tone(news_df, tables.vocabulary(), tables.roster())


def weightiest_words(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each politician's top positive and negative lexicon words by total valence."""
    tables = Tables(spark, data_dir)
    news_df = tables.texts("news", period)
    return tone.top_sentiment_words(news_df, tables.read("lexicon"), tables.roster())

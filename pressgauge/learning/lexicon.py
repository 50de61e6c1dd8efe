"""Learn word valences from labelled articles to find sentiment words missing from the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.text import article_text, words
from pressgauge.operators.reports import filter_polar
from pressgauge.operators.tone import count_sentiment
from pressgauge.sources.schemas import NEGATIVE, POSITIVE

PRIOR_ARTICLES = 20


def learn_valences(
    news: DataFrame, lexicon: DataFrame, min_articles: int = 20
) -> DataFrame:
    """Return each frequent word's `weight`: its log odds ratio of positive to negative sentiment.

    Counts are smoothed with `PRIOR_ARTICLES` pseudo-counts that follow the overall class
    distribution, which shrinks the weights of rare words towards zero. The lexicon only supplies
    `known_valence` for comparison.
    """
    examples = filter_polar(news)
    counts = (
        examples.withColumn("word", F.explode(F.array_distinct(words(article_text()))))
        .groupBy("word")
        .agg(
            F.count("*").alias("articles"),
            count_sentiment(POSITIVE),
            count_sentiment(NEGATIVE),
        )
        .filter(F.col("articles") >= min_articles)
    )
    positive_share = examples.agg(
        (count_sentiment(POSITIVE) + 1) / (F.count("*") + 2)
    ).scalar()
    prior = F.col("_positive_share")
    weight = F.log(
        (F.col(POSITIVE) / prior + PRIOR_ARTICLES)
        / (F.col(NEGATIVE) / (1 - prior) + PRIOR_ARTICLES)
    )
    known_valences = lexicon.select(
        F.col("token").alias("word"),
        F.col("valence").cast("double").alias("known_valence"),
    )
    return (
        counts.withColumn("_positive_share", positive_share)
        .join(known_valences, "word", "left")
        .select("word", "articles", "known_valence", weight.alias("weight"))
    )

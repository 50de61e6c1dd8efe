"""Sentiment analysis of coverage by outlet, region and politician, and its top lexicon words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.execution import broadcast_if_small
from pressgauge.functions.text import article_text, null_to_empty, sentences, strip_tags
from pressgauge.functions.times import utc_month
from pressgauge.operators.classify import with_mentions
from pressgauge.operators.sentiment import score, tokens
from pressgauge.roster import Roster
from pressgauge.sources.schemas import NEGATIVE, POSITIVE
from pressgauge.vocabulary import Vocabulary

UNKNOWN_REGION = "unknown"
UNSCORED = "unscored"


def count_sentiment(sentiment: str) -> Column:
    """Return an aggregate counting the rows with `sentiment`, aliased to that sentiment."""
    return F.count_if(F.col("sentiment") == sentiment).alias(sentiment)


def net_tone() -> Column:
    """Return an aggregate of the positive row count minus the negative row count."""
    return count_sentiment(POSITIVE) - count_sentiment(NEGATIVE)


def source_tone_bias(
    news: DataFrame, roster: Roster, min_articles: int = 5
) -> DataFrame:
    """Compare each outlet's tone on a politician with that of all other outlets combined."""
    scored_news = news.filter(roster.tracks() & F.col("sentiment").isNotNull())
    outlet_stats = scored_news.groupBy("source", "politician").agg(
        F.count("*").alias("articles"), net_tone().alias("net")
    )
    totals = outlet_stats.groupBy("politician").agg(
        F.sum("articles").alias("all_articles"), F.sum("net").alias("all_net")
    )
    articles, net = F.col("articles"), F.col("net")
    other_articles = F.col("all_articles") - articles
    other_net = F.col("all_net") - net
    # Cross-multiply to compare the two ratios without floating-point error.
    tone_diff = (
        net.cast("decimal(18)") * other_articles
        - other_net.cast("decimal(18)") * articles
    )
    lean = (
        F.when(tone_diff > 0, "kinder")
        .when(tone_diff < 0, "harsher")
        .when(other_articles > 0, "same")
    )
    # `totals` has one row per tracked politician, so it is small enough to broadcast.
    joined = outlet_stats.filter(articles >= min_articles).join(
        F.broadcast(totals), "politician"
    )
    return joined.select(
        "source",
        "politician",
        "articles",
        (net / articles).alias("tone"),
        F.try_divide(other_net, other_articles).alias("others_tone"),
        lean.alias("lean"),
    )


def regional_coverage(news: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate article and outlet counts, share and tone by outlet region and stored label."""
    outlet_stats = news.groupBy("source", "politician").agg(
        F.count("*").alias("articles"),
        F.count("sentiment").alias("scored"),
        net_tone().alias("net"),
    )
    regions = catalog.groupBy("source").agg(
        F.min_by("region", "feed_seq").alias("region")
    )
    with_region = outlet_stats.join(regions, "source", "left").fillna(
        {"region": UNKNOWN_REGION}
    )
    region_stats = with_region.groupBy("region", "politician").agg(
        F.sum("articles").alias("articles"),
        F.count("*").alias("sources"),
        F.try_divide(F.sum("net"), F.sum("scored")).alias("tone"),
    )
    share = F.col("articles") / F.sum("articles").over(Window.partitionBy("region"))
    return region_stats.select(
        "region", "politician", "articles", "sources", share.alias("share"), "tone"
    )


def rescore_impact(news: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the old-to-new sentiment transitions per label if all articles were rescored."""
    group_keys = ["politician", "old_sentiment"]
    baseline = news.withColumn(
        "old_sentiment", F.coalesce("sentiment", F.lit(UNSCORED))
    )
    transitions = (
        score(baseline, vocabulary, keys=["id", *group_keys])
        .groupBy(*group_keys, F.col("sentiment").alias("new_sentiment"))
        .agg(F.count("*").alias("articles"))
    )
    group_total = F.sum("articles").over(Window.partitionBy(*group_keys))
    return transitions.withColumn("share", F.col("articles") / group_total)


def mention_tone(news: DataFrame, vocabulary: Vocabulary, roster: Roster) -> DataFrame:
    """Aggregate the sentiment of sentences and titles by month and mentioned politician.

    Article-level sentiment says little about one person when an article mentions several.
    """
    passages = F.concat(
        F.array("title"), sentences(strip_tags(null_to_empty("content")))
    )
    exploded = news.select(
        "id",
        utc_month("published_at").alias("month"),
        F.lit("").alias("title"),
        F.posexplode(passages).alias("place", "content"),
    )
    mention_passages = with_mentions(exploded, roster).filter(F.size("mentions") > 0)
    scores = score(
        mention_passages, vocabulary, keys=["id", "place", "month", "mentions"]
    )
    return (
        scores.withColumn("politician", F.explode("mentions"))
        .groupBy("month", "politician")
        .agg(
            F.count("*").alias("sentences"),
            count_sentiment(POSITIVE),
            count_sentiment(NEGATIVE),
            F.avg("compound").alias("mean_compound"),
        )
    )


def top_sentiment_words(
    news: DataFrame, lexicon: DataFrame, roster: Roster, limit: int = 10
) -> DataFrame:
    """Return the top lexicon words per politician and polarity by abs(occurrences * valence)."""
    article_tokens = news.filter(roster.tracks()).select(
        "id", "politician", F.explode(tokens(article_text())).alias("token")
    )
    polar_words = broadcast_if_small(lexicon.filter(F.col("valence") != 0))
    matches = article_tokens.withColumn("token", F.lower("token")).join(
        polar_words, "token"
    )
    per_article = matches.groupBy("politician", "token", "valence", "id").count()
    per_word = per_article.groupBy("politician", "token", "valence").agg(
        F.sum("count").alias("occurrences"), F.count("*").alias("articles")
    )
    weight = F.col("occurrences") * F.col("valence")
    polarity = F.when(F.col("valence") > 0, POSITIVE).otherwise(NEGATIVE)
    rank_window = Window.partitionBy("politician", "polarity").orderBy(
        F.abs(weight).desc(), "token"
    )
    ranked = per_word.withColumn("polarity", polarity).select(
        "politician",
        "token",
        "polarity",
        F.row_number().over(rank_window).alias("word_rank"),
        "occurrences",
        "articles",
        weight.cast("double").alias("weight"),
    )
    return ranked.filter(F.col("word_rank") <= limit)

"""Tag articles with the politicians they mention. Tagging requires no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.mentions import (
    categorize_mentions,
    category_rank,
    find_partial_matches,
    find_mentions,
)
from pressgauge.functions.text import article_text
from pressgauge.roster import Roster


def with_mentions(articles: DataFrame, roster: Roster) -> DataFrame:
    """Add `mentions`: the names found in `title` and `content`, in roster order."""
    with_text = articles.withColumn("_text", F.lower(article_text()))
    # Wrapping the result in a single-row generator stops Catalyst from inlining the regex search
    # into downstream filters, which would evaluate it twice.
    mentions = F.explode(F.array(find_mentions(F.col("_text"), roster)))
    return with_text.withColumn("mentions", mentions).drop("_text")


def with_category(articles: DataFrame, roster: Roster) -> DataFrame:
    """Add `mentions`, `category` and `category_rank`; the last two are null without a mention."""
    tagged = with_mentions(articles, roster)
    categorized = tagged.withColumn("category", categorize_mentions(F.col("mentions")))
    return categorized.withColumn(
        "category_rank", category_rank(F.col("category"), roster)
    )


def classify(articles: DataFrame, roster: Roster) -> DataFrame:
    """Filter to articles that mention a politician, adding a label and the `with_category` columns.

    Search results keep the searched name as their `politician`, regardless of their text. A null
    `politician`, as in feed articles, defaults to the article's category.
    """
    matched = with_category(articles, roster).filter(F.col("category").isNotNull())
    return matched.withColumn("politician", F.coalesce("politician", "category"))


def find_near_misses(articles: DataFrame, roster: Roster) -> DataFrame:
    """Find words that resemble a politician's name in articles their pattern does not match.

    Use this to detect patterns that are too strict. `dropped` counts the `articles` that mention
    no other politician either and are therefore filtered out.
    """
    tagged = with_mentions(articles, roster).withColumn(
        "_text", F.lower(article_text())
    )
    near_misses = [
        F.when(
            ~F.array_contains("mentions", person.name),
            find_partial_matches(F.col("_text"), person),
        )
        for person in roster
    ]
    by_name = F.map_from_arrays(
        roster.name_array(), F.array(*near_misses).cast("array<array<string>>")
    )
    return (
        tagged.select(
            "seq", "mentions", F.explode(by_name).alias("politician", "words")
        )
        .withColumn("word", F.explode("words"))
        .groupBy("politician", "word")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(F.size("mentions") == 0).alias("dropped"),
            F.min("seq").alias("example_seq"),
        )
    )

"""Media attention metrics: share of voice, coverage spikes, trending terms and syndication."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions.text import headline, headline_terms
from pressgauge.functions.times import (
    format_month,
    seconds_between,
    utc_day,
    utc_month_start,
)
from pressgauge.operators.classify import with_mentions
from pressgauge.operators.tone import UNSCORED, count_sentiment
from pressgauge.period import Period
from pressgauge.roster import Roster
from pressgauge.sources.schemas import NEGATIVE, POSITIVE, SENTIMENTS

ALL = "all"


def co_mentions(news: DataFrame, roster: Roster) -> DataFrame:
    """Return monthly article and sentiment counts for each pair of co-mentioned politicians."""
    measures = ["articles", POSITIVE, NEGATIVE]
    mention_counts = (
        with_mentions(news, roster)
        .groupBy(utc_month_start("published_at").alias("month"), "mentions")
        .agg(
            F.count("*").alias("articles"),
            count_sentiment(POSITIVE),
            count_sentiment(NEGATIVE),
        )
    )
    # Pairs are generated once per distinct mention list, and the roster bounds the number of lists.
    # Self-pairs give each politician's total article count, which the Jaccard index needs.
    exploded = mention_counts.select(
        "*", F.posexplode("mentions").alias("_place", "politician_a")
    )
    mentions_from_a = F.slice("mentions", F.col("_place") + 1, F.size("mentions"))
    pairs = (
        exploded.withColumn("politician_b", F.explode(mentions_from_a))
        .groupBy("month", "politician_a", "politician_b")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
    )
    is_self_pair = F.col("politician_a") == F.col("politician_b")
    total_a, total_b = (
        F.max(F.when(is_self_pair, F.col("articles"))).over(
            Window.partitionBy("month", side)
        )
        for side in ("politician_a", "politician_b")
    )
    jaccard = F.col("articles") / (total_a + total_b - F.col("articles"))
    scored = pairs.withColumn("jaccard", jaccard).filter(~is_self_pair)
    return scored.withColumn("month", format_month(F.col("month")))


def weekly_share_of_voice(news: DataFrame, roster: Roster) -> DataFrame:
    """Return weekly articles, sources and share of voice for each politician mentioned in them."""
    mentions = with_mentions(news, roster).select(
        F.trunc(utc_day("published_at"), "week").alias("week_start"),
        "source",
        F.explode_outer("mentions").alias("politician"),
    )
    source_counts = mentions.groupBy("week_start", "politician", "source").count()
    cells = [
        F.struct(
            F.lit(name).alias("politician"),
            F.sum(F.when(F.col("politician") == name, F.col("count")).otherwise(0)),
            F.count_if(F.col("politician") == name),
        )
        for name in roster.names
    ]
    cell_type = "array<struct<politician: string, articles: bigint, sources: bigint>>"
    weekly = source_counts.groupBy("week_start").agg(
        F.array(*cells).cast(cell_type).alias("cells")
    )
    share = F.try_divide(
        "articles", F.sum("articles").over(Window.partitionBy("week_start"))
    )
    shares = weekly.select("week_start", F.inline("cells")).withColumn("share", share)
    window = Window.partitionBy("politician").orderBy(F.unix_date("week_start"))
    return shares.withColumn(
        "previous_share", F.max("share").over(window.rangeBetween(-7, -7))
    )


def coverage_cube(news: DataFrame) -> DataFrame:
    """Count articles by sentiment for every grouping set of month, source and politician.

    `grain` is the grouping id: it adds 4, 2 and 1 respectively for each dimension that is rolled up
    and shown as 'all'. The data is pre-aggregated at the finest grain, so the cube's eightfold
    expansion applies to counts rather than to articles.
    """
    base_counts = news.groupBy(
        utc_month_start("published_at").alias("month"), "source", "politician"
    ).agg(
        F.count("*").alias("articles"),
        *map(count_sentiment, SENTIMENTS),
        F.count_if(F.col("sentiment").isNull()).alias(UNSCORED),
    )
    dimensions = base_counts.columns[:3]
    measures = base_counts.columns[3:]
    cube = (
        base_counts.withColumn("month", format_month(F.col("month")))
        .cube(*dimensions)
        .agg(
            F.grouping_id().alias("grain"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )
    return cube.select(
        F.col("grain").cast("int"),
        *[F.coalesce(name, F.lit(ALL)).alias(name) for name in dimensions],
        *measures,
    )


def coverage_spikes(
    news: DataFrame,
    roster: Roster,
    period: Period,
    baseline_days: int = 14,
    factor: int = 2,
    min_articles: int = 3,
) -> DataFrame:
    """Return the days when a politician's article count reaches `factor` times the trailing mean."""
    source_counts = (
        news.filter(period.contains() & roster.tracks())
        .groupBy(utc_day("published_at").alias("day"), "politician", "source")
        .count()
    )
    daily_counts = source_counts.groupBy("day", "politician").agg(
        F.sum("count").alias("articles"),
        F.min(F.struct(-F.col("count"), "source"))["source"].alias("top_source"),
    )
    window = Window.partitionBy("politician").orderBy(F.unix_date("day"))
    trailing_sum = F.sum("articles").over(window.rangeBetween(-baseline_days, -1))
    spikes = daily_counts.withColumn(
        "_before", F.coalesce(trailing_sum, F.lit(0))
    ).filter(
        (F.col("day") >= F.lit(period.start.date() + timedelta(days=baseline_days)))
        & (F.col("articles") >= min_articles)
        & (F.col("articles") * baseline_days >= F.col("_before") * factor)
    )
    baseline = F.col("_before") / baseline_days
    return spikes.select(
        "day", "politician", "articles", baseline.alias("baseline"), "top_source"
    )


def rising_headline_terms(
    news: DataFrame,
    roster: Roster,
    period: Period,
    limit: int = 20,
    min_recent: int = 2,
) -> DataFrame:
    """Return each politician's headline terms whose smoothed rate rose most in the recent period."""
    articles = news.filter(period.contains() & roster.tracks())
    articles = articles.withColumn("_recent", period.recent().contains())
    recent_count = F.count_if("_recent")
    earlier_count = F.count_if(~F.col("_recent"))
    term_counts = (
        articles.withColumn("term", F.explode(F.array_distinct(headline_terms())))
        .groupBy("politician", "term")
        .agg(recent_count.alias("recent"), earlier_count.alias("earlier"))
        .filter(F.col("recent") >= min_recent)
    )
    # 25 decimal places distinguish any two ratios of counts below a trillion; a double does not.
    smoothed_recent = F.col("recent") + 1
    smoothed_earlier = F.col("earlier") + 1
    ratio = smoothed_recent.cast("decimal(24,12)") / smoothed_earlier.cast(
        "decimal(12)"
    )
    window = Window.partitionBy("politician").orderBy(
        ratio.desc(), F.desc("recent"), "term"
    )
    ranked = term_counts.withColumn("term_rank", F.row_number().over(window))

    # Small enough to broadcast: one row per tracked politician.
    growth = articles.groupBy("politician").agg(
        ((recent_count + 1) / (earlier_count + 1)).alias("_growth")
    )
    lift = smoothed_recent / smoothed_earlier / F.col("_growth")
    return (
        ranked.filter(F.col("term_rank") <= limit)
        .join(F.broadcast(growth), "politician")
        .select(
            "politician", "term", "term_rank", "recent", "earlier", lift.alias("lift")
        )
    )


def syndicated_headlines(news: DataFrame) -> DataFrame:
    """Return headlines published by multiple sources, with their first source and time span."""
    source_stats = (
        news.filter(F.col("source") != "")
        .groupBy(headline().alias("headline"), "source")
        .agg(
            F.count("*").alias("articles"),
            F.min(F.struct("published_at", "id")).alias("first"),
            F.max("published_at").alias("last"),
        )
    )
    # Counting `headline` skips nulls, so blank titles get zero sources. Filtering on the headline
    # directly would be pushed below the aggregation and evaluate the expression twice.
    headline_stats = source_stats.groupBy("headline").agg(
        F.sum("articles").alias("articles"),
        F.count("headline").alias("sources"),
        F.min_by("source", "first").alias("first_source"),
        F.min("first.published_at").alias("first_published"),
        seconds_between(F.min("first.published_at"), F.max("last")).alias(
            "spread_seconds"
        ),
    )
    return headline_stats.filter(F.col("sources") >= 2)

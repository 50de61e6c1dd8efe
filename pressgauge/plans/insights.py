"""Analytical queries on news coverage that go beyond the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressgauge.execution import make_scratch_path
from pressgauge.operators import attention, stories, tone
from pressgauge.period import DEFAULT_PERIOD, Period
from pressgauge.sources.tables import Tables
from pressgauge.sources.versions import replace_table


def co_mentions(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count monthly co-mentions for each pair of politicians, with a sentiment breakdown."""
    tables = Tables(spark, data_dir)
    return attention.co_mentions(tables.texts("news", period), tables.roster())


def weekly_share_of_voice(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute weekly share of voice, counting an article for every politician it mentions."""
    tables = Tables(spark, data_dir)
    news = tables.texts("news", period)
    return attention.weekly_share_of_voice(news, tables.roster())


def source_tone_bias(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each outlet's tone on a politician with that of all other outlets combined."""
    tables = Tables(spark, data_dir)
    return tone.source_tone_bias(tables.read("news", period), tables.roster())


def regional_coverage(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate coverage volume and tone by outlet region and politician."""
    tables = Tables(spark, data_dir)
    news = tables.read("news", period)
    return tone.regional_coverage(news, tables.read("feed_catalog"))


def coverage_cube(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write a cube over month, outlet and label for dashboards, and return the written table."""
    news = Tables(spark, data_dir).read("news", period)
    return replace_table(
        attention.coverage_cube(news), make_scratch_path(spark, "cube")
    )


def coverage_spikes(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Detect daily spikes in each politician's coverage, with the top outlet by article count."""
    tables = Tables(spark, data_dir)
    return attention.coverage_spikes(
        tables.read("news", period), tables.roster(), period
    )


def rising_headline_terms(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each politician's headline terms with the highest lift in the recent window."""
    tables = Tables(spark, data_dir)
    return attention.rising_headline_terms(
        tables.read("news", period), tables.roster(), period
    )


def syndicated_headlines(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find headlines published by multiple outlets, and the outlet that published each first."""
    news = Tables(spark, data_dir).read("news", period)
    return attention.syndicated_headlines(news)


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster collected articles into stories across headline and URL changes."""
    return stories.story_clusters(Tables(spark, data_dir).read("raw_articles"))


def citation_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored article's citation chain back to its root article."""
    return stories.find_citation_origins(Tables(spark, data_dir).read("news"))


def source_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outlets by PageRank over the links between different outlets' articles."""
    return stories.compute_source_influence(Tables(spark, data_dir).read("news"))

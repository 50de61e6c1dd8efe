"""Approximate aggregations using bounded-size sketches and samples, where exact ones are costly."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.functions.text import headline_terms
from pressgauge.functions.times import (
    collected_time,
    format_month,
    seconds_between,
    utc_day,
    utc_month_start,
)
from pressgauge.operators.collection import filter_has_url
from pressgauge.operators.sentiment import score
from pressgauge.period import Period
from pressgauge.roster import Roster
from pressgauge.sources.schemas import SENTIMENTS
from pressgauge.vocabulary import Vocabulary

# A theta sketch keeps the 2**13 smallest hashes: 64 KB at most, exact below that cardinality and
# with a standard error of 1.1% above it. Unlike HyperLogLog's streaming estimate, it depends only
# on the set of values, not on their order or on duplicates.
THETA_BITS = 13
PERCENTILE_ACCURACY = 1000
MAX_TRACKED_TERMS = 6000
MERGE_GROUPS = 64


def distinct_urls(raw_articles: DataFrame) -> DataFrame:
    """Count `collected` rows and estimate distinct URLs per source and collection month."""
    grouped = filter_has_url(raw_articles).groupBy(
        "source", utc_month_start("fetched_at").alias("month")
    )
    counts = grouped.agg(
        F.count("*").alias("collected"),
        F.theta_sketch_estimate(F.theta_sketch_agg("url", THETA_BITS)).alias(
            "distinct_urls"
        ),
    )
    return counts.withColumn("month", format_month(F.col("month")))


def build_daily_reach_summaries(news: DataFrame, roster: Roster) -> DataFrame:
    """Count `articles` and build a mergeable sketch of their sources per day and politician."""
    return (
        news.filter(roster.tracks() & (F.col("source") != ""))
        .groupBy(utc_day("published_at").alias("day"), "politician")
        .agg(
            F.count("*").alias("articles"),
            F.theta_sketch_agg("source", THETA_BITS).alias("outlets"),
        )
    )


def estimate_rolling_reach(
    summaries: DataFrame, roster: Roster, period: Period, days: int = 30
) -> DataFrame:
    """Count articles and estimate distinct sources over the trailing days, per date and politician.

    Reads only the output of `build_daily_reach_summaries`.
    """
    start_date = period.start.date()
    end_date = period.present.date()
    date_spine = summaries.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day"),
        F.explode(roster.name_array()).alias("politician"),
        F.lit(0).cast("bigint").alias("articles"),
    )
    in_range = summaries.filter(
        F.col("day").between(start_date - timedelta(days=days - 1), end_date)
    )
    windows = in_range.withColumn(
        "_later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    windows = windows.withColumn("day", F.date_add("day", "_later")).drop("_later")
    return (
        windows.filter(F.col("day").between(start_date, end_date) & roster.tracks())
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day", "politician")
        .agg(
            F.sum("articles").alias("articles"),
            F.theta_sketch_estimate(F.theta_union_agg("outlets", THETA_BITS)).alias(
                "reach"
            ),
        )
    )


def estimate_collection_delay(raw_articles: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds from publication to collection, per channel and source.

    The rank error is at most 0.1%. Articles without a parseable date are excluded.
    """
    delay = seconds_between(collected_time("published_raw"), "fetched_at")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = F.percentile_approx(
        "delay", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    delay_stats = (
        raw_articles.withColumn("delay", delay)
        .groupBy("channel", "source")
        .agg(F.count("delay").alias("articles"), percentiles.alias("found"))
    )
    return delay_stats.filter(F.col("articles") > 0).select(
        "channel",
        "source",
        "articles",
        *[F.get("found", index).alias(name) for index, name in enumerate(quantiles)],
    )


def estimate_frequent_terms(news: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find each label's headline terms with an estimated relative frequency of at least `min_share`.

    Tasks count terms in fixed-size sketches, with an error below 0.05% of all occurrences
    regardless of vocabulary size. The sketches are merged in two stages, so that no single task
    has to merge the sketches of the whole table.
    """
    terms = news.select(
        "politician",
        F.pmod(F.spark_partition_id(), MERGE_GROUPS).alias("merge_group"),
        F.explode(headline_terms()).alias("term"),
    )
    sketch_size = F.lit(MAX_TRACKED_TERMS)
    partial_sketches = terms.groupBy("politician", "merge_group").agg(
        F.call_function("approx_top_k_accumulate", F.col("term"), sketch_size).alias(
            "sketch"
        ),
        F.count("*").alias("total_terms"),
    )
    merged_sketches = partial_sketches.groupBy("politician").agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("total_terms").alias("total_terms"),
    )
    # Request twice the maximum number of terms that can reach `min_share`.
    num_candidates = F.lit(2 * math.ceil(1 / min_share))
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), num_candidates)
    term_counts = merged_sketches.select(
        "politician", F.inline(top_k).alias("term", "occurrences"), "total_terms"
    )
    return term_counts.filter(F.col("occurrences") >= min_share * F.col("total_terms"))


def estimate_backlog_tone(
    backlog: DataFrame, vocabulary: Vocabulary, sample_size: int = 2500
) -> DataFrame:
    """Estimate each label's sentiment distribution from a uniform sample of unscored articles.

    The sample consists of the articles with the lowest id hashes, so it does not depend on row
    order. A hash threshold pre-filters the rows so that only about twice the sample size is
    shuffled. The probability that this leaves too few rows is below 1e-20.
    """
    backlog_sizes = stage(
        backlog.groupBy("politician").agg(F.count("*").alias("backlog"))
    )
    id_hash = F.xxhash64("id")
    sampling_fraction = (2 * sample_size + 100) / F.col("backlog")
    candidates = backlog.join(backlog_sizes, "politician").filter(
        id_hash / 2.0**64 + 0.5 <= sampling_fraction
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("politician").orderBy(id_hash, "id")
    )
    sample = candidates.withColumn("_draw", hash_rank).filter(
        F.col("_draw") <= sample_size
    )

    scores = score(sample, vocabulary, keys=["id", "politician", "backlog"])
    shares = [F.avg((F.col("sentiment") == name).cast("int")) for name in SENTIMENTS]
    label_stats = scores.groupBy("politician", "backlog").agg(
        F.count("*").alias("sampled"),
        F.map_from_arrays(F.lit(list(SENTIMENTS)), F.array(*shares)).alias("shares"),
    )
    return label_stats.select(
        "*", F.explode("shares").alias("sentiment", "share")
    ).select("politician", "sentiment", "backlog", "sampled", "share")

"""Test that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import regex
from pyspark.sql import functions as F

from pressgauge import DEFAULT_PERIOD
from pressgauge.jobs.summaries import publish_url_filter
from pressgauge.operators import sketches
from pressgauge.operators.url_filter import probe_bloom_filter
from pressgauge.plans import common_sql, estimates, scoring_sql
from pressgauge.sources.tables import Tables
from tests.compare import (
    assert_same_rows,
    to_records,
    rows,
    run_sql,
    read_table_records,
)
from tests.samples import PERIOD_END, ROSTER, PERIOD_START


def get_news_in_period(data_dir):
    news = read_table_records(data_dir, "news")
    return [row for row in news if PERIOD_START <= row["published_at"] <= PERIOD_END]


def test_distinct_urls_are_exact_at_low_cardinality(spark, data_dir):
    urls_by_source_month = defaultdict(list)
    for row in read_table_records(data_dir, "raw_articles"):
        if row["url"]:
            urls_by_source_month[row["source"], f"{row['fetched_at']:%Y-%m}"].append(
                row["url"]
            )
    expected = [
        (*key, len(urls), len(set(urls))) for key, urls in urls_by_source_month.items()
    ]
    assert_same_rows(rows(estimates.approx_distinct_urls(spark, data_dir)), expected)


def test_distinct_url_estimate_ignores_duplicates_at_high_cardinality(spark):
    def estimate_distinct_urls(num_rows, num_partitions):
        articles_df = spark.range(num_rows, numPartitions=num_partitions).select(
            F.lit("Wire").alias("source"),
            F.lit(DEFAULT_PERIOD.start).alias("fetched_at"),
            (F.col("id") % 100_000).cast("string").alias("url"),
        )
        return sketches.distinct_urls(articles_df).first().distinct_urls

    assert (
        95_000
        <= estimate_distinct_urls(100_000, 1)
        == estimate_distinct_urls(350_000, 13)
        <= 105_000
    )


def test_rolling_reach_is_exact_at_low_cardinality(spark, data_dir):
    news = [row for row in get_news_in_period(data_dir) if row["source"]]
    expected = []
    for politician in read_table_records(data_dir, "politicians"):
        articles = [
            row for row in news if row["politician"] == politician["politician"]
        ]
        for offset in range((PERIOD_END - PERIOD_START).days + 1):
            day = PERIOD_START.date() + timedelta(days=offset)
            window_sources = [
                r["source"]
                for r in articles
                if 0 <= (day - r["published_at"].date()).days < 30
            ]
            expected.append(
                (
                    day,
                    politician["politician"],
                    len(window_sources),
                    len(set(window_sources)),
                )
            )
    assert_same_rows(rows(estimates.approx_rolling_reach(spark, data_dir)), expected)


def test_rolling_reach_is_within_tolerance_at_high_cardinality(spark):
    day = F.floor(F.col("id") / 10_000)
    source_id = F.col("id") % 10_000
    news_df = spark.range(400_000).select(
        F.lit("Orm").alias("politician"),
        (source_id + day * 1000).cast("string").alias("source"),
        F.timestamp_seconds(DEFAULT_PERIOD.start.timestamp() + day * 86400).alias(
            "published_at"
        ),
    )
    summaries_df = sketches.build_daily_reach_summaries(news_df, ROSTER)
    for row in to_records(
        sketches.estimate_rolling_reach(summaries_df, ROSTER, DEFAULT_PERIOD)
    ):
        exact_reach = row["articles"] and 9000 + row["articles"] // 10
        assert abs(row["reach"] - exact_reach) <= 0.05 * exact_reach


def test_collection_delay_percentiles_are_within_rank_error(spark, data_dir):
    delays_by_key = defaultdict(list)
    for row in to_records(
        run_sql(f"WITH {common_sql.COLLECTED_CTE} FROM collected", data_dir)
    ):
        if row["stated"]:
            delay = int((row["fetched_at"] - row["stated"]).total_seconds())
            delays_by_key[row["channel"], row["source"]].append(delay)
    actual = rows(estimates.approx_collection_delay(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(delays)) for key, delays in delays_by_key.items()
    )
    for channel, source, count, *percentiles in actual:
        sorted_delays = sorted(delays_by_key[channel, source])
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                value
                in sorted_delays[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )


def assert_frequent_terms_within_tolerance(actual, exact_counts):
    total = exact_counts.total()
    assert {term for term, count in exact_counts.items() if count >= 0.005 * total} <= {
        row["term"] for row in actual
    }
    for row in actual:
        assert (
            row["total_terms"] == total and exact_counts[row["term"]] >= 0.004 * total
        )
        assert abs(row["occurrences"] - exact_counts[row["term"]]) <= 0.001 * total


def test_frequent_terms(spark, data_dir):
    term_counts = defaultdict(Counter)
    for row in get_news_in_period(data_dir):
        term_counts[row["politician"]].update(
            regex.findall(r"\p{L}{4,}", (row["title"] or "").lower())
        )
    actual = to_records(estimates.approx_frequent_terms(spark, data_dir))
    for label in set(term_counts) | {row["politician"] for row in actual}:
        assert_frequent_terms_within_tolerance(
            [row for row in actual if row["politician"] == label], term_counts[label]
        )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    def make_word(prefix, number):
        letters = F.translate(number.cast("string"), "0123456789", "abcdefghij")
        return F.concat(F.lit(prefix), letters)

    title = F.concat_ws(
        " ",
        make_word("rare", F.col("id")),
        make_word("some", F.floor(F.sqrt("id") / 3)),
    )
    news_df = spark.range(200_000, numPartitions=5).select(
        F.lit("Orm").alias("politician"), title.alias("title")
    )
    exact_counts = Counter(
        term for row in to_records(news_df) for term in row["title"].split()
    )
    assert_frequent_terms_within_tolerance(
        to_records(sketches.estimate_frequent_terms(news_df)), exact_counts
    )


def test_url_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_urls = {row["url"] for row in read_table_records(data_dir, "news")} - {None}
    actual = rows(estimates.approx_seen_url_filter(spark, data_dir))
    collected_rows = sorted(
        (row["seq"], row["url"]) for row in read_table_records(data_dir, "raw_articles")
    )
    assert [row[:2] for row in actual] == collected_rows
    assert all(maybe_stored for _, url, maybe_stored in actual if url in stored_urls)
    false_positives = {
        url for _, url, maybe_stored in actual if maybe_stored
    } - stored_urls
    assert None not in false_positives and len(false_positives) <= 5


def test_url_filter_size_and_false_positive_rate_at_capacity(spark, tmp_path):
    num_stored = 1_000_000
    urls_df = spark.range(2 * num_stored).withColumn(
        "url", F.concat(F.lit("https://news.example/"), "id")
    )
    url_filter = publish_url_filter(
        urls_df.filter(F.col("id") < num_stored), str(tmp_path)
    )
    hit_rates = probe_bloom_filter(urls_df, url_filter).groupBy(
        F.col("id") < num_stored
    )
    hit_rates = dict(rows(hit_rates.agg(F.avg(F.col("maybe_stored").cast("int")))))
    assert hit_rates[True] == 1 and hit_rates[False] < 0.012
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*")) < 4 * num_stored
    )


def test_small_backlog_is_scored_without_sampling(spark, data_dir):
    sentiment_by_id = {
        row[0]: row[2] for row in rows(run_sql(scoring_sql.SENTIMENT_SCORE, data_dir))
    }
    labels_by_politician = defaultdict(list)
    for row in read_table_records(data_dir, "news"):
        if row["sentiment"] is None:
            labels_by_politician[row["politician"]].append(sentiment_by_id[row["id"]])
    expected = [
        (
            politician,
            sentiment,
            len(labels),
            len(labels),
            labels.count(sentiment) / len(labels),
        )
        for politician, labels in labels_by_politician.items()
        for sentiment in ("positive", "neutral", "negative")
    ]
    assert_same_rows(rows(estimates.approx_backlog_tone(spark, data_dir)), expected)


def test_large_backlog_is_sampled_uniformly_regardless_of_row_order(spark, empty_dir):
    title = F.when(F.col("id") < 15_000, "great").when(F.col("id") % 7 == 0, "crisis")
    backlog_df = spark.range(50_000).select(
        "id",
        F.lit("Orm").alias("politician"),
        title.alias("title"),
        F.lit("").alias("content"),
    )
    vocabulary = Tables(spark, empty_dir).vocabulary()
    actual = rows(sketches.estimate_backlog_tone(backlog_df, vocabulary))
    assert actual == rows(
        sketches.estimate_backlog_tone(backlog_df.repartition(3), vocabulary)
    )
    for (_, _, backlog_size, sample_size, share), exact_share in zip(
        actual, [0.1, 0.6, 0.3], strict=True
    ):
        assert (backlog_size, sample_size) == (50_000, 2500) and abs(
            share - exact_share
        ) < 0.05

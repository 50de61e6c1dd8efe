"""Test the physical plan properties that queries need to scale to large tables."""

import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pressgauge import Period, execution
from pressgauge.files import Folder
from pressgauge.jobs.ingest import ingest_collected
from pressgauge.jobs.labels import backfill_sentiment
from pressgauge.operators import dedup, sentiment, skew, stories
from pressgauge.plans import collecting, insights, reporting, scoring, storing
from pressgauge.plans.trial import create_scratch_store
from pressgauge.sources.news_store import NewsStore, file_partition_key
from pressgauge.sources.tables import Tables
from tests.compare import rows


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture
def as_if_large(settings):
    """Read small tables as many input splits and avoid truncating scan details in plans."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (collecting.feed_articles_normalize, 0),
        (collecting.feed_markup_sanitize, 0),
        (collecting.feed_entries_scan, 0),
        (collecting.archive_keyword_search, 1),
        (storing.classify_articles, 0),
        (storing.dedup_by_url, 1),
        (storing.inserted_counts, 2),
        (scoring.sentiment_score, 1),
        (scoring.sentiment_score_full_rules, 2),
        (reporting.monthly_mentions, 1),
        (reporting.mentions_rolling, 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, as_if_large, query, shuffles
):
    plan = get_query_plan(query(spark, sample_dir))
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [storing.classify_articles, storing.inserted_counts, insights.co_mentions]
)
def test_patterns_are_evaluated_once_per_article(spark, sample_dir, as_if_large, query):
    politician, *_ = Tables(spark, sample_dir).roster()
    assert (
        get_query_plan(query(spark, sample_dir)).count(f"(?:{politician.pattern})") == 1
    )


def test_report_prunes_columns_and_pushes_down_period_filter(
    spark, sample_dir, as_if_large
):
    plan = get_query_plan(reporting.mentions_rolling(spark, sample_dir))
    assert "ReadSchema: struct<published_at:timestamp,politician:string>" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(published_at.*LessThanOrEqual", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        reporting.daily_mentions,
        reporting.weekday_profile,
        reporting.top_sources,
        collecting.feed_entries_scan,
        collecting.api_response_scan,
    ],
)
def test_large_table_is_scanned_once(spark, sample_dir, as_if_large, query):
    assert get_query_plan(query(spark, sample_dir)).count(sample_dir) == 1


def test_store_queries_prune_month_partitions(
    spark, awkward_dir, tmp_path, as_if_large
):
    ingest_collected(Tables(spark, awkward_dir), str(tmp_path / "news.parquet"))
    (tmp_path / "politicians.parquet").symlink_to(f"{awkward_dir}/politicians.parquet")
    period = Period(datetime(2024, 11, 1), datetime(2024, 12, 31, 12))
    for query, month_filter in [
        (storing.recent_filter, "= 2024-12"),
        (reporting.recent_heatmap, "= 2024-12"),
        (reporting.mentions_rolling, r"IN \(2024-11,2024-12\)"),
        (insights.syndicated_headlines, r"IN \(2024-11,2024-12\)"),
    ]:
        plan = get_query_plan(query(spark, str(tmp_path), period))
        assert re.search(
            rf"PartitionFilters: \[[^\]]*published_month#\d+ {month_filter}", plan
        )


def test_search_applies_window_group_limit_before_shuffle(
    spark, sample_dir, as_if_large
):
    plan = get_query_plan(collecting.archive_keyword_search(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(politician.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_scoring_shuffles_content_once_and_bounds_file_count(
    spark, sample_dir, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tables = Tables(spark, sample_dir)
    original_replace = NewsStore.replace_backlog
    store_path = create_scratch_store(tables)

    def explain_and_replace(self, scored_df):
        scored_df.explain("formatted")
        original_replace(self, scored_df)

    monkeypatch.setattr(NewsStore, "replace_backlog", explain_and_replace)
    with redirect_stdout(StringIO()) as plan:
        backfill_sentiment(tables, store_path)
    assert len(re.findall(r"\) Exchange\nInput .*content#", plan.getvalue())) == 1
    scored_files = [
        f
        for f in NewsStore.open(spark, store_path).read().inputFiles()
        if "-scored-" in f
    ]
    backlog_df = tables.read("news").where("sentiment IS NULL")
    assert (
        1
        < len(scored_files)
        <= backlog_df.select(file_partition_key()).distinct().count()
    )


def test_urls_are_partially_deduplicated_before_shuffle(spark, sample_dir, as_if_large):
    plan = get_query_plan(storing.inserted_counts(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(url.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_vocabulary_tables_are_broadcast_only_within_row_limit(
    spark, awkward_dir, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    broadcast_df = scoring.sentiment_score(spark, awkward_dir)
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 3)
    shuffled_df = scoring.sentiment_score(spark, awkward_dir)
    assert "SortMergeJoin" not in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert rows(shuffled_df) == rows(broadcast_df)


@pytest.fixture
def hot_articles(spark, settings):
    """Return articles where a third share one URL, with AQE skew thresholds lowered to detect it."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    url = F.when(F.col("id") % 3 == 0, "live").otherwise(F.col("id").cast("string"))
    return spark.range(30_000, numPartitions=8).select(
        F.col("id").alias("seq"),
        url.alias("url"),
        F.lit("").alias("title"),
        url.alias("source"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: dedup.filter_new_articles(df, df.where("seq % 3 = 1")),
        stories.story_clusters,
    ],
    ids=["unseen", "stories"],
)
def test_aqe_splits_skewed_key_below_salting_threshold(
    hot_articles, operator, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20_000)
    result_df = operator(hot_articles)
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


def test_frequent_word_is_split_across_tasks_when_lexicon_exceeds_broadcast_limit(
    spark, empty_dir, hot_articles, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 10)
    articles_df = hot_articles.withColumn("content", F.col("url"))
    lexicon = Tables(spark, empty_dir).vocabulary().for_joins().lexicon
    hits_df = sentiment.find_lexicon_hits(
        articles_df, lexicon, ["seq"], sentiment.tokens, []
    )
    counts_per_task = Counter(rows(hits_df.select(F.spark_partition_id(), "_value")))
    assert (
        sum(counts_per_task.values()) == 30_000
        and max(counts_per_task.values()) < 6_000
    )


def test_lookup_join_salts_hot_key_when_table_exceeds_broadcast_limit(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    join_key = F.when(F.col("id") % 2 == 0, F.col("id") % 1000)
    left_df = spark.range(40_000).select("id", join_key.alias("key"))
    lookup_df = (
        left_df.groupBy("key").agg(F.count("*").alias("n_rows")).where("NOT key <=> 2")
    )

    def run_lookup_join():
        joined_df = skew.join_lookup_table(
            left_df, F.col("key"), lookup_df, "entry", spread=F.col("id")
        )
        return rows(joined_df.select("id", "entry.n_rows", F.spark_partition_id()))

    broadcast_rows = run_lookup_join()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    salted_rows = run_lookup_join()
    assert [row[:2] for row in salted_rows] == [row[:2] for row in broadcast_rows]
    assert [row[1] for row in salted_rows[:3]] == [40, 20_000, None]
    assert max(Counter(row[2] for row in salted_rows).values()) < 14_000


def test_source_influence_avoids_join_explosion_on_shared_url(spark):
    source_count = 100_000
    news_df = spark.range(source_count).select(
        F.col("id").cast("string").alias("source"),
        F.lit("live").alias("url"),
        F.lit('<a href="live">').alias("content"),
    )
    influence_df = stories.compute_source_influence(news_df, iterations=2)
    summary_df = influence_df.select(
        "citations", F.round(F.col("influence") * source_count, 6)
    ).distinct()
    assert rows(summary_df) == [(source_count - 1, 1.0)]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    (path,) = execution.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_staging_context_removes_only_its_own_tables(spark):
    outer_df = execution.stage(spark.range(3))
    checkpoint_dir = Folder(spark, execution.get_checkpoint_dir(spark))
    names_before = checkpoint_dir.names()
    with execution.staging():
        assert execution.stage(outer_df).count() == 3
    assert checkpoint_dir.names() == names_before


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpoint_dir = Folder(spark, execution.get_checkpoint_dir(spark))
    checkpointer = execution.IterationCheckpointer()
    state_df = spark.range(1)
    count_before = len(checkpoint_dir.names())
    for _ in range(3):
        state_df = checkpointer.stage(state_df.withColumn("id", F.col("id") + 1))
    assert rows(state_df) == [(3,)] and len(checkpoint_dir.names()) == count_before + 1


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )

"""Test that a hot key holding a third of all rows is split across tasks, even without AQE."""

import pytest
from pyspark.sql import functions as F

from pressgauge import execution
from pressgauge.operators import dedup, graph, skew, stories, url_filter
from tests.compare import assert_same_rows, rows

ROW_COUNT = 6000
HOT_KEY_ROW_COUNT = ROW_COUNT // 3


@pytest.fixture
def task_rows(settings, monkeypatch):
    """Force shuffle joins and record the maximum rows written per task for each staged table."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(graph, "SMALL_FOREST_NODES", 0)
    max_rows_per_task = []
    original_staged = execution._staged

    def stage_and_record_max_rows(compute):
        df, folder = original_staged(compute)
        file_counts_df = df.groupBy("_metadata.file_name").count()
        max_rows_per_task.append(
            max((count for _, count in file_counts_df.collect()), default=0)
        )
        return df, folder

    monkeypatch.setattr(execution, "_staged", stage_and_record_max_rows)
    return max_rows_per_task


@pytest.fixture
def numbers(spark):
    return spark.range(ROW_COUNT, numPartitions=8)


def skewed_key_column(hot_value):
    return F.when(F.col("id") % 3 == 0, hot_value).otherwise(F.col("id").cast("string"))


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salted_join_matches_unsalted_join(spark, task_rows, how):
    left_df = spark.range(600).select("id", F.expr("nullif(id % 4, 3)").alias("key"))
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key int, x string"
    )
    hot_keys = skew.hot_keys(left_df.groupBy("key").agg(F.count("*").alias("n_rows")))
    salted_df = skew.salted_join(left_df, right_df, "key", hot_keys, F.col("id"), how)
    assert len(hot_keys) == 4
    assert_same_rows(rows(salted_df), rows(left_df.join(right_df, "key", how)))


@pytest.mark.parametrize("count, hot_keys", [(0, 0), (60_000, 1)])
def test_observe_hot_keys_detects_skew_on_write(spark, count, hot_keys):
    df, get_hot_keys = skew.observe_hot_keys(
        spark.range(count).select(skewed_key_column("live").alias("url")), "url"
    )
    execution.stage(df)
    assert (
        get_hot_keys()
        == [spark.range(1).select(F.xxhash64(F.lit("live"))).first()[0]] * hot_keys
    )


@pytest.mark.parametrize(
    "url, new", [("live", ROW_COUNT - HOT_KEY_ROW_COUNT), (None, ROW_COUNT)]
)
def test_dedup_avoids_skew_on_hot_or_null_url(numbers, task_rows, url, new):
    batch_df = numbers.select(
        F.col("id").alias("seq"), skewed_key_column(url).alias("url")
    )
    assert (
        execution.stage(
            dedup.filter_new_articles(batch_df, batch_df.filter("seq = 0"))
        ).count()
        == new
    )
    assert max(task_rows) < HOT_KEY_ROW_COUNT


@pytest.mark.parametrize("url", ["live", None])
def test_bloom_filter_probe_avoids_skew_without_broadcast(
    numbers, task_rows, monkeypatch, url
):
    batch_df = numbers.select("id", skewed_key_column(url).alias("url"))
    bloom_filter = url_filter.build_bloom_filter(
        batch_df.filter("id < 100"), capacity=100
    )
    broadcast_rows = rows(url_filter.probe_bloom_filter(batch_df, bloom_filter))
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_WORDS", 0)
    assert_same_rows(
        rows(execution.stage(url_filter.probe_bloom_filter(batch_df, bloom_filter))),
        broadcast_rows,
    )
    assert max(task_rows) < HOT_KEY_ROW_COUNT


def test_story_clusters_avoids_skew_on_large_cluster(numbers, task_rows):
    url = skewed_key_column("live")
    batch_df = numbers.select("id", url, F.lit(""), url).toDF(
        "seq", "url", "title", "source"
    )
    sizes_df = (
        execution.stage(stories.story_clusters(batch_df)).groupBy("story_rows").count()
    )
    assert dict(rows(sizes_df)) == {
        1: ROW_COUNT - HOT_KEY_ROW_COUNT,
        HOT_KEY_ROW_COUNT: HOT_KEY_ROW_COUNT,
    }
    assert max(task_rows) < HOT_KEY_ROW_COUNT


def test_citation_origins_avoids_skew_on_heavily_cited_article(numbers, task_rows):
    news_df = numbers.withColumns(
        {
            "source": F.lit("outlet"),
            "url": F.col("id").cast("string"),
            "published_at": F.timestamp_seconds("id"),
            "content": F.format_string('<a href="%s">', skewed_key_column("0")),
        }
    )
    citing_df = execution.stage(stories.find_citation_origins(news_df)).filter(
        "hops > 0"
    )
    assert rows(citing_df.groupBy("origin_id", "hops").count()) == [
        (0, 1, HOT_KEY_ROW_COUNT - 1)
    ]
    assert max(task_rows) < HOT_KEY_ROW_COUNT - 1


def test_find_roots_avoids_skew_on_root_with_many_grandchildren(numbers, task_rows):
    parent = F.when(F.col("id") <= 90, 0).otherwise(1 + F.col("id") % 90)
    forest_df = numbers.filter("id > 0").select("id", parent).toDF("node", "parent")
    roots_df = graph.find_roots(forest_df)
    assert_same_rows(
        rows(roots_df.groupBy("root", "hops").count()),
        [(0, 1, 90), (0, 2, ROW_COUNT - 91)],
    )
    assert max(task_rows) < ROW_COUNT / 2

"""Test graph algorithms and order-dependent operators against brute-force implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pressgauge.operators import graph, ordering
from pressgauge.plans.insights import story_clusters
from tests.compare import assert_same_rows, rows, read_table_records
from tests.samples import PERIOD_START, make_df


def compute_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                frontier += neighbours[node]
    return {node: component_by_node[node] for node in nodes}


def create_pairs_df(spark, pairs, *column_names):
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*pairs)))))


def test_story_clusters(spark, data_dir):
    articles = {row["seq"]: row for row in read_table_records(data_dir, "raw_articles")}
    edges = [
        (seq, (key_type, match_key))
        for seq, row in articles.items()
        for key_type, match_key in enumerate(
            [row["url"], " ".join(row["title"].lower().split())]
        )
        if match_key
    ]
    story_by_seq = compute_connected_components(articles, edges)
    sources = defaultdict(list)
    for seq, story in story_by_seq.items():
        sources[story].append(articles[seq]["source"])
    expected = [
        (seq, s, len(sources[s]), len(set(sources[s])))
        for seq, s in story_by_seq.items()
    ]
    assert_same_rows(rows(story_clusters(spark, data_dir)), expected)


def test_connected_components_on_shuffled_paths_stars_and_loops(spark):
    path = random.Random(1).sample(range(-100, 300), 400)
    star = [(2000, leaf) for leaf in range(1000, 1100)]
    edges = [
        *zip(path, path[1:]),
        *star,
        *star,
        (3000, 3000),
        (4001, 4000),
        (4000, 4001),
    ]
    components = compute_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = graph.connected_components(create_pairs_df(spark, edges, "a", "b"))
    assert dict(rows(result_df)) == {
        node: root for node, root in components.items() if node != root
    }


@pytest.mark.parametrize("depth", [1, 4, 5, 1500])
def test_find_roots_traverses_full_chain(spark, depth):
    chain_df = spark.range(1, depth + 1).select(
        F.col("id").alias("node"), F.col("id") - 1
    )
    roots_df = graph.find_roots(chain_df.toDF("node", "parent"))
    assert rows(roots_df) == [(node, 0, node) for node in range(1, depth + 1)]


@pytest.mark.parametrize("change_every", [1, 3, 40, 10_000])
def test_compute_streaks_with_hot_and_cold_keys(spark, monkeypatch, change_every):
    monkeypatch.setattr(ordering, "MIN_HOT_ROWS", 20)
    rng = random.Random(change_every)
    articles = []
    title = "a"
    for seq in range(1500):
        title = rng.choice("abc") if rng.randrange(change_every) == 0 else title
        url = rng.choice(["hot", "hot", f"cold {rng.randrange(30)}"])
        fetched_at = PERIOD_START + timedelta(minutes=rng.randrange(10_000))
        articles.append(
            {
                "seq": 2**60 + seq * 100,
                "url": url,
                "title": title,
                "fetched_at": fetched_at,
            }
        )

    expected = []
    for url in {row["url"] for row in articles}:
        url_rows = (row for row in articles if row["url"] == url)
        streaks = [
            list(streak)
            for _, streak in groupby(url_rows, key=lambda row: row["title"])
        ]
        next_starts = [streak[0]["fetched_at"] for streak in streaks[1:]] + [None]
        for streak_number, (streak, next_start) in enumerate(
            zip(streaks, next_starts), start=1
        ):
            bounds = [
                streak[i][column] for column in ("seq", "fetched_at") for i in (0, -1)
            ]
            expected.append(
                (
                    url,
                    streak_number,
                    streak[0]["title"],
                    len(streak),
                    *bounds,
                    next_start,
                )
            )
    df = make_df(spark, "raw_articles", articles)
    assert_same_rows(
        rows(ordering.compute_streaks(df, "url", "seq", "title", "fetched_at")),
        expected,
    )


def test_row_numbers_follow_global_order_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values_df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value"))
    numbered_df = ordering.with_row_numbers(values_df, ["value"], "number")
    assert rows(numbered_df) == [(value + 1, value) for value in range(5000)]

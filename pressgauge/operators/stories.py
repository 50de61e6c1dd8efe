"""Graph analysis of articles: story clusters, citation chains and source influence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.execution import stage, stage_with_cleanup, stage_and_count
from pressgauge.functions.text import headline, empty_to_null
from pressgauge.functions.times import utc_day
from pressgauge.operators.graph import (
    HubEdges,
    connected_components,
    find_roots,
    page_rank,
)
from pressgauge.operators.skew import (
    hot_keys,
    join_lookup_table,
    salted_join,
    observe_hot_keys,
)

INFLUENCE_ITERATIONS = 20
INFLUENCE_DAMPING = 0.85
MAX_DIRECT_SOURCES_PER_URL = 4


def story_clusters(raw_articles: DataFrame) -> DataFrame:
    """Cluster articles that are transitively connected by shared URLs or headlines.

    Returns every `seq` with its story's `story_seq` (the lowest `seq`), `story_rows` and
    `story_sources`. Each URL or headline is represented by the first article that has it, and an
    article adds only an edge between its two representatives, so duplicates do not grow the graph.
    """
    members = stage_with_cleanup(lambda: _assign_stories(raw_articles))
    source_counts = members.groupBy("story_seq", "source").count()
    story_sizes = source_counts.groupBy("story_seq").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("story_sources")
    )
    story_sizes = stage(story_sizes.filter("n_rows > 1"))
    with_sizes = salted_join(
        members, story_sizes, "story_seq", hot_keys(story_sizes), F.col("seq"), "left"
    )
    story_rows = F.col("n_rows").alias("story_rows")
    return with_sizes.select("seq", "story_seq", story_rows, "story_sources").fillna(1)


def find_citation_origins(news: DataFrame) -> DataFrame:
    """Find the root of each article's citation chain, following first links to earlier articles."""
    parents = find_citation_parents(news)
    paths = find_roots(parents.toDF("node", "parent")).toDF("id", "origin_id", "hops")
    sources = news.select(
        F.col("id").alias("origin_id"), F.col("source").alias("origin_source")
    )
    hot_hashes = hot_keys(paths.groupBy("origin_id").agg(F.count("*").alias("n_rows")))
    descendants = salted_join(
        parents.join(paths, "id"), sources, "origin_id", hot_hashes, F.col("id")
    )
    origins = news.join(parents, "id", "left_anti").select(
        "id",
        F.lit(None).cast("bigint").alias("parent_id"),
        F.col("id").alias("origin_id"),
        F.col("source").alias("origin_source"),
        F.lit(0).alias("hops"),
    )
    return origins.unionByName(descendants)


def find_citation_parents(news: DataFrame) -> DataFrame:
    """Return (id, parent_id) by resolving each article's first link to a strictly earlier article.

    If several earlier articles have that URL, the one with the lowest id is the parent.
    """
    targets = news.filter(F.col("url") != "").select("url", "id", "published_at")
    # Aggregate to one row per URL so that duplicate URLs cannot fan out the join.
    url_stats = targets.groupBy("url").agg(
        F.min("published_at").alias("earliest"),
        F.min("id").alias("lowest_id"),
        F.min_by("published_at", "id").alias("lowest_id_at"),
    )
    links = news.select(
        "id", "published_at", F.posexplode(_links()).alias("pos", "url")
    )
    links, get_hot_keys = observe_hot_keys(links, "url")
    links = stage(links)
    matched_links = salted_join(
        links, stage(url_stats), "url", get_hot_keys(), F.col("id")
    )
    backward_links = matched_links.filter(F.col("earliest") < F.col("published_at"))
    # The URL's lowest id is almost always early enough. Other links keep their URL for the fallback.
    fast_path_parent = F.when(
        F.col("lowest_id_at") < F.col("published_at"), F.col("lowest_id")
    )
    candidate = F.struct(
        fast_path_parent.alias("parent_id"),
        F.when(fast_path_parent.isNull(), F.col("url")).alias("url"),
        "published_at",
    )
    first_links = backward_links.groupBy("id").agg(
        F.min_by(candidate, "pos").alias("link")
    )

    is_unresolved = F.col("parent_id").isNull()
    first_links, unresolved_count = stage_and_count(
        first_links.select("id", "link.*"), is_unresolved
    )
    parents = first_links.filter(~is_unresolved).select("id", "parent_id")
    if not unresolved_count:
        return parents
    return parents.unionByName(
        stage(_find_lowest_earlier_id(first_links.filter(is_unresolved), targets))
    )


def compute_source_influence(
    news: DataFrame,
    iterations: int = INFLUENCE_ITERATIONS,
    damping: float = INFLUENCE_DAMPING,
) -> DataFrame:
    """Compute each source's `citations` by other sources and its PageRank `influence` over them.

    A URL published by many sources is modeled as a hub, which avoids an edge from every citing
    source to every publisher.
    """
    with_source = news.filter(F.col("source") != "")
    links = with_source.select(
        F.col("source").alias("origin"),
        F.explode(F.array_distinct(_links())).alias("hub"),
    )
    citations = links.groupBy("origin", "hub").agg(F.count("*").alias("weight"))
    publishers = with_source.filter(F.col("url") != "").groupBy("url", "source").count()
    publishers = stage(publishers.toDF("hub", "target", "factor"))
    hub_urls = (
        publishers.groupBy("hub")
        .count()
        .filter(F.col("count") > MAX_DIRECT_SOURCES_PER_URL)
    )
    hub_urls, hub_count = stage_and_count(hub_urls.select("hub"))

    weight = F.col("weight") * F.col("factor")
    is_self_loop = F.col("origin") == F.col("target")
    direct_targets = (
        publishers.join(hub_urls, "hub", "left_anti") if hub_count else publishers
    )
    edges = (
        citations.join(direct_targets, "hub")
        .filter(~is_self_loop)
        .withColumn("weight", weight)
    )
    hubs = None
    if hub_count:
        hubs = HubEdges(
            *[
                stage(side.join(hub_urls, "hub", "left_semi"))
                for side in (citations, publishers)
            ]
        )
        # A hub can link a source back to itself, so cancel those self-loops with negative edges.
        return_edges = hubs.outbound.withColumn("origin", F.col("target"))
        self_loops = hubs.inbound.join(return_edges, ["hub", "origin"])
        edges = edges.unionByName(self_loops.withColumn("weight", -weight))

    edges = edges.groupBy("origin", "target").agg(F.sum("weight").alias("weight"))
    nodes = with_source.select("source").distinct().toDF("node")
    ranks = page_rank(nodes, edges, iterations, damping, hubs)
    return ranks.toDF("source", "citations", "influence")


def _assign_stories(raw_articles: DataFrame) -> DataFrame:
    """Return (seq, source, story_seq) for every article."""
    key_cols = F.posexplode(F.array(empty_to_null("url"), headline())).alias(
        "kind", "trait"
    )
    article_keys = stage(
        raw_articles.select("seq", key_cols).filter(F.col("trait").isNotNull())
    )
    match_key = F.struct("kind", "trait")
    key_stats = article_keys.groupBy(match_key.alias("key")).agg(
        F.min("seq").alias("first"), F.count("*").alias("n_rows")
    )
    matched = join_lookup_table(
        article_keys,
        match_key,
        stage(key_stats.filter("n_rows > 1")),
        "shared",
        spread=F.col("seq"),
    )
    endpoints = matched.select("seq", "shared.first").dropna().groupBy("seq")
    edges, get_hot_keys = observe_hot_keys(
        endpoints.agg(F.max("first").alias("a"), F.min("first").alias("b")), "b"
    )
    edges = stage(edges)
    roots = connected_components(edges.drop("seq")).withColumnRenamed("node", "b")

    edges_with_roots = salted_join(
        edges, roots, "b", get_hot_keys(), F.col("seq"), "left"
    )
    articles_with_roots = raw_articles.join(edges_with_roots, "seq", "left")
    story_seq = F.coalesce("root", "b", "seq").alias("story_seq")
    return articles_with_roots.select("seq", "source", story_seq)


def _links() -> Column:
    return F.regexp_extract_all("content", F.lit('href="([^"]+)"'), 1)


def _find_lowest_earlier_id(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (id, parent_id) per link, using the lowest id of its URL's strictly earlier articles.

    The running minimum is computed within each day and across days to avoid skew on hot URLs.
    """
    candidates = targets.join(stage(links.select("url").distinct()), "url", "left_semi")
    timestamp_mins = (
        candidates.unionByName(
            links.select("url", "published_at"), allowMissingColumns=True
        )
        .groupBy("url", utc_day("published_at").alias("day"), "published_at")
        .agg(F.min("id").alias("id"))
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_days_window = (
        Window.partitionBy("url").orderBy("day").rowsBetween(*preceding_frame)
    )
    intraday_window = (
        Window.partitionBy("url", "day")
        .orderBy("published_at")
        .rowsBetween(*preceding_frame)
    )
    daily_mins = timestamp_mins.groupBy("url", "day").agg(F.min("id").alias("id"))
    daily_mins = daily_mins.select(
        "url", "day", F.min("id").over(prior_days_window).alias("before_today")
    )
    parent_lookup = timestamp_mins.join(daily_mins, ["url", "day"]).select(
        "url",
        "published_at",
        F.least("before_today", F.min("id").over(intraday_window)).alias("parent_id"),
    )
    resolved_links = links.drop("parent_id").join(
        stage(parent_lookup), ["url", "published_at"]
    )
    return resolved_links.select("id", "parent_id")

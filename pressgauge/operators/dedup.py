"""Deduplicate articles by URL.

URLs are compared exactly, and '' is treated like any other URL. Null URLs never match, so articles
without a URL are not duplicates of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.operators.skew import hot_keys, salted_join
from pressgauge.operators.url_filter import build_bloom_filter, probe_bloom_filter

# A run inserts its articles category by category, so a later duplicate that mentions one politician
# takes precedence over an earlier one that mentions several.
INSERTION_ORDER = ("run_seq", "turn", "category_rank", "feed_seq", "seq", "pos")
ORIGIN_COLUMNS = ("channel", "seq", "pos")

# Maximum number of URLs a batch's Bloom filter is sized for (a bit array of four million words).
MAX_FILTER_URLS = 20_000_000


def find_stored_urls(articles: DataFrame, stored: DataFrame) -> DataFrame:
    """Return a staged table of the article URLs that exist in `stored`, with their `n_rows`.

    Uses an aggregation rather than a join, so it tolerates skew on either side. The result is no
    larger than the batch and its size is known, so joining it back rarely shuffles the articles.
    """
    all_urls = articles.select("url", F.lit(False).alias("is_stored")).union(
        stored.select("url", F.lit(True))
    )
    match_count = F.when(F.bool_or("is_stored"), F.count_if(~F.col("is_stored")))
    urls = (
        all_urls.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(match_count.alias("n_rows"))
    )
    return stage(urls.filter("n_rows > 0"))


def exclude_stored_urls(articles: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Anti-join the articles with their `find_stored_urls` result, salting hot URLs by `seq`."""
    hot_urls = hot_keys(stored_urls)
    salt_source = F.col("seq")
    return salted_join(
        articles, stored_urls.select("url"), "url", hot_urls, salt_source, "anti"
    )


def filter_new_articles(articles: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the articles whose URL is not in `stored`, keeping duplicates within the batch."""
    return exclude_stored_urls(articles, find_stored_urls(articles, stored)).select(
        articles.columns
    )


def deduplicate_by_url(
    articles: DataFrame, order: Sequence[str], origin: Sequence[str]
) -> DataFrame:
    """Return the first article per URL by `order`, with its number of occurrences as `copies`.

    The `origin` columns identify an article. Partial aggregation reduces a hot URL to one row per
    task before the shuffle.
    """
    other_columns = [
        column for column in articles.columns if column not in (*order, "url")
    ]
    first_per_url = articles.groupBy("url", _origin_if_url_null(origin)).agg(
        F.min(F.struct(*order, *other_columns)).alias("first"),
        F.count("*").alias("copies"),
    )
    return first_per_url.select("url", "first.*", "copies").select(
        *articles.columns, "copies"
    )


def deduplicate_new_articles(
    articles: DataFrame,
    stored: DataFrame,
    order: Sequence[str] = INSERTION_ORDER,
    origin: Sequence[str] = ORIGIN_COLUMNS,
) -> DataFrame:
    """Return the first article, by `order`, for each URL that is not in `stored`.

    Articles with a null URL are keyed by `origin` instead, so they appear once even if their
    payload was landed twice. If `stored` has the `origin` columns, those already stored are
    excluded too.

    Stored URLs go through the same shuffle as the articles and rank first in the window. This
    avoids a join, distributes null URLs evenly, and lets Spark keep only each task's top-ranked
    row for a hot URL before shuffling.
    """
    key_columns = ["url", *(column for column in origin if column in stored.columns)]
    stored_keys = stored.select(*key_columns, F.lit(True).alias("_stored")).dropna(
        "all", subset=key_columns
    )
    window = Window.partitionBy("url", "_origin").orderBy(
        F.desc_nulls_last("_stored"), *order
    )
    return (
        articles.unionByName(stored_keys, allowMissingColumns=True)
        .withColumn("_origin", _origin_if_url_null(origin))
        .withColumn("_place", F.row_number().over(window))
        .filter((F.col("_place") == 1) & F.col("_stored").isNull())
        .select(articles.columns)
    )


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, batch_rows: int, key: str = "url"
) -> DataFrame:
    """Drop, at scan time, the stored rows whose `key` is definitely not in the batch.

    A daily batch is tiny compared to the store, and without this filter every stored URL would be
    shuffled for the comparison. The broadcast Bloom filter has a bounded size. An oversized batch
    only raises the false positive rate, so more rows reach the exact comparison.
    """
    bloom_filter = stage(
        build_bloom_filter(batch, min(batch_rows, MAX_FILTER_URLS), key)
    )
    probed = probe_bloom_filter(stored, bloom_filter, key)
    return probed.filter(F.col("maybe_stored") | F.isnull(key)).drop("maybe_stored")


def _origin_if_url_null(origin: Sequence[str]) -> Column:
    return F.when(F.col("url").isNull(), F.struct(*origin))

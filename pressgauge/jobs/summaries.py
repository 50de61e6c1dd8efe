"""Materialized summaries that serve queries without rescanning the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.functions.times import utc_day
from pressgauge.operators.url_filter import build_bloom_filter
from pressgauge.sources.keyed_table import KeyedTable
from pressgauge.sources.versions import BatchId, replace_table

_KEYS = ["day", "politician"]
_DAILY_COUNTS = (
    "day date, politician string, articles bigint, added bigint, added_by string"
)


class DailyCounts:
    """Article counts by publication day and politician, updated incrementally per saved batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _DAILY_COUNTS, _KEYS)

    def start_from(self, news: DataFrame) -> None:
        """Initialize the counts from the stored articles, unless the table already exists."""
        if not self._table.exists:
            counts = _count_per_day(news, "articles").withColumns(
                {"added": F.lit(0).cast("bigint"), "added_by": F.lit("")}
            )
            self._table.upsert(counts)

    def merge(self, inserted: DataFrame, batch: BatchId) -> None:
        """Add newly inserted articles of any date to the counts. Replaying a batch is a no-op."""
        existing = self._table.read().select(*_KEYS, "articles")
        updates = _count_per_day(inserted, "added").join(existing, _KEYS, "left")
        new_total = F.coalesce("articles", F.lit(0)) + F.col("added")
        self._table.upsert(
            updates.withColumns(
                {"articles": new_total, "added_by": F.lit(_name(batch))}
            ),
            batch,
        )

    def read(self, last_batch: BatchId | None = None) -> DataFrame:
        """Return the counts. Given the last merged batch, include its increments as `added`."""
        counts = self._table.read()
        if last_batch is None:
            return counts.select(*_KEYS, "articles")
        added = F.when(
            F.col("added_by") == _name(last_batch), F.col("added")
        ).otherwise(0)
        return counts.select(*_KEYS, "articles", added.alias("added"))


def publish_url_filter(news: DataFrame, path: str) -> DataFrame:
    """Write a Bloom filter of the stored URLs, replacing any previous one, and read it back."""
    return replace_table(build_bloom_filter(news, capacity=news.count()), path)


def _count_per_day(articles: DataFrame, output_col: str) -> DataFrame:
    grouped = articles.groupBy(utc_day("published_at").alias("day"), "politician")
    return grouped.agg(F.count("*").alias(output_col))


def _name(batch: BatchId) -> str:
    return f"{batch.writer}/{batch.number}"

"""Explicit schemas for all input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NEWS_SCHEMA = (
    "id bigint, source string, title string, url string, published_at timestamp, "
    "content string, politician string, sentiment string"
)
NEWS_COLUMNS = tuple(column.split()[0] for column in NEWS_SCHEMA.split(","))

TABLE_SCHEMAS = {
    "news": NEWS_SCHEMA,
    "feed_payloads": (
        "payload_seq bigint, run_seq bigint, fetched_at timestamp, feed_url string, body string"
    ),
    "feed_entries": (
        "seq bigint, run_seq bigint, fetched_at timestamp, feed_url string, title string, "
        "link string, published string, summary string, "
        "content array<struct<mime: string, value: string>>"
    ),
    "api_responses": (
        "payload_seq bigint, run_seq bigint, fetched_at timestamp, politician string, "
        "month_start date, status int, body string"
    ),
    "raw_articles": (
        "seq bigint, run_seq bigint, fetched_at timestamp, channel string, source string, "
        "title string, url string, published_raw string, content string, politician string"
    ),
    "provider_archive": (
        "seq bigint, source string, title string, url string, published_at timestamp, "
        "description string, lang string"
    ),
    "politicians": "entity_seq bigint, politician string, name_pattern string, keywords string",
    "feed_catalog": "feed_seq bigint, source string, feed_url string, region string",
    "lexicon": "token string, valence decimal(4,2)",
    "modifier_words": "token string, kind string",
    "scorer_phrases": "phrase string, kind string, valence decimal(4,2)",
    "markup_allowlist": "rule_seq bigint, kind string, name string",
}

FEED = "feed"
API = "api"
ARCHIVE = "archive"

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
SENTIMENTS = (POSITIVE, NEUTRAL, NEGATIVE)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_row = spark.range(1).select(
        F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
    )
    return null_row.select("row.*").limit(0)
